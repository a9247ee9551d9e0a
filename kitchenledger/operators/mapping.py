"""Compile layout mappings into one projection over the parsed export lines.

Each data line carries its file's layout id and a ``cells`` map (header ->
trimmed cell). For every layout the mapping is compiled once, on the driver,
into Column expressions; the per-layout expressions are combined with
``CASE integration_id`` so every output is a single pass over the lines with no
shuffle and no Python per row. Precedence per field follows the layout rules:
a non-empty ``default`` replaces a blank cell (as text, uncleaned), else the
named ``transform`` runs, else the declared ``type`` cleans the cell.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions import cleaning as C
from kitchenledger.operators.layouts import FieldRule, Layout, read_layouts
from kitchenledger.schemas import PLATFORM1_ORDERS, PLATFORM2_SEGMENTS, PLATFORM3_ORDERS
from kitchenledger.sources.exports import file_headers, materialised_once

TEXT, NUMBER, BOOLEAN, TIMESTAMP, MINUTES = "text", "number", "boolean", "timestamp", "minutes"

# Transforms that turn a blank cell into '' and keep any other text.
EMPTY_STRING_TRANSFORMS = ("existsOrEmpty", "deliveryPlatform1CancelledBy", "deliveryPlatform3OrderStatus",
                           "parseDeliveryPlatform2Time")
EXACT_BOOLEAN_TRANSFORMS = ("parseBoolean", "deliveryPlatform1Boolean")
DAY_FIRST_TRANSFORMS = ("parseDate", "parseDeliveryPlatform2DateTime")


@dataclass(frozen=True)
class Cleaned:
    """A field's cleaned value, its kind, and the flags the load needs."""

    value: Column
    kind: str
    error: Column
    defaulted: Column  # true where a non-empty default replaced a blank cell
    default: str | None
    packed: Column     # struct<value, error> computed in one expression


def cell_of(rule: FieldRule) -> Column:
    """The trimmed cell under the rule's header; '' when the file lacks the header."""
    return F.coalesce(F.element_at(F.col("cells"), F.lit(rule.header)), F.lit(""))


def clean_by_rule(cell: Column, rule: FieldRule) -> Cleaned:
    """Clean one cell by its mapping entry (default, then transform, then type)."""
    no = F.lit(False)
    packed = None
    t, typ = rule.transform, rule.type
    if t is not None:
        if t in EMPTY_STRING_TRANSFORMS:
            value, kind, err = C.text_or(cell, ""), TEXT, no
        elif t == "existsOrDefault":
            value, kind, err = C.text_or(cell, "unknown"), TEXT, no
        elif t in EXACT_BOOLEAN_TRANSFORMS:
            value, kind, err = C.exact_boolean(cell), BOOLEAN, no
        elif t == "parsePercentage":
            value, kind, err = C.percentage(cell), TEXT, no
        elif t == "timeToMinutes":
            packed = C.duration_struct(cell)
            value, kind, err = packed["value"], MINUTES, packed["error"]
        elif t in DAY_FIRST_TRANSFORMS:
            packed = C.uk_timestamp_struct(cell)
            value, kind, err = packed["value"], TIMESTAMP, packed["error"]
        elif t == "deliveryType":
            value, kind, err = C.delivery_type(cell), TEXT, no
        elif t == "deliveryPlatform1OrderStatus":
            value, kind, err = C.platform1_status(cell), TEXT, no
        elif t == "deliveryPlatform2AcceptStatus":
            value, kind, err = C.accept_status(cell), TEXT, no
        else:
            value, kind, err = cell, TEXT, no
    elif typ == "number":
        value, kind, err = C.clean_number(cell), NUMBER, no
    elif typ == "boolean":
        value, kind, err = C.lenient_boolean(cell), BOOLEAN, no
    elif typ == "date":
        value, kind, err = C.free_timestamp(cell), TIMESTAMP, no
    elif typ == "enum":
        value, kind, err = C.fold_enum_literal(cell, list(rule.enum_values) if rule.enum_values else None), TEXT, no
    else:
        value, kind, err = C.plain_text(cell), TEXT, no
    if packed is None:
        packed = F.struct(value.alias("value"), err.alias("error"))
    if rule.has_default:
        defaulted = C.blank(cell)
        return Cleaned(value, kind, F.when(defaulted, F.lit(False)).otherwise(err), defaulted, rule.default,
                       packed)
    return Cleaned(value, kind, err, F.lit(False), None, packed)


def staged_copy(c: Cleaned, column: str) -> Cleaned:
    """The same cleaned field read back from a materialised struct column."""
    ref = F.col(column)
    err = ref["error"]
    if c.default is not None:
        err = F.when(c.defaulted, F.lit(False)).otherwise(err)
    return Cleaned(ref["value"], c.kind, err, c.defaulted, c.default, ref)


def as_text(c: Cleaned) -> Column:
    """The cleaned value as text (a default is returned as its text)."""
    if c.kind == TEXT:
        v = c.value
    elif c.kind == BOOLEAN:
        v = F.when(c.value, F.lit("true")).otherwise(F.lit("false"))
    else:
        v = c.value.cast("string")
    if c.default is not None:
        return F.when(c.defaulted, F.lit(c.default)).otherwise(v)
    return v


def as_number(c: Cleaned) -> Column:
    """The value when the rule yields a number; null for text, flags, dates and defaults."""
    if c.kind in (NUMBER, MINUTES):
        v = c.value.cast("double")
        return F.when(~c.defaulted, v) if c.default is not None else v
    return F.lit(None).cast("double")


def as_timestamp(c: Cleaned) -> Column:
    if c.kind == TIMESTAMP:
        v = c.value.cast("timestamp_ntz")
        return F.when(~c.defaulted, v) if c.default is not None else v
    return F.lit(None).cast("timestamp_ntz")


def as_flag(c: Cleaned) -> Column:
    """Truthiness of the value: a true flag, non-empty text, a non-zero number, a date."""
    if c.kind == BOOLEAN:
        v = c.value
    elif c.kind == TEXT:
        v = c.value.isNotNull() & (c.value != "")
    elif c.kind in (NUMBER, MINUTES):
        v = c.value.isNotNull() & (c.value != 0)
    else:
        v = c.value.isNotNull()
    v = F.coalesce(v, F.lit(False))
    if c.default is not None:
        return F.when(c.defaulted, F.lit(True)).otherwise(v)
    return v


def is_empty(c: Cleaned) -> Column:
    """Null or '' after cleaning (false and 0 are values)."""
    if c.kind == TEXT:
        v = c.value.isNull() | (c.value == "")
    else:
        v = c.value.isNull()
    if c.default is not None:
        return F.when(c.defaulted, F.lit(False)).otherwise(v)
    return v


class _CleanedFields(dict):
    """Field position -> Cleaned, built on first use (building expressions costs driver time)."""

    def __init__(self, layout: Layout, cell: Callable[[FieldRule], Column]):
        super().__init__()
        self._rules, self._cell = {f.position: f for f in layout.fields}, cell

    def __missing__(self, position: int) -> Cleaned:
        rule = self._rules[position]
        value = self[position] = clean_by_rule(self._cell(rule), rule)
        return value

    def items(self):
        return [(p, self[p]) for p in self._rules]

    def values(self):
        return [self[p] for p in self._rules]


class CompiledLayout:
    """A layout's mapping compiled to Column expressions over its cells, which ``cell`` finds."""

    def __init__(self, layout: Layout, cell: Callable[[FieldRule], Column] = cell_of):
        self.layout, self.cell = layout, cell
        self.cleaned = _CleanedFields(layout, cell)

    def staged(self) -> tuple[list[Column], CompiledLayout]:
        """Struct columns holding each field's cleaned value once, and a copy reading them.

        A field's value feeds several outputs (the value, the required check, the
        error flag); materialising it in its own column of an earlier projection
        makes the cell parse once per record instead of once per use.
        """
        cols, copy = [], CompiledLayout.__new__(CompiledLayout)
        copy.layout, copy.cell, copy.cleaned = self.layout, self.cell, {}
        for pos, c in self.cleaned.items():
            name = f"_field{pos}"
            cols.append(c.packed.alias(name))
            copy.cleaned[pos] = staged_copy(c, name)
        return cols, copy

    def target(self, name: str) -> Cleaned | None:
        rule = self.layout.by_target(name)
        return self.cleaned[rule.position] if rule else None

    def text(self, name: str) -> Column:
        c = self.target(name)
        return as_text(c) if c else F.lit(None).cast("string")

    def number(self, name: str) -> Column:
        c = self.target(name)
        return as_number(c) if c else F.lit(None).cast("double")

    def timestamp(self, name: str) -> Column:
        c = self.target(name)
        return as_timestamp(c) if c else F.lit(None).cast("timestamp_ntz")

    def minutes(self, name: str) -> Column:
        n = self.number(name)
        return n.try_cast("int")

    def nonblank_text(self, name: str) -> Column:
        v = self.text(name)
        return F.when(v != "", v)

    def order_datetime(self) -> Column:
        ts = self.timestamp("order_datetime")
        if self.layout.name == PLATFORM2_SEGMENTS and self.target("order_time") is not None:
            return C.add_clock_time(ts, F.coalesce(self.text("order_time"), F.lit("")))
        return ts

    def order_status(self) -> Column:
        name = self.layout.name
        if name == PLATFORM1_ORDERS:
            by = F.coalesce(self.text("cancelled_by"), F.lit(""))
            flag = as_flag(self.target("completed_flag")) if self.target("completed_flag") else F.lit(False)
            fallback = (F.when(by == "customer", F.lit("CANCELLED_CUSTOMER"))
                        .when(by != "", F.lit("CANCELLED_RESTAURANT"))
                        .when(flag, F.lit("COMPLETED")).otherwise(F.lit("REJECTED")))
            status = self.target("order_status")
            if status is None:
                return fallback
            mapped = as_text(status)
            return F.when(mapped.isNotNull() & (mapped != ""), mapped).otherwise(fallback)
        if name == PLATFORM3_ORDERS:
            cust = F.coalesce(_trunc_num(self.number("customer_cancelled_count")), F.lit(0.0))
            part = F.coalesce(_trunc_num(self.number("partner_cancelled_count")), F.lit(0.0))
            raw = F.lower(F.coalesce(self.text("order_status_raw"), F.lit("")))
            return (F.when(cust >= 1, F.lit("CANCELLED_CUSTOMER"))
                    .when(part >= 1, F.lit("CANCELLED_RESTAURANT"))
                    .when(raw == "good", F.lit("COMPLETED"))
                    .when(raw == "bad", F.lit("REJECTED"))
                    .otherwise(F.lit("ACCEPTED")))
        if name == PLATFORM2_SEGMENTS:
            prep = self.number("prep_time_minutes")
            return F.when(F.coalesce(prep > 0, F.lit(False)), F.lit("ACCEPTED")).otherwise(F.lit("COMPLETED"))
        return F.lit("ACCEPTED")

    def skip_reason(self) -> Column:
        """'required:<header>' for the first required entry left empty, else 'no_order_id' for orders."""
        reason = F.lit(None).cast("string")
        if self.layout.feeds("orders"):
            oid = self.text("platform_order_id")
            reason = F.when(oid.isNull() | (oid == ""), F.lit("no_order_id"))
        for f in reversed(self.layout.fields):
            if f.required:
                reason = F.when(is_empty(self.cleaned[f.position]), F.lit("required:" + f.header)).otherwise(reason)
        return reason

    def first_error(self) -> Column:
        """struct<column, value, message> of the first cell, in mapping order, that cannot be read; null if all can."""
        found = []
        for f in self.layout.fields:
            if f.transform == "timeToMinutes" or f.transform in DAY_FIRST_TRANSFORMS:
                cell = self.cell(f)
                problem = C.duration_problem(cell) if f.transform == "timeToMinutes" else C.timestamp_problem(cell)
                found.append(F.when(self.cleaned[f.position].error, F.struct(
                    F.lit(f.header).alias("column"), cell.alias("value"), problem.alias("message"))))
        return F.coalesce(*found) if found else F.lit(None)

    def value_error(self) -> Column:
        errors = [c.error for c in self.cleaned.values()]
        if not errors:
            return F.lit(False)
        return F.coalesce(F.greatest(*errors) if len(errors) > 1 else errors[0], F.lit(False))


def _trunc_num(x: Column) -> Column:
    """Truncate toward zero."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")



def compile_layouts(integrations: DataFrame) -> dict[int, CompiledLayout]:
    return {lay.id: CompiledLayout(lay) for lay in read_layouts(integrations)}


def stage_layout(export_lines: DataFrame, file_layouts: DataFrame, layout: Layout) -> tuple[DataFrame, CompiledLayout]:
    """The data lines of one layout's files with every field's cleaned struct as a column, and the layout reading these.

    Where the layout's fields stand is looked up once per file, so a line is
    split once, by the rules of this layout alone.
    """
    fields = layout.fields
    places = file_layouts.where(F.col("integration_id") == layout.id).select(
        "file_id", "integration_id", *[F.array_position("slots", f.header).cast("int").alias(f"_place{f.position}") for f in fields])
    split = (export_lines.where(F.col("line_no") > 1).join(places, "file_id")
             .withColumn("_cells", C.split_csv_line(F.col("line"))))
    cells = split.select("file_id", "line_no", "integration_id", *[
        F.coalesce(F.get("_cells", F.col(f"_place{f.position}") - 1), F.lit("")).alias(f"_cell{f.position}") for f in fields])
    columns, staged = CompiledLayout(layout, lambda f: F.col(f"_cell{f.position}")).staged()
    return materialised_once(cells.select("*", *columns)), staged


def by_layout(compiled: dict[int, CompiledLayout], build: Callable[[CompiledLayout], Column],
              dtype: str) -> Column:
    """CASE integration_id WHEN <id> THEN build(layout) ... END, cast to ``dtype``."""
    out = None
    for lid, comp in compiled.items():
        expr = build(comp)
        if expr is None:
            continue
        cond = F.col("integration_id") == F.lit(lid)
        out = F.when(cond, expr.cast(dtype)) if out is None else out.when(cond, expr.cast(dtype))
    return out if out is not None else F.lit(None).cast(dtype)


def file_layouts(export_files: DataFrame, export_lines: DataFrame, integrations: DataFrame,
                 detected: DataFrame | None = None) -> DataFrame:
    """The layout id and the header slots of every file with a detected layout."""
    from kitchenledger.operators.layouts import detect_integration
    headers = file_headers(export_lines.join(export_files.select("file_id"), "file_id", "left_semi"))
    if detected is None:
        detected = detect_integration(export_files, headers, integrations)
    return (headers.join(detected.where(F.col("integration_id").isNotNull())
                         .select("file_id", "integration_id"), "file_id")
            .select("file_id", "slots", "integration_id"))

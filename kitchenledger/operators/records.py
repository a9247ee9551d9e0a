"""Typed export records: cell-level cleaning jobs and the canonical record shapes.

All jobs here are narrow projections of the parsed export lines
(``ExportBatch.lines``), which are never shuffled after their header join.
Jobs on single cells look up each cell's rule in a small table; jobs on whole
records apply the compiled rules of the line's layout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions import cleaning as C
from kitchenledger.operators.layouts import FieldRule, Layout
from kitchenledger.operators.mapping import (
    DAY_FIRST_TRANSFORMS, EMPTY_STRING_TRANSFORMS, EXACT_BOOLEAN_TRANSFORMS, CompiledLayout, as_text, by_layout,
    compile_layouts, file_layouts, stage_layout,
)
from kitchenledger.schemas import PLATFORM2_SEGMENTS
from kitchenledger.session import materialize
from kitchenledger.sources.exports import data_lines, materialised_once


class ExportBatch:
    """The export files of one load, parsed once and shared by every record job."""

    def __init__(self, export_files: DataFrame, export_lines: DataFrame, integrations: DataFrame,
                 detected: DataFrame | None = None):
        self.export_files = export_files
        self.export_lines = export_lines
        self.integrations = integrations
        self.compiled = compile_layouts(integrations)
        # Stored, so that Spark knows how small it is and need not shuffle the lines to join them with it.
        self.file_layouts = materialize(file_layouts(export_files, export_lines, integrations, detected), "file-layouts")
        self.lines = data_lines(export_lines, self.file_layouts)

    def per_layout(self, build: Callable[[CompiledLayout], Column | None], dtype: str) -> Column:
        return by_layout(self.compiled, build, dtype)

    def layouts_where(self, pred: Callable[[CompiledLayout], bool]) -> list[int]:
        return [lid for lid, c in self.compiled.items() if pred(c)]


# --- cell-level cleaning jobs ---------------------------------------------------------------

def _cells(batch: ExportBatch, pick: Callable[[FieldRule], bool]) -> DataFrame:
    """file_id, line_no, column, cell and rule of every cell whose mapping entry satisfies ``pick``.

    The lines are parsed once for all layouts; their cells meet a table of rules
    with one row per layout and header.
    """
    rules = [(lid, f.header, (f.transform, list(f.enum_values or ()), f.default if f.has_default else None))
             for lid, c in batch.compiled.items() for f in c.layout.fields if pick(f)]
    wanted = batch.lines.sparkSession.createDataFrame(
        rules, "integration_id long, column string, rule struct<transform: string, enum_values: array<string>, default: string>")
    cells = batch.lines.select("file_id", "line_no", "integration_id", F.explode("cells").alias("column", "cell"))
    return materialised_once(cells.join(F.broadcast(wanted), ["integration_id", "column"])
                             .select("file_id", "line_no", "column", "cell", "rule"))


def _cleaned(cells: DataFrame, value: Column) -> DataFrame:
    return cells.select("file_id", "line_no", "column", value.alias("value"))


def clean_numbers(batch: ExportBatch) -> DataFrame:
    """Money and count cells of 'number' fields (no transform, no default) as doubles."""
    return _cleaned(_cells(batch, lambda f: f.type == "number" and f.transform is None and not f.has_default), C.clean_number(F.col("cell")))


def clean_booleans(batch: ExportBatch) -> DataFrame:
    """Flag cells: exact ('1') for the exact transforms, lenient for plain 'boolean' fields.

    Blank cells that a default replaces are left out.
    """
    cells = _cells(batch, lambda f: f.transform in EXACT_BOOLEAN_TRANSFORMS or (f.type == "boolean" and f.transform is None))
    cell = F.col("cell")
    return _cleaned(cells.where(F.col("rule.default").isNull() | ~C.blank(cell)),
                    F.when(F.col("rule.transform").isNull(), C.lenient_boolean(cell)).otherwise(C.exact_boolean(cell)))


def clean_strings(batch: ExportBatch) -> DataFrame:
    """Plain text cells: blank to null, or to '' / 'unknown' for the text-keeping transforms."""
    cells = _cells(batch, lambda f: f.type is None and not f.has_default
                   and f.transform in (None, "existsOrDefault", *EMPTY_STRING_TRANSFORMS))
    kind, cell = F.col("rule.transform"), F.col("cell")
    return _cleaned(cells, F.when(kind.isNull(), C.plain_text(cell)).when(kind == "existsOrDefault", C.text_or(cell, "unknown"))
                    .otherwise(C.text_or(cell, "")))


def clean_enums(batch: ExportBatch) -> DataFrame:
    """Category cells folded to the declared spelling of the layout's enum values."""
    cells = _cells(batch, lambda f: f.type == "enum" and f.enum_values is not None and f.transform is None)
    cell, default = F.col("cell"), F.col("rule.default")
    return _cleaned(cells, F.when(C.blank(cell) & default.isNotNull(), default).otherwise(C.fold_enum(cell, F.col("rule.enum_values"))))


def clean_timestamps(batch: ExportBatch) -> DataFrame:
    """Free-form date cells of 'date' fields as wall-clock timestamps (null if unreadable)."""
    return _cleaned(_cells(batch, lambda f: f.type == "date" and f.transform is None), C.free_timestamp(F.col("cell")))


def clean_uk_timestamps(batch: ExportBatch) -> DataFrame:
    """Day-first timestamp cells with the flag for values that would stop the load."""
    cells = _cells(batch, lambda f: f.transform in DAY_FIRST_TRANSFORMS)
    return _cleaned(cells, C.uk_timestamp_struct(F.col("cell"))).select("file_id", "line_no", "column", "value.value", "value.error")


def durations_to_minutes(batch: ExportBatch) -> DataFrame:
    """Duration cells as whole minutes with an error flag."""
    cells = _cells(batch, lambda f: f.transform == "timeToMinutes")
    return _cleaned(cells, C.duration_struct(F.col("cell"))).select(
        "file_id", "line_no", "column", F.col("value.value").alias("minutes"), "value.error")


def normalize_delivery_type(batch: ExportBatch) -> DataFrame:
    """Fulfilment label cells mapped to DELIVERY, COLLECTION, PICKUP or UNKNOWN."""
    return _cleaned(_cells(batch, lambda f: f.transform == "deliveryType"), C.delivery_type(F.col("cell")))


def normalize_accept_status(batch: ExportBatch) -> DataFrame:
    """Auto-accept cells as 'accepted', a percentage label, 'unknown' or the text itself."""
    cells = _cells(batch, lambda f: f.transform == "deliveryPlatform2AcceptStatus")
    return _cleaned(cells, C.accept_status(F.col("cell"))).drop("column")


# --- record-level jobs ----------------------------------------------------------------------

def combine_date_time(batch: ExportBatch) -> DataFrame:
    """Order timestamp of every line of the date-plus-time-of-day layout."""
    ids = batch.layouts_where(lambda c: c.layout.name == PLATFORM2_SEGMENTS)
    ts = batch.per_layout(lambda c: c.order_datetime() if c.layout.id in ids else None, "timestamp_ntz")
    return (batch.lines.where(F.col("integration_id").isin(*ids) if ids else F.lit(False))
            .select("file_id", "line_no", ts.alias("order_datetime")))


def derive_order_status(batch: ExportBatch) -> DataFrame:
    """The seven-value order status of every line of an order layout."""
    ids = batch.layouts_where(lambda c: c.layout.feeds("orders"))
    status = batch.per_layout(lambda c: c.order_status() if c.layout.id in ids else None, "string")
    return (batch.lines.where(F.col("integration_id").isin(*ids) if ids else F.lit(False))
            .select("file_id", "line_no", status.alias("order_status")))


def filter_required(batch: ExportBatch) -> DataFrame:
    """Every data line with its skip flag and the reason it is skipped."""
    reason = batch.per_layout(lambda c: c.skip_reason(), "string")
    return batch.lines.select("file_id", "line_no", reason.isNotNull().alias("skipped"), reason.alias("reason"))


def records(batch: ExportBatch) -> DataFrame:
    """Every data line shaped into the canonical fields, with skip reason and value-error flag.

    Each layout's lines are split and shaped by that layout's rules alone (one
    union branch per layout). Each field is cleaned once into a struct column of
    an inner projection; the outer projection reads those columns for the value,
    the required check and the error flag.
    """
    layouts = [c.layout for c in batch.compiled.values()] or [Layout(0, "", None, (), False)]
    return reduce(DataFrame.unionByName, (_shape(batch, layout) for layout in layouts))


CELL_ERROR = "struct<column: string, value: string, message: string>"


def _shape(batch: ExportBatch, layout: Layout) -> DataFrame:
    lines, staged = stage_layout(batch.export_lines, batch.file_layouts, layout)

    def P(build: Callable[[CompiledLayout], Column], dtype: str) -> Column:
        return build(staged).cast(dtype)

    return lines.select(
        "file_id", "line_no", "integration_id",
        P(lambda c: F.lit(c.layout.platform_id), "bigint").alias("platform_id"),
        P(lambda c: F.lit(c.layout.feeds("orders")), "boolean").alias("feeds_orders"),
        P(lambda c: F.lit(c.layout.feeds("ratings")), "boolean").alias("feeds_ratings"),
        P(lambda c: c.skip_reason(), "string").alias("skip_reason"),
        P(lambda c: c.value_error(), "boolean").alias("value_error"),
        P(lambda c: c.first_error(), CELL_ERROR).alias("first_error"),
        P(lambda c: c.nonblank_text("platform_order_id"), "string").alias("platform_order_id"),
        P(lambda c: c.nonblank_text("restaurant_name"), "string").alias("restaurant_name"),
        P(lambda c: c.nonblank_text("restaurant_external_id"), "string").alias("restaurant_external_id"),
        P(lambda c: c.order_status(), "string").alias("order_status"),
        F.coalesce(P(lambda c: c.nonblank_text("delivery_type"), "string"), F.lit("UNKNOWN")).alias("delivery_type"),
        P(lambda c: c.number("order_value"), "double").alias("order_value"),
        P(lambda c: c.number("basket_size"), "double").alias("basket_size"),
        P(lambda c: c.number("discount_amount"), "double").alias("discount_amount"),
        P(lambda c: c.order_datetime(), "timestamp_ntz").alias("order_datetime"),
        P(lambda c: c.minutes("restaurant_wait_time_minutes"), "int").alias("restaurant_wait_time_minutes"),
        P(lambda c: c.minutes("total_delivery_time_minutes"), "int").alias("total_delivery_time_minutes"),
        P(lambda c: c.minutes("courier_wait_time_minutes"), "int").alias("courier_wait_time_minutes"),
        P(lambda c: c.minutes("prep_time_minutes"), "int").alias("prep_time_minutes"),
        F.coalesce(P(lambda c: c.nonblank_text("currency_code"), "string"), F.lit("GBP")).alias("currency_code"),
        P(lambda c: c.nonblank_text("auto_accept_status"), "string").alias("auto_accept_status"),
        P(lambda c: c.number("rating_value"), "double").alias("rating_value"),
        P(lambda c: c.nonblank_text("comment"), "string").alias("comment"),
        P(lambda c: c.timestamp("rating_date"), "timestamp_ntz").alias("rating_date"),
    )


ORDER_RECORD_COLUMNS = (
    "file_id", "line_no", "platform_id", "platform_order_id", "restaurant_name", "restaurant_external_id",
    "order_status", "delivery_type", "order_value", "basket_size", "discount_amount", "order_datetime",
    "restaurant_wait_time_minutes", "total_delivery_time_minutes", "courier_wait_time_minutes",
    "prep_time_minutes", "currency_code", "auto_accept_status")

RATING_RECORD_COLUMNS = (
    "file_id", "line_no", "platform_id", "platform_order_id", "restaurant_name", "restaurant_external_id",
    "rating_value", "rating_type", "comment", "rating_date")


def order_records(recs: DataFrame) -> DataFrame:
    """Kept lines of order layouts (the canonical order shape plus record flags)."""
    return recs.where(F.col("skip_reason").isNull() & F.col("feeds_orders"))


def rating_records(recs: DataFrame) -> DataFrame:
    """Kept lines of rating layouts with a numeric rating and a restaurant name."""
    return (recs.where(F.col("skip_reason").isNull() & F.col("feeds_ratings")
                       & F.col("rating_value").isNotNull() & F.col("restaurant_name").isNotNull())
            .withColumn("rating_type", F.lit("overall")))


def project_orders(batch: ExportBatch) -> DataFrame:
    """Every kept order record in the canonical order columns, before merging."""
    return order_records(records(batch)).select(*ORDER_RECORD_COLUMNS)


def project_ratings(batch: ExportBatch) -> DataFrame:
    """Every kept rating record in the canonical rating columns, before merging."""
    return rating_records(records(batch)).select(*RATING_RECORD_COLUMNS)


def map_fields(batch: ExportBatch) -> DataFrame:
    """Each export record renamed into its layout's target fields, plus its platform id.

    ``fields`` maps every target of the layout to its cleaned value as text, in
    mapping order (a later entry for the same target wins).
    """
    def fields(c: CompiledLayout) -> Column:
        targets: dict[str, Column] = {}
        for f in c.layout.fields:
            targets[f.target] = as_text(c.cleaned[f.position])
        if not targets:
            return F.create_map().cast("map<string,string>")
        keys = F.array(*[F.lit(k) for k in targets])
        return F.map_from_arrays(keys, F.array(*[v.cast("string") for v in targets.values()]))

    P = batch.per_layout
    return batch.lines.select(
        "file_id", "line_no", "integration_id",
        P(lambda c: F.lit(c.layout.platform_id), "bigint").alias("platform_id"),
        P(fields, "map<string,string>").alias("fields"))

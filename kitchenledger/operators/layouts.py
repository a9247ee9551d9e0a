"""Layout definitions ("integrations"): listing, checking, upserting and detecting them.

A layout maps CSV header names to canonical target fields with a cleaning rule
each. Layouts are configuration - a handful of rows - so the few jobs that need
them as Python objects read them once on the driver (``read_layouts``); every
row-level job stays a DataFrame job. Header matching is an equi-join of the
files' header names with the layouts' mapping keys followed by a per-file
aggregate, so no file is ever paired with every layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.schemas import FIELD_TYPES, LAYOUT_TABLES, TRANSFORM_NAMES

# Share of a layout's mapping keys a header must contain for automatic detection.
MATCH_THRESHOLD = 0.7


@dataclass(frozen=True)
class FieldRule:
    """One mapping entry: a CSV header, its target field and how to clean it."""

    position: int
    header: str
    target: str
    type: str | None = None
    enum_values: tuple[str, ...] | None = None
    transform: str | None = None
    required: bool = False
    default: str | None = None

    @property
    def has_default(self) -> bool:
        return self.default is not None and self.default != ""


@dataclass(frozen=True)
class Layout:
    id: int
    name: str
    platform_id: int
    tables: tuple[str, ...]
    is_active: bool
    fields: tuple[FieldRule, ...] = field(default_factory=tuple)

    def feeds(self, table: str) -> bool:
        return table in self.tables

    def by_target(self, target: str) -> FieldRule | None:
        """The entry for a target; with duplicates the last one wins, as a record keeps the last write."""
        found = [f for f in self.fields if f.target == target]
        return found[-1] if found else None


def read_layouts(integrations: DataFrame) -> list[Layout]:
    """Layout definitions as Python objects (a fixed handful of rows)."""
    rows = integrations.select(
        "id", "name", "platform_id", "tables", "is_active",
        F.map_entries("field_mapping").alias("entries")).collect()
    out = []
    for r in rows:
        fields = []
        for i, e in enumerate(r["entries"] or []):
            v = e["value"]
            fields.append(FieldRule(
                position=i + 1, header=e["key"], target=v["target"], type=v["type"],
                enum_values=tuple(v["enum_values"]) if v["enum_values"] is not None else None,
                transform=v["transform"], required=bool(v["required"]), default=v["default"]))
        out.append(Layout(int(r["id"]), r["name"], int(r["platform_id"]) if r["platform_id"] is not None else None,
                          tuple(r["tables"] or ()), r["is_active"] is not False, tuple(fields)))
    return sorted(out, key=lambda lay: lay.id)


def layout_fields(integrations: DataFrame) -> DataFrame:
    """One row per mapping entry: integration_id, position (1-based), header and its rule."""
    return integrations.select(
        F.col("id").alias("integration_id"), F.col("name").alias("integration_name"), "platform_id", "tables",
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.posexplode(F.map_entries("field_mapping")).alias("pos", "entry")).select(
        "integration_id", "integration_name", "platform_id", "tables", "is_active",
        (F.col("pos") + 1).alias("position"), F.col("entry.key").alias("header"),
        F.col("entry.value.*"))


def active_integrations(integrations: DataFrame, platforms: DataFrame) -> DataFrame:
    """Active layouts with their platform, ordered by platform name then layout name."""
    p = platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform"))
    active = (integrations.where(F.coalesce(F.col("is_active"), F.lit(True)))
              .join(F.broadcast(p), "platform_id")
              .select("id", "name", "platform", "tables", F.size("field_mapping").cast("int").alias("n_fields")))
    order = Window.orderBy(F.col("platform").cast("binary"), F.col("name").cast("binary"), "id")
    return active.withColumn("position", F.row_number().over(order).cast("int"))


def validate_layouts(integrations: DataFrame, platforms: DataFrame) -> DataFrame:
    """Problems that make a layout ambiguous or unusable: one row per (layout, problem, detail)."""
    f = layout_fields(integrations)
    dup = (f.groupBy("integration_id", "target").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1)
           .select("integration_id", F.lit("duplicate_target").alias("problem"), F.col("target").alias("detail")))
    bad_transform = (f.where(F.col("transform").isNotNull() & ~F.col("transform").isin(*TRANSFORM_NAMES))
                     .select("integration_id", F.lit("unknown_transform").alias("problem"),
                             F.col("transform").alias("detail")))
    bad_type = (f.where(F.col("type").isNotNull() & ~F.col("type").isin(*FIELD_TYPES))
                .select("integration_id", F.lit("unknown_type").alias("problem"), F.col("type").alias("detail")))
    tables = integrations.select(F.col("id").alias("integration_id"), F.explode_outer("tables").alias("tbl"))
    bad_table = (tables.where(F.col("tbl").isNotNull() & ~F.col("tbl").isin(*LAYOUT_TABLES))
                 .select("integration_id", F.lit("unknown_table").alias("problem"),
                         F.lit(None).cast("string").alias("detail")))
    no_platform = (integrations.join(platforms.select(F.col("id").alias("platform_id")), "platform_id", "left_anti")
                   .select(F.col("id").alias("integration_id"), F.lit("no_platform").alias("problem"),
                           F.lit(None).cast("string").alias("detail")))
    targets = f.groupBy("integration_id").agg(F.collect_set("target").alias("targets"))
    per_layout = integrations.select(F.col("id").alias("integration_id"), "tables").join(
        targets, "integration_id", "left")

    def has(target: str):
        return F.coalesce(F.array_contains("targets", target), F.lit(False))

    no_name = (per_layout.where(~has("restaurant_name"))
               .select("integration_id", F.lit("no_restaurant_name").alias("problem"),
                       F.lit(None).cast("string").alias("detail")))
    keyed = F.coalesce(F.array_contains("tables", "orders") | F.array_contains("tables", "ratings"), F.lit(False))
    no_id = (per_layout.where(keyed & ~has("platform_order_id"))
             .select("integration_id", F.lit("no_order_id").alias("problem"),
                     F.lit(None).cast("string").alias("detail")))
    return (dup.unionByName(bad_transform).unionByName(bad_type).unionByName(bad_table)
            .unionByName(no_platform).unionByName(no_name).unionByName(no_id).distinct())


def _header_names(headers: DataFrame) -> DataFrame:
    return headers.select("file_id", F.explode(F.array_distinct("names")).alias("header"))


def layout_scores(headers: DataFrame, integrations: DataFrame) -> DataFrame:
    """(file_id, integration_id, matched, mapped, score) for active layouts sharing a header with the file."""
    keys = (layout_fields(integrations).where("is_active")
            .select("integration_id", "header").distinct())
    mapped = keys.groupBy("integration_id").agg(F.count(F.lit(1)).alias("mapped"))
    matched = (_header_names(headers).join(F.broadcast(keys), "header")
               .groupBy("file_id", "integration_id").agg(F.count(F.lit(1)).alias("matched")))
    return (matched.join(F.broadcast(mapped), "integration_id")
            .withColumn("score", F.col("matched") / F.col("mapped")))


def _best_layout(scores: DataFrame) -> DataFrame:
    best = scores.groupBy("file_id").agg(
        F.max(F.struct("score", (-F.col("integration_id")).alias("neg_id"), "matched", "mapped")).alias("b"))
    return best.select("file_id", F.col("b.score").alias("score"), (-F.col("b.neg_id")).alias("integration_id"),
                       F.col("b.matched").alias("matched"), F.col("b.mapped").alias("mapped"))


def detect_integration(export_files: DataFrame, headers: DataFrame, integrations: DataFrame,
                       threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Each file's layout: the requested active layout by name, else the best header match.

    Automatic detection needs a share of mapping keys strictly above ``threshold``;
    ties go to the lowest layout id. Files without lines are absent.
    """
    names = integrations.where(F.coalesce(F.col("is_active"), F.lit(True))).select(
        F.col("id").alias("req_id"), F.col("name").alias("requested_layout"))
    files = export_files.select("file_id", "requested_layout").join(headers.select("file_id"), "file_id")
    best = _best_layout(layout_scores(headers, integrations))
    requested = files.where(F.col("requested_layout").isNotNull()).join(
        F.broadcast(names), "requested_layout", "left")
    by_name = requested.select("file_id", F.col("req_id").alias("integration_id"),
                               F.lit(None).cast("double").alias("score"))
    automatic = (files.where(F.col("requested_layout").isNull()).join(best, "file_id", "left")
                 .select("file_id",
                         F.when(F.col("score") > threshold, F.col("integration_id")).alias("integration_id"),
                         "score"))
    all_names = integrations.select(F.col("id").alias("integration_id"), F.col("name").alias("integration_name"))
    return (by_name.unionByName(automatic).join(F.broadcast(all_names), "integration_id", "left")
            .select("file_id", "integration_id", "integration_name", "score"))


def header_audit(headers: DataFrame, integrations: DataFrame) -> DataFrame:
    """How each file's header compares with its best-matching active layout."""
    best = _best_layout(layout_scores(headers, integrations))
    keys = (layout_fields(integrations).where("is_active").groupBy("integration_id")
            .agg(F.array_sort(F.collect_set("header")).alias("layout_keys")))
    distinct_names = F.array_sort(F.array_distinct("names"))
    joined = (headers.join(best, "file_id", "left").join(F.broadcast(keys), "integration_id", "left"))
    has_best = F.col("integration_id").isNotNull()
    empty = F.array().cast("array<string>")
    return joined.select(
        "file_id", F.size("names").cast("int").alias("n_columns"),
        F.col("integration_id").alias("best_integration_id"),
        F.coalesce(F.col("matched"), F.lit(0)).cast("int").alias("matched"),
        F.coalesce(F.col("mapped"), F.lit(0)).cast("int").alias("mapped"),
        F.when(has_best, F.array_sort(F.array_except("layout_keys", distinct_names))).otherwise(empty)
        .alias("missing"),
        F.when(has_best, F.array_sort(F.array_except(distinct_names, "layout_keys"))).otherwise(empty)
        .alias("unknown"),
        "has_duplicates")


def upsert_dimensions(platforms: DataFrame, integrations: DataFrame,
                      incoming_platforms: DataFrame | None = None,
                      incoming_layouts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert platforms by name and layouts by name; ids of existing rows never change.

    ``incoming_platforms`` has a ``name`` column; ``incoming_layouts`` has
    ``name, platform_name, field_mapping, tables, is_active``. By default the
    incoming rows are the platforms and layouts that layouts 1-4 name, as
    stored, so applying the defaults changes nothing. Returns the next platforms
    and integrations tables. New ids continue after the current maximum, in the
    order of a ``position`` column if the input has one, else in name order, so
    applying the same input twice equals applying it once. Names of platforms are
    trimmed. Of layouts with the same name, the one with the highest position counts.
    """
    if incoming_layouts is None:
        seeded = integrations.where(F.col("id").between(1, 4))
        pnames = platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform_name"))
        incoming_layouts = (seeded.join(pnames, "platform_id", "left")
                            .select("name", "platform_name", "field_mapping", "tables", "is_active"))
    if incoming_platforms is None:
        incoming_platforms = incoming_layouts.select(F.col("platform_name").alias("name"))
    def position(df: DataFrame) -> Column:
        return F.col("position") if "position" in df.columns else F.lit(0)

    new_names = (incoming_platforms.select(F.trim(F.col("name")).alias("name"), position(incoming_platforms).alias("position"))
                 .where(F.col("name").isNotNull() & (F.col("name") != "")).groupBy("name").agg(F.min("position").alias("position"))
                 .join(platforms.select("name"), "name", "left_anti"))
    max_pid = platforms.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    order = Window.orderBy("position", F.col("name").cast("binary"))
    added_p = (new_names.withColumn("id", F.row_number().over(order)
                                    + max_pid.scalar())
               .withColumn("created_at", F.localtimestamp()))
    next_platforms = platforms.unionByName(added_p.select(*platforms.columns))

    pid = next_platforms.select(F.col("id").alias("platform_id"), F.col("name").alias("platform_name"))
    layout = F.struct(F.trim("platform_name").alias("platform_name"), "field_mapping", "tables",
                      F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"))
    place = position(incoming_layouts)
    inc = (incoming_layouts.groupBy("name").agg(F.min(place).alias("position"), F.max_by(
        layout, F.struct(place, F.to_json(layout))).alias("layout"))
           .select("name", "position", "layout.*").join(pid, "platform_name", "left"))
    cur = integrations.alias("c")
    updated = (cur.join(inc.alias("i"), "name", "left")
               .select(F.col("c.id").alias("id"), "name",
                       F.when(F.col("i.field_mapping").isNotNull(), F.col("i.platform_id"))
                       .otherwise(F.col("c.platform_id")).alias("platform_id"),
                       F.coalesce(F.col("i.field_mapping"), F.col("c.field_mapping")).alias("field_mapping"),
                       F.coalesce(F.col("i.tables"), F.col("c.tables")).alias("tables"),
                       F.when(F.col("i.field_mapping").isNotNull(), F.col("i.is_active"))
                       .otherwise(F.col("c.is_active")).alias("is_active"),
                       F.col("c.created_at").alias("created_at")))
    max_iid = integrations.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    added = (inc.join(integrations.select("name"), "name", "left_anti")
             .withColumn("id", F.row_number().over(order) + max_iid.scalar())
             .withColumn("created_at", F.localtimestamp())
             .select("id", "name", "platform_id", "field_mapping", "tables", "is_active", "created_at"))
    next_integrations = updated.unionByName(added)
    return next_platforms, next_integrations


def layout_listing(integrations: DataFrame) -> DataFrame:
    """id, name, platform_id, tables, is_active and mapping size of each layout."""
    return integrations.select("id", "name", "platform_id", "tables", "is_active",
                               F.size("field_mapping").cast("int").alias("n_fields"))



# DuckDB statement of active_integrations.
ACTIVE_INTEGRATIONS_SQL = """
SELECT i.id, i.name, p.name AS platform, i.tables, CAST(cardinality(i.field_mapping) AS INTEGER) AS n_fields,
       CAST(ROW_NUMBER() OVER (ORDER BY p.name COLLATE "binary", i.name COLLATE "binary", i.id) AS INTEGER)
         AS position
FROM integrations i JOIN platforms p ON p.id = i.platform_id
WHERE COALESCE(i.is_active, true)
"""

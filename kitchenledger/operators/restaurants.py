"""Restaurant resolution: attach a restaurant id to every batch record, in row order.

Within a platform, each record (in file_id, line_no order) takes the restaurant
holding its external id (renaming it to the record's name), else the
restaurant with its exact name (giving it the record's external id, if any),
else a new restaurant. Renaming onto a name another restaurant holds is a
conflict, which costs the record or its whole file.

The order matters only where several names share an external id, so the work is
split:

* A name that shares no external id with another name is one restaurant, however
  many external ids it has had. Aggregation and joins resolve it.
* Names that share external ids form clusters, which cannot affect each other.
  The records of a cluster are replayed in order. They stream through the task,
  which holds the restaurants of one cluster and the changes of one file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.ids import assign_ids
from kitchenledger.operators.graph import connected_components
from kitchenledger.session import materialize

#: kind is 'assign' or 'conflict' for a record, 'final' for a restaurant that the batch added or changed.
#: A restaurant that the batch adds has no restaurant_id yet; the record that adds it stands for it.
REPLAYED = pa.schema([("kind", pa.string()), ("platform_id", pa.int64()), ("file_id", pa.int64()),
                      ("line_no", pa.int64()), ("restaurant_id", pa.int64()), ("new_file_id", pa.int64()),
                      ("new_line_no", pa.int64()), ("name", pa.string()), ("external_id", pa.string())])
REPLAYED_DDL = ("kind string, platform_id long, file_id long, line_no long, restaurant_id long, new_file_id long, "
                "new_line_no long, name string, external_id string")
_ABSENT = object()


class _Cluster:
    """The restaurants of one cluster of names while its records are replayed.

    A restaurant's key is (restaurant_id, None, None), or (None, file_id, line_no)
    of the record that added it.
    """

    def __init__(self) -> None:
        self.names: dict = {}
        self.external_ids: dict = {}
        self.by_name: dict = {}
        self.by_external_id: dict = {}
        self.touched: dict = {}
        self._changes: list[tuple[dict, object, object]] = []

    def _put(self, table: dict, key: object, value: object) -> None:
        self._changes.append((table, key, table.get(key, _ABSENT)))
        if value is _ABSENT:
            table.pop(key, None)
        else:
            table[key] = value

    def commit(self) -> None:
        self._changes.clear()

    def undo(self) -> None:
        """Take back every change since the last commit."""
        for table, key, value in reversed(self._changes):
            if value is _ABSENT:
                table.pop(key, None)
            else:
                table[key] = value
        self._changes.clear()

    def add(self, key: tuple, name: str, external_id: str | None) -> None:
        self._put(self.names, key, name)
        self._put(self.by_name, name, key)
        self._put(self.external_ids, key, external_id)
        if external_id is not None:
            self._put(self.by_external_id, external_id, key)

    def resolve(self, name: str, external_id: str | None, new_key: tuple) -> tuple | None:
        """The restaurant of a record, or None for a name conflict, which changes nothing."""
        key = self.by_external_id.get(external_id) if external_id is not None else None
        if key is not None:
            if self.names[key] != name:
                if name in self.by_name:
                    return None
                self._put(self.by_name, self.names[key], _ABSENT)
                self._put(self.names, key, name)
                self._put(self.by_name, name, key)
                self._put(self.touched, key, True)
            return key
        key = self.by_name.get(name)
        if key is None:
            self.add(new_key, name, external_id)
            self._put(self.touched, new_key, True)
            return new_key
        if external_id is not None:
            if self.by_external_id.get(self.external_ids[key]) == key:
                self._put(self.by_external_id, self.external_ids[key], _ABSENT)
            self._put(self.external_ids, key, external_id)
            self._put(self.by_external_id, external_id, key)
            self._put(self.touched, key, True)
        return key

    def finals(self, platform: int) -> list[tuple]:
        return [("final", platform, None, None, *key, self.names[key], self.external_ids[key]) for key in self.touched]


def _replay(batches: Iterator[pa.RecordBatch], whole_files: bool) -> Iterator[pa.RecordBatch]:
    """Resolve records that come sorted by cluster, restaurants of the dimension first, then file and line.

    With ``whole_files``, a conflict takes back what the file changed in the
    cluster, and a file marked as withdrawn leaves no change either.
    """
    cluster, at, file = _Cluster(), None, None
    withdrawn = lost = False
    for batch in batches:
        out = []
        for platform, label, file_id, line_no, restaurant_id, name, external_id, gone in zip(
                *(column.to_pylist() for column in batch.columns)):
            if (platform, label) != at or file_id != file:
                if withdrawn:
                    cluster.undo()
                cluster.commit()
                if (platform, label) != at:
                    if at:
                        out += cluster.finals(at[0])
                    cluster, at = _Cluster(), (platform, label)
                file, withdrawn, lost = file_id, gone, False
            if file_id is None:
                cluster.add((restaurant_id, None, None), name, external_id)
            elif not lost:
                key = cluster.resolve(name, external_id, (None, file_id, line_no))
                if key is None:
                    out.append(("conflict", platform, file_id, line_no, None, None, None, name, external_id))
                    if whole_files:
                        cluster.undo()
                        lost = True
                else:
                    out.append(("assign", platform, file_id, line_no, *key, name, external_id))
        yield _as_batch(out)
    if withdrawn:
        cluster.undo()
    if at:
        yield _as_batch(cluster.finals(at[0]))


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(REPLAYED)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, REPLAYED)], schema=REPLAYED)


@dataclass
class Resolution:
    """Outcome of resolving one batch against the restaurant dimension."""

    dimension: DataFrame         # next restaurants table
    assignments: DataFrame       # file_id, line_no, restaurant_id
    conflict_files: DataFrame    # file_id of files lost to a name conflict, and the first conflict (none when only records are dropped)
    renames: DataFrame           # id, platform_id, external_id, old_name, new_name
    conflict_records: DataFrame  # file_id, line_no of the conflicting records


def _blank_to_null(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), c)


def _clusters(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """platform_id, name and cluster of every name that shares an external id with another name."""
    pairs = (rows.select("platform_id", "name", "external_id")
             .unionByName(dim.select("platform_id", "name", "external_id"))
             .where(F.col("external_id").isNotNull()).distinct())
    first = pairs.groupBy("platform_id", "external_id").agg(F.min("name").alias("first_name"))
    links = pairs.join(first, ["platform_id", "external_id"]).select(
        F.struct("platform_id", "name").alias("a"), F.struct("platform_id", F.col("first_name").alias("name")).alias("b"))
    return connected_components(links).select("node.platform_id", "node.name", F.col("component.name").alias("cluster"))


def _replay_clusters(runs: DataFrame, dim: DataFrame, whole_files: bool) -> tuple[DataFrame, DataFrame]:
    """Replay every cluster; returns the replayed rows and the file_ids that fail.

    A file that fails in one cluster is withdrawn from all others, which can
    decide later files differently there. So the replay is repeated until the
    same files fail twice. Every pass settles at least one more file in order,
    and one pass settles all conflicts that do not hang on one another.
    """
    known = dim.select("platform_id", "cluster", F.lit(None).cast("long").alias("file_id"),
                       F.lit(None).cast("long").alias("line_no"), F.col("id").alias("restaurant_id"), "name", "external_id")
    given = runs.select("platform_id", "cluster", "file_id", "line_no",
                        F.lit(None).cast("long").alias("restaurant_id"), "name", "external_id").unionByName(known)
    failed = runs.select("file_id").limit(0)
    while True:
        marked = (given.join(failed.withColumn("withdrawn", F.lit(True)), "file_id", "left")
                  .select(*given.columns, F.coalesce("withdrawn", F.lit(False)).alias("withdrawn")))
        replayed = (marked.repartition("platform_id", "cluster")
                    .sortWithinPartitions("platform_id", "cluster", F.asc_nulls_first("file_id"), "line_no")
                    .mapInArrow(lambda batches: _replay(batches, whole_files), REPLAYED_DDL).transform(materialize))
        if not whole_files:
            return replayed, failed
        found = replayed.where("kind = 'conflict'").select("file_id").distinct()
        if found.exceptAll(failed).isEmpty() and failed.exceptAll(found).isEmpty():
            return replayed, found
        failed = found


def resolve_restaurants(rows: DataFrame, restaurants: DataFrame, run_time: Column | None = None,
                        drop_whole_file: bool = True) -> Resolution:
    """Resolve batch records against the current restaurant dimension.

    ``rows`` has platform_id, restaurant_name, restaurant_external_id, file_id,
    line_no (one row per record; records without a name are ignored).
    Returns the next dimension, the record -> restaurant_id assignment, what was
    lost to name conflicts, and the renames of existing restaurants. A conflict
    removes the record's whole file (``drop_whole_file``) or only the record;
    the result is that of a batch which never held what was removed.
    """
    run_time = run_time if run_time is not None else F.localtimestamp()
    rows = (rows.where(F.col("restaurant_name").isNotNull() & (F.col("restaurant_name") != ""))
            .select("platform_id", F.col("restaurant_name").alias("name"),
                    _blank_to_null(F.col("restaurant_external_id")).alias("external_id"),
                    F.col("file_id").cast("bigint"), F.col("line_no").cast("bigint")))
    rows = rows.transform(materialize)
    dim = restaurants.select("id", "platform_id", "name", _blank_to_null(F.col("external_id")).alias("external_id"),
                             "created_at")
    clusters = _clusters(rows, dim)

    # A record that repeats the one before it in its cluster and file changes nothing, so runs are replayed once.
    order = Window.partitionBy("platform_id", "cluster", "file_id").orderBy("line_no")
    before = F.lag(F.struct("name", "external_id")).over(order)
    runs = (rows.join(clusters, ["platform_id", "name"])
            .withColumn("starts", ~before.eqNullSafe(F.struct("name", "external_id")))
            .withColumn("run", F.max(F.when(F.col("starts"), F.col("line_no"))).over(order)).transform(materialize))
    replayed, failed = _replay_clusters(runs.where("starts"), dim.join(clusters, ["platform_id", "name"]),
                                        drop_whole_file)

    plain = rows.join(clusters, ["platform_id", "name"], "left_anti").join(failed, "file_id", "left_anti")
    last_external_id = F.max_by("external_id", F.when(F.col("external_id").isNotNull(), F.struct("file_id", "line_no")))
    plain_final = (plain.groupBy("platform_id", "name")
                   .agg(F.min(F.struct("file_id", "line_no")).alias("first"), last_external_id.alias("batch_ext"))
                   .join(dim.select("platform_id", "name", F.col("id").alias("restaurant_id"),
                                    F.col("external_id").alias("old_ext")), ["platform_id", "name"], "left")
                   .select("platform_id", "name", "restaurant_id",
                           F.when(F.col("restaurant_id").isNull(), F.col("first.file_id")).alias("new_file_id"),
                           F.when(F.col("restaurant_id").isNull(), F.col("first.line_no")).alias("new_line_no"),
                           F.coalesce("batch_ext", "old_ext").alias("external_id")))

    finals = plain_final.unionByName(replayed.where("kind = 'final'").select(*plain_final.columns)).transform(materialize)
    start = dim.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    new_ids = assign_ids(finals.where(F.col("restaurant_id").isNull()).drop("restaurant_id"),
                         "new_file_id", "new_line_no", start, name="new_id").transform(materialize)
    updates = finals.where(F.col("restaurant_id").isNotNull()).select(
        F.col("restaurant_id").alias("id"), F.col("name").alias("new_name"), F.col("external_id").alias("new_ext"))
    old = (dim.join(updates, "id", "left")
           .select("id", F.coalesce(F.col("new_name"), F.col("name")).alias("name"), "platform_id",
                   F.when(F.col("new_name").isNotNull(), F.col("new_ext")).otherwise(F.col("external_id"))
                   .alias("external_id"), "created_at"))
    added = new_ids.select(F.col("new_id").alias("id"), "name", "platform_id", "external_id",
                           run_time.cast("timestamp_ntz").alias("created_at"))
    dimension = old.unionByName(added)

    keys = new_ids.select("new_file_id", "new_line_no", "new_id")
    resolved = F.coalesce("restaurant_id", "new_id").alias("restaurant_id")
    plain_ids = (finals.join(keys, ["new_file_id", "new_line_no"], "left").select("platform_id", "name", resolved)
                 .join(plain.select("platform_id", "name", "file_id", "line_no"), ["platform_id", "name"])
                 .select("file_id", "line_no", "restaurant_id"))
    of_runs = (replayed.where("kind != 'final'").join(failed, "file_id", "left_anti")
               .join(keys, ["new_file_id", "new_line_no"], "left")
               .select("kind", "file_id", F.col("line_no").alias("run"), resolved))
    replayed_ids = runs.select("file_id", "line_no", "run").join(of_runs, ["file_id", "run"])
    assignments = plain_ids.unionByName(
        replayed_ids.where("kind = 'assign'").select("file_id", "line_no", "restaurant_id"))
    renames = (restaurants.select("id", "platform_id", F.col("name").alias("old_name"))
               .join(dimension.select("id", F.col("name").alias("new_name"), "external_id"), "id")
               .where(F.col("old_name") != F.col("new_name"))
               .select("id", "platform_id", "external_id", "old_name", "new_name"))
    lost = (replayed.where("kind = 'conflict'").join(failed, "file_id", "left_semi")
            .groupBy("file_id").agg(F.min(F.struct("line_no", "name")).alias("conflict")))
    return Resolution(dimension, assignments, lost, renames,
                      replayed_ids.where("kind = 'conflict'").select("file_id", "line_no"))


def restaurant_components(names: DataFrame) -> DataFrame:
    """Clusters of restaurant names linked through shared external ids, per platform.

    ``names`` has platform_id, name, external_id (external_id may be null or
    blank, which links nothing). A cluster is named after its smallest name. Each
    name is linked to the smallest name of every external id it appears with, and
    the links are closed over chains of any length.
    """
    triples = (names.select("platform_id", "name",
                            F.when(F.col("external_id") != "", F.col("external_id")).alias("external_id"))
               .distinct().transform(materialize))
    shared = triples.where(F.col("external_id").isNotNull())
    first = shared.groupBy("platform_id", "external_id").agg(F.min("name").alias("first_name"))
    links = shared.join(first, ["platform_id", "external_id"]).select(
        F.struct("platform_id", "name").alias("a"),
        F.struct("platform_id", F.col("first_name").alias("name")).alias("b"))
    linked = connected_components(links).select(
        F.col("node.platform_id"), F.col("node.name"), F.col("component.name").alias("component_name"))
    labels = (triples.select("platform_id", "name").distinct()
              .join(linked, ["platform_id", "name"], "left")
              .withColumn("component_name", F.coalesce("component_name", "name")))
    sizes = labels.groupBy("platform_id", "component_name").agg(
        F.count(F.lit(1)).cast("int").alias("component_size"))
    return (labels.join(sizes, ["platform_id", "component_name"])
            .select("platform_id", "name", "component_name", "component_size"))

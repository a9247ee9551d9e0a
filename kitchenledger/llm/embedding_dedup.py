"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors within a cosine limit lie within a distance epsilon of each other,
and so do their projections. All vectors are projected on a few leading principal
axes, cut into grid cells of side epsilon, sorted by cell and packed into blocks
of consecutive vectors. Only blocks whose bounding boxes come within epsilon meet;
within such a pair, the two sequences are halved again and again and halves
that lie too far apart are skipped, until short intervals are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.operators.graph import connected_components
from kitchenledger.session import Stages

AXES = 6
BLOCK = 1024
LEAF = 64
#: Components, over all its vectors, of the sample that the axes are fitted on.
SAMPLE = 1 << 20
#: Room for rounding in distances between projections; cosines themselves are compared without it.
SLACK = 1e-6


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors with the same label whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored. The result has one row per vector:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id reachable over links) and ``kept`` (true for that vector).

    A vector that is null, empty or all zero, or holds a null or non-finite
    component, links with nothing, as does one whose label or vec_id is null;
    vectors of different lengths never link. Equal vectors are collapsed before
    the join and counted back in afterwards. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK
    with Stages(spark, "vectors") as stages:
        given = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                               F.col("embedding").cast("array<double>"))
        unit = stages.keep(given.mapInArrow(_normalised, "vec_id long, label string, width int, unit binary"))
        able = unit.where(F.col("unit").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        same = ["label", "width", "unit"]
        classes = stages.keep(able.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
        axes = _principal_axes(classes)
        cells = [f"c{i}" for i in range(AXES)]
        ordered = (classes.mapInArrow(lambda b: _with_cells(b, axes, epsilon),
                                      "label string, width int, unit binary, first_id long, copies long, "
                                      + ", ".join(f"{c} int" for c in cells))
                   .repartitionByRange("label", "width", *cells, "first_id")
                   .sortWithinPartitions("label", "width", *cells, "first_id").drop(*cells))
        blocks = stages.keep(ordered.mapInArrow(
            lambda b: _blocks(b, axes), "block long, label string, width int, low array<double>, high array<double>, "
            "ids binary, copies binary, units binary"))
        data = [F.col(x) for x in ("ids", "copies", "units")]
        pairs = (_close_blocks(blocks, epsilon)
                 .join(blocks.select(F.col("block").alias("a"), "width", F.struct(*data).alias("left")), "a")
                 .join(blocks.select(F.col("block").alias("b"), F.struct(*data).alias("right")), "b"))
        found = stages.keep(pairs.select("width", (F.col("a") == F.col("b")).alias("same"), "left.*", F.col("right.ids").alias("ids2"),
                                         F.col("right.copies").alias("copies2"), F.col("right.units").alias("units2"))
                            .mapInArrow(lambda b: _join_blocks(b, axes, cosine, epsilon), "a long, b long, n long"))
        counts = found.where("n IS NOT NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
        components = connected_components(found.where("n IS NULL").select("a", "b")).toDF("first_id", "component")
        joined = classes.join(counts, "first_id", "left").join(components, "first_id", "left").select(
            *same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"))
        out = able.join(joined, same).select("vec_id", "n_links", "component_id").unionByName(
            unit.where(F.col("unit").isNull() | F.col("label").isNull() | F.col("vec_id").isNull())
            .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
        return stages.result(out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units, widths = [], []
        for v in batch.column(2):
            x = v.values.to_numpy(zero_copy_only=False) if v.is_valid else np.zeros(0)
            top = np.abs(x).max(initial=0)  # null arrives as NaN
            ok = bool(len(x)) and np.isfinite(top) and top > 0
            if ok:
                x = x / top
                x = x / np.sqrt(x @ x) + 0.0  # adding zero turns -0 into 0
            units.append(x.astype("<f8").tobytes() if ok else None)
            widths.append(len(x))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(widths, pa.int32()),
                                          pa.array(units, pa.binary())], ["vec_id", "label", "width", "unit"])


def _projected(units: pa.Array, axes: np.ndarray) -> np.ndarray:
    """Unit vectors of any widths on the axes."""
    vectors = (np.frombuffer(u, "<f8") for u in units.to_pylist())
    return np.array([x @ axes[:len(x)] for x in vectors]).reshape(-1, AXES)


def _principal_axes(classes: DataFrame) -> np.ndarray:
    """The leading principal axes of a sample, as columns.

    The sample has at most ``SAMPLE`` components in all, whatever the number and
    width of the vectors. The join is exact with any orthonormal axes; those that
    spread the vectors most only save comparisons.
    """
    size = classes.agg(F.max("width")).first()[0] or 1
    sample = classes.select("unit").orderBy(F.xxhash64("unit"), "unit").limit(max(SAMPLE // size, 2)).collect()
    rows = np.zeros((len(sample), size))
    for row, (unit,) in zip(rows, sample):
        row[:len(unit) // 8] = np.frombuffer(unit, "<f8")
    axes = np.linalg.svd(rows - rows.mean(0), full_matrices=False)[2][:AXES].T if len(rows) else np.zeros((size, 0))
    return np.hstack([axes, np.zeros((size, AXES - axes.shape[1]))])


def _with_cells(batches: Iterator[pa.RecordBatch], axes: np.ndarray, epsilon: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.floor(_projected(batch.column(2), axes) / epsilon).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c) for c in cells.T)],
                                         [*batch.schema.names, *(f"c{i}" for i in range(AXES))])


def _blocks(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Consecutive vectors of one label and width, up to 1024 together, with their bounding box."""
    for batch in batches:
        label, width = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        at, rows = 0, []
        while at < batch.num_rows:
            to = at + 1
            while to < batch.num_rows and to - at < BLOCK and (label[to], width[to]) == (label[at], width[at]):
                to += 1
            part = batch.slice(at, to - at)
            spot = _projected(part.column(2), axes)
            ids = part.column(3).to_numpy()
            rows.append({"block": int(ids[0]), "label": label[at], "width": width[at], "low": spot.min(0).tolist(),
                         "high": spot.max(0).tolist(), "ids": ids.tobytes(), "copies": part.column(4).to_numpy().tobytes(),
                         "units": b"".join(part.column(2).to_pylist())})
            at = to
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("block", pa.int64()), ("label", pa.string()), ("width", pa.int32()), ("low", pa.list_(pa.float64())),
            ("high", pa.list_(pa.float64())), ("ids", pa.binary()), ("copies", pa.binary()), ("units", pa.binary())]))


def _close_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks whose boxes come within epsilon, found over the cells of the first two axes."""
    def cells(axis, wider):
        low, high = (F.floor(F.get(side, F.lit(axis)) / epsilon) for side in ("low", "high"))
        return F.explode(F.sequence(low - wider, high + wider))

    def over_cells(name, wider):
        return (blocks.select(F.col("block").alias(name), "label", "width", F.col("low").alias(f"low_{name}"),
                              F.col("high").alias(f"high_{name}"), "low", "high")
                .withColumn("x", cells(0, wider)).withColumn("y", cells(1, wider)).drop("low", "high"))

    gaps = [F.greatest(F.lit(0.0), F.get("low_a", F.lit(i)) - F.get("high_b", F.lit(i)),
                       F.get("low_b", F.lit(i)) - F.get("high_a", F.lit(i))) for i in range(AXES)]
    return (over_cells("a", 0).join(over_cells("b", 1), ["label", "width", "x", "y"])
            .where((F.col("a") <= F.col("b")) & (sum(g * g for g in gaps) <= epsilon * epsilon))
            .select("a", "b").distinct()).unionByName(
        over_cells("a", 1).join(over_cells("b", 0), ["label", "width", "x", "y"])
        .where((F.col("a") < F.col("b")) & (sum(g * g for g in gaps) <= epsilon * epsilon))
        .select("a", "b").distinct()).distinct()


def _join_blocks(batches: Iterator[pa.RecordBatch], axes: np.ndarray, cosine: float,
                 epsilon: float) -> Iterator[pa.RecordBatch]:
    """Per vector its number of links into the other block, and links that span what they connect."""
    for batch in batches:
        a, b, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for row in batch.to_pylist():
            ids, copies, ids2, copies2 = (np.frombuffer(row[x], np.int64) for x in ("ids", "copies", "ids2", "copies2"))
            left, right = (np.frombuffer(row[x], "<f8").reshape(-1, row["width"]) for x in ("units", "units2"))
            linked = np.zeros((len(ids), len(ids2)), bool)
            spots = [x @ axes[:row["width"]] for x in (left, right)]
            _join_intervals(left, right, *spots, cosine, epsilon, linked)
            if row["same"]:
                np.fill_diagonal(linked, False)
            sides = [(ids, linked @ copies2)] + ([] if row["same"] else [(ids2, copies @ linked)])
            for own, count in sides:
                a.append(own[count > 0])
                b.append(np.zeros(len(a[-1]), np.int64))
                n.append(count[count > 0].astype(float))
            x, y = _spanning(linked)
            a.append(ids[x])
            b.append(ids2[y])
            n.append(np.full(len(x), np.nan))
        n = np.concatenate(n)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b)),
                                          pa.array(np.nan_to_num(n).astype(np.int64), mask=np.isnan(n))], ["a", "b", "n"])


def _join_intervals(left, right, spot, spot2, cosine, epsilon, linked) -> None:
    """Mark the linked pairs of two sequences in ``linked``, halving the longer until both are short."""
    gap = np.maximum(0, np.maximum(spot.min(0) - spot2.max(0), spot2.min(0) - spot.max(0)))
    if gap @ gap > epsilon * epsilon:
        return
    if max(len(left), len(right)) <= LEAF:
        linked[:] = left @ right.T >= cosine
    elif len(left) >= len(right):
        h = len(left) // 2
        _join_intervals(left[:h], right, spot[:h], spot2, cosine, epsilon, linked[:h])
        _join_intervals(left[h:], right, spot[h:], spot2, cosine, epsilon, linked[h:])
    else:
        h = len(right) // 2
        _join_intervals(left, right[:h], spot, spot2[:h], cosine, epsilon, linked[:, :h])
        _join_intervals(left, right[h:], spot, spot2[h:], cosine, epsilon, linked[:, h:])


def _spanning(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect the same rows and columns as all of them, about one per row or column."""
    x, y = [], []
    rows, cols = linked.any(1), linked.any(0)  # those not reached yet
    while rows.any():
        queue = [(int(np.argmax(rows)), True)]
        rows[queue[0][0]] = False
        while queue:
            at, is_row = queue.pop()
            new = np.flatnonzero(linked[at] & cols if is_row else linked[:, at] & rows)
            (cols if is_row else rows)[new] = False
            x += [at] * len(new) if is_row else new.tolist()
            y += new.tolist() if is_row else [at] * len(new)
            queue += [(int(i), not is_row) for i in new]
    return x, y


__all__ = ["near_duplicate_vectors"]

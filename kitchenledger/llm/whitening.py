"""Whitening of embeddings with MLlib's distributed block matrices.

Centred rows are packed into dense blocks. The product of their transpose with
them is the scatter matrix, whose eigenvectors are found locally, since it has
only the width of a vector. The product of the blocks with the whitening matrix
projects the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitchenledger.functions.ids import assign_ids
from kitchenledger.session import Stages

#: Numbers in one block of rows (8 MB).
BLOCK_NUMBERS = 1 << 20
#: Blocks that one task multiplies for the scatter matrix.
BLOCKS_A_TASK = 8

#: A dense matrix as Spark stores it.
MATRIX = T.StructType([
    T.StructField("type", T.ByteType()), T.StructField("numRows", T.IntegerType()), T.StructField("numCols", T.IntegerType()),
    T.StructField("colPtrs", T.ArrayType(T.IntegerType(), False)), T.StructField("rowIndices", T.ArrayType(T.IntegerType(), False)),
    T.StructField("values", T.ArrayType(T.DoubleType(), False)), T.StructField("isTransposed", T.BooleanType())])


@dataclass
class Whitening:
    """What the vectors have in common: their number, the sum of each component, and the leading principal axes."""

    count: int
    sums: list
    variances: np.ndarray   # along each axis, falling
    axes: np.ndarray        # one unit vector a row
    total_variance: float


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null, holds neither null nor NaN nor infinity, and is as wide as most of these."""
    infinity = F.lit(float("inf"))
    sound = vectors.where(F.col(column).isNotNull() & F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < infinity, F.lit(False))))
    width = sound.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return sound.where(F.size(column) == width["width"]) if width else sound


def _packed(batches: Iterator[pa.RecordBatch], rows: int, sums: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    """Centred rows as blocks of ``rows`` rows; the last block of a task can be shorter."""
    width = len(sums)

    def block(numbers: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        matrix = {"type": 1, "numRows": len(values), "numCols": width, "colPtrs": None, "rowIndices": None, "values": values.ravel(),
                  "isTransposed": True}
        return pa.RecordBatch.from_arrays([pa.array([numbers]), pa.array([matrix], arrow_matrix)], ["rows", "matrix"])

    arrow_matrix = pa.struct([("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
                              ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())])
    numbers, values = np.zeros(0, np.int64), np.zeros((0, width))
    for batch in batches:
        given = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        numbers = np.concatenate([numbers, batch.column(0).to_numpy()])
        values = np.concatenate([values, given - sums / count])
        while len(numbers) >= rows:
            yield block(numbers[:rows], values[:rows])
            numbers, values = numbers[rows:], values[rows:]
    if len(numbers):
        yield block(numbers, values)


class _Blocks:
    """Centred rows in numbered blocks, written once."""

    def __init__(self, vectors: DataFrame, row: str, column: str, count: int, sums: list, stages: Stages):
        self.width, self.rows, self.stages = len(sums), max(BLOCK_NUMBERS // len(sums), 1), stages
        rows, total = self.rows, np.array([float(s) for s in sums])
        packed = (vectors.select(row, F.col(column).cast("array<double>"))
                  .mapInArrow(lambda batches: _packed(batches, rows, total, count), _schema(MATRIX))
                  .withColumn("id", F.monotonically_increasing_id()))
        # Read back as matrices, a type that no function makes from columns.
        packed = stages.keep(packed, schema=_schema(MatrixUDT()).add("id", "long"))
        numbered = stages.keep(assign_ids(packed.select("id", F.shiftright("id", 33).alias("task")), "task", "id", -1, "block"))
        self.count = numbered.count()
        self.table = packed.join(numbered.select("id", "block"), "id")

    def matrix(self, across: int) -> BlockMatrix:
        """The blocks as one matrix, ``across`` of them side by side."""
        place = F.struct(F.floor(F.col("block") / across).alias("down"), (F.col("block") % across).alias("across"))
        down = -(-self.count // across)
        return BlockMatrix(callMLlibFunc("createBlockMatrix", self.table.select(place, "matrix"), self.rows, self.width,
                                         down * self.rows, across * self.width), self.rows, self.width)

    def scatter(self) -> np.ndarray:
        """The transpose of all rows times all rows."""
        tall = self.matrix(1)
        splits = max(self.count // BLOCKS_A_TASK, 1)
        # The Python method has no argument for the number of tasks that share the long dimension.
        product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, splits)
        return BlockMatrix(product, self.width, self.width).toLocalMatrix().toArray()

    def projected(self, axes: np.ndarray) -> DataFrame:
        """row and projected: each row times ``axes``, one a column.

        The blocks lie in a square, and ``axes`` are repeated along a diagonal:
        MLlib spreads the blocks of a product over tasks by both of their
        coordinates, and a single column of blocks would fill few tasks.
        """
        spark = self.table.sparkSession
        across = isqrt(self.count - 1) + 1
        one = DenseMatrix(*axes.shape, axes.ravel(order="F"))
        diagonal = BlockMatrix(spark.sparkContext.parallelize(range(across)).map(lambda k: ((k, k), one)), *axes.shape)
        product = self.matrix(across).multiply(diagonal)
        blocks = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("place", "matrix")
        blocks = self.stages.keep(blocks, schema=T.StructType([blocks.schema["place"], T.StructField("matrix", MATRIX)]))
        numbered = blocks.select((F.col("place._1") * across + F.col("place._2")).alias("block"), "matrix")
        k, at = axes.shape[1], F.col("at")
        value = [F.get("matrix.values", F.when(F.col("matrix.isTransposed"), at * k + c).otherwise(at + c * F.col("matrix.numRows")))
                 for c in range(k)]
        return (self.table.select("block", "rows").join(numbered, "block").select("matrix", F.posexplode("rows").alias("at", "row"))
                .select("row", F.array(*value).alias("projected")))


def _schema(matrix: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("rows", T.ArrayType(T.LongType())), T.StructField("matrix", matrix)])


def component_sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """The number of vectors and the sum of each of their components; exact for whole numbers."""
    sums = (vectors.select(F.posexplode(column).alias("at", "value")).groupBy("at")
            .agg(F.count("value").alias("n"), F.sum("value").alias("sum")).orderBy("at").collect())
    return (sums[0]["n"] if sums else 0), [r["sum"] for r in sums]


def _covariance(blocks: _Blocks, count: int) -> np.ndarray:
    found = blocks.scatter() / count
    return (found + found.T) / 2


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8, to: str = "whitened") -> tuple[Whitening, DataFrame]:
    """Project vectors on their leading principal axes, each scaled to variance 1.

    Returns what the vectors have in common and the rows with all their columns
    and ``to``, an array with one number for each axis, strongest first; a
    column already named like ``to`` is replaced. Axes without variance are left
    out, so few or equal vectors have fewer than ``components``. Rows that
    ``usable_vectors`` leaves out are missing; repeated rows count as often as
    they occur; without any usable row the result is empty. The driver holds
    matrices as wide as a vector, and two numbers for every 8 MB of vectors.
    """
    with Stages(vectors.sparkSession, "whitening") as stages:
        given = usable_vectors(vectors, column)
        rows = stages.keep(given.select(F.struct("*").alias("given"), F.col(column).alias("vector"), F.monotonically_increasing_id().alias("row")))
        kept = [F.col("given")[c].alias(c) for c in vectors.columns if c != to]
        count, sums = component_sums(rows, "vector")
        if not count:
            return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0), stages.result(rows.select(*kept, F.array().cast("array<double>").alias(to)))
        blocks = _Blocks(rows, "row", "vector", count, sums, stages)
        covariance = _covariance(blocks, count)
        variances, axes = np.linalg.eigh(covariance)
        order = np.argsort(-variances)[:components]
        order = order[variances[order] > 1e-12 * max(np.trace(covariance), 1e-300)]
        model = Whitening(count, sums, variances[order], axes[:, order].T, float(np.trace(covariance)))
        if not len(order):
            return model, stages.result(rows.select(*kept, F.array().cast("array<double>").alias(to)))
        projected = blocks.projected(model.axes.T / np.sqrt(model.variances))
        return model, stages.result(rows.join(projected, "row").select(*kept, F.col("projected").alias(to)))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity; 0 without vectors or axes."""
    count, sums = component_sums(whitened, column)
    if not count:
        return 0.0
    with Stages(whitened.sparkSession, "covariance") as stages:
        rows = whitened.select(F.monotonically_increasing_id().alias("row"), column)
        return float(np.abs(_covariance(_Blocks(rows, "row", column, count, sums, stages), count) - np.eye(len(sums))).max())


__all__ = ["Whitening", "component_sums", "identity_error", "usable_vectors", "whiten"]

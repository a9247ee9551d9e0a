"""Session settings the library relies on.

All timestamps are wall-clock (no zone), so the session time zone is pinned to
UTC; zoned input is converted to UTC before the zone is dropped. Adaptive query
execution stays on so Spark can coalesce small shuffles, split skewed join
partitions and switch to broadcast joins only when a side is measured small.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "kitchenledger") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the settings that change results (time zone, timestamp type)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and run outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    cluster the library never invents a machine-local folder: without the
    setting it fails loudly. Only a local-mode session, where the driver's disk
    is the whole cluster, gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for run outputs")
        root = tempfile.mkdtemp(prefix="kitchenledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage", partition_by: str | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and continue from the written copy.

    This cuts lineage like a checkpoint (a lost executor never recomputes the
    stages before it), but computes the plan only once and keeps the data
    columnar, so later stages prune columns and push filters into the read.
    With ``partition_by``, readers filtering on that column read only its
    folders. ``compression`` names a codec other than the session's, for
    tables as large as the input.
    """
    return _written(df, new_run_dir(df.sparkSession, label), partition_by, compression=compression)


def _written(df: DataFrame, path: str, partition_by: str | None, schema: StructType | None = None,
             compression: str | None = None) -> DataFrame:
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path).select(*df.columns)


class Stages:
    """Intermediate tables of one job, removed when the job is done.

    ``keep`` writes a table as Parquet in a folder of this job below the
    checkpoint folder and returns the written copy; ``drop`` removes one such
    copy early, and leaving the ``with`` block removes the rest. ``result``
    writes a table that stays, so what it was computed from can go.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label = spark, label
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def __enter__(self) -> Stages:
        return self

    def __exit__(self, *_) -> None:
        for df, _path in list(self._paths.values()):
            self.drop(df)

    def keep(self, df: DataFrame, partition_by: str | None = None, schema: StructType | None = None) -> DataFrame:
        """``schema`` is for reading the copy with other types of the same stored form."""
        path = new_run_dir(self.spark, self.label)
        written = _written(df, path, partition_by, schema)
        self._paths[id(written)] = (written, path)
        return written

    def drop(self, df: DataFrame) -> None:
        _, path = self._paths.pop(id(df))
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

    def result(self, df: DataFrame) -> DataFrame:
        return materialize(df, f"{self.label}-result")


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, through Hadoop's file system (works for any scheme)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


__all__ = ["SESSION_DEFAULTS", "Stages", "apply_session_defaults", "build_session", "checkpoint_root",
           "matching_paths", "materialize", "new_run_dir"]

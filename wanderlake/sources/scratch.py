"""Intermediate tables written to shared scratch storage so that they survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wanderlake.sources.files import HadoopFiles


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wanderlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet and read it back. `path` must not already exist."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute `frame` once and truncate its lineage.

    Unlike a checkpoint, a Parquet table has size statistics and supports column pruning, so Spark
    can accurately decide whether it is small enough to broadcast.
    """
    return write_and_read(frame, new_scratch_path(frame.sparkSession, label))


class ScratchFolder:
    """A temporary directory under the scratch root, deleted on `close`."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = new_scratch_path(spark, label)
        self._system, self._location = HadoopFiles(spark).locate(self.path)

    def close(self) -> None:
        self._system.delete(self._location, True)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)


class LoopState:
    """Materialized state of an iterative job. Each saved state replaces the previous one."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._folder = None

    def save(self, frame: DataFrame) -> DataFrame:
        """Materialize the next state, then delete the previous one."""
        previous_folder, self._folder = self._folder, ScratchFolder(
            self._spark, self._label
        )
        saved_df = write_and_read(frame, self._folder.path)
        if previous_folder:
            previous_folder.close()
        return saved_df

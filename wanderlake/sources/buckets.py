"""Bucketed Parquet directories, where each `part` partition holds the bucket with the same number.

Spark reads bucketing metadata only from its catalog, so a directory is temporarily registered as
an external table. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wanderlake.session import session_settings
from wanderlake.sources.files import HadoopFiles

_PARTITION_DISCOVERY_CONF = {"spark.sql.hive.manageFilesourcePartitions": "false"}
_REGISTRATION_LOCK = Lock()


def enable_bucketed_joins(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that lets joins use buckets even with additional join keys."""
    return session_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def write_buckets(
    df: DataFrame, path: str, key_columns: Sequence[str], n_buckets: int
) -> None:
    """Write a new directory, bucketed by the first key column and sorted by all key columns."""
    writer = (
        df.write.bucketBy(n_buckets, key_columns[0])
        .sortBy(*key_columns)
        .partitionBy("part")
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=HadoopFiles(df.sparkSession).qualified(path)
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: str,
    key_columns: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read the `write_buckets` files currently in a directory as a bucketed table."""
    location = (
        HadoopFiles(spark).qualified(path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        with _REGISTRATION_LOCK, session_settings(spark, _PARTITION_DISCOVERY_CONF):
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema}) USING parquet PARTITIONED BY (part)
                CLUSTERED BY ({key_columns[0]}) SORTED BY ({", ".join(key_columns)}) INTO {n_buckets} BUCKETS
                LOCATION '{location}'"""
            )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.wanderlake_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Readers for the raw tables landed by a crawl."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wanderlake.sources.schemas import LANDED_SCHEMAS

FIRST_ERROR_STATUS = 400


def landed_path(data_dir: str, table: str) -> str:
    """Return the path of a landed table in `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_landed_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of `table`."""
    return spark.read.schema(LANDED_SCHEMAS[table]).parquet(path)


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed table from `data_dir` without deduplicating it."""
    return read_landed_path(spark, landed_path(data_dir, table), table)


def is_success_status(status_column: str = "status_code") -> Column:
    """Return a predicate for non-error HTTP responses. A null status means a transport error."""
    return col(status_column).isNotNull() & (col(status_column) < FIRST_ERROR_STATUS)

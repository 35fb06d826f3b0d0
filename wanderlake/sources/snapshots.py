"""Lookup snapshots, mapping each `name` to its full `item` as a JSON string.

A snapshot is a single JSON file. It contains either an object mapping names to items or, for a
lookup that grows with the data, a manifest array pointing to a Parquet table in the same
directory. The format never depends on the actual size.
"""

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json

from wanderlake.sources.files import HadoopFiles
from wanderlake.sources.scratch import empty_frame

_SCHEMA = "name string, item string"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot in either format. A missing or blank file yields an empty DataFrame."""
    fs = HadoopFiles(spark)
    content = fs.read_text(path).strip() if fs.exists(path) else ""
    if not content or content == "[]":
        return empty_frame(spark, _SCHEMA)
    if content.startswith("["):
        parent_dir = fs.qualified(path).rpartition("/")[0]
        return spark.read.schema(_SCHEMA).parquet(
            *(f"{parent_dir}/{table}" for table in json.loads(content))
        )
    items = from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        explode(items).alias("name", "item")
    )


def save_as_object(items: DataFrame, path: str) -> None:
    """Save a bounded lookup, such as countries, as a single JSON object in one file."""
    rows = sorted(items.collect())
    members = ",\n".join(
        f"{json.dumps(name, ensure_ascii=False)}: {item}" for name, item in rows
    )
    HadoopFiles(items.sparkSession).write_text(path, f"{{{members}}}")


def save_as_table(items: DataFrame, path: str) -> None:
    """Save a lookup of any size as a Parquet table, then point the manifest at `path` to it."""
    table_path = f"{path}-{uuid4().hex[:8]}.parquet"
    items.write.parquet(table_path)
    HadoopFiles(items.sparkSession).write_text(
        path, json.dumps([table_path.rpartition("/")[2]])
    )

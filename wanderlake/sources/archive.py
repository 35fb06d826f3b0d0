"""An archive of raw city pages, partitioned by fetch date."""

import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, from_json, lit, pmod, row_number, xxhash64

from wanderlake.sources.files import HadoopFiles
from wanderlake.sources.schemas import LANDED_SCHEMAS


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived pages with their `fetch_date`. Filtering on that column prunes partitions."""
    return spark.read.schema(
        f"{LANDED_SCHEMAS['city_pages']}, fetch_date date"
    ).parquet(archive_dir)


def add_to_archive(pages: DataFrame, archive_dir: str) -> None:
    """Append only pages that are not yet archived, making the write idempotent.

    Duplicates of a page share a fetch date, so only ids in the batch's date partitions are read.
    The HTML is shuffled once, by date and a salt whose range scales with that date's share of the
    batch, so each task writes few files.
    """
    spark = pages.sparkSession
    batch = pages.withColumn("fetch_date", col("fetched_at").cast("date"))
    counts_by_date = dict(batch.groupBy("fetch_date").count().collect())
    rows = batch.withColumn("is_new", lit(True))
    if HadoopFiles(spark).names(archive_dir, "fetch_date=*"):
        archived = read_archive(spark, archive_dir).filter(
            col("fetch_date").isin(*counts_by_date)
        )
        archived_ids = archived.selectExpr("page_id", "fetch_date", "false AS is_new")
        rows = rows.unionByName(archived_ids, allowMissingColumns=True)

    pages_per_task = sum(counts_by_date.values()) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = json.dumps(
        {
            str(day): math.ceil(n_pages / pages_per_task)
            for day, n_pages in counts_by_date.items()
        }
    )
    n_salts = from_json(lit(salt_counts), "map<string, int>")[
        col("fetch_date").cast("string")
    ]
    dedup_window = Window.partitionBy("fetch_date", "salt", "page_id").orderBy("is_new")
    new_pages = (
        rows.withColumn("salt", pmod(xxhash64("page_id"), n_salts))
        .repartition("fetch_date", "salt")
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1 AND is_new")
        .select(batch.columns)
    )
    new_pages.write.parquet(
        archive_dir, "append", partitionBy="fetch_date", compression="zstd"
    )

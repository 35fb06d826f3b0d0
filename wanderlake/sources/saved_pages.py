"""Read and write listing pages as `<listing_id>.html` files, for replaying a crawl."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from wanderlake.sources.files import HadoopFiles


def save_listings(listings_df: DataFrame, output_dir: str) -> int:
    """Write each listing with non-empty HTML to its own UTF-8 file, and return the file count.

    Spark's writers cannot set file names, so tasks write the files directly. Each file is renamed
    into place only once complete, and task retries are idempotent.
    """
    uri = (
        HadoopFiles(listings_df.sparkSession)
        .make_folder(output_dir)
        .replace("s3a://", "s3://", 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for listing_id, html in zip(batch["listing_id"].to_pylist(), batch["html"]):
                temp_path = f"{root}/_{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(html.as_buffer())
                fs.move(temp_path, f"{root}/{listing_id}.html")
            yield batch.select(["listing_id"])

    pages_df = listings_df.filter(col("html") != "").select("listing_id", "html")
    return (
        pages_df.dropDuplicates(["listing_id"])
        .mapInArrow(write_partition, "listing_id bigint")
        .count()
    )


def read_saved_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per saved file, with `listing_id`, binary `content` and decoded `html`."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.html")
        .load(input_dir)
    )
    listing_id = regexp_extract("path", r"/(-?\d+)\.html\z", 1).try_cast("bigint")
    return files_df.select(
        listing_id.alias("listing_id"),
        "content",
        col("content").cast("string").alias("html"),
    )

"""Helpers for streaming from landing directories and processing each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wanderlake.sources.schemas import LANDED_SCHEMAS
from wanderlake.sources.tables import Batch, Tables

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 200 * 1024**3


def read_landed_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir`, using the schema of `table`."""
    reader = spark.readStream.schema(LANDED_SCHEMAS[table]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # By default Spark would ignore a file that lands a week after it was written.
    return reader.option("maxFileAge", "36500d").parquet(
        landing_dir, recursiveFileLookup=True
    )


def catch_up(
    stream: DataFrame, output: Tables, batch_fn: Callable[[DataFrame, str], None]
) -> None:
    """Call `batch_fn` on each micro-batch of data that has landed since the last run, then stop.

    The checkpoint is stored alongside the `output` tables and is reset with them. `batch_fn` also
    receives a batch id that is stable across retries, so it can check whether the batch has
    already been published.
    """
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_fn(batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}.{epoch_id}")

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output.root}/_progress/stream")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_incremental_update(
    stream: DataFrame, output: Tables, update_fn: Callable[[Batch, DataFrame], None]
) -> None:
    """Run `catch_up`, applying `update_fn` to the `output` tables once per micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        tables = output.settled()
        if not tables.has_taken(batch_id):
            batch = Batch(tables, batch_id)
            update_fn(batch, batch_df)
            batch.publish()

    catch_up(stream, output, process_batch)

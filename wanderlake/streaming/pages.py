"""Streaming ingestion of landed city pages into the store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wanderlake.operators.lookups import Lookups
from wanderlake.plans.load import load_pages
from wanderlake.session import repartition_evenly
from wanderlake.sources.store import Store
from wanderlake.streaming.runner import catch_up, read_landed_stream


def ingest_landed_pages(
    spark: SparkSession,
    pages_dir: str,
    store_dir: str,
    lookups: Lookups,
    with_change_feed: bool = False,
) -> None:
    """Load the pages that have landed since the last run, one store batch per micro-batch.

    Late pages are always accepted but never overwrite values from a newer page. A failed batch is
    completed on the next run, and an already published batch is not reapplied. Pages that fail to
    parse go to the store's `dead_letters` table without blocking the stream.
    """

    def load_batch(pages: DataFrame, batch_id: str) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        load_pages(
            store,
            repartition_evenly(pages, "page_id"),
            lookups,
            batch_id,
            now,
            with_change_feed,
        )

    store = Store.open(spark, store_dir)
    catch_up(read_landed_stream(spark, pages_dir, "city_pages"), store, load_batch)

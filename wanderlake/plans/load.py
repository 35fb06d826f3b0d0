"""Incrementally load a batch of city records, or their source pages, into a store."""

import logging
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when
from pyspark.sql.types import StructType

from wanderlake.functions.text import fold
from wanderlake.operators import dimensions, facts, pages
from wanderlake.operators.lookups import Lookups
from wanderlake.operators.merge import (
    IDS_PER_BATCH,
    INSERTED,
    UNCHANGED,
    UPDATED,
    Stamp,
)
from wanderlake.session import run_concurrently
from wanderlake.sources.buckets import enable_bucketed_joins
from wanderlake.sources.schemas import VERSION_COLUMNS, FOREIGN_KEYS, STORE_SCHEMAS
from wanderlake.sources.scratch import ScratchFolder
from wanderlake.sources.store import Store, limit_splits_to_partition_size
from wanderlake.sources.tables import Batch

logger = logging.getLogger(__name__)

_CITY_TABLES = {table for table, column, _ in FOREIGN_KEYS if column == "id_city"}

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass
class BatchLoad:
    """An incremental load of one batch of city records, not visible to readers until `publish`.

    For each table, incoming records are compared with the existing rows for the same cities, and
    the resulting change set is staged. New rows are appended. A partition is rewritten only if one
    of its rows is updated, or confirmed by a newer record.

    To resume after a failure, create a `BatchLoad` with the same batch ID and input. It reuses the
    staged results and completes the remaining work. Currencies, countries and cities require
    `lookups`. Without them, new cities only get a name-only stub row for foreign keys to reference.
    Writing city relationships requires `with_stubs`.
    """

    store: Store
    records: DataFrame
    batch_id: str
    batch_time: datetime
    lookups: Lookups | None = None
    with_stubs: bool = True
    batch: Batch = field(init=False)
    _results: dict[str, Future] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        self.batch = Batch(self.store, self.batch_id)

    @property
    def stamp(self) -> Stamp:
        """The batch timestamp and the ID range reserved for this batch in every table."""
        return self._once("stamp", lambda: Stamp(self.batch_time, self.store.last_id()))

    def write(self, *tables: str, **logs: DataFrame) -> None:
        """Merge the records into `tables` and append `logs` to their log tables.

        `tables` must include the parents of each table listed. All merges run concurrently, and
        each waits only for the change sets of its parent tables.
        """
        steps = [partial(self._merge, table) for table in tables]
        steps += [partial(self._log, table, df) for table, df in logs.items()]
        with ExitStack() as stack:
            for spark in (self.records.sparkSession, self.store.spark):
                stack.enter_context(enable_bucketed_joins(spark))
                stack.enter_context(limit_splits_to_partition_size(spark))
            run_concurrently(self.store.spark, call, steps)

    def upsert(self, table: str, changes: DataFrame) -> None:
        """Upsert a staged change set into a mutable table."""
        action = col("action")
        updated_by = when(action == UPDATED, self.batch_id).otherwise(col("updated_by"))
        upserts = changes.filter(action != UNCHANGED).withColumn(
            "updated_by", updated_by
        )
        self.batch.update(table, upserts, is_new=action == INSERTED)

    def write_change_feed(self) -> None:
        """Log every inserted and updated row to `changes`. Call after `write` for all tables."""
        self._log("changes", reduce(DataFrame.union, map(self._feed, STORE_SCHEMAS)))

    def publish(self) -> Store:
        """Commit the batch, making the written tables visible to readers."""
        self.batch.counters["last_id"] = self.stamp.last_id + IDS_PER_BATCH
        self.store = self.batch.publish()
        return self.store

    def outcome(self, table: str) -> DataFrame:
        """Read a table back after `publish`, tagging each row with this batch's `action`."""
        action = when(col("id") > self.stamp.last_id, INSERTED)
        if table in VERSION_COLUMNS:
            action = action.when(col("updated_by") == self.batch_id, UPDATED)
        return self.store.read_for_update(table).withColumn(
            "action", action.otherwise(UNCHANGED)
        )

    def changes(self, table: str) -> DataFrame:
        """Return a table's staged change set, or the new rows for an append-only table.

        Unchanged attribute and weather rows are omitted because no other table needs their IDs.
        """

        def stage_changes() -> DataFrame:
            df = self.compare(table)
            if table not in VERSION_COLUMNS:
                return self.batch.append(table, df)
            if table in _CITY_TABLES:
                df = df.filter(col("action") != UNCHANGED)
            return self.batch.stage(f"{table}-changes", df)

        return self._once(table, stage_changes)

    def compare(self, table: str) -> DataFrame:
        """Build the query plan that computes a table's change set."""
        if table == "reviews":
            return facts.new_reviews(self.records, self._review_days(), self.stamp)
        inputs = (self.stored(table), self.records)
        stamp = self.stamp
        lookups = self.lookups
        match table:
            case "continents":
                return dimensions.new_continents(*inputs, stamp)
            case "currencies":
                return dimensions.currency_changes(*inputs, lookups, stamp)
            case "countries":
                return dimensions.country_changes(
                    *inputs, lookups, self._grown("continents"), stamp
                )
            case "cities" if lookups is None:
                return dimensions.register_cities(*inputs, stamp, self.with_stubs)
            case "cities":
                countries = self.changes("countries")
                return dimensions.city_changes(
                    *inputs, lookups, countries, stamp, self.with_stubs
                )
            case "tabs":
                return dimensions.new_tabs(*inputs, stamp)
            case "tab_attributes":
                return dimensions.new_tab_attributes(*inputs, stamp)
            case "city_attributes":
                parents = self.changes("cities"), self._grown("tab_attributes")
                return facts.attribute_changes(
                    *inputs, *parents, stamp, self.store.n_parts
                )
            case "monthly_weather":
                parents = self.changes("cities"), self._grown("tab_attributes")
                return facts.weather_changes(
                    *inputs, *parents, stamp, self.store.n_parts
                )
            case "photos":
                return facts.new_photos(*inputs, self.changes("cities"), stamp)
            case "pros_and_cons":
                return facts.new_pros_and_cons(*inputs, self.changes("cities"), stamp)
            case "city_relationships":
                return facts.new_relationships(*inputs, self.changes("cities"), stamp)
        raise ValueError(f"records are not merged into {table!r}")

    def stored(self, table: str) -> DataFrame:
        """Read the existing rows this batch can affect, including their version columns.

        Spark prunes partitions that contain only other cities. The batch's cities are a staged
        table of known size, so when it is small Spark also filters out other cities at scan time.
        """
        if table == "cities":
            city_keys = dimensions.extract_city_mentions(
                self.records, self.with_stubs
            ).select("key")
            return self.store.read_for_update(
                table, self.store.parts_of(table, city_keys)
            )
        if table not in Store.layouts:
            return self.store.read_for_update(table)
        city_ids = (
            self.changes("cities").filter("has_record").selectExpr("id AS id_city")
        )
        # All child tables of `cities` share the same partitioning, so resolve the partitions once.
        partitions = self._once("parts", lambda: self.store.parts_of(table, city_ids))
        return self.store.read_for_update(table, partitions).join(
            city_ids, "id_city", "left_semi"
        )

    def _once(self, key: str, compute: Callable):
        """Cache the result of `compute` by key. The first thread computes it while others wait."""
        future = Future()
        if self._results.setdefault(key, future) is future:
            try:
                future.set_result(compute())
            except BaseException as error:
                future.set_exception(error)
        return self._results[key].result()

    def _grown(self, table: str) -> DataFrame:
        return self.store.read(table).unionByName(self.changes(table))

    def _merge(self, table: str) -> None:
        if table in VERSION_COLUMNS:
            self.upsert(table, self.changes(table))
        elif table == "reviews":
            run_concurrently(
                self.store.spark,
                call,
                [partial(self.changes, table), self._raise_marks],
            )
        else:
            self.changes(table)

    def _review_days(self) -> DataFrame:
        def stage_review_days() -> DataFrame:
            inputs = self.stored("review_marks"), self.records, self.changes("cities")
            return self.batch.stage("review-days", facts.new_review_days(*inputs))

        return self._once("review days", stage_review_days)

    def _raise_marks(self) -> None:
        watermark = F.max("published_date").alias("last_published")
        self.batch.append(
            "review_marks", self._review_days().groupBy("id_city").agg(watermark)
        )

    def _log(self, table: str, df: DataFrame) -> None:
        self.batch.append(table, df.withColumn("batch_id", lit(self.batch_id)))

    def _feed(self, table: str) -> DataFrame:
        columns = StructType.fromDDL(STORE_SCHEMAS[table]).names
        df = self.changes(table)
        if table not in VERSION_COLUMNS:
            df = df.withColumns({"action": lit(INSERTED), "old": struct(columns)})
        df = df.filter(col("action").isin(INSERTED, UPDATED))
        if "city_key" in df.columns:
            df = df.withColumnRenamed("city_key", "owner_key")
        elif table in _CITY_TABLES:
            city_keys = dimensions.ids_by_name(
                self.changes("cities"), "owner_key", "id_city"
            )
            df = df.join(city_keys, "id_city")
        else:
            df = df.withColumn(
                "owner_key", fold("code" if table == "currencies" else "name")
            )
        preimage = when(
            col("action") == UPDATED, struct(*(f"old.{name}" for name in columns))
        )
        return df.select(
            lit(table).alias("table_name"),
            "owner_key",
            "action",
            to_json(preimage, _LOSSLESS_JSON_OPTIONS).alias("old"),
            to_json(struct(columns), _LOSSLESS_JSON_OPTIONS).alias("new"),
        )


def load_records(
    store: Store,
    records: DataFrame,
    lookups: Lookups,
    batch_id: str,
    batch_time: datetime,
    with_change_feed: bool = False,
    **logs: DataFrame,
) -> Store:
    """Merge city records into all twelve tables and return the updated store.

    Reloading an already committed batch ID is a no-op. Reviews without a valid date are written to
    `rejected_reviews`. Set `with_change_feed` to write the change feed read by `Store.changes`.
    """
    store = store.settled()
    if store.has_taken(batch_id):
        return store
    load = BatchLoad(store, records, batch_id, batch_time, lookups)
    load.write(*STORE_SCHEMAS, rejected_reviews=facts.undated_reviews(records), **logs)
    if with_change_feed:
        load.write_change_feed()
    return load.publish()


def load_pages(
    store: Store,
    raw_pages: DataFrame,
    lookups: Lookups,
    batch_id: str,
    batch_time: datetime,
    with_change_feed: bool = False,
) -> Store:
    """Parse raw pages and load the resulting records with `load_records`.

    Also populates `rejected_pages`, `dead_letters` and `page_counts`. Pages are parsed once into
    a scratch table, from which each merge reads only the columns it needs.
    """
    store = store.settled()
    if store.has_taken(batch_id):
        return store
    with closing(ScratchFolder(store.spark, "parsed-pages")) as staging:
        parsed = pages.write_parts(pages.parse_pages(raw_pages), staging.path)
        store = load_records(
            *(
                store,
                pages.to_records(parsed),
                lookups,
                batch_id,
                batch_time,
                with_change_feed,
            ),
            rejected_pages=pages.rejects(parsed),
            dead_letters=pages.dead_letters(parsed),
            page_counts=pages.page_counts(parsed),
        )
    if logger.isEnabledFor(logging.INFO):
        counts = store.read("page_counts").filter(col("batch_id") == batch_id)
        logger.info("loaded pages: %s", counts.first().asDict())
    return store

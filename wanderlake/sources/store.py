"""The store: twelve normalised tables of city data."""

from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial, reduce
from operator import call
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, greatest, lit

from wanderlake.functions.text import fold
from wanderlake.session import run_concurrently, limit_split_size
from wanderlake.sources.files import HadoopFiles, unique_run_name
from wanderlake.sources.schemas import (
    METADATA_COLUMNS,
    FOREIGN_KEYS,
    LOAD_LOG_SCHEMAS,
    REVIEW_WATERMARK_SCHEMAS,
    STORE_SCHEMAS,
)
from wanderlake.sources.scratch import empty_frame
from wanderlake.sources.tables import (
    DEFAULT_NUM_PARTITIONS,
    Batch,
    PartitionIds,
    Tables,
    bucketed_layout,
    hash_layout,
)

# Until these tables exist, they are derived from another table's columns. The key is listed first.
_DENORMALIZED_TABLES = {
    "continents": ("countries", {"name": "continent"}),
    "currencies": ("countries", {"code": "currency_code", "name": "currency_name"}),
    "tabs": ("tab_attributes", {"name": "tab"}),
}

# These tables can be heavily skewed by city, so their partitions are not read as single buckets.
_GROWING_CITY_TABLES = ("photos", "pros_and_cons", "city_relationships", "review_marks")

# Approximate input size per partition, measured on the source tables of the upserted rows.
# One task sorts and joins each partition, and its narrow rows take about 50x their Parquet size.
_BYTES_PER_PART = 16 << 20
_SIZING_TABLES = ("city_attributes", "monthly_weather", "city_records", "city_pages")


def estimate_partition_count(spark: SparkSession, data_dir: str) -> int:
    """Estimate a partition count from the size of the stored and landed tables in `data_dir`."""
    n_bytes = sum(
        HadoopFiles(spark).n_bytes(f"{data_dir}/{table}.parquet")
        for table in _SIZING_TABLES
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(2 + n_bytes // _BYTES_PER_PART, max_buckets)


def limit_splits_to_partition_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps a sort or aggregation task's scan at partition size."""
    return limit_split_size(spark, _BYTES_PER_PART)


class Store(Tables):
    """The city data store. Also opens a directory of plain `<table>.parquet` files or directories."""

    schemas = STORE_SCHEMAS | REVIEW_WATERMARK_SCHEMAS | LOAD_LOG_SCHEMAS
    layouts = {
        "cities": bucketed_layout("key"),
        "city_attributes": bucketed_layout("id_city", "id_attribute"),
        "monthly_weather": bucketed_layout("id_city", "id_attribute", "month_number"),
        **dict.fromkeys(_GROWING_CITY_TABLES, hash_layout("id_city")),
    }
    bookkeeping = METADATA_COLUMNS

    def settled(self) -> Self:
        """Reopen for writing. Before the first batch, raise `n_parts` to suit the data size."""
        store = super().settled()
        if store.n_batches:
            return store
        return replace(
            store,
            n_parts=max(store.n_parts, estimate_partition_count(self.spark, self.root)),
        )

    def last_id(self) -> int:
        """Return the ID high-water mark, above which all IDs are unused.

        Loads maintain a counter, so only the first one scans the tables. IDs referenced only by
        orphaned rows count as used, so that a new row never matches a dangling foreign key.
        """
        if "last_id" in self.counters:
            return self.counters["last_id"]

        def select_greatest_id(table: str) -> DataFrame:
            fk_columns = [column for child, column, _ in FOREIGN_KEYS if child == table]
            return self.read(table).select(
                greatest(lit(0), "id", *fk_columns).alias("id")
            )

        id_dfs = [
            select_greatest_id(table)
            for table in STORE_SCHEMAS
            if table in self.present or table == "cities"
        ]
        return (
            reduce(DataFrame.union, id_dfs)
            .selectExpr("greatest(max(id), 0)")
            .collect()[0][0]
        )

    def changes(self, table: str) -> DataFrame:
        """Return a table's change feed: `batch_id`, `action`, and `old` and `new` row structs."""
        row_structs = [
            from_json(column, STORE_SCHEMAS[table]).alias(column)
            for column in ("old", "new")
        ]
        changes_df = self.read("changes").filter(col("table_name") == table)
        return changes_df.select("batch_id", "action", *row_structs)

    def copy_to(
        self, root: str, tables: Collection[str] = tuple(STORE_SCHEMAS)
    ) -> Self:
        """Copy the given tables into a new, independent store at `root`."""
        batch = Batch(self.open(self.spark, root, self.n_parts), "copy")
        if batch.before.present:
            raise FileExistsError(f"there is a store in {root} already")
        table_names = [
            *tables,
            *(REVIEW_WATERMARK_SCHEMAS if "reviews" in tables else ()),
        ]

        def copy_table(table: str) -> None:
            batch.replace(table, self.read_for_update(table))

        steps = [self.last_id, *(partial(copy_table, table) for table in table_names)]
        batch.counters["last_id"], *_ = run_concurrently(self.spark, call, steps)
        return batch.publish()

    def _scan(
        self, table: str, schema: str, parts: PartitionIds, by_bucket: bool = False
    ) -> DataFrame:
        if not self.present:
            raise FileNotFoundError(
                f"there is no store in {self.root}; create one first"
            )
        df = super()._scan(table, schema, parts, by_bucket)
        if table in _DENORMALIZED_TABLES and table not in self.present:
            return df.unionByName(self._inline(table), allowMissingColumns=True)
        if table in REVIEW_WATERMARK_SCHEMAS and table not in self.present:
            return df.union(
                self.read("reviews").groupBy("id_city").agg(F.max("published_date"))
            )
        if table == "cities" and "key" in df.columns and table not in self.split:
            return df.withColumn("key", fold("name"))
        return df

    def _inline(self, table: str) -> DataFrame:
        source_table, columns = _DENORMALIZED_TABLES[table]
        key_column = next(iter(columns.values()))
        source_columns = {"id": "id", "created_on": "created_on", **columns}
        min_exprs = (
            expr(f"min({source}) AS {name}") for name, source in source_columns.items()
        )
        grouped = (
            self.read(source_table)
            .dropna(subset=key_column)
            .groupBy(fold(key_column).alias("key"))
        )
        return grouped.agg(*min_exprs).drop("key")


def create_store(
    spark: SparkSession,
    store_dir: str,
    force: bool = False,
    n_parts: int = DEFAULT_NUM_PARTITIONS,
) -> list[str]:
    """Create any missing store tables and return their names.

    Continents, currencies and tabs are backfilled from denormalised columns of other tables; the
    rest start empty. With `force`, all tables, watermarks and logs are truncated, and batch history
    and streaming progress are reset. Files written by this run are deleted; others are archived
    in `_superseded`.

    A new, plain Parquet or reset store will split its large tables into `n_parts` partitions. A
    load rewrites every partition in which it changes or reconfirms a row, using one task each, so
    aim for 500,000 rows per partition.
    """
    store = Store.open(spark, store_dir, n_parts).settled()
    if force:
        fs = HadoopFiles(spark)
        archive_dir = f"{store.root}/_superseded/reset-{unique_run_name()}"
        for state_dir in fs.names(store.root, "_{batches,progress,staged}"):
            for name in fs.names(f"{store.root}/{state_dir}"):
                fs.retire(
                    f"{store.root}/{state_dir}/{name}",
                    f"{archive_dir}/{state_dir}/{name}",
                )
        store = Store.open(spark, store_dir, n_parts)
    tables_to_create = [
        table for table in STORE_SCHEMAS if force or table not in store.present
    ]
    if tables_to_create:
        batch = Batch(store, f"setup-{uuid4().hex[:8]}")
        start_empty = force or not store.present

        def create_table(table: str) -> None:
            df = (
                empty_frame(spark, Store.schemas[table])
                if start_empty
                else store.read(table)
            )
            batch.replace(table, df)

        run_concurrently(
            spark, create_table, {*tables_to_create, *(store.present if force else ())}
        )
        if start_empty:
            batch.counters["last_id"] = 0
        batch.publish()
    return tables_to_create

"""End-to-end ingestion jobs that load landing tables into all twelve store tables.

Jobs that take a `data_dir` treat it as read-only. They work on a copy of its store, located in
`store_dir` if provided, otherwise in a new directory under `spark.checkpoint.dir`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import pairwise
from operator import call
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    substring_index,
    when,
)

from wanderlake.functions.text import fold
from wanderlake.functions.values import timestamp_literal
from wanderlake.operators import report
from wanderlake.operators.dimensions import ids_by_name
from wanderlake.operators.facts import attribute_ids, city_ids, undated_reviews
from wanderlake.operators.listings import (
    DEFAULT_BASE_URL,
    extract_tile_urls,
    filter_listed_pages,
)
from wanderlake.operators.lookups import Lookups
from wanderlake.operators.merge import INSERTED, UPDATED
from wanderlake.plans.load import BatchLoad, load_pages, load_records
from wanderlake.session import run_concurrently, ensure_parallelism, repartition_evenly
from wanderlake.sources.landed import landed_path, read_landed, read_landed_path
from wanderlake.sources.schemas import FOREIGN_KEYS, STORE_SCHEMAS
from wanderlake.sources.scratch import materialize, new_scratch_path
from wanderlake.sources.store import (
    Store,
    create_store,
    estimate_partition_count,
    limit_splits_to_partition_size,
)

# Default load timestamps and batch boundaries for a June 2024 crawl.
BATCH_TIME = datetime(2024, 7, 1)
SECOND_BATCH_TIME = datetime(2024, 7, 2)
SECOND_BATCH_FROM = datetime(2024, 6, 8)
FEED_SECOND_BATCH_FROM = datetime(2024, 6, 14)
BACKFILL_CUTS = (datetime(2024, 6, 24), datetime(2024, 6, 19))

# Child tables of `cities`, keyed by their row count column in the city summary.
_CITY_TABLES = {
    "n_attributes": "city_attributes",
    "n_weather": "monthly_weather",
    "n_reviews": "reviews",
    "n_photos": "photos",
    "n_pros_cons": "pros_and_cons",
    "n_links": "city_relationships",
}


def open_working_copy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    needed: Sequence[str] = tuple(STORE_SCHEMAS),
) -> Store:
    """Open the store in `store_dir`, copying it from `data_dir` if it does not exist yet.

    Without a `store_dir`, copy only the `needed` tables to the shared scratch directory.
    """
    if store_dir and (existing := Store.open(spark, store_dir).settled()).present:
        return existing
    source = Store.open(spark, data_dir, estimate_partition_count(spark, data_dir))
    return source.copy_to(
        store_dir or new_scratch_path(spark, "store"),
        STORE_SCHEMAS if store_dir else needed,
    )


def new_batch_id() -> str:
    """Generate a random ID for a batch that will not need to be resumed."""
    return uuid4().hex[:12]


def split_batches(
    records: DataFrame, second_from: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split records into those fetched before `second_from` and those fetched at or after it."""
    in_first_batch = col("fetched_at") < timestamp_literal(second_from)
    return records.filter(in_first_batch), records.filter(~in_first_batch)


def summarise_cities(store: Store, *columns: str) -> DataFrame:
    """Return each city's `city_key`, the requested `columns`, and its row count per child table."""
    child_dfs = [
        store.read(table).select("id_city", lit(name).alias("kind"))
        for name, table in _CITY_TABLES.items()
    ]
    counts = (
        reduce(DataFrame.union, child_dfs)
        .groupBy(col("id_city").alias("id"))
        .agg(*(count_if(col("kind") == name).alias(name) for name in _CITY_TABLES))
    )
    countries = ids_by_name(store.read("countries"), "country_key", "id_country")
    return (
        store.read("cities")
        .join(countries, "id_country", "left")
        .join(counts, "id", "left")
        .select(fold("name").alias("city_key"), *columns, *_CITY_TABLES)
        .fillna(0, list(_CITY_TABLES))
    )


def _count_per_table(
    spark: SparkSession, rows: dict[str, DataFrame], **counts
) -> DataFrame:
    """Compute the `counts` aggregates for each table, returning zeros for empty tables."""
    tagged_dfs = [df.withColumn("table_name", lit(table)) for table, df in rows.items()]
    table_counts = reduce(DataFrame.union, tagged_dfs).groupBy("table_name")
    table_counts = table_counts.agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    table_names = explode(lit(list(rows))).alias("table_name")
    tables = spark.range(1, numPartitions=1).select(table_names)
    return tables.join(table_counts, "table_name", "left").fillna(0)


def setup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a copy of a store, first preserving existing tables and then recreating them.

    Returns one row per `phase` and table, with a `created` flag and the resulting row count.
    """
    existing_tables = [
        table for table in Store.open(spark, data_dir).present if table in STORE_SCHEMAS
    ]
    store_dir = open_working_copy(spark, data_dir, needed=existing_tables).root
    phase_counts = []
    for phase in ("keep", "force"):
        created_tables = create_store(spark, store_dir, force=phase == "force")
        store = Store.open(spark, store_dir)
        ids_by_table = {
            table: store.read(table).select("id") for table in STORE_SCHEMAS
        }
        counts = _count_per_table(spark, ids_by_table, n_rows=count("*")).select(
            lit(phase).alias("phase"),
            "table_name",
            col("table_name").isin(created_tables).alias("created"),
            "n_rows",
        )
        phase_counts.append(materialize(counts, phase))
    return reduce(DataFrame.union, phase_counts)


def audit_tables(
    spark: SparkSession, store_dir: str, updated_at: datetime
) -> DataFrame:
    """Return `n_rows`, `n_updated` (rows updated at `updated_at`) and `n_orphans` per table.

    Tables are read directly from their Parquet paths, as an external consumer would read them.
    """
    tables = run_concurrently(
        spark, spark.read.parquet, (f"{store_dir}/{t}.parquet" for t in STORE_SCHEMAS)
    )
    tables = dict(zip(STORE_SCHEMAS, tables))

    def count_with_audit_flags(table: str) -> DataFrame:
        df, is_orphan = tables[table], lit(False)
        foreign_keys = {
            column: parent for child, column, parent in FOREIGN_KEYS if child == table
        }
        foreign_keys.pop("id_country", None)
        updated_on = col("updated_on") if "updated_on" in df.columns else lit(None)
        is_updated = updated_on.eqNullSafe(timestamp_literal(updated_at)).alias(
            "is_updated"
        )
        # Aggregate before joining to avoid skew from cities with very high row counts.
        df = df.groupBy(is_updated, *foreign_keys).count()
        for column, parent in foreign_keys.items():
            parent_ids = tables[parent].selectExpr(
                f"id AS {column}", f"true AS has_{column}"
            )
            df = df.join(parent_ids, column, "left")
            is_orphan |= isnull(f"has_{column}")
        return df.select("count", "is_updated", is_orphan.alias("is_orphan"))

    return _count_per_table(
        spark,
        {table: count_with_audit_flags(table) for table in STORE_SCHEMAS},
        n_rows=F.sum("count"),
        n_updated=F.sum(when(col("is_updated"), col("count"))),
        n_orphans=F.sum(when(col("is_orphan"), col("count"))),
    )


def rebuild_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Load the records, reset the store, and rebuild it from only that batch.

    Returns the `audit_tables` results after each `phase`: 'loaded', 'reset' and 'rebuilt'.
    """
    store = open_working_copy(spark, data_dir, store_dir)
    records = read_landed(spark, data_dir, "city_records")
    lookups = Lookups.read(spark, data_dir).materialized()
    load = partial(load_records, store, records, lookups, new_batch_id(), batch_time)
    reset = partial(create_store, spark, store.root, force=True, n_parts=store.n_parts)
    audits = []
    for phase, step in {"loaded": load, "reset": reset, "rebuilt": load}.items():
        step()
        audit = audit_tables(spark, store.root, batch_time)
        with limit_splits_to_partition_size(spark):
            audits.append(
                materialize(audit.select(lit(phase).alias("phase"), "*"), phase)
            )
    return reduce(DataFrame.union, audits)


def scrape(
    store: Store,
    listings_path: str,
    pages_path: str,
    lookups: Lookups,
    batch_id: str,
    batch_time: datetime,
    tile_limit: int | None = None,
    base_url: str = DEFAULT_BASE_URL,
    with_change_feed: bool = False,
) -> Store:
    """Load the fetched pages linked from valid listing tiles and return the updated store."""
    if store.has_taken(batch_id):
        return store.settled()
    listings = ensure_parallelism(
        read_landed_path(store.spark, listings_path, "listing_pages")
    )
    pages = read_landed_path(store.spark, pages_path, "city_pages")
    listed_pages = filter_listed_pages(
        pages, extract_tile_urls(listings, base_url, tile_limit)
    )
    return load_pages(
        store, listed_pages, lookups, batch_id, batch_time, with_change_feed
    )


def scrape_to_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tile_limit: int | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Ingest a full crawl and summarise every city in the resulting store."""
    paths = landed_path(data_dir, "listing_pages"), landed_path(data_dir, "city_pages")
    store = open_working_copy(spark, data_dir, store_dir)
    lookups = Lookups.read(spark, data_dir)
    store = scrape(store, *paths, lookups, new_batch_id(), batch_time, tile_limit)
    return summarise_cities(store, "city_rank", "country_key", "iata_code")


def load_city_records(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_time: datetime = BATCH_TIME,
) -> DataFrame:
    """Load all city records as one batch and return row, insert and update counts per table."""
    initial_store = open_working_copy(spark, data_dir, store_dir)
    records = read_landed(spark, data_dir, "city_records")
    lookups = Lookups.read(spark, data_dir)
    load = BatchLoad(initial_store, records, new_batch_id(), batch_time, lookups)

    def count_existing_rows() -> DataFrame:
        ids_by_table = {
            table: initial_store.read(table).select("id") for table in STORE_SCHEMAS
        }
        return materialize(
            _count_per_table(spark, ids_by_table, n_before=count("*")), "table-sizes"
        )

    write = partial(
        load.write, *STORE_SCHEMAS, rejected_reviews=undated_reviews(records)
    )
    counts_before, _ = run_concurrently(spark, call, [count_existing_rows, write])
    load.publish()

    action = col("action")
    counts_after = _count_per_table(
        spark,
        {table: load.outcome(table).select(action) for table in STORE_SCHEMAS},
        n_inserted=count_if(action == INSERTED),
        n_updated=count_if(action == UPDATED),
        n_after=count("*"),
    )
    return counts_before.join(counts_after, "table_name")


def load_change_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    second_from: datetime = FEED_SECOND_BATCH_FROM,
) -> DataFrame:
    """Load the records in two batches and replay the second, with the change feed enabled.

    Returns the feed's insert and update counts per `batch`, table and `owner_key`. The owner key
    is the normalised name of the row's city, or otherwise the row's own normalised name or code.
    """
    store = open_working_copy(spark, data_dir, store_dir)
    first_batch, second_batch = split_batches(
        read_landed(spark, data_dir, "city_records"), second_from
    )
    lookups = Lookups.read(spark, data_dir).materialized()
    batch_prefix = new_batch_id()
    for batch_number, records in enumerate(
        (first_batch, second_batch, second_batch), 1
    ):
        batch_time = BATCH_TIME + timedelta(days=batch_number - 1)
        store = load_records(
            store, records, lookups, f"{batch_prefix}-{batch_number}", batch_time, True
        )
    action = col("action")
    batch_number = substring_index("batch_id", "-", -1).cast("int")
    return (
        store.read("changes")
        .filter(col("batch_id").startswith(batch_prefix))
        .groupBy(batch_number.alias("batch"), "table_name", "owner_key")
        .agg(
            count_if(action == INSERTED).alias("n_inserted"),
            count_if(action == UPDATED).alias("n_updated"),
        )
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    stop_after: str = "city_attributes",
    second_from: datetime = SECOND_BATCH_FROM,
    store_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: interrupt the second of two batches, resume it, then resubmit it.

    The interrupted attempt writes tables up to and including `stop_after`. Returns a summary per city.
    """
    store = open_working_copy(spark, data_dir, store_dir)
    first_batch, second_batch = split_batches(
        read_landed(spark, data_dir, "city_records"), second_from
    )
    lookups = Lookups.read(spark, data_dir).materialized()
    store = load_records(store, first_batch, lookups, "first", BATCH_TIME)

    tables = list(STORE_SCHEMAS)
    interrupted_load = BatchLoad(
        store, second_batch, "second", SECOND_BATCH_TIME, lookups
    )
    interrupted_load.write(*tables[: tables.index(stop_after) + 1])
    for _ in ("restart", "submit again"):
        reopened_store = Store.open(spark, store.root)
        store = load_records(
            reopened_store, second_batch, lookups, "second", SECOND_BATCH_TIME
        )
    summary = summarise_cities(store, "city_rank", "created_on")
    return summary.drop("n_weather", "n_photos", "n_pros_cons")


def late_pages_keep_store(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = BACKFILL_CUTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill pages from the newest batch to the oldest and return all attribute and weather rows.

    `cuts` defines the batch boundaries. Each stored value is versioned by the latest page that set
    or confirmed it, so late-arriving pages add missing values without overwriting newer ones.
    """
    root = open_working_copy(spark, data_dir, store_dir).root
    lookups = Lookups.read(spark, data_dir).materialized()
    for end, start in pairwise([None, *sorted(cuts, reverse=True), None]):
        pages = read_landed(spark, data_dir, "city_pages")
        pages = (
            pages.filter(col("fetched_at") >= timestamp_literal(start))
            if start
            else pages
        )
        pages = (
            pages.filter(col("fetched_at") < timestamp_literal(end)) if end else pages
        )
        pages = repartition_evenly(pages, "page_id")
        load_pages(Store.open(spark, root), pages, lookups, new_batch_id(), BATCH_TIME)

    store = Store.open(spark, root)
    id_columns = ["id_city", "id_attribute"]
    attributes = store.read("city_attributes").selectExpr(
        *(*id_columns, "'city_attributes' AS table_name", "0 AS month_number"),
        *(
            "attribute_value AS bar_value",
            "string(NULL) AS weather_value",
            "description",
            "url",
        ),
    )
    weather = store.read("monthly_weather").selectExpr(
        *id_columns,
        "'monthly_weather'",
        "month_number",
        "NULL",
        "attribute_value",
        "description",
        "NULL",
    )
    return (
        attributes.union(weather)
        .join(attribute_ids(store.read("tab_attributes")), "id_attribute")
        .join(city_ids(store.read_for_update("cities")), "id_city")
        .select("table_name", "city_key", "tab", "name_key", *attributes.columns[3:])
    )


def report_after_ingest(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Create an empty store, load the pages without lookups, and return the city report."""
    store_dir = new_scratch_path(spark, "store")
    create_store(spark, store_dir, n_parts=estimate_partition_count(spark, data_dir))
    pages = repartition_evenly(read_landed(spark, data_dir, "city_pages"), "page_id")
    empty_store = Store.open(spark, store_dir)
    store = load_pages(
        empty_store, pages, Lookups.empty(spark), new_batch_id(), batch_time
    )
    city_columns = [
        "city",
        "city_rank",
        "country",
        fold("continent").alias("continent_key"),
    ]
    return report.report_rows(store).select(*city_columns, *report.MAIN_SCORES.values())

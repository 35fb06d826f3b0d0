"""Streaming jobs over city records, which may arrive out of order and arbitrarily late.

Both jobs keep their state in tables partitioned by city key. Each micro-batch reads only the
partitions for its cities and writes only the changes. Merging a record is idempotent, so no
separate deduplication state is needed, and hot city keys are reduced map-side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    get,
    isnull,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from wanderlake.operators import reshape
from wanderlake.operators.facts import city_ids
from wanderlake.operators.ranking import top_per_group
from wanderlake.sources.store import Store
from wanderlake.sources.tables import (
    DEFAULT_NUM_PARTITIONS,
    Batch,
    Tables,
    bucketed_layout,
    hash_layout,
)
from wanderlake.streaming.runner import run_incremental_update, read_landed_stream

_RANK_OBSERVATION_TYPE = (
    "struct<fetched_at timestamp_ntz, record_id bigint, city_rank int>"
)


class CityRanks(Tables):
    """Output table for `track_ranks`."""

    schemas = {
        "ranks": (
            "city_key string, current_rank int, previous_rank int, best_rank int, worst_rank int, "
            "last_seen timestamp_ntz"
        )
    }
    layouts = {"ranks": bucketed_layout("city_key")}
    bookkeeping = {"ranks": [f"latest_two array<{_RANK_OBSERVATION_TYPE}>"]}


class ReviewFeed(Tables):
    """Output and state tables for `feed_unseen_reviews`."""

    schemas = {
        "unseen_reviews": "city_key string, published_date date, description string",
        "known": "city_key string, digest binary",
    }
    layouts = {"known": hash_layout("city_key")}


def _ranks(observations: DataFrame) -> DataFrame:
    """Aggregate ranks per city, keeping the `latest_two` observations as incremental state."""
    rank_bounds = observations.groupBy("city_key").agg(
        F.min("best_rank").alias("best_rank"), F.max("worst_rank").alias("worst_rank")
    )
    deduplicated = observations.select("city_key", "sighting").distinct()
    latest = (
        top_per_group(deduplicated, ["city_key"], [desc("sighting")], 2)
        .groupBy("city_key")
        .agg(sort_array(collect_list("sighting"), asc=False).alias("latest_two"))
    )
    current = get("latest_two", 0)
    previous = get("latest_two", 1)
    return latest.join(rank_bounds, "city_key").withColumns(
        {
            "current_rank": current["city_rank"],
            "previous_rank": previous["city_rank"],
            "last_seen": current["fetched_at"],
        }
    )


def track_ranks(
    spark: SparkSession,
    records_dir: str,
    output_dir: str,
    n_parts: int = DEFAULT_NUM_PARTITIONS,
) -> None:
    """Upsert each city's current, previous, best and worst rank into `ranks` in `output_dir`."""
    observation = struct("fetched_at", "record_id", "city_rank").alias("sighting")
    rank_cols = [col("city_rank").alias(name) for name in ("best_rank", "worst_rank")]
    observations = reshape.select_with_city_key(
        read_landed_stream(spark, records_dir, "city_records"), observation, *rank_cols
    )

    def upsert_ranks(batch: Batch, batch_df: DataFrame) -> None:
        def explode_observations(ranks: DataFrame) -> DataFrame:
            return ranks.withColumn("sighting", explode("latest_two")).select(
                batch_df.columns
            )

        incoming = batch.stage("seen", _ranks(batch_df))
        existing = batch.before.read_for_update(
            "ranks", batch.before.parts_of("ranks", incoming)
        )
        existing = existing.join(incoming, "city_key", "left_semi")
        state = struct("latest_two", "best_rank", "worst_rank")
        merged = _ranks(
            explode_observations(existing).union(explode_observations(incoming))
        ).join(existing.select("city_key", state.alias("old")), "city_key", "left")
        changed = batch.stage("changed", merged.filter(~state.eqNullSafe(col("old"))))
        batch.update("ranks", changed, is_new=isnull("old"), identity="city_key")

    run_incremental_update(
        observations.drop("seen"),
        CityRanks.open(spark, output_dir, n_parts),
        upsert_ranks,
    )


def feed_unseen_reviews(
    spark: SparkSession,
    records_dir: str,
    store_dir: str,
    output_dir: str,
    n_parts: int = DEFAULT_NUM_PARTITIONS,
) -> None:
    """Append dated reviews to `unseen_reviews` in `output_dir` unless already in it or the store.

    Unlike a load, which resumes from each city's latest review date, this also captures late
    reviews. Reviews are compared by digest to avoid skew from cities with many reviews. The
    store's reviews are append-only with increasing ids, so each is hashed only once; start a new
    feed after a forced setup.
    """
    review_cols = ["city_key", "published_date", "description"]
    digest = unhex(sha2(to_json(struct(*review_cols)), 256)).alias("digest")
    review_stream = reshape.explode_reviews(
        read_landed_stream(spark, records_dir, "city_records")
    )

    def read_new_store_digests(last_id: int | None) -> DataFrame:
        store = Store.open(spark, store_dir)
        reviews = store.read("reviews").filter(
            "true" if last_id is None else f"id > {last_id}"
        )
        keyed_reviews = reviews.join(
            city_ids(store.read_for_update("cities")), "id_city"
        )
        return keyed_reviews.dropna(subset=review_cols).select("id", "city_key", digest)

    def update_feed(batch: Batch, batch_df: DataFrame) -> None:
        store_rows = read_new_store_digests(batch.counters.get("last_review"))
        combined = store_rows.unionByName(
            batch_df.distinct().select("*", digest), allowMissingColumns=True
        )
        staged = batch.stage("digests", combined)
        partitions, last_id = staged.agg(
            collect_set(batch.before.part("known")), F.max("id")
        ).first()
        if last_id is not None:
            batch.counters["last_review"] = last_id
        store_digests = staged.filter("id IS NOT NULL").select("city_key", "digest")
        known_digests = (
            batch.before.read("known", partitions)
            .union(store_digests)
            .select("digest")
            .distinct()
        )
        unseen_reviews = staged.filter("id IS NULL").join(
            known_digests, "digest", "left_anti"
        )
        appended = batch.append("unseen_reviews", unseen_reviews)
        batch.append("known", store_digests.union(appended.select("city_key", digest)))

    feed = ReviewFeed.open(spark, output_dir, n_parts)
    run_incremental_update(
        review_stream.select(review_cols).dropna(), feed, update_feed
    )

"""Full-text search over city reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wanderlake.operators.search import count_terms, matches, parse_search_terms
from wanderlake.operators.skew import salted_join
from wanderlake.session import ensure_parallelism
from wanderlake.sources.scratch import materialize
from wanderlake.sources.store import Store

EXAMPLE_SEARCHES = ("fast wifi", "quiet beach", "CAFE scene", "тихий город")


def search_reviews(
    spark: SparkSession, store_dir: str, queries: Sequence[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Return `n_matches`, `n_documents` and `best_score` for each `search` and matching city.

    Documents are reviews of stored cities with at least one token: a sequence of letters and
    digits, ignoring case and accents. A document matches if it contains all query terms in any
    order, and is scored with BM25.
    """
    store = Store.open(spark, store_dir)
    terms = parse_search_terms(spark, queries)
    reviews = ensure_parallelism(store.read("reviews").select("id_city", "description"))
    term_counts = materialize(
        count_terms(reviews, "description", terms), "review-terms"
    )
    city_names = store.read("cities").selectExpr("id AS id_city", "name AS city")
    counts_by_city = term_counts.groupBy("id_city").agg(count("*").alias("n_rows"))
    counts_by_city = materialize(
        counts_by_city.join(city_names, "id_city", "left"), "review-owners"
    )
    orphans = materialize(counts_by_city.filter("city IS NULL"), "orphaned-ids")
    documents = salted_join(term_counts, orphans, ["id_city"], ["length"], "left_anti")
    return (
        matches(documents, terms)
        .groupBy("search", "id_city")
        .agg(count("*").alias("n_matches"), F.max("score").alias("best_score"))
        .join(counts_by_city.withColumnRenamed("n_rows", "n_documents"), "id_city")
        .select("search", "id_city", "city", "n_matches", "n_documents", "best_score")
    )

"""Free-text search with BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    size,
)

from wanderlake.functions.text import fold

# BM25 parameters k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _tokenise(column: str) -> Column:
    return regexp_extract_all(fold(column), lit(r"[\p{L}\p{Nd}]+"), 0)


def parse_search_terms(
    spark: SparkSession, queries: Sequence[str]
) -> dict[str, list[str]]:
    """Map each query to its distinct terms, normalized the same way as documents."""
    query_col = explode(lit(list(queries)).cast("array<string>")).alias("search")
    queries_df = spark.range(1, numPartitions=1).select(query_col)
    return dict(
        queries_df.select("search", array_distinct(_tokenise("search"))).collect()
    )


def count_terms(
    df: DataFrame, text_col: str, query_terms: dict[str, list[str]]
) -> DataFrame:
    """Replace `text_col` with its token count (`length`) and query term frequencies (`counts`).

    Rows without tokens are dropped. This is the only pass over the text, and it needs no shuffle.
    """
    vocabulary = sorted({term for terms in query_terms.values() for term in terms})
    counts_sql = "transform(array_distinct(hits), w -> struct(w, size(filter(hits, hit -> hit = w))))"
    passthrough_cols = [name for name in df.columns if name != text_col]
    # Generators stop the optimizer from repeating the tokenization and filter for each reference.
    hits = explode(
        array(F.filter("words", lambda token: token.isin(vocabulary)))
    ).alias("hits")
    return (
        df.select(*passthrough_cols, explode(array(_tokenise(text_col))).alias("words"))
        .select(*passthrough_cols, size("words").alias("length"), hits)
        .filter("length > 0")
        .select(
            *passthrough_cols,
            "length",
            map_from_entries(expr(counts_sql)).alias("counts")
        )
    )


def matches(documents_df: DataFrame, query_terms: dict[str, list[str]]) -> DataFrame:
    """Return the documents containing every term of a `search` query, with their BM25 `score`.

    `documents_df` is the materialized output of `count_terms`. A document is only scored against
    queries whose rarest term it contains, so extra queries add little cost. A query without terms
    matches nothing.
    """
    n_documents, mean_length = documents_df.agg(count("*"), avg("length")).first()
    postings_df = documents_df.select("*", explode(map_keys("counts")).alias("word"))
    doc_frequencies = dict(postings_df.groupBy("word").count().collect())
    idf_odds = {
        term: (n_documents - n + 0.5) / (n + 0.5) for term, n in doc_frequencies.items()
    }
    matchable_queries = [
        (
            query,
            max(terms, key=idf_odds.get),
            [(term, idf_odds[term]) for term in terms],
        )
        for query, terms in query_terms.items()
        if terms and idf_odds.keys() >= set(terms)
    ]
    schema = "search string, word string, terms array<struct<word string, odds double>>"
    queries_df = documents_df.sparkSession.createDataFrame(matchable_queries, schema)

    def add_term_score(acc: Column, term: Column) -> Column:
        tf = col("counts")[term["word"]]
        length_norm = (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * col("length") / lit(mean_length)
        )
        saturated_tf = (SATURATION + 1) * tf / (tf + SATURATION * length_norm)
        return acc + log1p(term["odds"]) * saturated_tf

    # A missing term has a null frequency, which makes the score null.
    score = aggregate("terms", lit(0.0), add_term_score).alias("score")
    scored_df = postings_df.join(broadcast(queries_df), "word").select(
        *documents_df.columns, "search", score
    )
    return scored_df.dropna(subset="score")

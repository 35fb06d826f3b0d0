"""Corpus table schemas and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    struct,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
}

ASCII_SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def valid_text() -> Column:
    """Return text that Python can decode: never null, with invalid UTF-8 replaced."""
    return make_valid_utf8(text_or_empty())


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(f"[^{ASCII_SPACES}]+")).cast("bigint")


def tokenise_text() -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0)


def document_key() -> Column:
    """Return the document join key `doc`, which is never null and sorts by `doc_id`.

    The text hash distinguishes different texts with a null or duplicate id.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning their labels and `text`.

    Rows with a null id or label are excluded. Ids are deduplicated by taking the maximum of each
    label and of the text. The label sample is bounded, so it is broadcast and only the matching
    texts are shuffled.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    valid_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    ).limit(max_rows)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", *label_cols).agg(F.max("text").alias("text"))

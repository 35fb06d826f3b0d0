"""Skew-aware joins of per-document results back to the document rows.

Duplicate rows share a `document_key`, as do copies with a null id. A single hot key can therefore
account for a large share of the corpus, including its text.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from wanderlake.llm.corpus import document_key
from wanderlake.llm.steps import save
from wanderlake.operators.skew import salted_join

# Maximum number of rows per document key that one task may process without salting.
_SMALL_KEY_MAX_ROWS = 1_000

Join = Callable[..., DataFrame]


def make_plain_join(key: str) -> Join:
    """Return a function of (left, right, how="inner") that joins on a non-skewed `key`."""
    return partial(DataFrame.join, on=key)


def make_document_join(docs: DataFrame, key: str = "doc") -> Join:
    """Like `make_plain_join`, but salt hot keys. `key` holds the `document_key` of `docs`.

    A hot key implies a frequent `doc_id`, so skew detection can usually avoid reading the text.
    """

    def find_hot_keys(column: Column) -> DataFrame:
        counts_df = (
            docs.select(column.alias(key)).groupBy(key).agg(count("*").alias("n_rows"))
        )
        return counts_df.filter(col("n_rows") > _SMALL_KEY_MAX_ROWS)

    if find_hot_keys(col("doc_id")).isEmpty():
        return make_plain_join(key)
    hot_keys_df = save(find_hot_keys(document_key()), "hot-documents")
    return partial(salted_join, keys=[key], spread_by=[key], counts=hot_keys_df)

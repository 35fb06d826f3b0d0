"""Fuzzy join on strings within one edit of each other, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def _deletion_variants(df: DataFrame, text_col: str, same: Sequence[str]) -> DataFrame:
    """Hash each distinct string and its single-character deletion variants as `pattern`."""
    index, one = col("cut"), lit(1)
    variant = concat(substr(text_col, one, index), substr(text_col, index + 2))
    # Deleting any character in a run of repeats gives the same variant, so use only the first.
    # The final index deletes nothing and yields the original string.
    is_run_start = (index == 0) | (
        substr(text_col, index, one) != substr(text_col, index + 1, one)
    )
    return (
        df.select(text_col, *same)
        .distinct()
        .withColumn("cut", explode(sequence(lit(0), length(text_col))))
        .filter(is_run_start)
        .select(text_col, *same, xxhash64(variant).alias("pattern"))
    )


def join_within_one_edit(
    left_df: DataFrame,
    left_text: Column,
    right_df: DataFrame,
    right_text: Column,
    same: Sequence[str] = (),
) -> DataFrame:
    """Return distinct row pairs whose strings are at most one edit apart, with their `distance`.

    Such strings become equal after deleting at most one character from each, so joining on
    deletion variants finds every pair. That join carries only the strings; the other columns are
    joined back to the matches. The inputs must share only the columns in `same`, which serve as
    exact join keys.
    """
    output_cols = [*left_df.columns, *right_df.drop(*same).columns]
    left_df = left_df.withColumn("left_text", left_text)
    right_df = right_df.withColumn("right_text", right_text)
    # Force a sort-merge join: Spark underestimates the exploded rows and would broadcast them all.
    right_variants_df = _deletion_variants(right_df, "right_text", same).hint("merge")
    texts_differ = col("left_text") != col("right_text")
    fuzzy_df = (
        _deletion_variants(left_df, "left_text", same)
        .join(right_variants_df, ["pattern", *same])
        .filter(texts_differ & (levenshtein("left_text", "right_text") == 1))
        .join(left_df, ["left_text", *same])
        .join(right_df, ["right_text", *same])
        .select(*output_cols, lit(1).alias("distance"))
    )
    exact_df = left_df.join(
        right_df.withColumnRenamed("right_text", "left_text"), ["left_text", *same]
    )
    return fuzzy_df.union(exact_df.select(*output_cols, lit(0))).distinct()

"""Explode array columns into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, posexplode, posexplode_outer, stack


def numbered(df: DataFrame, keep: Sequence[str], items: Column | str) -> DataFrame:
    """Explode `items` into rows with the `keep` columns, a 1-based `position` and `item`."""
    exploded = df.select(*keep, posexplode(items).alias("index", "item"))
    return exploded.select(*keep, expr("index + 1 AS position"), "item")


def present(df: DataFrame, keep: Sequence[str], items: Column | str) -> DataFrame:
    """Explode like `numbered`, dropping null elements but preserving the original positions."""
    # With a non-outer explode, the optimizer would re-evaluate `items` just to filter empty arrays.
    exploded = df.select(*keep, posexplode_outer(items).alias("index", "item"))
    return exploded.filter("item IS NOT NULL").select(
        *keep, expr("index + 1 AS position"), "item"
    )


def explode_tagged(
    df: DataFrame, keep: Sequence[str], tag_column: str, arrays_by_tag: Mapping
) -> DataFrame:
    """Apply `present` to several array columns in one scan, with each array's tag in `tag_column`."""
    stack_args = [
        arg for tag, column in arrays_by_tag.items() for arg in (lit(tag), column)
    ]
    stacked = df.select(
        *keep, stack(lit(len(arrays_by_tag)), *stack_args).alias(tag_column, "items")
    )
    return present(stacked, [*keep, tag_column], "items")

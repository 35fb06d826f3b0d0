"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or anti join, salting hot keys to distribute their `rows` across tasks.

    The salt is derived from `spread_by` and the input partition ID, which is stable across task
    retries. Including the partition ID distributes even exact duplicates.

    `counts` has one row per key with its row count as `n_rows`, and defaults to `lookup`.
    With P shuffle partitions, only the P most frequent keys can exceed one partition's share of
    the rows, so at most P keys are broadcast, with at most 2P salts in total.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = (
        (lookup if counts is None else counts)
        .select(*keys, "n_rows")
        .orderBy(desc("n_rows"), *keys)
        .limit(n_partitions)
    )
    row_fraction = col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    salts_df = broadcast(
        hot_keys_df.select(*keys, ceil(row_fraction * n_partitions).alias("n_salts"))
    )

    n_salts = coalesce("n_salts", lit(1))
    row_salt = pmod(xxhash64(*spread_by) % n_salts + spark_partition_id(), n_salts)
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    left_df = (
        rows.join(salts_df, list(keys), "left")
        .withColumn("salt", row_salt)
        .drop("n_salts")
    )
    right_df = (
        lookup.join(salts_df, list(keys), "left")
        .withColumn("salt", exploded_salts)
        .drop("n_salts")
    )
    return left_df.join(right_df, [*keys, "salt"], how).drop("salt")

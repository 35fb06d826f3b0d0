"""Compute inserts and upserts against a target table. Rows are never deleted."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

# A confirmed row keeps its values; only its sequence column advances.
INSERTED = "inserted"
UPDATED = "updated"
CONFIRMED = "confirmed"
UNCHANGED = "unchanged"

# Size of the ID range that each batch reserves in a table (about one trillion).
IDS_PER_BATCH = 1 << 40

# IDs are assigned in independent buckets, each a sequence with the same step and its own offset.
# Rows are bucketed by key hash, which avoids skew and numbering the whole table in one task.
_ID_BUCKETS = 1 << 16

# With one ID bucket per partition, this many buckets still leaves about a billion IDs for each.
_MIN_PARTITION_ID_BUCKETS = 1 << 10


@dataclass(frozen=True)
class Stamp:
    """The timestamp and ID offset for a batch's rows. New IDs start after `last_id`."""

    batch_time: datetime
    last_id: int

    @property
    def time(self) -> str:
        """The batch time as a SQL literal."""
        return f"TIMESTAMP_NTZ '{self.batch_time}'"


def assign_ids(df: DataFrame, keys: Sequence[str], stamp: Stamp) -> DataFrame:
    """Add a surrogate `id` and `created_on` to `df`, which must be unique by `keys`.

    The IDs cannot collide and depend only on the keys, so they are stable across retries.
    """
    keys_sql = ", ".join(keys)
    row_index = f"row_number() OVER (PARTITION BY lane ORDER BY {keys_sql}) - 1L"
    return df.selectExpr(
        "*", f"pmod(xxhash64({keys_sql}), {_ID_BUCKETS}) AS lane"
    ).selectExpr(
        f"{stamp.last_id}L + ({row_index}) * {_ID_BUCKETS} + lane + 1 AS id",
        "* EXCEPT (lane)",
        f"{stamp.time} AS created_on",
    )


def assign_ids_by_partition(
    df: DataFrame, keys: Sequence[str], stamp: Stamp, n_parts: int
) -> DataFrame:
    """Like `assign_ids`, with one ID bucket per partition of `repartition(n_parts, keys[0])`.

    `df` must already be partitioned that way. A join with a bucketed table needs the same
    partitioning and sort order, so assigning IDs adds no shuffle or sort. The IDs depend only on
    the keys and `n_parts`.
    """
    # `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
    row_index = f"monotonically_increasing_id() & {(1 << 33) - 1}"
    n_buckets = max(n_parts, _MIN_PARTITION_ID_BUCKETS)
    partition_id = "spark_partition_id()"
    bucket = f"if({partition_id} < {n_buckets}, {partition_id}, raise_error('more partitions than lanes for new ids'))"
    return df.sortWithinPartitions(*keys).selectExpr(
        f"{stamp.last_id}L + ({row_index}) * {n_buckets} + {bucket} + 1 AS id",
        "*",
        f"{stamp.time} AS created_on",
    )


def build_inserts(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], stamp: Stamp
) -> DataFrame:
    """Apply `assign_ids` to source rows missing from the target, reading only the target's keys."""
    return assign_ids(source_df.join(target_df, list(keys), "left_anti"), keys, stamp)


def build_change_set(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    stamp: Stamp,
    updates: Mapping[str, Sequence[str]] | None = None,
    uncompared: Collection[str] = (),
    n_parts: int | None = None,
) -> DataFrame:
    """Return the upserted row for each source key, its `action` and, if updated, the `old` row.

    `source_df` must be unique by `keys`; source-only columns are passed through. A new key is
    inserted with a new `id` and nulls in the columns the source lacks. An existing key keeps its
    `id` and `created_on`. The target is only joined, so a bucketed table is not shuffled.

    `updates` maps a sequence column to the columns it versions; without it, existing rows never
    change. Those columns are overwritten together, including nulls, if they differ and the
    source's sequence value is non-null and no older than the target's. `uncompared` columns are
    excluded from change detection.

    Pass `n_parts` only if `source_df` is partitioned as `assign_ids_by_partition` requires.
    """
    id_args = source_df, keys, stamp
    staged_df = (
        assign_ids_by_partition(*id_args, n_parts) if n_parts else assign_ids(*id_args)
    )
    exprs = {name: f"old.{name}" for name in target_df.columns}
    for name in staged_df.columns:
        exprs[name] = f"if(old IS NULL, new.{name}, {exprs.get(name, f'new.{name}')})"
    is_updated, is_confirmed = "false", "false"
    for sequence_col, update_cols in (updates or {}).items():
        exprs[sequence_col] = f"greatest(old.{sequence_col}, new.{sequence_col})"
        values_match = " AND ".join(
            f"old.{c} <=> new.{c}" for c in update_cols if c not in uncompared
        )
        should_update = (
            f"new.{sequence_col} = {exprs[sequence_col]} AND NOT ({values_match})"
        )
        exprs |= {
            c: f"if(old IS NULL OR {should_update}, new.{c}, old.{c})"
            for c in update_cols
        }
        is_updated += f" OR old IS NOT NULL AND {should_update}"
        is_confirmed += f" OR NOT old.{sequence_col} <=> {exprs[sequence_col]}"
        exprs["updated_on"] = f"if({is_updated}, {stamp.time}, old.updated_on)"
    exprs["action"] = (
        f"CASE WHEN old IS NULL THEN '{INSERTED}' WHEN {is_updated} THEN '{UPDATED}'"
        f" WHEN {is_confirmed} THEN '{CONFIRMED}' ELSE '{UNCHANGED}' END"
    )
    exprs["old"] = f"if({is_updated}, old, NULL)"
    new_df = staged_df.selectExpr(*keys, "struct(*) AS new")
    joined_df = new_df.join(
        target_df.selectExpr(*keys, "struct(*) AS old"), list(keys), "left"
    )
    return joined_df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))

"""Plain Parquet tables whose changes are committed together, one batch at a time.

    <root>/<table>.parquet/[part=<n>/]   current rows only, readable by any Parquet reader
    <root>/_staged/                      staged output of the batch in progress
    <root>/_batches/<number>-<id>.json   commit marker, written once a batch is fully staged
    <root>/_superseded/                  archive of replaced files from other runs or writers

A job cannot safely overwrite its own input, so a batch stages its writes, creates a commit marker,
and then moves the files into their partitions, as Spark's dynamic partition overwrite does for one
table. Only one writer is supported at a time, and the next writer completes any interrupted moves.
"""

import json
import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from wanderlake.session import run_concurrently
from wanderlake.sources.buckets import read_buckets, write_buckets
from wanderlake.sources.files import HadoopFiles, unique_run_name
from wanderlake.sources.scratch import empty_frame

DEFAULT_NUM_PARTITIONS = 8

_SMALL_FILE_BYTES = 8 << 20

# A subset of a table's partitions, or None for the whole table.
PartitionIds = Collection[int] | None


class PartitionLayout(NamedTuple):
    """The SQL expression for `part`, plus the merge key if partitions are buckets sorted by it."""

    part: str
    merge_key: Sequence[str] = ()


def hash_layout(column: str) -> PartitionLayout:
    """Return a layout that hashes `column` into a fixed number of partitions."""
    return PartitionLayout(f"pmod(hash({column}), {{n_parts}})")


def bucketed_layout(*merge_key: str) -> PartitionLayout:
    """Return a bucketed `hash_layout` on the first key column, so joins on it avoid a shuffle.

    That column should have few rows per value.
    """
    return PartitionLayout(hash_layout(merge_key[0]).part, merge_key)


@dataclass(frozen=True)
class Tables:
    """The tables under a root directory and their `counters`, as of `n_batches` committed batches.

    Subclasses declare the `schemas`, the `layouts` of large tables, and metadata columns
    (`bookkeeping`) needed only by later batches. A table is partitioned by its layout, and listed
    in `split`, when a batch first modifies it. As with any Parquet table, a DataFrame read before
    a commit may fail after it.
    """

    schemas: ClassVar[Mapping[str, str]]
    layouts: ClassVar[Mapping[str, PartitionLayout]] = {}
    bookkeeping: ClassVar[Mapping[str, list[str]]] = {}

    spark: SparkSession
    root: str
    present: Collection[str]
    n_batches: int = 0
    n_parts: int = DEFAULT_NUM_PARTITIONS
    split: Collection[str] = ()
    counters: Mapping[str, int] = field(default_factory=dict)
    moves: Mapping[str, Sequence] = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, n_parts: int = DEFAULT_NUM_PARTITIONS
    ) -> Self:
        """Open the tables in their current state. `n_parts` is ignored after the first commit."""
        fs, root, state = HadoopFiles(spark), str(root), {"n_parts": n_parts}
        if markers := fs.names(f"{root}/_batches", "[0-9]*.json"):
            state = json.loads(fs.read_text(f"{root}/_batches/{markers[-1]}"))
        existing_tables = {
            name.removesuffix(".parquet") for name in fs.names(root, "*.parquet")
        }
        return cls(spark, root, existing_tables & set(cls.schemas), **state)

    def settled(self) -> Self:
        """Complete the last batch's pending file moves and reopen the tables for writing."""
        latest = self.open(self.spark, self.root, self.n_parts)
        fs = HadoopFiles(self.spark)
        attempts = fs.names(f"{self.root}/_staged", f"{latest.n_batches:010}-*")
        if not attempts:
            return latest
        archive_dir = (
            f"{self.root}/_superseded/{latest.n_batches:010}-{unique_run_name()}"
        )
        run_concurrently(
            self.spark, lambda table: latest._move_in(table, archive_dir), latest.moves
        )
        for attempt in attempts:
            fs.retire(f"{self.root}/_staged/{attempt}", f"{archive_dir}/{attempt}")
        return self.open(self.spark, self.root)

    def compacted(self, max_files: int = 16) -> Self:
        """Compact partitions that have more than `max_files` files of small average size."""
        tables = self.settled()
        fs = HadoopFiles(self.spark)
        batch = Batch(tables, f"compact-{uuid4().hex[:8]}")

        def compact_table(table: str) -> None:
            path = tables.path(table)
            fragmented_dirs = [
                part_dir
                for part_dir, n_files in Counter(
                    part_dir for part_dir, _ in _list_data_files(fs, path)
                ).items()
                if n_files > max_files
                and fs.n_bytes(f"{path}/{part_dir}") < n_files * _SMALL_FILE_BYTES
            ]
            if fragmented_dirs:
                is_partitioned = table in tables.split
                parts = (
                    [int(part_dir.strip("part=/")) for part_dir in fragmented_dirs]
                    if is_partitioned
                    else None
                )
                df = tables.read_for_update(table, parts)
                batch.replace(
                    table, df if is_partitioned else df.hint("rebalance"), parts
                )

        run_concurrently(self.spark, compact_table, tables.present)
        return batch.publish()

    def has_taken(self, batch_id: str) -> bool:
        """Return whether a batch with this ID has been committed."""
        return bool(
            HadoopFiles(self.spark).names(
                f"{self.root}/_batches", f"{'?' * 10}-{batch_id}.json"
            )
        )

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def part(self, table: str) -> Column:
        """Return the partition ID expression, which is always 0 for a table without a layout."""
        partition_expr = self.layouts.get(table, PartitionLayout("0")).part
        return expr(partition_expr.format(n_parts=self.n_parts)).alias("part")

    def parts_of(self, table: str, df: DataFrame) -> set[int]:
        """Return the IDs of the table partitions that the rows of `df` belong to."""
        return {row.part for row in df.select(self.part(table)).distinct().collect()}

    def read(self, table: str, parts: PartitionIds = None) -> DataFrame:
        """Read a table, pruned to `parts` if it is partitioned."""
        return self._scan(table, self.schemas[table], parts)

    def read_for_update(self, table: str, parts: PartitionIds = None) -> DataFrame:
        """Like `read`, but include metadata columns and use a bucketed scan where available."""
        return self._scan(table, self.written_schema(table), parts, by_bucket=True)

    def written_schema(self, table: str) -> str:
        return ", ".join([self.schemas[table], *self.bookkeeping.get(table, ())])

    def _scan(
        self, table: str, schema: str, parts: PartitionIds, by_bucket: bool = False
    ) -> DataFrame:
        if table not in self.present or (parts is not None and not parts):
            return empty_frame(self.spark, schema)
        if table not in self.split:
            return self.spark.read.schema(schema).parquet(self.path(table)).drop("part")
        schema = f"{schema}, part int"
        merge_key = self.layouts[table].merge_key
        if by_bucket and merge_key:
            df = read_buckets(
                self.spark, self.path(table), schema, merge_key, self.n_parts
            )
        else:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        if parts is not None:
            df = df.filter(f"part IN ({', '.join(map(str, sorted(parts)))})")
        return df.drop("part")

    def _move_in(self, table: str, archive_dir: str) -> None:
        """Move a table's staged files into place and retire the files they replace. Idempotent."""
        fs = HadoopFiles(self.spark)
        table_path = self.path(table)
        attempt, step, parts = self.moves[table]
        staging_dir = f"{self.root}/_staged/{attempt}/{step}"
        prefix = attempt.rpartition("-")[2]
        if fs.is_file(table_path):
            fs.retire(table_path, f"{archive_dir}/{table}.parquet")
        for part_dir, name in _list_data_files(fs, table_path, parts):
            if not name.startswith(prefix):
                fs.retire(
                    f"{table_path}/{part_dir}{name}",
                    f"{archive_dir}/{table}.parquet/{part_dir}{name}",
                )
        for part_dir, name in _list_data_files(fs, staging_dir):
            fs.move(
                f"{staging_dir}/{part_dir}{name}",
                f"{table_path}/{part_dir}{prefix}-{name}",
            )


def _list_data_files(
    fs: HadoopFiles, table_path: str, parts: PartitionIds = None
) -> list[tuple[str, str]]:
    """List the files in `parts` as (partition directory with trailing slash, file name) pairs."""
    if parts is None:
        root_files = [
            name
            for name in fs.names(table_path, "[^_.]*")
            if not name.startswith("part=")
        ]
        relative_paths = [*root_files, *fs.names(table_path, "part=*/[^_.]*")]
    else:
        relative_paths = [
            path
            for part in parts
            for path in fs.names(table_path, f"part={part}/[^_.]*")
        ]
    return [re.fullmatch("(.*/|)(.*)", path).groups() for path in relative_paths]


class Batch:
    """A set of staged writes, at most one per table, invisible to readers until `publish`.

    A batch ID must always identify the same input: a retry with the same ID reuses any output
    that earlier attempts finished staging.
    """

    def __init__(self, before: Tables, batch_id: str):
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(
                f"a batch id holds only letters, digits, '_', '.', '-': {batch_id!r}"
            )
        self.before = before
        self.counters = dict(before.counters)
        self._files = HadoopFiles(before.spark)
        self._name = f"{before.n_batches + 1:010}-{batch_id}"
        self._staging, self._attempt = (
            f"{before.root}/_staged",
            f"{self._name}-{unique_run_name()}",
        )
        self._earlier = self._files.names(
            self._staging, f"{self._name}-{'?' * len(unique_run_name())}"
        )
        self._split, self._moves = set(before.split), {}
        if self._files.names(self._staging, f"{before.n_batches:010}-*"):
            raise RuntimeError(
                f"the last batch of {before.root} is unfinished; see `settled`"
            )

    def stage(self, step: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result once. It is readable until the batch is committed."""
        attempt = self._finished(step)
        if not attempt:
            df.write.parquet(f"{self._staging}/{self._attempt}/{step}")
        staging_dir = f"{self._staging}/{attempt or self._attempt}/{step}"
        return self.before.spark.read.schema(df.schema).parquet(staging_dir)

    def replace(self, table: str, df: DataFrame, parts: PartitionIds = None) -> None:
        """Overwrite `parts` (default: all) with `df`. Rows for other partitions are appended."""
        if parts is not None and not self._can_grow(table):
            in_other_partitions = ~self.before.part(table).isin(list(parts))
            df = self._with_stored(table, df, in_other_partitions)
        self._replace(table, df, parts if self._can_grow(table) else None)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df`, avoiding a table rewrite where possible, and return the staged rows."""
        step = f"{table}-added"
        attempt = self._write(table, step, df)
        staging_dir = f"{self._staging}/{attempt}/{step}"
        staged_df = self.before.spark.read.schema(
            self.before.written_schema(table)
        ).parquet(staging_dir)
        has_rows = (
            "part" in staged_df.columns
            if table in self.before.layouts
            else not staged_df.isEmpty()
        )
        staged_df = staged_df.drop("part")
        if has_rows and self._can_grow(table):
            self._moves[table] = attempt, step, []
        elif has_rows and self.before.read(table).isEmpty():
            self._moves[table] = attempt, step, None
            self._split |= {table} & set(self.before.layouts)
        elif has_rows or table not in self.before.present:
            self._replace(table, self._with_stored(table, staged_df), None)
        return staged_df

    def update(
        self, table: str, df: DataFrame, is_new: Column, identity: str = "id"
    ) -> None:
        """Upsert the staged rows in `df`, matching existing rows on the `identity` column.

        Only partitions with updated rows are rewritten; insert-only partitions just get a new file.
        """
        partition_changes = (
            df.select(self.before.part(table), is_new.alias("is_new"))
            .distinct()
            .collect()
        )
        parts = {row.part for row in partition_changes if not row.is_new}
        if not parts:
            if partition_changes or table not in self.before.present:
                self.append(table, df)
            return
        is_partitioned = table in self.before.split
        bucket_columns = (
            self.before.layouts[table].merge_key[:1] if is_partitioned else ()
        )
        existing_df = self.before.read_for_update(table, parts)
        join_keys = list(dict.fromkeys([*bucket_columns, identity]))
        row_struct = f"struct({', '.join(existing_df.columns)})"
        old_df = existing_df.selectExpr(*join_keys, f"{row_struct} AS old")
        new_df = df.selectExpr(*join_keys, f"{row_struct} AS new")
        merged_df = (
            old_df.join(new_df, join_keys, "full")
            .selectExpr("coalesce(new, old) AS row")
            .select("row.*")
        )
        self._replace(
            table,
            merged_df,
            parts if is_partitioned else None,
            is_by_part=bool(bucket_columns),
        )

    def publish(self) -> Tables:
        """Commit all staged writes. Raises `FileExistsError` if another batch committed first."""
        before = self.before
        markers_dir = f"{self.before.root}/_batches"
        if self._files.names(markers_dir, f"{self._name[:10]}-*"):
            raise FileExistsError(f"batch {before.n_batches + 1} of {before.root}")
        state = {
            "n_batches": before.n_batches + 1,
            "n_parts": before.n_parts,
            "split": sorted(self._split),
            "counters": self.counters,
            "moves": self._moves,
        }
        self._files.create_text(f"{markers_dir}/{self._name}.json", json.dumps(state))
        return before.settled()

    def _can_grow(self, table: str) -> bool:
        """Return whether files can be appended to the table in its current layout."""
        if table in self.before.layouts:
            return table in self.before.split
        return table in self.before.present and not self._files.is_file(
            self.before.path(table)
        )

    def _with_stored(
        self, table: str, df: DataFrame, condition: Column | str = "true"
    ) -> DataFrame:
        existing_df = self.before.read_for_update(table).filter(condition)
        return existing_df.unionByName(df, allowMissingColumns=True)

    def _replace(
        self, table: str, df: DataFrame, parts: PartitionIds, is_by_part: bool = False
    ) -> None:
        attempt = self._write(table, table, df, is_by_part)
        step = table
        if parts is None and table in self.before.layouts:
            self._split.add(table)
            if not self._files.names(f"{self._staging}/{attempt}/{step}", "part=*"):
                # An empty write creates no partitions, but readers need a file with the schema.
                self._split.discard(table)
                step = f"{table}-empty"
                self.stage(
                    step,
                    empty_frame(self.before.spark, self.before.written_schema(table)),
                )
                attempt = self._finished(step) or self._attempt
        self._moves[table] = attempt, step, None if parts is None else sorted(parts)

    def _finished(self, step: str) -> str | None:
        """Return an earlier attempt that completed `step`, or None."""
        markers = {
            attempt: f"{self._staging}/{attempt}/{step}/_SUCCESS"
            for attempt in self._earlier
        }
        return next(
            (attempt for attempt, path in markers.items() if self._files.exists(path)),
            None,
        )

    def _write(
        self, table: str, step: str, df: DataFrame, is_by_part: bool = False
    ) -> str:
        """Stage `df` with the table's schema and layout, and return the attempt that wrote it."""
        if attempt := self._finished(step):
            return attempt
        staging_dir = f"{self._staging}/{self._attempt}/{step}"
        layout = self.before.layouts.get(table)
        empty_df = empty_frame(self.before.spark, self.before.written_schema(table))
        df = empty_df.unionByName(df, allowMissingColumns=True).selectExpr(
            *empty_df.columns
        )
        if layout:
            df = df.select("*", self.before.part(table))
            df = df if is_by_part else df.hint("rebalance", "part")
        if layout and layout.merge_key:
            write_buckets(df, staging_dir, layout.merge_key, self.before.n_parts)
        else:
            df.write.parquet(staging_dir, partitionBy="part" if layout else None)
        return self._attempt

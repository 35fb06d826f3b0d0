"""Compare shard assignments with the optimum computed by dynamic programming."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.llm.samples import (
    edge_case_rows,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_folder, collect_tuples
from wanderlake.llm import queries
from wanderlake.llm.sharding import shard_documents, write_shards


def min_shard_capacity(texts: list[str | None], n_shards: int, overhead: int) -> int:
    group_sizes = Counter()
    for data in ((text or "").encode() for text in texts):
        group_sizes[hashlib.sha256(data).digest()] += len(data) + overhead
    offsets = np.cumsum([0, *(size for _, size in sorted(group_sizes.items()))])
    capacities = offsets
    for _ in range(1, n_shards):
        capacities = [
            np.maximum(capacities[: n + 1], end - offsets[: n + 1]).min()
            for n, end in enumerate(offsets)
        ]
        capacities = np.array(capacities)
    return capacities[-1]


def assert_optimal(assignments: list[tuple], n_shards: int, overhead: int) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for text, size, shard, slot in assignments:
        assert size == len((text or "").encode()) + overhead
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_text[text or ""].add(shard)
    assert max(shard_sizes.values()) == min_shard_capacity(
        [row[0] for row in assignments], n_shards, overhead
    )
    assert sorted(shard_sizes) == list(range(min(n_shards, len(shards_by_text))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def collect_shard_assignments(docs, *args) -> list[tuple]:
    return (
        shard_documents(docs, *args).select("text", "size", "shard", "slot").collect()
    )


@pytest.mark.parametrize("boundaries_per_step", [16, 50_000])
def test_capacity_is_optimal_regardless_of_boundaries_per_step(
    spark, many_partitions, boundaries_per_step
):
    rng = Random(1)
    rows = [
        (n, generate_text(n % 350, 1 + n % 350 * 7 % 90))
        for n in rng.sample(range(900), 500)
    ]
    assert_optimal(
        collect_shard_assignments(table(spark, rows), 7, 16, boundaries_per_step), 7, 16
    )


def test_isolates_hot_key_without_leaving_empty_shards(spark, many_partitions):
    rows = [(n, generate_text(0 if n % 3 == 0 else n, 20)) for n in range(450)]
    assert_optimal(collect_shard_assignments(table(spark, rows), 12, 16, 16), 12, 16)


def test_handles_edge_cases_fewer_groups_than_shards_and_conflicting_columns(
    spark, tmp_path
):
    sharded_df = shard_documents(
        with_conflicting_columns(table(spark, edge_case_rows())), 40, 16
    )
    assert_optimal(sharded_df.select("text", "size", "shard", "slot").collect(), 40, 16)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "position"
    )
    assert_same_rows(written_df, [(*row, "extra") for row in edge_case_rows()])


def test_manifest_has_same_assignments_without_materialising_text(spark):
    docs = with_conflicting_columns(table(spark, edge_case_rows()))
    manifest_df = shard_documents(docs, 4, 16, columns=["doc_id"])
    assert manifest_df.columns == ["doc_id", "size", "shard", "slot"]
    assert_same_rows(
        manifest_df,
        collect_tuples(shard_documents(docs, 4, 16).select(manifest_df.columns)),
    )
    assert (
        "text"
        not in spark.read.parquet(*manifest_df.inputFiles()).schema.simpleString()
    )


def test_empty_table_has_no_shards(spark):
    assert collect_shard_assignments(table(spark, []), 4) == []


def test_sample_manifest_has_correct_checksums_and_optimal_shards(spark):
    texts = dict(sample_rows(sample_folder("sf0.01"), "documents", "doc_id", "text"))
    rows = queries.shard_manifest(spark, sample_folder("sf0.01")).collect()
    assert {r.doc_id: r.text_crc32 for r in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    assert_optimal([(texts[r.doc_id], r.size, r.shard, r.slot) for r in rows], 40, 16)


def test_hot_key_leaves_other_shards_balanced(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "lpad(if(id % 5 = 0, 0, id), 9) AS text"
    )
    counts_df = shard_documents(docs, 40).groupBy("shard").count()
    *other_counts, hot_count = sorted(n_rows for _, n_rows in collect_tuples(counts_df))
    assert (hot_count, len(other_counts)) == (6_000, 39) and other_counts[
        -1
    ] - other_counts[0] <= 1


@pytest.mark.parametrize("n_shards", [1, 3, 9])
def test_handles_oversized_and_zero_size_groups(spark, n_shards):
    sizes = [5_000, 900, 0, 300, *([7] * 40 if n_shards != 3 else [])]
    rows = [(n, f"{n:{size}}"[:size]) for n, size in enumerate(sizes)]
    assert_optimal(
        collect_shard_assignments(table(spark, rows), n_shards, 0, 4), n_shards, 0
    )


def test_interleaving_separates_duplicates_within_a_shard(spark):
    docs = table(spark, [(n, generate_text(n, 9)) for n in range(200)] * 3)
    sharded_df = shard_documents(docs, 4, interleaved=True).select(
        "text", "size", "shard", "slot"
    )
    rows = sorted(collect_tuples(sharded_df))
    assert_optimal(rows, 4, 0)
    assert min(b[3] - a[3] for a, b in pairwise(rows) if a[0] == b[0]) > 20

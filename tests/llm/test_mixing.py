"""Tests that mixing targets match iterative redistribution and that samples meet those targets."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tests.llm import samples
from tests.llm.samples import (
    edge_case_rows,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from wanderlake.llm import mixing, queries

COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


def n_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((5, 2, 1))))
    capped_targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = [source for source in targets if targets[source] > 3 * sizes[source]]
        if not over_cap:
            return targets | capped_targets
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_mix_meets_source_targets_without_python_udfs(spark, data_dir):
    first_execution_id = samples.next_execution_id(spark)
    mixed = {row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()}
    samples.assert_no_python_udfs(spark, first_execution_id)

    by_source = defaultdict(list)
    for doc_id, text, source in sample_rows(data_dir, "documents", *COLUMNS):
        assert mixed[doc_id].size == n_words(text)
        by_source[source].append(mixed[doc_id])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows, n_epochs = by_source[source], target // sizes[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            r.taken in (n_epochs * r.size, min(n_epochs + 1, 3) * r.size) for r in rows
        )


def test_redistributes_excess_from_capped_sources_deterministically(
    spark, many_partitions, monkeypatch
):
    counts = {"a": 2, "b": 40, "c": 300, "é": 70, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = table(
        spark,
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        **COLUMNS,
    )
    config = mixing.MixConfig(mixing.cyclic_weights(docs, (5, 2, 1)))
    plan = mixing.plan_mix(docs, config).collect()

    expected = expected_targets(
        {source: 10 * count for source, count in counts.items()}
    )
    assert expected["a"] == 60 and expected["é"] == 2_100
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    for source, target in expected.items():
        assert (
            abs(sum(10 * row.n_copies for row in plan if row.source == source) - target)
            <= 5
        )

    monkeypatch.setattr(mixing, "_BROADCAST_BYTES", 0)
    mixed = mixing.mix_documents(docs.repartition(7), config)
    assert_same_rows(mixed, [row[:3] for row in plan for _ in range(row.n_copies)])


def test_higher_quality_increases_sampling_probability(spark):
    docs = spark.range(4_000).selectExpr(
        "id AS doc_id", "'web' AS source", "1 + id % 2 * 8 AS q"
    )
    weights = mixing.cyclic_weights(docs, [1])
    config = mixing.MixConfig(weights, budget=0.05, size=lit(1), quality=col("q"))
    counts_by_quality = Counter(
        row.q for row in mixing.mix_documents(docs, config).collect()
    )
    assert counts_by_quality.total() == 200
    assert 165 <= counts_by_quality[9] <= 192


@pytest.mark.parametrize("budget", [0.3, 1.5])
def test_tied_rows_are_sampled_only_up_to_target(spark, many_partitions, budget):
    duplicate_rows = [(7, generate_text(7, 10), "repeated")] * 200
    null_id_rows = [(None, generate_text(n, 10), None) for n in range(200)]
    unique_rows = [(n, generate_text(n, 10), "ordinary") for n in range(100, 300)]
    docs = with_conflicting_columns(
        table(spark, duplicate_rows + null_id_rows + unique_rows, **COLUMNS)
    )
    config = mixing.MixConfig(mixing.cyclic_weights(docs, [1]), budget)
    mixed = mixing.mix_documents(docs, config).collect()
    assert list(Counter(row.source for row in mixed).values()) == [200 * budget] * 3
    assert_same_rows(
        mixing.mix_documents(docs.repartition(7), config), map(tuple, mixed)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (*row, source)
        for row, source in zip(edge_case_rows(), cycle(["a", "a", None, "a"]))
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, (1, "", "void"), (2, "w", "unlisted")], **COLUMNS)
    )
    weights = mixing.cyclic_weights(docs, [1]).filter(
        "source IS DISTINCT FROM 'unlisted'"
    )
    plan = mixing.plan_mix(docs, mixing.MixConfig(weights)).collect()
    assert [row.key for row in plan] == ["extra"] * (len(rows) + 2)
    assert all(row.size == n_words(row.text) and 0 <= row.n_copies <= 3 for row in plan)
    assert {
        (r.target, r.n_copies) for r in plan if r.source in ("void", "unlisted")
    } == {(0, 0)}


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], **COLUMNS)
    assert (
        collect_tuples(
            mixing.mix_documents(
                docs, mixing.MixConfig(mixing.cyclic_weights(docs, [1]))
            )
        )
        == []
    )


def test_sample_matches_sorting_each_source_by_sampling_key(spark):
    def compute_sampling_key(doc_id: int) -> float:
        seed = xxh64_intdigest((0).to_bytes(4), 42)
        bits = xxh64_intdigest(doc_id.to_bytes(8, "little"), seed) >> 12
        return -math.log((bits + 0.5) / 2**52) / (1 + doc_id % 4)

    rows = [(n, generate_text(n, 1 + n * 7 % 40), "abbcccc"[n % 7]) for n in range(400)]
    sizes = {doc_id: n_words(text) for doc_id, text, _ in rows}
    ids_by_source = {
        source: [n for n, _, doc_source in rows if doc_source == source]
        for source in "abc"
    }
    totals = {source: sum(map(sizes.get, ids)) for source, ids in ids_by_source.items()}
    expected = []
    for source, target in expected_targets(totals).items():
        n_epochs, remaining = divmod(target, totals[source])
        for doc_id in sorted(ids_by_source[source], key=compute_sampling_key):
            expected.append((doc_id, int(n_epochs) + (sizes[doc_id] / 2 < remaining)))
            remaining -= sizes[doc_id]

    docs = table(spark, rows, **COLUMNS)
    config = mixing.MixConfig(
        mixing.cyclic_weights(docs, (5, 2, 1)), quality=1 + col("doc_id") % 4
    )
    assert_same_rows(
        mixing.plan_mix(docs, config).select("doc_id", "n_copies"), expected
    )

"""End-to-end tests of the pipeline stages on a synthetic corpus with known defects."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import (
    arrow_table,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from wanderlake.llm.corpus import read_table
from wanderlake.llm.steps import save

ID, TEXT = pa.int64(), pa.string()
QUESTION = generate_text(5_000, 25)
CLEAN = range(120)
JUNK = range(200, 240)
COPIES = range(300, 304)
LEAK = 400


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    texts = [(n, generate_text(n, 2_000 if n == 1 else 60 + n)) for n in CLEAN]
    # Synthetic text, deliberately corrupted for the test.
    texts += [(n, generate_text(n).replace(" ", "### ")) for n in JUNK]
    texts += [(n, generate_text(1, 2_000) + " " * (n % 2)) for n in COPIES]
    texts += [(LEAK, f"{generate_text(LEAK)} {QUESTION}"), *edge_case_rows()]
    sources = ["a", "b", "c", "c", "c", None]
    docs = [
        (*row, None, sources[n % 6], len(row[1] or "")) for n, row in enumerate(texts)
    ]
    labels = [(n, int(n in CLEAN), 0) for n in (*CLEAN[:80], *JUNK[:30])]
    tables = {
        "documents": arrow_table(
            docs, doc_id=ID, text=TEXT, lang=TEXT, source=TEXT, n_chars=ID
        ),
        "labels": arrow_table(labels, doc_id=ID, quality=ID, toxic=ID),
        "benchmark": arrow_table([(0, QUESTION)], item_id=ID, text=TEXT),
    }
    for name, pa_table in tables.items():
        pq.write_table(pa_table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs, ids_by_stage = read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = save(stage(spark, with_conflicting_columns(docs), corpus_dir), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.filter("doc_id BETWEEN 0 AND 999").collect()
        )
        added_columns = ["size", "shard", "slot"] if name == "sharding" else []
        assert docs.columns == [*corpus_pipeline.COLUMNS, *added_columns]

    assert ids_by_stage["quality"] == Counter([*CLEAN, *COPIES, LEAK])
    assert ids_by_stage["near_duplicates"] == Counter([*CLEAN, LEAK])
    assert ids_by_stage["decontamination"] == Counter(CLEAN)
    assert (
        set(ids_by_stage["mixing"]) <= set(CLEAN)
        and max(ids_by_stage["mixing"].values()) == 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), collect_tuples(docs))


def test_each_stage_handles_empty_table(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").limit(0)
    assert all(
        stage(spark, docs, corpus_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_each_stage_handles_edge_case_rows(spark, corpus_dir):
    def run_stage(stage, *extra_columns: str) -> list[tuple]:
        return collect_tuples(
            stage(spark, docs, corpus_dir).select("doc_id", "text", *extra_columns)
        )

    docs = read_table(spark, corpus_dir, "documents")
    docs = with_conflicting_columns(
        docs.filter("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 999")
    )
    input_counts = Counter(edge_case_rows())
    duplicate_row = (9006, generate_text(9006))

    accepted = Counter(run_stage(corpus_pipeline.filter_quality))
    assert (
        all(accepted[row] in (0, n_rows) for row, n_rows in input_counts.items())
        and accepted[duplicate_row]
    )
    assert accepted[9001, None] == accepted[9002, ""] == accepted[None, None]

    duplicate_counts = Counter(
        [duplicate_row, (9002, ""), edge_case_rows()[2], (None, None)]
    )
    assert (
        Counter(run_stage(corpus_pipeline.deduplicate))
        == input_counts - duplicate_counts
    )
    assert Counter(run_stage(corpus_pipeline.decontaminate)) == input_counts

    # The very long document fills its source's quota, so rows from other sources are upsampled 3x.
    unmixed_counts = Counter(collect_tuples(docs.select("doc_id", "text", "source")))
    mixed_counts = Counter(run_stage(corpus_pipeline.mix, "source"))
    (largest_source,) = (
        source for doc_id, _, source in unmixed_counts if doc_id == 9005
    )
    assert all(
        mixed_counts[row] == 3 * n_rows
        for row, n_rows in unmixed_counts.items()
        if row[2] != largest_source
    )

    assignments = run_stage(corpus_pipeline.shard, "shard", "slot")
    assert Counter(row[:2] for row in assignments) == input_counts
    assert len({row[2:] for row in assignments}) == len(assignments)
    assert len({shard for _, text, shard, _ in assignments if not text}) == 1

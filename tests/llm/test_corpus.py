"""Tests for sampling labelled documents from a corpus."""

import pyarrow as pa

from tests.llm.samples import table
from tests.support import assert_same_rows, collect_tuples
from wanderlake.llm.corpus import sample_labelled_documents


def test_labelled_sample_is_bounded_deterministic_and_skips_nulls(spark):
    docs = table(
        spark, [(n, f"text {n}") for n in range(50)] + [(7, "text 7"), (None, "no id")]
    )
    label_rows = [(n, n % 2) for n in range(5, 500)] + [(None, 1), (3, None), (7, 0)]
    labels = table(spark, label_rows, doc_id=pa.int64(), quality=pa.int64())
    all_rows = collect_tuples(sample_labelled_documents(docs, labels, 1_000, seed=0))
    assert sorted(all_rows) == [(n, n % 2, f"text {n}") for n in range(5, 50)]
    sampled_rows = collect_tuples(sample_labelled_documents(docs, labels, 10, seed=0))
    assert len(sampled_rows) == 10
    assert_same_rows(
        sample_labelled_documents(docs.repartition(5), labels, 10, seed=0), sampled_rows
    )

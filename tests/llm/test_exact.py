"""Tests for the streaming duplicate index against a reference that groups by full text."""

import json
import os
import re
import time
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import length

from tests.llm import samples
from tests.llm.samples import (
    arrow_table,
    edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows
from wanderlake.llm import queries, queries_sql
from wanderlake.llm.exact import DuplicateIndex


def expected_duplicates(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        dedup_key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[dedup_key].append((-len(text or ""), doc_id is None, doc_id))
    ranked = [[doc_id for *_, doc_id in sorted(group)] for group in groups.values()]
    return [
        (doc_id, ids[0], len(ids), n == 0)
        for ids in ranked
        for n, doc_id in enumerate(ids)
    ]


def verdicts(index: DuplicateIndex):
    index.catch_up()
    return index.verdicts().select("doc_id", "keep_id", "group_size", "kept")


def test_matches_reference_sql_without_python_udfs(spark, data_dir):
    first_execution_id = samples.next_execution_id(spark)
    result = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result, data_dir, queries_sql.EXACT_DUPLICATES)
    samples.assert_no_python_udfs(spark, first_execution_id)


def test_state_survives_restart_and_later_row_can_become_canonical(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    index = DuplicateIndex(spark, str(tmp_path / "landing"), str(tmp_path / "index"))
    assert verdicts(index).count() == 0

    first_batch = [(5, "a b"), (6, "ab"), (7, "😀😀"), (8, "a b")]
    second_batch = [(9, "a  b"), (2, "😀😀"), *((n, "hot") for n in range(100, 400))]
    for batch_id, rows in enumerate((first_batch, second_batch)):
        pq.write_table(arrow_table(rows), tmp_path / f"landing/part {batch_id}.parquet")
        assert_same_rows(
            verdicts(index), expected_duplicates(first_batch + second_batch * batch_id)
        )

    conf = json.loads((tmp_path / "index/state/offsets/1").read_text().splitlines()[1])[
        "conf"
    ]
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, many_partitions):
    rows = list(enumerate(["ab", "a b", "cd", "c d", "cd", "ef", "xyz", "xyz", "q"]))
    pq.write_table(arrow_table(rows), tmp_path / "documents.parquet")
    index = DuplicateIndex(
        spark,
        str(tmp_path / "documents.parquet"),
        str(tmp_path / "index"),
        digest=lambda content: length(content).cast("string").cast("binary"),
    )
    assert_same_rows(verdicts(index), expected_duplicates(rows))


def test_handles_edge_cases_and_conflicting_columns(spark, tmp_path):
    with_conflicting_columns(table(spark, edge_case_rows())).write.parquet(
        str(tmp_path / "landing")
    )
    index = DuplicateIndex(spark, str(tmp_path / "landing"), str(tmp_path / "index"))
    assert_same_rows(verdicts(index), expected_duplicates(edge_case_rows()))
    expected = [
        (doc_id, "extra")
        for doc_id, _, _, is_kept in expected_duplicates(edge_case_rows())
        if is_kept
    ]
    assert_same_rows(index.distinct_documents().select("doc_id", "locator"), expected)


def test_ingests_old_files_and_splits_backlog_into_batches(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    index = DuplicateIndex(
        spark, f"{tmp_path}/landing", f"{tmp_path}/index", bytes_per_core=1
    )
    rows = [(1, "ab"), (2, "a b"), (3, "a  b")]
    for file_number, row in enumerate(rows):
        if file_number == 2:
            index.catch_up()
            assert len(list(tmp_path.glob("index/state/commits/[0-9]*"))) == 2
        pq.write_table(arrow_table([row]), tmp_path / f"landing/{file_number}.parquet")
    os.utime(tmp_path / "landing/2.parquet", (0, time.time() - 400 * 86_400))
    assert_same_rows(verdicts(index), expected_duplicates(rows))

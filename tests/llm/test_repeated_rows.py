"""Tests for skewed corpora in which one row, including its id, is duplicated thousands of times."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.llm.samples import generate_text, table, with_conflicting_columns
from tests.support import assert_same_rows
from wanderlake.llm.corpus import document_key
from wanderlake.llm.decontamination import drop_leaks, find_leaks
from wanderlake.llm.lines import deduplicate_lines
from wanderlake.llm.rejoining import make_document_join
from wanderlake.llm.sharding import shard_documents
from wanderlake.llm.substrings import remove_repeated_substrings

N_REPEATS = 2_400
HOT, OTHER, THIRD = (generate_text(seed, 60).replace("\n", " ") for seed in range(3))
REPEATED_LINE_TEXT = f"{HOT}\n{HOT}."
RARE_ROWS = [(None, OTHER), (1, THIRD)]


@pytest.fixture
def docs(spark, many_partitions):
    return with_conflicting_columns(
        table(spark, [(None, REPEATED_LINE_TEXT)] * N_REPEATS + RARE_ROWS).repartition(
            8
        )
    )


def test_join_spreads_hot_key_across_partitions(docs):
    keyed_df = docs.select(document_key(), "text")
    joined_df = make_document_join(docs)(keyed_df.select("doc"), keyed_df.distinct())
    assignments = joined_df.select("text", spark_partition_id()).collect()
    assert Counter(text for text, _ in assignments) == {
        REPEATED_LINE_TEXT: N_REPEATS,
        OTHER: 1,
        THIRD: 1,
    }
    assert max(Counter(assignments).values()) <= N_REPEATS / 2


def test_removes_same_lines_from_every_duplicate(docs):
    unchanged_rows = [(*row, 1, []) for row in RARE_ROWS]
    assert_same_rows(
        deduplicate_lines(docs), [(None, HOT, 2, [1])] * N_REPEATS + unchanged_rows
    )


def test_removes_all_bytes_from_every_duplicate(docs):
    unchanged_rows = [(doc_id, text.encode()) for doc_id, text in RARE_ROWS]
    deduplicated_df = remove_repeated_substrings(docs).select("doc_id", "kept")
    assert_same_rows(deduplicated_df, [(None, b"")] * N_REPEATS + unchanged_rows)


def test_flags_and_drops_every_contaminated_duplicate(spark, docs):
    benchmark_df = table(spark, [(7, HOT)], item_id=pa.int64(), text=pa.string())
    leaks_df = find_leaks(docs, benchmark_df).select("doc_id", "item_ids")
    assert_same_rows(leaks_df, [(None, [7])] * N_REPEATS + [(None, []), (1, [])])
    assert_same_rows(drop_leaks(docs, benchmark_df).select("doc_id", "text"), RARE_ROWS)


def test_duplicates_share_a_shard_but_are_numbered_by_multiple_tasks(docs):
    sharded_df = shard_documents(docs, 3).select(
        "text", "shard", "slot", input_file_name()
    )
    _, shards, slots, files = zip(
        *(row for row in sharded_df.collect() if row.text == REPEATED_LINE_TEXT)
    )
    assert len(set(shards)) == 1 and sorted(slots) == list(range(N_REPEATS))
    assert max(Counter(files).values()) <= N_REPEATS / 2

"""Check BWT merging against a suffix sort, and substring removal against naive window counts."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    edge_case_rows,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_folder, collect_tuples
from wanderlake.llm import bwt, queries
from wanderlake.llm.anchors import anchored_pieces
from wanderlake.llm.substrings import remove_repeated_substrings

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=30).map(bytes), min_size=1
)


def covered_spans(texts: list[bytes], length: int) -> list[list[tuple]]:
    counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                mask[n : n + length] = b"\1" * length
    return [[match.span() for match in re.finditer(b"\1+", mask)] for mask in masks]


def expected_removals(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    results = []
    for (doc_id, _), text, spans in zip(rows, texts, covered_spans(texts, length)):
        remaining = bytearray(text)
        for start, end in reversed(spans):
            del remaining[start:end]
        results.append((doc_id, len(text), spans, bytes(remaining)))
    return results


def collect_removals(docs, *args) -> list[tuple]:
    rows = remove_repeated_substrings(docs, *args).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ]


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_merging_shards_produces_global_bwt_and_lcp_array(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    symbols = [bwt.transform(shard).symbols for shard in shards]
    merged = bwt.merge_transforms(symbols, depth=32)

    expected_bwt = [strings[n][pos - 1] + 1 if pos else 0 for _, n, pos in suffixes]
    assert np.concatenate(symbols)[merged.interleave].tolist() == expected_bwt
    expected_lcp = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert (
        merged.common_prefixes(merged.interleave[:-1], merged.interleave[1:]).tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(STRINGS, st.integers(1, 9))
def test_repeated_spans_cover_repeated_windows(strings, length):
    masks = [bytearray(len(string)) for string in strings]
    for n, start, end in zip(
        *bwt.find_repeated_spans(strings, np.ones(len(strings)), length, 20)
    ):
        masks[n][start:end] = b"\1" * (end - start)
    spans = [[match.span() for match in re.finditer(b"\1+", mask)] for mask in masks]
    assert spans == covered_spans(strings, length)


@settings(deadline=None)
@given(STRINGS, st.integers(1, 6), st.integers(0, 5))
def test_each_window_is_in_one_piece_and_identical_windows_share_an_anchor(
    strings, anchor_length, extra_length
):
    window_size = anchor_length + extra_length
    anchor_by_window = {}
    seen = []
    texts = pa.array([b"sliced off", *strings])[1:]
    for text_indices, (starts, sizes, hashes, *_) in anchored_pieces(
        texts, window_size, anchor_length
    ):
        for n, start, size, anchor in zip(text_indices, starts, sizes, hashes):
            for pos in range(start, start + size - window_size + 1):
                assert (
                    anchor_by_window.setdefault(
                        strings[n][pos : pos + window_size], anchor
                    )
                    == anchor
                )
                seen.append((n, pos))
    assert seen == [
        (n, pos)
        for n, s in enumerate(strings)
        for pos in range(len(s) - window_size + 1)
    ]


@pytest.mark.parametrize("crowd", [2, 2_000])
def test_resplitting_frequent_passage_does_not_change_result(
    spark, many_partitions, crowd
):
    rng, passage = Random(3), generate_text(0, 14)
    padding = ["".join(rng.choices("aé", k=rng.randrange(30))) for _ in range(160)]
    rows = [
        (n, padding[n] + passage[: rng.randrange(20, 70)] + padding[-n])
        for n in range(80)
    ]
    assert_same_rows(
        collect_removals(table(spark, rows), 40, crowd), expected_removals(rows, 40)
    )


def test_handles_edge_cases_overlaps_and_conflicting_columns(spark):
    passage = re.sub("[^a-z]", "", generate_text(1, 200))
    rows = [
        *edge_case_rows(),
        (1, "a" * 200),
        (2, "b" * 201),
        (3, "spam " * 20_000),
        (4, f"<{passage[:199]}>"),
        (5, f"[{passage[:199]}]"),
        (6, f"({passage[300:500]}) and {passage[300:500]}!"),
        (7, passage[300:400]),
        (8, passage[400:500]),
        (9, generate_text(9005, 40_000)[1_000:90_000]),
    ]
    assert_same_rows(
        collect_removals(with_conflicting_columns(table(spark, rows))),
        expected_removals(rows, 200),
    )


def test_returns_no_rows_for_empty_table(spark):
    assert collect_tuples(remove_repeated_substrings(table(spark, []))) == []


def test_matches_brute_force_on_sample_corpus(spark):
    rows = sample_rows(sample_folder("sf0.001"), "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in expected_removals(rows, 200)
    ]
    assert_same_rows(
        queries.repeated_substrings(spark, sample_folder("sf0.001")), expected
    )

"""Compare SimHash fingerprints and connected components with brute-force implementations."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    edge_case_rows,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    sample_folder,
    collect_tuples,
)
from wanderlake.llm import queries
from wanderlake.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicates,
)
from wanderlake.llm.steps import save


def simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [simhash(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], *fields)
        for row, *fields in zip(rows, fingerprints, component_ids, map(len, components))
    ]


def test_matches_brute_force_on_sample_corpus(spark):
    rows = sample_rows(sample_folder("sf0.01"), "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected_components(rows)
    ]
    assert_same_rows(
        queries.simhash_components(spark, sample_folder("sf0.01")), expected
    )


@pytest.mark.parametrize(
    ("max_bits", "bucket_size"), [(0, 256), (2, 256), (2, 4), (3, 16)]
)
def test_finds_all_close_pairs_when_oversized_buckets_are_split(
    spark, max_bits, bucket_size
):
    rng = Random(max_bits)
    bit_masks = [
        1,
        1 << 6,
        1 << 12,
        1 << 42,
        1 << 3,
        1 << 9,
        1 << 21,
        -(1 << 63),
        1 << 50,
    ]
    cluster = {
        0x1234_5678_9ABC_DEF0 ^ sum(rng.sample(bit_masks, n % 6)) for n in range(500)
    }
    fingerprints = sorted(
        cluster | {rng.getrandbits(63) for _ in range(50)} | {0, 3, -1}
    )
    distances = {
        (a, b): ((a ^ b) % 2**64).bit_count() for a, b in combinations(fingerprints, 2)
    }
    expected = {pair for pair, distance in distances.items() if distance <= max_bits}
    fingerprints_df = table(spark, zip(fingerprints), fingerprint=pa.int64())
    assert (
        set(collect_tuples(find_close_pairs(fingerprints_df, max_bits, bucket_size)))
        == expected
    )


def test_handles_edge_cases_skew_and_conflicting_columns(spark, many_partitions):
    base_text = generate_text(0, 2_000)
    rows = [
        *edge_case_rows(),
        (None, base_text),
        *((n, f"{base_text} edit{n % 5}") for n in range(20)),
    ]
    rows.append((77, generate_text(77, 60_000)))
    docs = with_conflicting_columns(table(spark, rows))
    expected = expected_components(rows)
    actual = [(r[0], r[1] % 2**64, *r[2:]) for r in near_duplicates(docs).collect()]
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id, _ in expected
                if component_id == 0
            }
        )
        > 1
    )
    assert_same_rows(actual, expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    # Two unrelated documents have a null id, and two share id 9007.
    expected_ids = [*{component_id for _, _, component_id, _ in expected}, None, 9007]
    assert_same_rows(deduplicated_df.select("doc_id"), zip(expected_ids))


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, many_partitions):
    rows = [(None, generate_text(1))] * 3_000 + [
        (n, generate_text(n)) for n in range(2, 12)
    ]
    deduplicated_df = drop_near_duplicates(save(table(spark, rows), "documents"))
    assert_same_rows(deduplicated_df, set(rows))
    pre_shuffle_plan = get_executed_plan(deduplicated_df).split(
        "Exchange hashpartitioning"
    )[1]
    assert "partial_first(row" in pre_shuffle_plan


def test_returns_no_rows_for_empty_table(spark):
    assert collect_tuples(near_duplicates(table(spark, []))) == []

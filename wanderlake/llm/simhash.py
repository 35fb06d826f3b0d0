"""SimHash near-deduplication with blocking based on the pigeonhole principle.

Fingerprints within Hamming distance k differ in at most k of k + 4 blocks, so they match on at least
four (Manku, Jain and Das Sarma, 2007). Distinct fingerprints are self-joined on every combination of
four blocks, then filtered by Hamming distance. Oversized buckets are never self-joined: their
remaining bits are recursively split into blocks the same way, until all buckets are small.
"""

import json
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from wanderlake.llm.corpus import document_key, text_or_empty, row_struct
from wanderlake.llm.steps import save
from wanderlake.operators.graph import connected_components
from wanderlake.operators.skew import salted_join

_SEED = 42
_MATCHING_BLOCKS = 4
_SHINGLES_PER_STEP = 50_000
_BUCKET_KEYS = ["free", "fixed"]


def fingerprint(shingle_size: int) -> Column:
    """Return the text's 64-bit SimHash as a signed integer.

    The text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles. A text with fewer than `shingle_size` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhashes(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_size) for text in texts), pa.int64()
        )

    return simhashes(text_or_empty().cast("binary"))


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, n, None) for n in range(min(shingle_size, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row.

    Fingerprints within Hamming distance `max_distance` are connected. A component's id is its
    smallest `doc_id` (null if it has none). Texts are hashed in full. Null, empty and blank texts
    share fingerprint 0, which is matched like any other. Duplicate rows are each counted, and empty
    input returns no rows.
    """
    fingerprints_df, components_df = _compute_components(
        docs, shingle_size, max_distance
    )
    return salted_join(fingerprints_df, components_df, ["fingerprint"], ["doc"]).select(
        "doc.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unmodified row per `near_duplicates` component: the one with the smallest id."""
    _, components_df = _compute_components(docs, shingle_size, max_distance)
    canonical_df = components_df.filter("first = keeper").select(
        col("keeper").alias("doc")
    )
    # Duplicates are reduced map-side. Matching the key type exactly lets the join reuse the shuffle.
    join_key = document_key().cast(canonical_df.schema["doc"].dataType).alias("doc")
    distinct_df = docs.select(join_key, row_struct()).dropDuplicates(["doc"])
    return distinct_df.join(canonical_df, "doc", "left_semi").select("row.*")


def _compute_components(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints, and each fingerprint's `first` document and canonical `keeper`."""

    def min_document_key(key_col: str) -> Column:
        return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col))

    fingerprints_df = docs.select(
        document_key(), fingerprint(shingle_size).alias("fingerprint")
    )
    fingerprints_df = save(fingerprints_df, "fingerprints")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        min_document_key("doc").alias("first"), count("*").alias("n_rows")
    )
    distinct_df = save(distinct_df, "distinct-fingerprints")

    nodes_df = distinct_df.select(col("fingerprint").alias("node"))
    labels_df = connected_components(
        nodes_df, find_close_pairs(distinct_df, max_distance)
    )
    labelled_df = distinct_df.join(
        labels_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    labelled_df = save(labelled_df, "labels")
    groups_df = labelled_df.groupBy("label").agg(
        min_document_key("first").alias("keeper"),
        F.sum("n_rows").alias("component_size"),
        count("*").alias("n_rows"),
    )
    groups_df = save(groups_df, "groups")
    components_df = salted_join(
        labelled_df, groups_df.drop("n_rows"), ["label"], ["first"], counts=groups_df
    )
    return fingerprints_df, save(components_df, "components")


def find_close_pairs(
    distinct_df: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return all `source` < `target` pairs of distinct fingerprints within `max_distance` bits.

    A pair may appear more than once. Buckets larger than `max_bucket_size` are split again, which
    affects performance but not the set of pairs.
    """
    is_small = col("n_rows") <= max(max_bucket_size, 1 << max_distance)
    pending_df, masks, pair_dfs = (
        distinct_df.select("fingerprint", lit(-1).alias("free")),
        [-1],
        [],
    )
    while masks:
        submasks = json.dumps(
            {mask: _free_bit_masks(mask, max_distance) for mask in masks}
        )
        submasks = from_json(lit(submasks), "map<string, array<bigint>>")
        keyed_df = pending_df.withColumn(
            "free", explode(submasks[col("free").cast("string")])
        )
        keyed_df = keyed_df.distinct() if pair_dfs else keyed_df
        keyed_df = keyed_df.withColumn("fixed", expr("fingerprint & ~free"))
        sizes_df = keyed_df.groupBy(*_BUCKET_KEYS).agg(count("*").alias("n_rows"))
        sizes_df = save(sizes_df.filter("n_rows > 1"), "bucket-sizes")
        buckets_df = save(
            salted_join(keyed_df, sizes_df, _BUCKET_KEYS, ["fingerprint"]), "buckets"
        )

        small_df = buckets_df.filter(is_small).select(*_BUCKET_KEYS, "fingerprint")
        candidates_df = small_df.toDF(*_BUCKET_KEYS, "source").join(
            small_df.toDF(*_BUCKET_KEYS, "target"), _BUCKET_KEYS
        )
        matches_df = candidates_df.filter(
            f"source < target AND bit_count(source ^ target) <= {max_distance}"
        )
        pair_dfs.append(matches_df.select("source", "target"))

        pending_df = buckets_df.filter(~is_small).select("fingerprint", "free")
        masks = [
            row.free
            for row in sizes_df.filter(~is_small).select("free").distinct().collect()
        ]
    return reduce(DataFrame.union, pair_dfs)


def _free_bit_masks(mask: int, max_distance: int) -> list[int]:
    """Split `mask` into bit blocks and return a signed mask per choice of `max_distance` blocks."""
    bits = [bit for bit in (*(1 << n for n in range(63)), -(1 << 63)) if mask & bit]
    n_blocks = min(max_distance + _MATCHING_BLOCKS, len(bits))
    blocks = [sum(bits[n::n_blocks]) for n in range(n_blocks)]
    return [
        sum(free_blocks)
        for free_blocks in combinations(blocks, min(max_distance, n_blocks))
    ]

"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

The BWT of a full corpus does not fit on one machine, so Spark partitions the suffixes first. Texts
are split into pieces such that identical windows share an anchor (see `anchors`). A piece whose
anchor occurs only once cannot contain a repeat, and identical pieces are reduced to one copy and a
count. The remaining pieces are shuffled by anchor. Each task builds BWTs in shards, merges them
and derives the repeated spans from the common prefixes (see `bwt`).

A skewed anchor with many distinct pieces, such as a boilerplate phrase, is never sent to a single
task: its pieces are split recursively using longer anchors, up to the full window length.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    sort_array,
    struct,
)

from wanderlake.llm import bwt
from wanderlake.llm.anchors import PIECE_FIELDS, anchored_pieces
from wanderlake.llm.corpus import document_key, text_or_empty
from wanderlake.llm.rejoining import Join, make_document_join, make_plain_join
from wanderlake.llm.steps import save
from wanderlake.operators.skew import salted_join

_PIECE_KEYS = ["anchor", "digest"]
_SPAN_SCHEMA = "start bigint, end bigint"
_BUNDLE_BYTES = 110_000
_OUTPUT_BYTES = 4 << 20
_STEPS_PER_BATCH = 64

Batches = Iterable[pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, skew_threshold: int = 2_000
) -> DataFrame:
    """Remove repeated substrings, returning `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of length `min_bytes` that also
    occurs at another position, in the same text or a different one. All occurrences are removed,
    so duplicate texts and duplicate rows lose all their bytes. Spans are maximal, sorted and
    half-open; they may split a character, so `kept` is binary. Nothing is removed from texts that
    are null, empty or shorter than `min_bytes`. Ids may be null, and empty input returns no rows.
    `skew_threshold` is the maximum number of pieces per anchor that one task merges; it affects
    performance only, not the result.
    """
    if not 1 <= min_bytes <= 10_000:
        raise ValueError("min_bytes must be from 1 to 10,000")
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    anchor_lengths = sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 8, min_bytes}
    )
    texts_with_counts = texts.withColumn("n_copies", expr("1L"))
    join = make_document_join(docs, "key")
    spans = _find_repeated_spans(
        texts_with_counts, join, min_bytes, anchor_lengths, skew_threshold
    )
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    texts_with_spans = join(
        texts, save(spans.groupBy("key").agg(sorted_spans), "spans"), how="left"
    )

    rows = texts_with_spans.selectExpr(
        "bigint(key.doc_id) AS doc_id", "data", "spans.start", "spans.end"
    )
    schema = f"doc_id bigint, n_bytes bigint, spans array<struct<{_SPAN_SCHEMA}>>, kept binary"
    return rows.mapInArrow(_remove_spans_from_batches, schema)


def _find_repeated_spans(
    texts: DataFrame,
    join: Join,
    window_size: int,
    anchor_lengths: Sequence[int],
    skew_threshold: int,
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `end`) covering all repeated windows."""
    anchor_length, *remaining_lengths = anchor_lengths
    splits = save(_split_at_anchors(texts, window_size, anchor_length), "cuts")
    anchor_counts = splits.groupBy("anchor").agg(
        F.sum(expr("n_copies * n_anchors")).alias("n_rows")
    )
    shared_anchors = save(anchor_counts.filter("n_rows > 1"), "shared-anchors")
    occurrences = salted_join(
        splits.drop("n_anchors"), shared_anchors, ["anchor"], ["key", "start"]
    )
    occurrences = save(occurrences.drop("n_rows"), "occurrences")
    pieces = save(_deduplicate_pieces(texts, join, occurrences), "pieces")

    pieces_per_anchor = pieces.groupBy("anchor").agg(count("*").alias("n_rows"))
    skewed_anchors = (
        save(pieces_per_anchor.filter(col("n_rows") > skew_threshold), "crowded")
        if remaining_lengths
        else None
    )
    if skewed_anchors is None or skewed_anchors.isEmpty():
        spans = _merge_by_anchor(pieces, window_size)
    else:
        flagged_pieces = salted_join(
            pieces, skewed_anchors, ["anchor"], ["digest"], "left"
        )
        skewed_pieces = flagged_pieces.filter(isnotnull("n_rows")).withColumn(
            "key", struct(*_PIECE_KEYS)
        )
        skewed_pieces = save(
            skewed_pieces.select("key", "data", "n_copies"), "crowded-pieces"
        )
        skewed_spans = _find_repeated_spans(
            skewed_pieces,
            make_plain_join("key"),
            window_size,
            remaining_lengths,
            skew_threshold,
        )
        skewed_spans = skewed_spans.select("key.*", "start", "end")
        spans = _merge_by_anchor(
            flagged_pieces.filter(isnull("n_rows")), window_size
        ).union(skewed_spans)

    piece_spans = save(
        spans.toDF(*_PIECE_KEYS, "inner_start", "inner_end"), "piece-spans"
    )
    counts = pieces.withColumnRenamed("n_copies", "n_rows")
    occurrence_spans = salted_join(
        occurrences, piece_spans, _PIECE_KEYS, ["key", "start"], counts=counts
    )
    return occurrence_spans.selectExpr(
        "key", "start + inner_start AS start", "start + inner_end AS end"
    )


def _split_at_anchors(
    texts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    def split_texts(batches: Batches) -> Batches:
        for batch in batches:
            chunks = anchored_pieces(batch["data"], window_size, anchor_length)
            for chunk_group in batched(chunks, _STEPS_PER_BATCH):
                row_indices = np.concatenate(
                    [row_indices for row_indices, _ in chunk_group]
                )
                fields = np.concatenate([fields for _, fields in chunk_group], axis=1)
                passthrough = batch.select(["key", "n_copies"]).take(row_indices)
                yield pa.record_batch([*passthrough.columns, *fields], column_names)

    column_names = [
        "key",
        "n_copies",
        *(field.split()[0] for field in PIECE_FIELDS.split(", ")),
    ]
    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        split_texts, f"key {key_type}, n_copies bigint, {PIECE_FIELDS}"
    )


def _deduplicate_pieces(
    texts: DataFrame, join: Join, occurrences: DataFrame
) -> DataFrame:
    """Return one row per distinct piece, with `n_copies` and the `data` of its first occurrence."""

    def extract_pieces(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            splits = pa.RecordBatch.from_struct_array(batch["cuts"].flatten())
            row_indices = batch["cuts"].value_parent_indices().to_numpy()
            data = batch["data"].to_pylist()
            slices = zip(
                row_indices, splits["start"].to_numpy(), splits["size"].to_numpy()
            )
            contents = pa.array(
                [data[i][start : start + size] for i, start, size in slices],
                pa.binary(),
            )
            yield splits.select([*_PIECE_KEYS, "n_copies"]).append_column(
                "data", contents
            )

    first_occurrence = F.min(struct("key", "start", "size")).alias("first")
    pieces = occurrences.groupBy(*_PIECE_KEYS).agg(
        F.sum("n_copies").alias("n_copies"), first_occurrence
    )
    splits = collect_list(struct(*_PIECE_KEYS, "n_copies", "first.start", "first.size"))
    splits_by_text = pieces.groupBy(col("first.key").alias("key")).agg(
        splits.alias("cuts")
    )
    source_texts = join(texts.select("key", "data"), splits_by_text).dropDuplicates(
        ["key"]
    )
    schema = "anchor bigint, digest bigint, n_copies bigint, data binary"
    return source_texts.select("data", "cuts").mapInArrow(extract_pieces, schema)


def _merge_by_anchor(pieces: DataFrame, window_size: int) -> DataFrame:
    """Partition by anchor and find each piece's repeated spans from its bundle's merged BWTs."""

    def find_spans(batches: Batches) -> Batches:
        for bundle in _bundle_by_anchor(batches):
            anchors, digests, n_copies, data = zip(*bundle)
            piece_indices, starts, ends = bwt.find_repeated_spans(
                data, np.array(n_copies), window_size
            )
            columns = [
                np.array(anchors)[piece_indices],
                np.array(digests)[piece_indices],
                starts,
                ends,
            ]
            yield pa.record_batch(columns, [*_PIECE_KEYS, "start", "end"])

    partitioned = pieces.select(*_PIECE_KEYS, "n_copies", "data").repartition("anchor")
    schema = f"anchor bigint, digest bigint, {_SPAN_SCHEMA}"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(find_spans, schema)


def _bundle_by_anchor(batches: Batches) -> Iterator[list[tuple]]:
    """Group anchor-sorted rows into lists of about `_BUNDLE_BYTES`, never splitting an anchor."""
    batch_columns = (
        [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns] for b in batches
    )
    rows = (row for columns in batch_columns for row in zip(*columns))
    bundle, n_bytes = [], 0
    for _, anchor_rows in groupby(rows, itemgetter(0)):
        for row in anchor_rows:
            bundle.append(row)
            n_bytes += len(row[-1])
        if n_bytes >= _BUNDLE_BYTES:
            yield bundle
            bundle, n_bytes = [], 0
    if bundle:
        yield bundle


def _remove_spans_from_batches(batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in _split_batches(batches):
        columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("data", "start", "end")
        )
        sizes, spans, remaining_bytes = zip(*map(_remove_spans, *columns))
        results = map(
            pa.array,
            (sizes, spans, remaining_bytes),
            (pa.int64(), spans_type, pa.binary()),
        )
        yield pa.record_batch(
            [batch["doc_id"], *results], ["doc_id", "n_bytes", "spans", "kept"]
        )


def _remove_spans(
    data: bytes, starts: np.ndarray | None, ends: np.ndarray | None
) -> tuple:
    """Return the size of `data`, the merged spans and the remaining bytes. Spans must be sorted."""
    if starts is None:
        return len(data), [], data
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    remaining_bytes = b"".join(
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )
    return len(data), list(zip(starts, ends)), remaining_bytes


def _split_batches(batches: Batches) -> Batches:
    """Slice batches to about `_OUTPUT_BYTES` each, to bound the size of downstream copies."""
    for batch in batches:
        n_rows = max(1, batch.num_rows * _OUTPUT_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, n_rows):
            yield batch.slice(start, n_rows)

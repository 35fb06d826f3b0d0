"""Benchmark decontamination by template canonicalisation.

Documents and benchmark items are encoded as templates (see `templates`), and their token windows
are joined by hash. Matches at the same offset between a document and an item form a passage, which
counts only if its slots are consistent: each item value maps to a single passage value, and distinct
names stay distinct. This detects a question even with substituted names, numbers and units.
Pronouns are exempt, because 'her' can map to both 'him' and 'his'.

A size-bounded Bloom filter drops nearly all non-matching windows during the scan.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    every,
    expr,
    length,
    lit,
    regexp_count,
    sort_array,
    struct,
    xxhash64,
)

from wanderlake.llm import templates
from wanderlake.llm.corpus import document_key, text_or_empty, row_struct
from wanderlake.llm.rejoining import make_document_join
from wanderlake.llm.steps import save
from wanderlake.operators.skew import salted_join

_WINDOW_FIELDS = ("window", "reading", "position", "n_tokens")
_BITS_PER_WINDOW = 128
_MAX_FILTER_BITS = 1 << 28
# Bit offsets into the window hash from which each Bloom filter probe takes its index.
_PROBE_SHIFTS = (36, 22, 8)

WindowFilter = Callable[[templates.TemplateEncoding, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item has leaked if consistent windows cover `min_tokens` of its tokens, or all of them. An
    item shorter than `window` forms a single window. A passage with fewer than `min_fixed` fixed
    (non-placeholder) tokens is too generic to count unless it covers the whole item. Even then, the
    template needs one fixed token and `min_fixed` tokens other than name placeholders. An item with
    fewer than `min_fixed` tokens must match the entire document. In scripts without spaces, each
    character is a token and the threshold is twice `min_tokens`.
    """

    window: int = 8
    min_tokens: int = 13
    min_fixed: int = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Check each document for contamination by `benchmark`, which has `item_id` and `text` columns.

    Returns `doc_id`, `contaminated`, the leaked `item_ids`, `coverage` and `reparameterised` per row.
    `coverage` is the largest fraction of an item found in the document. `reparameterised` is true if
    an item has higher coverage with substituted slot values than with its original ones.

    Case, whitespace and punctuation are ignored, and texts are not truncated. Null and empty texts
    match nothing, ids may be null, and duplicate rows get the same result. An empty benchmark flags
    no rows, and empty input yields no rows.
    """
    leaks = _find_contaminated_docs(docs, benchmark, rule)
    join = make_document_join(docs)
    return join(docs.select(document_key()), leaks, how="left").selectExpr(
        "doc.doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, leaving the rest unchanged."""
    leaks = _find_contaminated_docs(docs, benchmark, rule).select("doc")
    join = make_document_join(docs)
    return join(
        docs.select(document_key(), row_struct()), leaks, how="left_anti"
    ).select("row.*")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return one row per contaminated `doc`."""
    item_windows = save(_build_benchmark_windows(benchmark, rule), "item-windows")
    texts = docs.select(document_key().alias("key"), "text")
    modes = item_windows.agg(collect_set("reading")).first()[0]
    doc_windows = _extract_windows(
        texts, modes, rule.window, _build_bloom_filter(item_windows)
    )
    doc_windows = doc_windows.selectExpr(
        "key AS doc", "window", "position AS at", "slots AS values"
    )
    doc_windows = save(doc_windows, "document-windows")
    counts = doc_windows.groupBy("window").agg(count("*").alias("n_rows"))
    matches = salted_join(
        doc_windows, item_windows, ["window"], ["doc", "at"], counts=counts
    )

    def union_arrays(array_expr: str) -> str:
        return f"array_distinct(flatten(collect_set({array_expr})))"

    group_cols = ["doc", "key", "reading", "n_tokens"]
    positions = "sequence(position, position + size(slots) - 1)"
    passages = matches.groupBy(
        *group_cols, "seeds_only", col("at") - col("position")
    ).agg(
        expr(union_arrays(positions)).alias("covered"),
        expr(union_arrays(f"filter({positions}, (place, i) -> slots[i] = 0)")).alias(
            "fixed"
        ),
        expr(
            union_arrays("filter(arrays_zip(slots, values), s -> s.slots != 0)")
        ).alias("filled"),
    )
    passages = passages.filter(
        f"size(fixed) >= {rule.min_fixed} OR size(covered) = n_tokens"
    )
    name_slots = f"filter(filled, s -> s.slots & {templates.KIND_BITS} = {templates.NAME}) AS names"
    non_pronoun_slots = f"filter(filled, s -> s.slots & {templates.KIND_BITS} != {templates.PRONOUN}) AS bound"
    consistent_passages = passages.selectExpr(
        "*", name_slots, non_pronoun_slots
    ).filter(
        "size(bound) = size(array_distinct(bound.slots))"
        " AND size(names) = size(array_distinct(names.values))"
    )
    coverage_by_mode = consistent_passages.groupBy(*group_cols).agg(
        expr(f"size({union_arrays('covered')})").alias("n_covered"),
        expr("every(filled.slots = filled.values)").alias("literal"),
    )
    token_threshold = f"{rule.min_tokens} * if(key.is_unspaced, 2, 1)"
    leaked_items = coverage_by_mode.filter(
        f"n_covered >= least(n_tokens, {token_threshold})"
    )
    best_match = expr("max(struct(n_covered / n_tokens AS coverage, literal)) AS best")
    leaks = (
        leaked_items.groupBy("doc", "key")
        .agg(best_match)
        .groupBy("doc")
        .agg(
            sort_array(collect_set("key.item_id")).alias("item_ids"),
            F.max("best.coverage").alias("coverage"),
            (~every("best.literal")).alias("reparameterised"),
        )
    )
    return save(leaks, "leaks")


def _build_benchmark_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Extract the benchmark template windows that are distinctive enough to indicate a leak.

    A seed is a window with at least `min_fixed` fixed tokens. If a template also has non-seed
    windows, its seeds are emitted again as `seeds_only`, so that slot conflicts in the surrounding
    windows cannot hide a leak.
    """

    def select_longest(
        encoding: templates.TemplateEncoding, size: int, hashes: np.ndarray
    ) -> np.ndarray:
        n_tokens = np.bincount(encoding.owners)[encoding.owners[: len(hashes)]]
        return np.flatnonzero(np.minimum(n_tokens, rule.window) == size)

    n_cjk_chars = regexp_count("text", lit(f"[{templates.CJK_RANGES}]"))
    is_unspaced = (2 * n_cjk_chars > length("text")).alias("is_unspaced")
    key = struct("item_id", xxhash64("text").alias("text_hash"), is_unspaced).alias(
        "key"
    )
    texts = benchmark.select(key, "text").distinct()
    n_fixed = "size(filter(slots, slot -> slot = 0))"
    per_template = "(PARTITION BY key, reading)"
    windows = _extract_windows(
        texts, range(len(templates.MASKED_KINDS_BY_MODE)), rule.window, select_longest
    ).selectExpr(
        "*",
        f"{n_fixed} >= {rule.min_fixed} AS is_seed",
        f"size(filter(slots, slot -> slot & {templates.KIND_BITS} = {templates.NAME})) AS n_names",
        f"min(n_tokens) OVER (PARTITION BY key) < {rule.min_fixed} AS is_short",
        f"min({n_fixed}) OVER {per_template} < {rule.min_fixed} AS is_dense",
        f"max({n_fixed}) OVER {per_template} > 0 AS has_words",
    )
    is_distinctive = (
        f"is_seed OR (has_words AND n_tokens - n_names >= {rule.min_fixed})"
    )
    is_too_short = f"n_tokens < {rule.min_fixed}"
    candidates = windows.filter(
        f"if(reading = {templates.WHOLE_TEXT_MODE}, {is_too_short}, {is_distinctive})"
    )
    # Termwise mode is only needed for items that are too short once token runs are merged.
    selected = candidates.filter(f"reading != {templates.TERMWISE_MODE} OR is_short")
    seeds_only = "explode(if(is_seed AND is_dense, array(false, true), array(false))) AS seeds_only"
    return selected.selectExpr("key", *_WINDOW_FIELDS, "slots", seeds_only)


def _build_bloom_filter(item_windows: DataFrame) -> WindowFilter:
    """Broadcast a Bloom filter of `item_windows` and return a function that selects possible matches.

    The filter is capped at 32 MB. A larger benchmark only sends more false positives to the join.
    """
    n_windows, sizes = item_windows.agg(
        count("*"), collect_set(F.size("slots"))
    ).first()
    n_bits = min(
        1 << ((n_windows + 1) * _BITS_PER_WINDOW).bit_length(), _MAX_FILTER_BITS
    )
    bit_indices = ", ".join(
        f"shiftrightunsigned(window, {shift}) % {n_bits}" for shift in _PROBE_SHIFTS
    )
    bitmasks = item_windows.selectExpr(f"explode(array({bit_indices})) AS address")
    bitmasks = bitmasks.groupBy(expr("address div 64 AS cell"))
    bitmasks = bitmasks.agg(
        expr("bit_or(shiftleft(1L, int(address % 64))) AS bits")
    ).toArrow()
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    broadcast_bitset = item_windows.sparkSession.sparkContext.broadcast(bitset)

    def probe_filter(
        _: templates.TemplateEncoding, size: int, hashes: np.ndarray
    ) -> np.ndarray:
        starts = np.arange(len(hashes) if size in sizes else 0)
        for shift in _PROBE_SHIFTS:
            bit_index = (hashes[starts] >> np.uint64(shift)).view(np.int64) & (
                n_bits - 1
            )
            starts = starts[
                broadcast_bitset.value[bit_index >> 6] >> (bit_index & 63) & 1 == 1
            ]
        return starts

    return probe_filter


def _extract_windows(
    texts: DataFrame, modes: Sequence[int], max_size: int, window_filter: WindowFilter
) -> DataFrame:
    """Encode each text in the given `modes` and return the windows that pass `window_filter`.

    Each row has the text's `key`, the `_WINDOW_FIELDS` and `slots`, which holds the value of each
    placeholder in the window and 0 for every other token.
    """

    def build_batches(
        keys: pa.Array, encoding: templates.TemplateEncoding, mode: int
    ) -> Iterator[pa.RecordBatch]:
        for size, hashes in encoding.windows(max_size, mode):
            starts = window_filter(encoding, size, hashes)
            starts = starts[
                encoding.owners[starts] == encoding.owners[starts + size - 1]
            ]
            if mode == templates.WHOLE_TEXT_MODE:
                starts = starts[
                    np.bincount(encoding.owners)[encoding.owners[starts]] == size
                ]
            if not len(starts):
                continue
            row_indices = encoding.owners[starts]
            text_start, text_end = (
                encoding.owners.searchsorted(row_indices, side)
                for side in ("left", "right")
            )
            window_hashes = hashes[starts].view(np.int64)
            mode_ids = np.full(len(starts), mode)
            values = (
                encoding.slots[starts[:, None] + np.arange(size)].view(np.int64).ravel()
            )
            slots = pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, size, np.int32), values
            )
            columns = [
                keys.take(row_indices),
                window_hashes,
                mode_ids,
                starts - text_start,
                text_end - text_start,
                slots,
            ]
            yield pa.record_batch(columns, ["key", *_WINDOW_FIELDS, "slots"])

    def extract_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokeniser = templates.Tokeniser()
        for batch in batches:
            decoded = (text.as_py().decode(errors="replace") for text in batch["text"])
            for row_indices, codes in tokeniser.steps(decoded):
                for mode in modes:
                    yield from build_batches(
                        batch["key"], templates.read(row_indices, codes, mode), mode
                    )

    fields = ", ".join(f"{name} bigint" for name in _WINDOW_FIELDS)
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {fields}, slots array<bigint>"
    binary_texts = texts.select("key", text_or_empty().cast("binary").alias("text"))
    return binary_texts.mapInArrow(extract_partition_windows, schema)

"""Vectorised construction and merging of Burrows-Wheeler transforms (BWTs) of small string shards.

Symbols are byte values plus one. Every string ends in a 0 sentinel that is treated as unique, so
matches never cross string boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A shard of this size can be sorted in the CPU cache, with three ranks packed into each key.
_SHARD_SYMBOLS = 30_000


class ShardTransform(NamedTuple):
    """A shard's BWT (`symbols`) and suffix array (`places`)."""

    symbols: np.ndarray
    places: np.ndarray


class MergedTransform(NamedTuple):
    """A merged BWT. `interleave` lists all shards' rows, numbered consecutively, in merged order.

    For each row, `levels[n]` holds the ID of the block of rows sharing its first 2 ** n symbols,
    and the row of the suffix that starts after those symbols.
    """

    interleave: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return longest common prefix (LCP) lengths of distinct rows, exact to the merge depth."""
        left, right, lengths = left.copy(), right.copy(), np.zeros(len(left), np.int64)
        for level, (block_ids, successors) in reversed(list(enumerate(self.levels))):
            matches = np.flatnonzero(block_ids[left] == block_ids[right])
            lengths[matches] += 1 << level
            left[matches], right[matches] = (
                successors[left[matches]],
                successors[right[matches]],
            )
        return lengths


def transform(strings: Sequence[bytes]) -> ShardTransform:
    """Compute the BWT of one shard by sorting packed ranks of increasingly long prefixes."""
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint16(1)
    sentinels = np.cumsum([len(string) + 1 for string in strings]) - 1
    text[sentinels] = 0
    ranks = text.astype(np.int64) + len(sentinels)
    ranks[sentinels] = np.arange(len(sentinels))

    depth, position_bits = 1, len(text).bit_length()
    while True:
        rank_bits = int(ranks.max(initial=1)).bit_length()
        n_packed = (63 - position_bits) // rank_bits
        if n_packed < 2:
            raise ValueError("the shard is too large to transform")
        keys = ranks.copy()
        for shift in range(depth, depth * n_packed, depth):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        keys = np.sort(keys << position_bits | np.arange(len(text)))
        suffix_array = keys & ((1 << position_bits) - 1)
        is_start = _differs_from_previous(keys >> position_bits)
        if is_start.all():
            return ShardTransform(text[suffix_array - 1], suffix_array)
        ranks[suffix_array] = np.cumsum(is_start)
        depth *= n_packed


def merge_transforms(shards: Sequence[np.ndarray], depth: int) -> MergedTransform:
    """Merge the shards' BWTs, ordering rows by at least their first `depth` symbols.

    Uses the interleave refinement of Holt and McMillan (2014), which needs only the BWTs.
    Each pass doubles the depth and skips singleton blocks (Egidi and Manzini, 2017).
    Each shard's rows are already sorted, so a pass only merges sorted runs.
    """
    symbols = np.concatenate(shards)
    offsets = np.cumsum([0, *map(len, shards)])
    successors = np.concatenate(
        [np.argsort(s, kind="stable") + offset for s, offset in zip(shards, offsets)]
    )
    keys = symbols[successors].astype(np.int64)
    sentinels = np.flatnonzero(keys == 0)
    keys[sentinels], successors[sentinels] = np.arange(-len(sentinels), 0), sentinels

    n_rows, levels = len(symbols), []
    interleave = np.empty(n_rows, np.int64)
    block_ids = np.empty(n_rows, np.int32)
    tied_rows = tied_slots = np.arange(n_rows)
    while True:
        # NumPy's stable sort of wide integers detects the shards' sorted runs and merges them.
        order = np.argsort(keys, kind="stable")
        rows = tied_rows[order]
        is_start = _differs_from_previous(keys[order])
        interleave[tied_slots] = rows
        block_ids[rows] = np.maximum.accumulate(tied_slots * is_start)
        levels.append((block_ids.copy(), successors.astype(np.int32)))

        is_tied_slot = ~(is_start & np.append(is_start[1:], True))
        if 1 << (len(levels) - 1) >= depth or not is_tied_slot.any():
            return MergedTransform(interleave, levels)
        is_tied_row = np.empty_like(is_tied_slot)
        is_tied_row[order] = is_tied_slot
        tied_rows = tied_rows[is_tied_row]
        tied_slots = tied_slots[is_tied_slot]
        keys = (
            block_ids[tied_rows] * np.int64(n_rows) + block_ids[successors[tied_rows]]
        )
        successors = successors[successors]


def find_repeated_spans(
    strings: Sequence[bytes],
    n_copies: np.ndarray,
    length: int,
    shard_symbols: int = _SHARD_SYMBOLS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of duplicated `length`-byte windows.

    Suffixes with the same first `length` bytes form an interval of the merged BWT, which is a
    repeat if their strings' `n_copies` sum to at least two. Strings are sharded round-robin to
    separate adjacent ones, since a shard without long repeats sorts in fewer passes.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    n_shards = min(-(-int(sizes.sum()) // shard_symbols), len(strings))
    shards = [transform(strings[n::n_shards]) for n in range(n_shards)]
    merged = merge_transforms([shard.symbols for shard in shards], length)

    offsets = np.cumsum([0, *(len(shard.places) for shard in shards)])
    positions = np.concatenate(
        [shard.places + offset for shard, offset in zip(shards, offsets)]
    )
    string_order = np.concatenate(
        [np.arange(n, len(strings), n_shards) for n in range(n_shards)]
    )
    string_ids = np.repeat(string_order, sizes[string_order])
    suffix_lengths = np.repeat(
        np.cumsum(sizes[string_order]) - 1, sizes[string_order]
    ) - np.arange(len(positions))

    rows = merged.interleave[(suffix_lengths >= length)[positions[merged.interleave]]]
    is_start = np.ones(len(rows), bool)
    is_start[1:] = merged.common_prefixes(rows[:-1], rows[1:]) < length
    interval_ids = np.cumsum(is_start)
    starts = positions[rows]
    n_occurrences = np.bincount(interval_ids, n_copies[string_ids[starts]])

    is_repeated = np.zeros(len(positions), bool)
    is_repeated[starts] = n_occurrences[interval_ids] > 1
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    span_starts = sizes[string_ids[run_starts]] - 1 - suffix_lengths[run_starts]
    return (
        string_ids[run_starts],
        span_starts,
        span_starts + (run_ends - run_starts) + length - 1,
    )


def _differs_from_previous(keys: np.ndarray) -> np.ndarray:
    return np.append(True, keys[1:] != keys[:-1])

"""Content-defined chunking that puts identical byte windows in chunks with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts
et al., 2004). It depends only on the window's content, and adjacent windows usually share it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Number of windows processed per batch, regardless of text length.
_WINDOWS_PER_STEP = 1 << 15
_POSITION = np.uint64((1 << 24) - 1)
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15

PIECE_FIELDS = (
    "start bigint, size bigint, anchor bigint, n_anchors bigint, digest bigint"
)


def anchored_pieces(
    texts: pa.Array, window_size: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield batches of chunks as their text indexes and `PIECE_FIELDS` columns.

    A chunk is a run of windows with the same anchor, and every window is in exactly one chunk.
    `n_anchors` is above 1 if the anchor recurs in the chunk, which may then have internal repeats.
    """
    texts = texts.cast(pa.large_binary())
    text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = memoryview(texts.buffers()[2] or b"")
    last_starts = text_offsets[1:] - window_size
    boundaries = np.unique(np.concatenate([text_offsets, last_starts + 1]))

    for offset in range(
        text_offsets[0], text_offsets[-1] - window_size + 1, _WINDOWS_PER_STEP
    ):
        end = min(offset + _WINDOWS_PER_STEP + window_size - 1, text_offsets[-1])
        hashes = _rolling_hashes(
            np.frombuffer(data[offset:end], np.uint8), anchor_length
        )
        anchor_positions = _sliding_argmin(hashes, window_size - anchor_length + 1)

        is_start = np.append(True, anchor_positions[1:] != anchor_positions[:-1])
        is_start[
            boundaries[
                slice(*boundaries.searchsorted([offset, offset + len(is_start)]))
            ]
            - offset
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts, counts = run_starts + offset, np.diff(run_starts, append=len(is_start))
        text_ids = text_offsets.searchsorted(starts, "right") - 1
        runs = np.stack(
            [
                text_ids,
                starts,
                counts,
                hashes[anchor_positions[run_starts]].view(np.int64),
            ]
        )
        text_ids, starts, counts, anchors = runs[:, starts <= last_starts[text_ids]]
        if not len(text_ids):
            continue

        # Periodic text repeats its anchor every few bytes; merge such runs per window-sized bucket.
        run_keys = np.stack(
            [text_ids, anchors, (starts - text_offsets[text_ids]) // window_size]
        )
        run_starts = np.flatnonzero(
            np.append(True, (run_keys[:, 1:] != run_keys[:, :-1]).any(0))
        )
        n_anchors = np.diff(run_starts, append=len(text_ids))
        text_ids, starts = text_ids[run_starts], starts[run_starts]
        sizes = np.add.reduceat(counts, run_starts) + window_size - 1
        chunks = (
            data[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        )
        digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(np.int64)
        yield text_ids, [
            starts - text_offsets[text_ids],
            sizes,
            anchors[run_starts],
            n_anchors,
            digests,
        ]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position by repeatedly doubling the hashed span."""
    hashes, span = data.astype(np.uint64), 1
    while span < length:
        step = min(span, length - span)
        prefix_hashes = hashes[:-step] * np.uint64(pow(_MULTIPLIER, span, 1 << 64))
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
        span += step
    hashes *= np.uint64(_MULTIPLIER)
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, leftmost on ties."""
    minima = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION).view(np.int64)

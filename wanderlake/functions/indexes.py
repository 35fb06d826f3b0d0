"""Indexes over a batch of page outlines that let Spark look up an element in one array access.

Every public method returns an Arrow array with one value per page.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The whitespace characters that `str.strip` removes.
_SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A selector step index for its matching elements, or 'plain' or 'stripped' for text nodes.
SearchTarget = int | str


class Indexes:
    """Node lookup indexes. Node IDs are batch-wide internally and page-relative in results."""

    def __init__(self, outlines: pa.RecordBatch):
        self._outlines = outlines
        self._bounds = outlines["ends"].offsets.to_numpy()
        self._roots, self._n_nodes = self._bounds[:-1], np.diff(self._bounds)
        self._root_of = np.repeat(self._roots, self._n_nodes)
        self._ends = (outlines["ends"].values.to_numpy() + self._root_of).astype(
            np.intp
        )
        plain_texts = outlines["texts"].values
        self._texts = {
            "plain": plain_texts,
            "stripped": pc.utf8_trim(plain_texts, _SPACES),
        }
        self._ranks = {}

    def matches(self, step: int) -> pa.Array:
        """Return the elements that match a selector step, in document order."""
        return pc.list_element(self._outlines["matches"], step)

    def pieces(self, kind: str) -> pa.Array:
        """Return the text of each non-empty text node, in document order."""
        match_ids, n_before = self._ranked(kind)
        return pa.ListArray.from_arrays(
            n_before[self._bounds], self._texts[kind].take(match_ids)
        )

    def landmark(self, steps: Sequence[int]) -> pa.Array:
        """Return the element selected by following `steps` from the page root, or null."""
        return self._follow(self._roots, steps)

    def first(self, steps: Sequence[int]) -> pa.Array:
        """For each node, return the descendant selected by following `steps`, or null."""
        return self._per_page(self._follow(np.arange(len(self._ends)), steps))

    def n_before(self, target: SearchTarget) -> pa.Array:
        """For each node, count the `matches` or `pieces` that precede the ones it contains."""
        page_offsets = np.repeat(self._ranked(target)[1][self._roots], self._n_nodes)
        return self._per_page(self._starts(target) - page_offsets)

    def n_inside(self, target: SearchTarget) -> pa.Array:
        """For each node, count the `matches` or `pieces` it contains."""
        return self._per_page(
            self._ranked(target)[1][self._ends] - self._starts(target)
        )

    def n_chars(self, kind: str) -> pa.Array:
        """Return the text length of each node, including its descendants."""
        offsets = np.append(0, pc.utf8_length(self._texts[kind]).to_numpy()).cumsum(
            dtype=np.int32
        )
        return self._per_page(offsets[self._ends] - offsets[:-1])

    def _starts(self, target: SearchTarget) -> np.ndarray:
        """Return each node's start offset in the matches. Only text nodes include themselves."""
        n_before = self._ranked(target)[1]
        return n_before[:-1] if target in self._texts else n_before[1:]

    def _ranked(self, target: SearchTarget) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching node IDs, and the match count before each node plus a final total."""
        if target not in self._ranks:
            if target in self._texts:
                match_ids = np.flatnonzero(
                    pc.binary_length(self._texts[target]).to_numpy()
                )
            else:
                page_matches = self.matches(target)
                roots = np.repeat(self._roots, page_matches.value_lengths().to_numpy())
                match_ids = (page_matches.flatten().to_numpy() + roots).astype(np.intp)
            gaps = np.diff(match_ids, prepend=-1, append=len(self._ends))
            self._ranks[target] = match_ids, np.repeat(
                np.arange(len(gaps), dtype=np.int32), gaps
            )
        return self._ranks[target]

    def _follow(self, start_nodes: np.ndarray, steps: Sequence[int]) -> pa.Array:
        positions = np.arange(len(start_nodes))
        nodes = start_nodes
        for step in steps:
            match_ids, n_before = self._ranked(step)
            next_match = n_before[1:][nodes]
            in_subtree = np.flatnonzero(next_match < n_before[self._ends[nodes]])
            positions = positions[in_subtree]
            nodes = match_ids[next_match[in_subtree]]
        result = np.zeros(len(start_nodes), np.int32)
        result[positions] = nodes - self._root_of[nodes]
        validity = pa.py_buffer(np.packbits(result > 0, bitorder="little"))
        return pa.Array.from_buffers(
            pa.int32(), len(result), [validity, pa.py_buffer(result)]
        )

    def _per_page(self, values: np.ndarray | pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(self._bounds, values)

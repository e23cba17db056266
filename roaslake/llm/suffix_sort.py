"""Deep-shallow suffix sorting over many small buckets of suffixes at once.

Suffixes are partitioned by their first two bytes. Multikey quicksort then sorts them to a shallow
depth, which resolves most ties. The remaining suffixes share long prefixes, where quicksort is
slow, so they are sorted with blind tries, which inspect only the positions where they differ.

Both phases refine all unresolved groups in each pass, so the work is vectorised.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roaslake.llm.batches import (
    duplicate_mask,
    run_start_mask,
    sliding_uint64_view,
    group_starts_and_sizes,
)

SHALLOW_DEPTH = 18
_RADIX_DEPTH = 2
_COMPARISON_BATCH_SIZE = 1 << 13


class SuffixArray:
    """Suffixes of ``data``, sorted by bucket and then by their first ``depth`` bytes.

    ``starts`` holds the suffix offsets in sorted order, and ``first`` marks the start of each group
    of equal sort keys. Every suffix must have at least ``depth`` bytes, and ``depth`` must exceed 2.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
    ):
        self._data, self._depth = data, depth
        self._random = np.random.default_rng(0)
        keys = (buckets.astype(np.int64) << 8 | data[starts]) << 8 | data[starts + 1]
        order = np.argsort(keys)
        self.starts = starts[order]
        self.first = run_start_mask(keys[order])
        self._multikey_quicksort(min(SHALLOW_DEPTH, depth))
        self._blind_tries()

    def _multikey_quicksort(self, max_depth: int) -> None:
        """Partition each group on a pivot's next 8 bytes; only the equal partition advances."""
        uint64_view = sliding_uint64_view(self._data, ">")
        indices = np.arange(len(self.starts))
        depths = np.full(len(indices), _RADIX_DEPTH)
        while (
            unsorted := duplicate_mask(self.first[indices]) & (depths + 8 <= max_depth)
        ).any():
            indices = indices[unsorted]
            depths = depths[unsorted]
            keys = uint64_view[self.starts[indices] + depths].astype(np.uint64)
            pivots = self._pick_members(indices)
            partitions = (keys >= keys[pivots]).astype(np.int64) + (keys > keys[pivots])
            depths += 8 * (
                partitions[self._refine(indices, 3 * pivots + partitions)] == 1
            )

    def _blind_tries(self) -> None:
        """Build each group's trie one path at a time, storing only branch depths and bytes.

        The path leads to the leaf of a pivot suffix. Every other suffix shares that leaf or
        branches off the path. Left branches sort shallowest first, and right branches deepest
        first. Suffixes on the same branch form a subtree, which the next pass resolves.
        """
        indices = np.flatnonzero(duplicate_mask(self.first))
        while len(indices):
            starts = self.starts[indices]
            pivots = self._pick_members(indices)
            branch_depths = np.concatenate(
                list(self._first_differences(starts, starts[pivots]))
            )
            suffix_bytes = self._data[starts + branch_depths]
            pivot_bytes = self._data[starts[pivots] + branch_depths]
            branch_ranks = np.select(
                [suffix_bytes < pivot_bytes, suffix_bytes > pivot_bytes],
                [branch_depths, 2 * self._depth - branch_depths],
                self._depth,
            )
            order = self._refine(
                indices,
                (pivots * (2 * self._depth + 1) + branch_ranks) << 8 | suffix_bytes,
            )
            indices = indices[
                duplicate_mask(self.first[indices])
                & (suffix_bytes != pivot_bytes)[order]
            ]

    def _first_differences(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, in batches, each suffix pair's first mismatch offset, or 0 if there is none."""
        prefixes = sliding_window_view(self._data, self._depth)
        for offset in range(0, len(left), _COMPARISON_BATCH_SIZE):
            batch = slice(offset, offset + _COMPARISON_BATCH_SIZE)
            yield (prefixes[left[batch]] != prefixes[right[batch]]).argmax(axis=1)

    def _pick_members(self, indices: np.ndarray) -> np.ndarray:
        """Pick a random pivot per group and return its position in ``indices`` for each member."""
        group_starts, group_sizes = group_starts_and_sizes(self.first[indices])
        return np.repeat(group_starts + self._random.integers(group_sizes), group_sizes)

    def _refine(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort and regroup the suffixes at ``indices`` by ``keys``, and return the permutation."""
        order = np.argsort(keys, kind="stable")
        self.starts[indices] = self.starts[indices[order]]
        self.first[indices] = run_start_mask(keys[order])
        return order

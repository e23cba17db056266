"""Deduplicate long byte substrings using a partitioned suffix array.

A byte is removed if it falls in a substring of ``window`` bytes that also occurs earlier: in a
document with a smaller ``doc_id``, or at a lower offset in the same document. Occurrences may
overlap, never cross document boundaries and are matched against the original input. Suffixes are
partitioned by the minimiser of their first ``window`` bytes, so those that share this prefix land
in the same bucket and are adjacent in its suffix array.

Null text is treated as empty. Rows with a null id are excluded from matching and keep all their
bytes. Rows that share an id are treated as one document: none precedes another, and the same
positions are removed from all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roaslake.llm.batches import (
    ByteBatch,
    duplicate_mask,
    sizes_to_offsets,
    run_start_mask,
    group_starts_and_sizes,
    slice_by_size,
    concat_ranges,
)
from roaslake.llm.minimisers import RepeatSearch, SortedWindows, remove_repeats
from roaslake.llm.suffix_sort import SuffixArray

_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ByteWindows(RepeatSearch):
    window: int = 100
    minimiser: int = 16

    units = ByteBatch
    within_documents = True

    def __post_init__(self):
        super().__post_init__()
        if self.minimiser % 8:
            raise ValueError("the minimiser must be a multiple of 8 bytes")

    def sort_windows(self, super_kmers: pa.Array) -> Iterator[SortedWindows]:
        """Sort the windows by building a suffix array for each batch of minimiser groups."""
        text = ByteBatch(super_kmers)
        rows, is_group_start = self._runs_by_minimiser(text)
        window_counts = np.diff(text.bounds)[rows] - self.window + 1
        group_starts, group_sizes = group_starts_and_sizes(is_group_start)
        group_offsets = sizes_to_offsets(group_sizes)
        for group_slice in slice_by_size(
            np.add.reduceat(window_counts, group_starts), _BATCH_SIZE
        ):
            row_slice = slice(
                group_offsets[group_slice.start], group_offsets[group_slice.stop]
            )
            batch = ByteBatch(super_kmers.take(rows[row_slice]))
            suffixes = SuffixArray(
                batch.data,
                starts=concat_ranges(batch.bounds[:-1], window_counts[row_slice]),
                buckets=np.repeat(
                    np.cumsum(is_group_start[row_slice]), window_counts[row_slice]
                ),
                depth=self.window,
            )
            batch_rows = np.repeat(
                np.arange(len(batch.bounds) - 1), np.diff(batch.bounds)
            )
            batch_rows = batch_rows[suffixes.starts]
            yield rows[row_slice][batch_rows], suffixes.starts - batch.bounds[
                batch_rows
            ], suffixes.first

    def _runs_by_minimiser(self, text: ByteBatch) -> tuple[np.ndarray, np.ndarray]:
        """Group super-k-mers by minimiser. Skip minimisers that occur once: they need no sort."""
        lengths = np.diff(text.bounds)
        minimisers = np.empty(len(lengths), np.uint64)
        repeats_in_row = np.empty(len(lengths), bool)
        for row_slice in slice_by_size(lengths, _BATCH_SIZE):
            low = text.bounds[row_slice.start]
            high = text.bounds[row_slice.stop]
            hashes = text.hashes(self.minimiser, low, high)
            starts = text.bounds[row_slice] - low
            stops = starts + lengths[row_slice] - self.minimiser + 1
            min_hashes = np.minimum.reduceat(
                hashes, np.column_stack([starts, stops]).ravel()[:-1]
            )[::2]
            min_positions = np.flatnonzero(
                hashes == np.repeat(min_hashes, lengths[row_slice])[: len(hashes)]
            )
            minimisers[row_slice] = min_hashes
            repeats_in_row[row_slice] = (
                np.searchsorted(min_positions, stops)
                - np.searchsorted(min_positions, starts)
                > 1
            )
        rows = np.argsort(minimisers)
        rows = rows[
            duplicate_mask(run_start_mask(minimisers[rows])) | repeats_in_row[rows]
        ]
        return rows, run_start_mask(minimisers[rows])


def remove_repeated_bytes(
    docs: DataFrame, windows: ByteWindows = ByteWindows()
) -> DataFrame:
    """Remove byte substrings that also occur earlier in the corpus.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the maximal
    spans of removed bytes) and ``kept``, which is binary because a span may end mid-character.
    """
    return remove_repeats(docs, windows).withColumnRenamed("n_units", "n_bytes")

"""Deduplicate passages across documents using super-k-mer partitioning.

A word is removed if it falls in a window of consecutive words that also occurs in a document with a
smaller ``doc_id``. Windows are matched against the original input, and repeats within a single
document are kept.

Null or blank text has no words. Rows with a null id are excluded from matching and keep all their
words. Rows that share an id are treated as one document: none precedes another, and the same
positions are removed from all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from roaslake.llm.batches import (
    WordBatch,
    duplicate_mask,
    run_start_mask,
    concat_ranges,
)
from roaslake.llm.minimisers import RepeatSearch, SortedWindows, remove_repeats


@dataclass(frozen=True)
class WordWindows(RepeatSearch):
    window: int = 13
    minimiser: int = 3

    units = WordBatch
    within_documents = False

    def sort_windows(self, super_kmers: pa.Array) -> Iterator[SortedWindows]:
        """Sort by hash to filter out unique windows, then sort the rest by exact word ids."""
        words = WordBatch(super_kmers)
        window_counts = np.diff(words.bounds) - self.window + 1
        starts = concat_ranges(words.bounds[:-1], window_counts)
        hashes = words.hashes(self.window)[starts]
        order = np.argsort(hashes)
        starts = starts[order[duplicate_mask(run_start_mask(hashes[order]))]]

        word_ids = sliding_window_view(words.ids, self.window)[starts]
        keys = word_ids.view(f"V{self.window * word_ids.itemsize}").ravel()
        order = np.argsort(keys)
        rows = np.searchsorted(words.bounds, starts[order], "right") - 1
        yield rows, starts[order] - words.bounds[rows], run_start_mask(keys[order])


def remove_repeated_passages(
    docs: DataFrame, windows: WordWindows = WordWindows()
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal
    spans of removed words) and ``text`` (the remaining words, joined by single spaces).
    """
    return remove_repeats(docs, windows).selectExpr(
        "doc_id", "n_units AS n_words", "n_removed", "removed", "string(kept) AS text"
    )

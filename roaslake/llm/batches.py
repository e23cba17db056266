"""Helpers for processing Arrow text batches as flat NumPy arrays in Python workers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20

# The odd multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def select_id_and_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as a non-null string, and any extra expressions.

    Invalid UTF-8 bytes become replacement characters.
    """
    text = "coalesce(make_valid_utf8(string(text)), '')"
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{text} AS text", *extra_exprs)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most one item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(chunk_ids)), len(sizes)]
    ):
        yield slice(int(start), int(stop))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes to bound a task's working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for rows in slice_by_size(sizes + 64, limit):
            yield batch[rows]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def duplicate_mask(is_start: np.ndarray) -> np.ndarray:
    """Mark every element whose group has more than one member, given a group-start mask."""
    is_singleton = is_start.copy()
    is_singleton[:-1] &= is_start[1:]
    return ~is_singleton


def group_starts_and_sizes(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each group, given a group-start mask."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + _SPLITMIX_INCREMENT
    for shift, multiplier in (
        (30, _SPLITMIX_MULTIPLIER_1),
        (27, _SPLITMIX_MULTIPLIER_2),
    ):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes along the last axis into one hash."""
    num_windows = max(hashes.shape[-1] - width + 1, 0)
    combined = np.zeros((*hashes.shape[:-1], num_windows), np.uint64)
    for offset in range(width):
        combined += hashes[..., offset : offset + num_windows]
        combined *= _SPLITMIX_INCREMENT
    return combined


class WordBatch:
    """A batch of texts tokenized into a flat array of words. Text i starts at ``bounds[i]``.

    Words are split on ASCII whitespace and dictionary-encoded, so two words have the same value
    in ``ids`` if and only if they are equal.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        encoded = tokens.values.view(pa.large_binary()).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._hashes = hash_strings(self._vocabulary)
        ids = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_indices = np.flatnonzero(ids == self._vocabulary.index(b"").as_py())
        self.ids = np.delete(ids, empty_indices)
        self.bounds = offsets - np.searchsorted(empty_indices, offsets)

    def hashes(self, width: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Hash each sliding window of ``width`` words. Windows can cross text boundaries."""
        return hash_windows(self._hashes[self.ids[start:stop]], width)

    def pack(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Extract word spans as binary strings, with words separated by a single space."""
        return self.join(
            self._vocabulary.take(self.ids[concat_ranges(starts, sizes)]), sizes
        )

    @staticmethod
    def join(strings: pa.Array, sizes: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(strings, sizes), pa.scalar(b" ", pa.large_binary())
        )


class ByteBatch:
    """The concatenated UTF-8 bytes of a batch of texts. Text i starts at ``bounds[i]``."""

    def __init__(self, texts: pa.Array):
        self._raw = b"".join(
            texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        self.data = np.frombuffer(self._raw, np.uint8)
        self.bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy())

    def hashes(self, width: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Hash each sliding window of ``width`` bytes. ``width`` must be a multiple of 8."""
        blocks = sliding_uint64_view(self.data[start:stop], "<").copy()
        num_windows = max(len(blocks) - width + 8, 0)
        combined = np.full(num_windows, _SPLITMIX_INCREMENT)
        for offset in range(0, width, 8):
            combined += blocks[offset : offset + num_windows]
            combined *= _SPLITMIX_MULTIPLIER_1
            combined ^= combined >> 32
        return combined

    def pack(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Extract byte spans as binary strings."""
        spans = zip(starts.tolist(), (starts + sizes).tolist())
        return pa.array(
            [self._raw[start:stop] for start, stop in spans], pa.large_binary()
        )

    @staticmethod
    def join(strings: pa.Array, sizes: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(strings, sizes), pa.scalar(b"", pa.large_binary())
        )


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view that reads each sliding window of 8 bytes as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))

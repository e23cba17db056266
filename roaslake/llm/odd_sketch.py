"""Compute MinHash signatures of shingle sets, and derive LSH bands and odd sketches from them.

An odd sketch is a bitmap in which each MinHash sample flips one bit. Samples that two documents
share cancel in the XOR of their sketches, so the result encodes only the few that differ. At a
Jaccard similarity of 0.85, a 128-byte sketch is therefore almost as precise as the full 2,048-byte
signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roaslake.llm.batches import (
    WordBatch,
    to_list_array,
    run_start_mask,
    hash_windows,
    hash_integers,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, bands array<long>, parity array<long>"

_MAX_ROWS_PER_BAND = 7
_SHINGLE_BATCH_SIZE = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and sketch accuracy settings for near-duplicate detection.

    Each text is represented by its set of shingles, with ASCII letters lowercased. A text with
    fewer than ``shingle_words`` words forms a single shingle. LSH banding misses a pair at the
    threshold with a probability below ``miss_rate``. The sketch filter rejects such a pair only if
    its estimate is off by ``margin`` standard deviations.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 512
    bits: int = 1024
    miss_rate: float = 1e-6
    margin: float = 5.5

    def __post_init__(self):
        if not 0 < self.threshold < 1 or self.shingle_words < 1 or self.bits % 64:
            raise ValueError(
                "need 0 < threshold < 1, a positive shingle and whole words of bits"
            )
        if self._bands_needed(1) > self.samples:
            raise ValueError("too few samples for this threshold and miss rate")

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective ``(bands, rows per band)`` that fits in the MinHash signature."""
        shapes = (
            (self._bands_needed(rows), rows)
            for rows in range(_MAX_ROWS_PER_BAND, 0, -1)
        )
        return next(
            (bands, rows) for bands, rows in shapes if bands * rows <= self.samples
        )

    @property
    def most_differing_bits(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair.

        A larger distance implies a similarity safely below the threshold. Sets with Jaccard
        similarity J differ in m = 2k(1 - J) of their 2k samples, which set about n(1 - exp(-2m/n))/2
        of the n bits in the XOR. Both MinHash sampling and sketching contribute to the variance.
        """
        num_differing = 2 * self.samples * (1 - self.threshold)
        decay = math.exp(-2 * num_differing / self.bits)
        sampling_var = 2 * num_differing * self.threshold * decay**2
        sketch_var = self.bits / 4 * (1 - decay**2) - num_differing * decay**2
        return math.ceil(
            self.bits / 2 * (1 - decay)
            + self.margin * math.sqrt(sampling_var + sketch_var)
        )

    def _bands_needed(self, rows_per_band: int) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.threshold**rows_per_band)
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = WordBatch(pc.ascii_lower(texts))
        hashes = hash_integers(words.hashes(self.shingle_words))
        shingle_sets = []
        for start, stop in pairwise(words.bounds):
            if stop - start >= self.shingle_words:
                doc_hashes = np.sort(hashes[start : stop - self.shingle_words + 1])
            else:
                doc_hashes = hash_integers(
                    words.hashes(max(stop - start, 1), start, stop)
                )
            shingle_sets.append(doc_hashes[run_start_mask(doc_hashes)])
        return shingle_sets

    def sketch(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return a ``SKETCH_SCHEMA`` row per text. Identical shingle sets share a ``fingerprint``."""
        shingle_sets = self.hashed_sets(chunk["text"])
        multipliers = hash_integers(np.arange(self.samples)).astype(np.uint32) | 1
        signatures = np.full(
            (len(chunk), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, doc_hashes in zip(signatures, shingle_sets):
            odd_hashes = doc_hashes.astype(np.uint32)[:, None] | 1
            for offset in range(0, len(doc_hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    odd_hashes[offset : offset + _SHINGLE_BATCH_SIZE] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)

        samples = hash_integers(np.arange(self.samples) << 32 | signatures)
        bands, rows = self.banding
        band_keys = hash_windows(
            samples[:, : bands * rows].reshape(-1, rows), rows
        ).ravel()
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "bands": to_list_array(
                    band_keys.view(np.int64), np.full(len(chunk), bands)
                ),
                "parity": to_list_array(
                    self._fold(samples), np.full(len(chunk), self.bits // 64)
                ),
            }
        )

    def _fold(self, samples: np.ndarray) -> np.ndarray:
        flip_counts = np.zeros((len(samples), self.bits), np.uint8)
        bit_indices = np.arange(len(samples))[:, None] * self.bits + (
            samples % self.bits
        ).astype(int)
        np.add.at(flip_counts.ravel(), bit_indices.ravel(), np.uint8(1))
        return np.packbits(flip_counts & 1).view(np.int64)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's exact shingle set, without hashing."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            overlap
            >= Fraction(str(self.threshold)) * (len(left) + len(right) - overlap)
            > 0
        )

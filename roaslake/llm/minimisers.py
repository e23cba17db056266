"""Find duplicate windows in a corpus by minimiser partitioning, and remove later occurrences.

A window is a fixed number of units (words or bytes). Its minimiser is the minimum hash of its
k-mers, so identical windows share a minimiser, and adjacent windows usually do too. Adjacent
windows with the same minimiser form a run (a super-k-mer), which is shuffled to the minimiser's
bucket as one string. This shuffles about three times the corpus size, before compression, instead
of every window in full.

Two techniques limit skew and keep buckets near their target size:

- Runs are deduplicated map-side, keeping the earliest. The rest are emitted as known repeats.
- Runs whose minimiser is still a hot key are split into single windows, each bucketed by its own
  hash. Frequencies are estimated, but they affect only the partitioning and never the result.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from roaslake.functions.sql import named_columns
from roaslake.llm.batches import (
    ByteBatch,
    WordBatch,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    chunk_batches,
    group_starts_and_sizes,
    hash_strings,
    select_id_and_text,
    concat_ranges,
    hash_integers,
)

# Up to this limit there is one task per bucket; above it, each task processes several buckets.
MAX_TASKS = 200_000

_WINDOW_BATCH_SIZE = 1 << 17
_RUNS_PER_PROBE = 256
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# start and size locate a run in its document, in units. Known repeats have an empty text.
_RUNS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "size": pa.int64(),
        "text": pa.large_binary(),
    }
)
_KEYED_RUNS_SCHEMA = _RUNS_SCHEMA.append(pa.field("key", pa.uint64()))
_HEADER_BYTES = 8 * len(_RUNS_SCHEMA)

SortedWindows = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RepeatSearch(ABC):
    """Base search strategy that defines a window and how to sort the windows in a bucket."""

    window: int
    minimiser: int
    bucket_bytes: int = 16 << 20

    units: ClassVar[type[WordBatch] | type[ByteBatch]]
    within_documents: ClassVar[bool]

    def __post_init__(self):
        if not 0 < self.minimiser <= self.window:
            raise ValueError(
                "the minimiser must be positive and no longer than the window"
            )

    @abstractmethod
    def sort_windows(self, runs: pa.Array) -> Iterator[SortedWindows]:
        """Yield each window's run index, offset in the run, and whether it starts a new group.

        Identical windows form a group and must be adjacent. Unique windows may be omitted.
        """

    @property
    def growth(self) -> float:
        """The expected total size of all runs, as a multiple of the corpus size."""
        windows_per_run = (self.window - self.minimiser + 2) / 2
        return (windows_per_run + self.window - 1) / windows_per_run

    def precedence(self, positions: np.ndarray) -> np.ndarray:
        """Rank positions. Among identical windows, any above the minimum rank is a repeat."""
        return positions if self.within_documents else positions >> _POSITION_BITS


def find_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return possibly overlapping spans ``(doc_id, start, size)`` covering the repeated windows.

    Map-side deduplication depends on row order. Rows are sorted within partitions so that a task
    retried after an executor loss produces exactly the same shuffle output.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        num_partitions, math.ceil(corpus_bytes * search.growth / search.bucket_bytes)
    )
    num_tasks = max(num_partitions, min(num_buckets, MAX_TASKS))
    hot_keys = spark.sparkContext.broadcast(_find_frequent_minimisers(texts, search))

    def bucket_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_deduplicated_runs(batches, search, hot_keys.value):
            yield _serialize_runs(runs, num_buckets)

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _find_repeats_in_bucket(batches, search):
            yield from spans.select(["doc_id", "start", "size"]).to_batches()

    return (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(bucket_runs, "bucket int, headers binary, texts binary")
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(search_bucket, "doc_id long, start long, size long")
    )


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each document's ``n_units``, its merged ``removed`` spans and its ``kept`` bytes."""
    spans = (
        find_repeats(docs, search)
        .groupBy("doc_id")
        .agg(*named_columns(spans="collect_list(struct(start, size))"))
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_remove_spans(chunk, search) for chunk in chunk_batches(batches))

    columns = (
        "n_units long, n_removed long, removed array<struct<start: long, end: long>>"
    )
    return (
        select_id_and_text(docs)
        .join(spans, "doc_id", "left")
        .mapInArrow(remove_spans, f"doc_id long, {columns}, kept binary")
    )


def _find_frequent_minimisers(texts: DataFrame, search: RepeatSearch) -> np.ndarray:
    """Return the sorted minimisers whose runs are estimated to fill more than half a bucket.

    There are at most about two of these hot keys per bucket.
    """

    def sample_run_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_deduplicated_runs(batches, search, np.empty(0, np.uint64)):
            doc_ids, starts, _, strings, keys = _extract_columns(runs)
            is_sampled = (
                hash_integers(doc_ids + (starts << _POSITION_BITS)) % _RUNS_PER_PROBE
                == 0
            )
            sizes = pc.binary_length(strings).filter(is_sampled)
            yield pa.record_batch(
                {"key": keys[is_sampled].view(np.int64), "bytes": sizes}
            )

    hot_keys = (
        texts.mapInArrow(sample_run_sizes, "key long, bytes long")
        .groupBy("key")
        .agg(*named_columns(bytes=f"{_RUNS_PER_PROBE} * sum(bytes)"))
        .filter(f"bytes > {search.bucket_bytes // 2}")
    )
    return np.sort(hot_keys.select("key").toArrow()["key"].to_numpy().view(np.uint64))


def _iter_deduplicated_runs(
    batches: Iterable[pa.RecordBatch], search: RepeatSearch, hot_keys: np.ndarray
) -> Iterator[pa.Table]:
    """Yield a task's runs in roughly bucket-sized tables, deduplicating within each table."""

    def deduplicate(tables: list[pa.Table]) -> pa.Table:
        earliest, repeats = _split_duplicate_runs(pa.concat_tables(tables), search)
        shuffle_keys = pa.array(hash_integers(repeats["doc_id"].to_numpy()))
        return pa.concat_tables([earliest, repeats.append_column("key", shuffle_keys)])

    buffer, buffer_bytes = [], 0
    for chunk in chunk_batches(batches):
        for runs in _split_into_runs(chunk, search, hot_keys):
            buffer.append(runs)
            buffer_bytes += runs.nbytes
            if buffer_bytes >= search.bucket_bytes:
                yield deduplicate(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield deduplicate(buffer)


def _split_into_runs(
    chunk: pa.RecordBatch, search: RepeatSearch, hot_keys: np.ndarray
) -> Iterator[pa.Table]:
    """Split the chunk's texts into runs that together contain each window exactly once."""
    units = search.units(chunk["text"])
    bounds, overlap = units.bounds, search.window - 1
    breaks = np.concatenate([bounds, bounds - overlap])
    for offset in range(0, bounds[-1] - overlap, _WINDOW_BATCH_SIZE):
        hashes = units.hashes(
            search.minimiser, offset, offset + _WINDOW_BATCH_SIZE + overlap
        )
        minimisers = _sliding_minimum(hashes, search.window - search.minimiser + 1)
        is_start = run_start_mask(minimisers)
        is_start[
            breaks[(breaks >= offset) & (breaks < offset + len(is_start))] - offset
        ] = True
        run_starts, window_counts = group_starts_and_sizes(is_start)
        keys = minimisers[run_starts]
        starts = run_starts + offset

        is_hot = np.searchsorted(hot_keys, keys) != np.searchsorted(
            hot_keys, keys, "right"
        )
        parts = np.where(is_hot, window_counts, 1)
        starts = concat_ranges(starts, parts)
        sizes = np.repeat(window_counts // parts, parts) + overlap
        rows = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + sizes <= bounds[rows + 1]
        keys = np.repeat(keys, parts)[in_bounds]
        is_hot = np.repeat(is_hot, parts)[in_bounds]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        sizes = sizes[in_bounds]

        strings = units.pack(starts, sizes)
        keys[is_hot] = hash_strings(strings.filter(is_hot))
        doc_ids = chunk["doc_id"].take(rows)
        yield pa.table(
            [doc_ids, starts - bounds[rows], sizes, strings, keys],
            schema=_KEYED_RUNS_SCHEMA,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_duplicate_runs(
    runs: pa.Table, search: RepeatSearch
) -> tuple[pa.Table, pa.Table]:
    """Return the earliest occurrences of each distinct run, and the rest as known repeats."""
    doc_ids, starts, sizes, strings, *_ = _extract_columns(runs)
    unique_ids, positions = _encode_positions(doc_ids, starts)
    ranks = search.precedence(positions)
    group_ids = strings.dictionary_encode().indices.to_numpy()
    min_ranks = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    is_repeat = ranks > min_ranks[group_ids]
    return runs.filter(~is_repeat), _build_known_repeats(
        unique_ids, positions[is_repeat], sizes[is_repeat]
    )


def _find_repeats_in_bucket(
    batches: Iterable[pa.RecordBatch], search: RepeatSearch
) -> Iterator[pa.Table]:
    """Yield the spans of the repeated windows in one bucket."""
    runs = _RUNS_SCHEMA.empty_table()
    max_bytes = 2 * search.bucket_bytes
    for chunk in chunk_batches(batches, "texts"):
        new_runs = _deserialize_runs(chunk)
        is_known_repeat = pc.equal(pc.binary_length(new_runs["text"]), 0)
        yield new_runs.filter(is_known_repeat)
        runs = pa.concat_tables([runs, new_runs.filter(pc.invert(is_known_repeat))])
        if (
            runs.nbytes > max_bytes
        ):  # Many map tasks have each emitted a copy of a common passage.
            runs, repeats = _split_duplicate_runs(runs, search)
            max_bytes = max(max_bytes, 2 * runs.nbytes)
            yield repeats

    doc_ids, starts, _, strings = _extract_columns(runs)
    unique_ids, run_positions = _encode_positions(doc_ids, starts)
    for rows, offsets, is_start in search.sort_windows(strings) if len(strings) else ():
        positions = run_positions[rows] + offsets
        ranks = search.precedence(positions)
        group_starts, counts = group_starts_and_sizes(is_start)
        repeat_positions = positions[
            ranks > np.repeat(np.minimum.reduceat(ranks, group_starts), counts)
        ]
        yield _build_known_repeats(
            unique_ids, repeat_positions, np.full(len(repeat_positions), search.window)
        )


def _remove_spans(chunk: pa.RecordBatch, search: RepeatSearch) -> pa.RecordBatch:
    units = search.units(chunk["text"])
    lengths = np.diff(units.bounds)
    all_rows = np.arange(len(chunk))
    spans = chunk["spans"].flatten()
    rows = np.repeat(all_rows, chunk["spans"].value_lengths().fill_null(0).to_numpy())
    starts = spans.field("start").to_numpy()
    sizes = np.minimum(spans.field("size").to_numpy(), lengths[rows] - starts)
    positions, sizes = _merge_spans(
        ((rows << _POSITION_BITS) + starts)[sizes > 0], sizes[sizes > 0]
    )
    rows = positions >> _POSITION_BITS
    starts = positions & _POSITION_MASK

    doc_starts = all_rows << _POSITION_BITS
    gap_starts = np.sort(np.concatenate([doc_starts, positions + sizes]))
    gap_sizes = np.sort(np.concatenate([positions, doc_starts + lengths])) - gap_starts
    gap_starts = gap_starts[gap_sizes > 0]
    gap_sizes = gap_sizes[gap_sizes > 0]
    gap_rows = gap_starts >> _POSITION_BITS
    kept = units.pack(units.bounds[gap_rows] + (gap_starts & _POSITION_MASK), gap_sizes)

    removed = pa.StructArray.from_arrays([starts, starts + sizes], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_units": lengths.astype(np.int64),
            "n_removed": np.bincount(rows, sizes, len(chunk)).astype(np.int64),
            "removed": to_list_array(removed, np.bincount(rows, minlength=len(chunk))),
            "kept": units.join(kept, np.bincount(gap_rows, minlength=len(chunk))).cast(
                pa.binary()
            ),
        }
    )


def _extract_columns(runs: pa.Table) -> list:
    """Return a table's columns: ``text`` as one Arrow array and the others as NumPy arrays."""
    return [
        column.combine_chunks() if name == "text" else column.to_numpy()
        for name, column in zip(runs.column_names, runs.columns)
    ]


def _encode_positions(
    doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids and, for each start, an integer that sorts by document and offset."""
    unique_ids, ranks = np.unique(doc_ids, return_inverse=True)
    return unique_ids, (ranks << _POSITION_BITS) + starts


def _merge_spans(
    positions: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by position."""
    order = np.argsort(positions)
    positions, stops = positions[order], (positions + sizes)[order]
    is_start = np.ones(len(positions), bool)
    is_start[1:] = positions[1:] > np.maximum.accumulate(stops)[:-1]
    return (
        positions[is_start],
        np.maximum.reduceat(stops, np.flatnonzero(is_start)) - positions[is_start],
    )


def _build_known_repeats(
    unique_ids: np.ndarray, positions: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    positions, sizes = _merge_spans(positions, sizes)
    doc_ids = unique_ids[positions >> _POSITION_BITS]
    empty_texts = [b""] * len(positions)
    return pa.table(
        [doc_ids, positions & _POSITION_MASK, sizes, empty_texts], schema=_RUNS_SCHEMA
    )


def _serialize_runs(runs: pa.Table, num_buckets: int) -> pa.RecordBatch:
    """Serialize runs to one compressed row per bucket, byte-shuffling headers to compress better."""
    bucket_ids = (hash_integers(runs["key"].to_numpy()) % num_buckets).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    *numeric_columns, strings, _ = _extract_columns(runs.take(order))
    flat = ByteBatch(strings)
    byte_planes = (
        np.column_stack([*numeric_columns, np.diff(flat.bounds)]).view(np.uint8).T
    )
    starts, counts = group_starts_and_sizes(run_start_mask(bucket_ids[order]))
    ranges = list(zip(starts, starts + counts))
    compress = zstandard.ZstdCompressor().compress
    headers = [compress(byte_planes[:, start:stop].tobytes()) for start, stop in ranges]
    texts = [
        compress(flat.data[flat.bounds[start] : flat.bounds[stop]])
        for start, stop in ranges
    ]
    return pa.record_batch(
        [
            bucket_ids[order][starts],
            pa.array(headers, pa.binary()),
            pa.array(texts, pa.binary()),
        ],
        names=["bucket", "headers", "texts"],
    )


def _deserialize_runs(batch: pa.RecordBatch) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(headers), np.uint8).reshape(_HEADER_BYTES, -1)
        for headers in batch["headers"].to_pylist()
    ]
    *numeric_columns, lengths = np.hstack(byte_planes).T.copy().view(np.int64).T
    data = b"".join(map(decompress, batch["texts"].to_pylist()))
    buffers = [None, pa.py_buffer(sizes_to_offsets(lengths)), pa.py_buffer(data)]
    strings = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.table([*numeric_columns, strings], schema=_RUNS_SCHEMA)

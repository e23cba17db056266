"""Find candidate near-duplicate pairs across components that share an LSH bucket of any size.

The members of a bucket's largest component (counted in ``insiders``) are already connected, so only
pairs with a member outside it are compared, using odd sketches in block pairs of bounded size.

That is still quadratic for skewed buckets, e.g. a million templated pages that all fall just below
the similarity threshold. Oversized buckets are therefore re-bucketed by their members' rarest
shingles (prefix filtering). This loses no matches and prunes texts with too many unique shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roaslake.frames import broadcast_if_small, materialize, union_all
from roaslake.functions.sql import named_columns
from roaslake.llm.batches import sizes_to_offsets, chunk_batches
from roaslake.llm.odd_sketch import SimilarityConfig

_MEMBER_COLUMNS = (
    "block",
    "doc_id",
    "component",
    "n_shingles",
    "most_shared",
    "bands",
    "parity",
)
_NUM_HASH_SLOTS = 1 << 20

# Subtracted from floating-point bounds so that pairs exactly at the threshold are kept.
_ROUNDING_TOLERANCE = 1e-12


def find_candidate_pairs(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    crowd: int,
) -> DataFrame:
    """Return candidate pairs ``(low, high)`` to verify among ``members`` (bucket, doc_id, component).

    ``differing`` is the Hamming distance between a pair's sketches. ``crowd`` is both the bucket
    size above which members are re-bucketed and the target block size for pairwise comparison.
    """
    members = materialize(members).selectExpr("*", "bigint(NULL) AS most_shared")
    buckets = materialize(_find_multi_component_buckets(members))
    oversized_buckets = buckets.filter(f"size > {crowd}")
    if oversized_buckets.count():
        docs_to_rebucket = members.join(
            oversized_buckets, "bucket", "left_semi"
        ).select("doc_id", "component")
        rebucketed = materialize(
            _bucket_by_rare_shingles(
                docs_to_rebucket.distinct().join(texts, "doc_id"), config
            )
        )
        members = union_all([members, rebucketed])
        buckets = union_all(
            [
                buckets.filter(f"size <= {crowd}"),
                _find_multi_component_buckets(rebucketed),
            ]
        )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compare_block_pairs(batch, config) for batch in batches)

    member_sketches = members.join(broadcast_if_small(buckets), "bucket").join(
        sketches, "doc_id"
    )
    pairs = _build_block_pairs(member_sketches, crowd).mapInArrow(
        compare_blocks, "low long, high long, differing long"
    )
    return pairs.distinct()


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that contain more than one component.

    ``size`` is the bucket size, ``home`` its largest component and ``insiders`` that component's
    member count within the bucket.
    """
    return (
        members.groupBy("bucket", "component")
        .agg(*named_columns(n="count(*)"))
        .groupBy("bucket")
        .agg(
            *named_columns(
                size="sum(n)",
                insiders="max(n)",
                home="max(struct(n, component)).component",
            )
        )
        .filter("insiders < size")
    )


def _bucket_by_rare_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Bucket each text by every shingle that could be the rarest one it shares with a match.

    Sets of sizes a and b match at threshold t if they share at least t(a + b) / (1 + t) shingles.
    The overlap is limited to the rarest shared shingle and the more frequent ones; ``most_shared``
    is this upper bound. It holds for any global ordering, so approximate frequencies lose no matches.
    """
    texts = materialize(texts)
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, config)
    )

    def select_prefix_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = config.hashed_sets(chunk["text"])
            hashes = np.concatenate(shingle_sets)
            sizes = np.array(list(map(len, shingle_sets)))
            rows = np.repeat(range(len(shingle_sets)), sizes)
            doc_freqs = frequencies.value[hashes % _NUM_HASH_SLOTS]
            order = np.lexsort((hashes, doc_freqs, rows))
            max_overlap = np.cumsum(sizes)[rows] - np.arange(len(rows))
            in_prefix = (
                max_overlap >= (config.threshold - _ROUNDING_TOLERANCE) * sizes[rows]
            )
            keep_mask = in_prefix & (doc_freqs[order] > 1)
            yield (
                chunk.select(["doc_id", "component"])
                .take(rows[keep_mask])
                .append_column(
                    "bucket", pa.array(hashes[order][keep_mask].view(np.int64))
                )
                .append_column("size", pa.array(sizes[rows[keep_mask]]))
                .append_column("most_shared", pa.array(max_overlap[keep_mask]))
            )

    schema = "doc_id long, component long, bucket long, size long, most_shared long"
    prefix_shingles = materialize(texts.mapInArrow(select_prefix_shingles, schema))
    threshold = f"{config.threshold}BD"
    min_sizes = prefix_shingles.groupBy("bucket").agg(
        *named_columns(smallest="min(size)")
    )
    return (
        prefix_shingles.join(broadcast_if_small(min_sizes), "bucket")
        .filter(f"(1 + {threshold}) * most_shared >= {threshold} * (size + smallest)")
        .select("bucket", "doc_id", "component", "most_shared")
    )


def _estimate_shingle_frequencies(
    texts: DataFrame, config: SimilarityConfig
) -> np.ndarray:
    """Estimate shingle document frequencies by counting into a fixed number of hash slots."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes = np.concatenate(config.hashed_sets(chunk["text"]))
            slots, doc_freqs = np.unique_counts(
                (hashes % _NUM_HASH_SLOTS).astype(np.int64)
            )
            yield pa.record_batch({"slot": slots, "n": doc_freqs})

    partial_counts = texts.mapInArrow(count_shingles, "slot long, n long")
    totals = partial_counts.groupBy("slot").agg(*named_columns(n="sum(n)")).toArrow()
    return np.bincount(
        totals["slot"].to_numpy(), totals["n"].to_numpy(), _NUM_HASH_SLOTS
    )


def _build_block_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each bucket into blocks and collect the members of each block pair.

    The largest component gets its own blocks, numbered last. Every other block is paired with
    itself and all later blocks.
    """
    num_other_blocks = f"ceil((size - insiders) / {block_size})"
    num_largest_blocks = f"ceil(insiders / {block_size})"
    in_largest = "component = home"
    doc_hash = "hash(doc_id)"
    block = f"if({in_largest}, {num_other_blocks} + pmod({doc_hash}, {num_largest_blocks}), pmod({doc_hash}, {num_other_blocks}))"
    partner_blocks = f"sequence(0, {num_other_blocks} + if({in_largest}, 0, {num_largest_blocks}) - 1)"
    return (
        members.withColumn(
            "most_shared", *named_columns(most_shared="nvl(most_shared, n_shingles)")
        )
        .selectExpr("*", f"{block} AS block", f"explode({partner_blocks}) AS partner")
        .groupBy(
            "bucket",
            *named_columns(
                left="least(block, partner)", right="greatest(block, partner)"
            ),
        )
        .agg(
            *named_columns(
                members=f"collect_list(struct({', '.join(_MEMBER_COLUMNS)}))"
            )
        )
    )


def _compare_block_pairs(
    block_pairs: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Return the cross-component pairs that pass the size and sketch distance filters.

    To avoid duplicates, an LSH band's bucket skips pairs that also share an earlier band.
    """
    *scalars, bands, parity = block_pairs["members"].flatten().flatten()
    blocks, doc_ids, components, sizes, max_overlap = (
        column.to_numpy() for column in scalars
    )
    bands, parity = (
        lists.flatten().to_numpy().reshape(len(doc_ids), -1)
        for lists in (bands, parity)
    )
    min_overlap_ratio = config.threshold / (1 + config.threshold) - _ROUNDING_TOLERANCE
    max_distance = config.most_differing_bits

    offsets = sizes_to_offsets(block_pairs["members"].value_lengths().to_numpy())
    keys = (block_pairs[name].to_numpy() for name in ("bucket", "left", "right"))
    pairs = []
    for bucket, left_block, right_block, start, stop in zip(
        *keys, offsets, offsets[1:]
    ):
        left = start + np.flatnonzero(blocks[start:stop] == left_block)[:, None]
        right = start + np.flatnonzero(blocks[start:stop] == right_block)
        component_filter = np.less if left_block == right_block else np.not_equal
        hamming_distances = np.bitwise_count(
            (parity[left] ^ parity[right]).view(np.uint64)
        ).sum(2, int)
        overlap_bound = np.minimum(max_overlap[left], max_overlap[right])
        rows, columns = np.nonzero(
            component_filter(components[left], components[right])
            & (hamming_distances <= max_distance)
            & (overlap_bound >= min_overlap_ratio * (sizes[left] + sizes[right]))
        )
        left, right = left[rows, 0], right[columns]
        first_shared_band = bands[left, (bands[left] == bands[right]).argmax(axis=1)]
        keep_mask = (first_shared_band == bucket) | (bands[left] != bucket).all(axis=1)
        pairs.append(
            [
                doc_ids[left[keep_mask]],
                doc_ids[right[keep_mask]],
                hamming_distances[rows, columns][keep_mask],
            ]
        )
    *endpoints, distances = np.hstack(pairs)
    low, high = np.sort(endpoints, axis=0)
    return pa.record_batch({"low": low, "high": high, "differing": distances})

"""Cluster near-duplicate documents with MinHash LSH.

Candidate pairs come from MinHash bands, are filtered by odd sketches, and are verified on their
full shingle sets. Only the connected components are needed, not every edge, so the pairs within a
component are never fully enumerated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. In each LSH bucket, members are compared with one hub: the member with the most collisions
   across all bands. This connects a dense cluster in time linear in its size.
3. Buckets that still span several components are searched for edges between them; see
   ``bucket_search``.

Bucket sizes are not capped. Texts with no words match nothing. Rows with a null id also match
nothing and are kept with a null ``component_id``. Rows that share an id are one node of the graph.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from roaslake.frames import broadcast_if_small, materialize
from roaslake.functions.sql import named_columns
from roaslake.llm.batches import CHUNK_BYTES, chunk_batches, select_id_and_text
from roaslake.llm.bucket_search import find_candidate_pairs
from roaslake.llm.components import connected_components
from roaslake.llm.odd_sketch import SKETCH_SCHEMA, SimilarityConfig
from roaslake.session import session_options

LARGE_BUCKET_THRESHOLD = 256

# One edge is enough to merge two components. When there are many candidates, this many of the
# closest are verified first for each pair of components.
_NUM_CLOSEST_CANDIDATES = 4

# Keep Arrow batches small: they are held off-heap in both the JVM and Python, and get chunked anyway.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)
}


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    split_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id reachable through verified edges, and that document is kept.
    Buckets with more than ``split_threshold`` members are split, which affects only performance.
    """
    texts = select_id_and_text(docs)
    with session_options(docs.sparkSession, _SMALL_ARROW_BATCH_CONF):
        sketches = materialize(
            texts.mapInArrow(
                lambda batches: map(config.sketch, chunk_batches(batches)),
                SKETCH_SCHEMA,
            )
        )
        representatives = materialize(_deduplicate_by_fingerprint(sketches))
        components = _resolve_components(
            materialize(_find_bucket_collisions(representatives)),
            texts,
            config,
            split_threshold,
        )
    component_lookup = _with_component(representatives, components).select(
        "fingerprint", "component"
    )
    return (
        sketches.join(component_lookup, "fingerprint", "left")
        .selectExpr("*", "nvl2(doc_id, nvl(component, doc_id), NULL) AS component_id")
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each cluster's row with the smallest id, unchanged. If several share it, keep one."""
    duplicate_ids = broadcast_if_small(
        cluster_near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(*named_columns(kept="any(kept)", deliveries="count(*)"))
        .filter("NOT kept OR deliveries > 1")
    ).alias("verdict")
    join_condition = expr("doc.doc_id = verdict.doc_id")
    unique_docs = docs.alias("doc").join(duplicate_ids, join_condition, "left_anti")
    deduplicated_docs = (
        docs.alias("doc")
        .join(duplicate_ids.filter("kept"), join_condition, "left_semi")
        .groupBy("doc_id")
        .agg(*named_columns(chosen="min_by(struct(doc.*), coalesce(text, ''))"))
    )
    return unique_docs.union(deduplicated_docs.select("chosen.*"))


def _deduplicate_by_fingerprint(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            *named_columns(
                doc_id="min(doc_id)", sketch="first(struct(n_shingles, bands, parity))"
            )
        )
        .select("fingerprint", "doc_id", "sketch.*")
    )


def _find_bucket_collisions(representatives: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with the shared ``buckets`` and total ``collisions``."""
    doc_buckets = representatives.selectExpr("doc_id", "explode(bands) AS bucket")
    shared = (
        doc_buckets.groupBy("bucket")
        .agg(*named_columns(others="count(*) - 1"))
        .filter("others > 0")
    )
    return (
        doc_buckets.join(broadcast_if_small(shared), "bucket")
        .groupBy("doc_id")
        .agg(*named_columns(buckets="collect_list(bucket)", collisions="sum(others)"))
        .join(representatives.drop("fingerprint"), "doc_id")
    )


def _resolve_components(
    colliding_docs: DataFrame,
    all_texts: DataFrame,
    config: SimilarityConfig,
    split_threshold: int,
) -> DataFrame:
    """Compute the connected components of ``colliding_docs``, verifying only the pairs needed."""
    ids = broadcast_if_small(colliding_docs.select("doc_id"))
    texts = materialize(all_texts.join(ids, "doc_id", "left_semi").distinct())

    def verify_and_merge(components: DataFrame, candidates: DataFrame) -> DataFrame:
        edges = _verify_pairs(candidates, texts, config)
        return connected_components(edges.union(components.select("component", "node")))

    members = materialize(_pair_members_with_hub(colliding_docs))
    hub_candidates = _find_hub_candidates(members, colliding_docs, config)
    components = connected_components(_verify_pairs(hub_candidates, texts, config))

    member_components = _with_component(members.drop("hub"), components)
    candidates = materialize(
        find_candidate_pairs(
            member_components, colliding_docs, texts, config, split_threshold
        )
    )
    if candidates.count() > _NUM_CLOSEST_CANDIDATES * colliding_docs.count():
        rank = "row_number() OVER (PARTITION BY groups ORDER BY differing, low, high) AS rank"
        ranked = _filter_cross_component_pairs(candidates, components).selectExpr(
            "*", rank
        )
        components = verify_and_merge(
            components, ranked.filter(f"rank <= {_NUM_CLOSEST_CANDIDATES}")
        )
        candidates = _filter_cross_component_pairs(candidates, components)
    return verify_and_merge(components, candidates)


def _pair_members_with_hub(colliding_docs: DataFrame) -> DataFrame:
    """Return a ``(bucket, doc_id, hub)`` row for every non-hub member of each bucket."""
    doc_buckets = colliding_docs.selectExpr(
        "doc_id", "collisions", "explode(buckets) AS bucket"
    )
    hubs = doc_buckets.groupBy("bucket").agg(
        *named_columns(hub="max(struct(collisions, doc_id)).doc_id")
    )
    return (
        doc_buckets.join(broadcast_if_small(hubs), "bucket")
        .filter("doc_id != hub")
        .drop("collisions")
    )


def _find_hub_candidates(
    members: DataFrame, colliding_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    hamming_distance = "aggregate(zip_with(own, other, (a, b) -> bit_count(a ^ b)), 0, (n, m) -> n + m)"
    return (
        members.selectExpr("least(doc_id, hub) AS low", "greatest(doc_id, hub) AS high")
        .distinct()
        .join(colliding_docs.selectExpr("doc_id AS low", "parity AS own"), "low")
        .join(colliding_docs.selectExpr("doc_id AS high", "parity AS other"), "high")
        .filter(f"{hamming_distance} <= {config.most_differing_bits}")
        .select("low", "high")
    )


def _verify_pairs(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``(low, high)`` whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "own"):
            columns = chunk["own"].to_pylist(), chunk["other"].to_pylist()
            shingles = {
                text: config.shingles(text) for text in {*columns[0], *columns[1]}
            }
            is_match = [
                config.links(shingles[left], shingles[right])
                for left, right in zip(*columns)
            ]
            yield chunk.select(["low", "high"]).filter(is_match)

    return (
        candidates.select("low", "high")
        .join(texts.selectExpr("doc_id AS low", "binary(text) AS own"), "low")
        .join(texts.selectExpr("doc_id AS high", "binary(text) AS other"), "high")
        .mapInArrow(verify_batches, "low long, high long")
    )


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs that span two components, with the sorted component ids as ``groups``."""
    with_low_component = _with_component(pairs, components, "low").withColumnRenamed(
        "component", "other"
    )
    return (
        _with_component(with_low_component, components, "high")
        .filter("component != other")
        .selectExpr(*pairs.columns, "sort_array(array(component, other)) AS groups")
    )


def _with_component(
    nodes: DataFrame, components: DataFrame, node_column: str = "doc_id"
) -> DataFrame:
    joined = nodes.join(
        components.withColumnRenamed("node", node_column), node_column, "left"
    )
    return joined.withColumn("component", coalesce("component", node_column))

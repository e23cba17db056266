import random

import numpy as np
import pyarrow as pa
import pytest

from roaslake.llm.batches import select_id_and_text
from roaslake.llm.bucket_search import find_candidate_pairs
from roaslake.llm.components import connected_components
from roaslake.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from roaslake.llm.odd_sketch import SimilarityConfig
from tests.llm import brute_force
from tests.llm.corpora import corpus, replace_random_words, generate_text, tangled_texts
from tests.support import make_df, collect_sorted_rows


def generate_chained_near_duplicates():
    """Generate each text by editing an earlier one, so clusters depend on edges that bypass hubs."""
    rng = random.Random(0)
    texts = [generate_text(5, 120)]
    for seed in range(150):
        texts.append(replace_random_words(rng.choice(texts), seed, rng.randint(1, 3)))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "crowd"), [(85, 1000), (85, 4), (80, 20)])
def test_clusters_match_brute_force(spark, percent, crowd):
    texts = tangled_texts() + generate_chained_near_duplicates()
    clusters = cluster_near_duplicates(
        corpus(spark, texts), SimilarityConfig(percent / 100), crowd
    )
    assert collect_sorted_rows(clusters) == brute_force.find_near_duplicate_groups(
        texts, percent
    )


def test_oversized_bucket_yields_only_the_pair_above_threshold(spark):
    template = generate_text(1, 200)
    similarity = SimilarityConfig(0.85)
    texts = [f"{template} {generate_text(10 + n, 20)}" for n in range(300)]
    docs = select_id_and_text(corpus(spark, [*texts, f"{texts[7]} more"]))
    (batch,) = docs.toArrow().combine_chunks().to_batches()
    sketches = spark.createDataFrame(pa.table(similarity.sketch(batch)))
    members = docs.selectExpr("0L AS bucket", "doc_id", "doc_id AS component")
    candidates = find_candidate_pairs(members, sketches, docs, similarity, crowd=50)
    assert collect_sorted_rows(candidates, "low", "high") == [(7, 300)]


def test_clusters_match_brute_force_with_many_candidate_pairs(spark):
    texts = [
        replace_random_words(generate_text(1, 200), seed, 1 + seed % 4)
        for seed in range(400)
    ]
    clusters = cluster_near_duplicates(corpus(spark, texts), SimilarityConfig(0.85))
    assert collect_sorted_rows(clusters) == brute_force.find_near_duplicate_groups(
        texts, 85
    )


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    texts = [" ".join(words) for words in (first, first[:89], second, second[:88])]
    clusters = cluster_near_duplicates(corpus(spark, texts), SimilarityConfig(0.85))
    assert collect_sorted_rows(clusters, "n_shingles", "component_id") == [
        (84, 3),
        (85, 0),
        (100, 0),
        (100, 2),
    ]


def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    similarity = SimilarityConfig(0.85)

    def hamming_distance(seed, n_shared):
        words = generate_text(seed, 204).split()
        texts = [" ".join(words), " ".join(words[: n_shared + 4])]
        sketches = similarity.sketch(pa.record_batch({"doc_id": [0, 1], "text": texts}))
        left, right = np.array(sketches["parity"].to_pylist()).view(np.uint64)
        return int(np.bitwise_count(left ^ right).sum())

    similar_distances = np.array(
        [hamming_distance(seed, n_shared=170) for seed in range(300)]
    )
    dissimilar_distances = np.array(
        [hamming_distance(seed, n_shared=120) for seed in range(300)]
    )
    bits = similarity.bits
    samples = similarity.samples
    estimates = 1 + bits / (4 * samples) * np.log1p(-2 * similar_distances / bits)
    assert estimates.mean() == pytest.approx(0.85, abs=0.005) and estimates.std() < 0.02
    assert (
        similar_distances.max()
        <= similarity.most_differing_bits
        < dissimilar_distances.min()
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other = generate_text(2, 200)
    texts = [text, text, text, replace_random_words(text, 0, 1), other, None, None]
    docs = corpus(spark, texts, ids=[None, -5, -5, 7, 8, 9, 10])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "kept") == [
        (n, "extra") for n in (None, -5, 8, 9, 10)
    ]


def test_connected_components_span_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 900)
    edges = [
        *zip(nodes[:700], nodes[1:701]),
        *((nodes[701], node) for node in nodes[702:]),
    ]
    edges_df = make_df(
        spark, [sorted(edge) for edge in edges * 2], "low long, high long"
    )
    expected = brute_force.find_connected_components(nodes, edges).items()
    assert collect_sorted_rows(
        connected_components(edges_df, links_per_task=200)
    ) == sorted(
        (node, component_id) for node, component_id in expected if node != component_id
    )

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roaslake.llm import language_id
from roaslake.llm.quality_model import (
    FactorisationMachine,
    FeatureSpace,
    SparseRows,
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text
from tests.support import make_df, collect_sorted_rows

# Alphabets of three synthetic languages.
ALPHABETS = {"aa": "abcdeilmno", "bb": "aeiorstuvw", "cc": "αβγδεηικλμ"}


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    features = FeatureSpace()
    n_features = features.size
    weights = rng.normal(size=n_features)
    factors = rng.normal(0, 0.3, (4, n_features))
    centre = np.zeros(n_features)
    scale = np.ones(n_features)
    bias = np.ones(1)
    model = FactorisationMachine(features, centre, scale, bias, weights, factors)
    indices = rng.choice(n_features, 12, replace=False)
    values = rng.random(12)
    pairwise_sum = sum(
        factors[:, indices[a]] @ factors[:, indices[b]] * values[a] * values[b]
        for a, b in combinations(range(12), 2)
    )
    expected = 1 / (1 + np.exp(-(1 + weights[indices] @ values + pairwise_sum)))
    row = SparseRows(indices, values, sizes=np.array([12]))
    assert model.probabilities(row) == pytest.approx([expected])


def test_learns_interaction_between_words_and_metadata(spark):
    texts = [
        f"{['north', 'south'][n % 2]} " * 20 + generate_text(n, 5) for n in range(600)
    ]
    docs = corpus(spark, texts).selectExpr("*", "nullif(doc_id DIV 2 % 2, 0) AS site")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2 = doc_id DIV 2 % 2) AS quality")
    model = fit_quality_model(
        docs,
        labels.filter("doc_id < 400"),
        FeatureSpace(metadata=["site"]),
        TrainingConfig(max_rows=300),
    )
    held_out = score_quality(docs.filter("doc_id >= 400"), model).join(labels, "doc_id")
    assert held_out.filter("int(score >= 0.5) = quality").count() >= 190


def test_edge_case_scores_depend_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    ids = [None, *range(1, len(texts))]
    docs = corpus(spark, texts * 2, ids * 2)
    labels = [(1, 0), (1, 0), (2, None), (3, 7), (8, 0), (10, 1), (None, 1), (99, 1)]
    labels = make_df(spark, labels, "doc_id long, quality int")
    scores = collect_sorted_rows(score_quality(docs, fit_quality_model(docs, labels)))
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[1] < 0.5 < dict(scores)[10]
    untrained_scores = score_quality(docs, fit_quality_model(docs, labels.limit(0)))
    assert set(collect_sorted_rows(untrained_scores, "score")) == {(0.5,)}


def test_text_encoding_is_weighted_sum_of_trigram_hypervectors():
    def encode_letter(char, shift):
        return np.roll(language_id.encode_letters(np.array([ord(char)]), 128)[0], shift)

    expected = sum(
        count.bit_length()
        * (encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)).astype(int)
        for (a, b, c), count in Counter(
            brute_force.sliding_windows(" banana é ban ", 3)
        ).items()
    )
    vectors = language_id.encode_texts(
        pa.array(["other", "Banana, 12 É\nban!", "?"]), 128
    )
    assert list(vectors[1]) == list(expected) and not vectors[2].any()


def test_identifies_languages_of_unseen_and_edge_case_texts(spark):
    rows = [
        (1, generate_text(n, 200, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(10)
    ]
    rows += [
        (None, None, "aa"),
        (2, "123", "letterless"),
        (3, generate_text(1, 50), None),
    ]
    train_df = make_df(spark, rows, "doc_id long, text string, lang string")
    profiles = language_id.fit_language_profiles(train_df)
    assert profiles.languages == tuple(ALPHABETS)

    unseen_texts = [
        generate_text(99, n, alphabet).upper()
        for n in (15, 50_000)
        for alphabet in ALPHABETS.values()
    ]
    docs = corpus(spark, unseen_texts + EDGE_CASE_TEXTS)
    predictions = collect_sorted_rows(
        language_id.identify_languages(docs.union(docs), profiles)
    )
    assert predictions[::2] == predictions[1::2]
    assert [lang for _, lang, _ in predictions[:12:2]] == [*ALPHABETS, *ALPHABETS]
    for text, (_, lang, score) in zip(EDGE_CASE_TEXTS, predictions[12::2], strict=True):
        assert (lang != "und") == any(map(str.isalpha, text or "")) and 0 <= score <= 1

    untrained_predictions = language_id.identify_languages(
        docs, language_id.fit_language_profiles(train_df.limit(0))
    )
    assert set(collect_sorted_rows(untrained_predictions, "lang_pred", "score")) == {
        ("und", 0)
    }

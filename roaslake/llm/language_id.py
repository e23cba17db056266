"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram binds its letters by multiplying their
vectors, each rotated by its distance from the end, which gives a vector nearly orthogonal to those
of all other n-grams. A text or language is encoded as the weighted sum, or bundle, of its n-gram
vectors, and each text is assigned the language with the highest cosine similarity.

Texts are lowercased, and each run of non-letters is collapsed to one space. Every row is scored on
its text alone, so duplicate rows get identical results and a null id stays null.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roaslake.functions.sql import named_columns
from roaslake.llm.batches import (
    run_start_mask,
    chunk_batches,
    group_starts_and_sizes,
    select_id_and_text,
    hash_integers,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_NGRAM_BATCH_SIZE = 1024
_TEXT_BATCH_SIZE = 2048
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted language profiles. Row i of ``prototypes`` is the vector for ``languages[i]``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype vector per language from the documents with a non-null ``lang``.

    Bundling is linear, so weights are summed first and each n-gram is encoded only once per
    language. Square-root scaling of the weights keeps a few frequent n-grams from dominating.
    """
    if dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")

    def sum_ngram_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            features = _WeightedNgrams(chunk["text"])
            languages = chunk["lang"].dictionary_encode()
            totals = (
                pa.table(
                    {
                        "lang": languages.take(features.rows),
                        "id": features.ids,
                        "n": features.weights,
                    }
                )
                .group_by(["lang", "id"], use_threads=False)
                .aggregate([("n", "sum")])
            )
            columns = (
                totals["lang"].cast(pa.string()),
                features.grams[totals["id"]],
                totals["n_sum"],
            )
            yield from pa.table(list(columns), ["lang", "gram", "weight"]).to_batches()

    def bundle_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), _NGRAM_BATCH_SIZE):
                sub_batch = batch[start : start + _NGRAM_BATCH_SIZE]
                languages, ngrams, weights = (
                    np.asarray(column) for column in sub_batch.columns
                )
                vectors = encode_ngrams(ngrams, dimensions)
                for language in set(languages):
                    mask = languages == language
                    partial_sums[language] = (
                        partial_sums.get(language, 0) + weights[mask] @ vectors[mask]
                    )
        for language, vector in partial_sums.items():
            yield pa.record_batch({"lang": [language], "vector": [vector]})

    prototype_table = (
        select_id_and_text(docs.filter("lang IS NOT NULL"), "string(lang) AS lang")
        .mapInArrow(sum_ngram_weights, "lang string, gram long, weight long")
        .groupBy("lang", "gram")
        .agg(*named_columns(weight="round(16 * sqrt(sum(weight)))"))
        .mapInArrow(bundle_ngrams, "lang string, vector array<double>")
        .selectExpr("lang", "posexplode(vector) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(*named_columns(value="sum(value)"))
        .orderBy("lang", "dimension")
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
    )
    if len(prototype_table) > MAX_LANGUAGES * dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = prototype_table["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(prototype_table["lang"].unique().to_pylist()), prototypes
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the cosine similarity clipped to [0, 1]. The result is ``und`` with a score of 0
    if the text has no letters or ``profiles`` has no languages.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        (profiles.languages, profiles.prototypes)
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prototypes = broadcast_profiles.value
        labels = pa.array([*languages, UNDETERMINED])
        for chunk in chunk_batches(batches, limit=2 << 20):
            for start in range(0, len(chunk), _TEXT_BATCH_SIZE):
                sub_batch = chunk[start : start + _TEXT_BATCH_SIZE]
                vectors = encode_texts(sub_batch["text"], prototypes.shape[1])
                norm_products = np.outer(
                    *(
                        np.linalg.norm(matrix, axis=1)
                        for matrix in (vectors, prototypes)
                    )
                )
                similarities = vectors @ prototypes.T / np.maximum(norm_products, 1)
                undetermined_scores = np.where(vectors.any(axis=1), -np.inf, np.inf)
                label_indices = np.column_stack(
                    [similarities, undetermined_scores]
                ).argmax(axis=1)
                scores = np.minimum(similarities.max(axis=1, initial=0), 1)
                columns = [sub_batch["doc_id"], labels.take(label_indices), scores]
                yield pa.record_batch(columns, names=["doc_id", "lang_pred", "score"])

    return select_id_and_text(docs).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def encode_letters(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each code point as a deterministic vector of +1 and -1."""
    num_blocks = dimensions // 64
    bits = np.unpackbits(
        hash_integers(code_points[:, None] * num_blocks + np.arange(num_blocks)).view(
            np.uint8
        ),
        1,
    )
    return 2 * bits.view(np.int8) - 1


def encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind the letter vectors of each n-gram, given as code points packed into one integer."""
    vectors = np.ones((len(ngrams), dimensions), np.int8)
    for distance in range(_NGRAM_SIZE):
        code_points = ngrams >> (distance * _LETTER_BITS) & ((1 << _LETTER_BITS) - 1)
        letters, inverse = np.unique(code_points, return_inverse=True)
        vectors *= np.roll(encode_letters(letters, dimensions), distance, axis=1)[
            inverse
        ]
    return vectors


def encode_texts(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Encode each text as the weighted sum of its n-gram vectors.

    All terms are integers, so other texts in the batch cannot affect rounding.
    """
    features = _WeightedNgrams(texts)
    vectors = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, len(features.grams), _NGRAM_BATCH_SIZE):
        ngrams = features.grams[start : start + _NGRAM_BATCH_SIZE]
        entries = slice(
            *np.searchsorted(features.ids, [start, start + _NGRAM_BATCH_SIZE])
        )
        weights = np.zeros((len(texts), len(ngrams)), np.float32)
        weights[features.rows[entries], features.ids[entries] - start] = (
            features.weights[entries]
        )
        has_ngrams = weights.any(axis=1)
        vectors[has_ngrams] += weights[has_ngrams] @ encode_ngrams(
            ngrams, dimensions
        ).astype(np.float32)
    return vectors.astype(np.float64)


class _WeightedNgrams:
    """Sparse n-gram features: text ``rows[i]`` has ``grams[ids[i]]`` with weight ``weights[i]``.

    Weights are sublinear, 1 + floor(log2(count)), so a frequently repeated word does not dominate.
    """

    def __init__(self, texts: pa.Array):
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        rows = np.repeat(np.arange(len(texts), dtype=np.int32), list(map(len, padded)))
        alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
        is_letter = np.strings.isalpha(alphabet.view("U1"))[code_points]
        keep_mask = is_letter | np.roll(is_letter, 1) | run_start_mask(rows)
        code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]
        rows = rows[keep_mask]

        num_windows = max(len(code_points) - _NGRAM_SIZE + 1, 0)
        packed = np.zeros(num_windows, np.int64)
        for offset in range(_NGRAM_SIZE):
            packed <<= _LETTER_BITS
            packed |= code_points[offset : offset + num_windows]
        within_text = rows[:num_windows] == rows[_NGRAM_SIZE - 1 :]
        encoded = pa.array(packed[within_text]).dictionary_encode()

        flat_indices = np.sort(
            encoded.indices.to_numpy() * np.int64(len(texts))
            + rows[:num_windows][within_text]
        )
        starts, counts = group_starts_and_sizes(run_start_mask(flat_indices))
        self.grams = encoded.dictionary.to_numpy()
        self.ids, self.rows = np.divmod(flat_indices[starts], len(texts))
        self.weights = np.frexp(counts)[1]

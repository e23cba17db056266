"""A factorisation machine for document-level quality scoring.

Each document is a sparse feature vector of hashed words, text statistics and hashed metadata. Every
feature has a linear weight and a latent factor vector, and the dot product of two factor vectors is
the weight of that pairwise interaction. The sum over all pairs equals half of "the square of the
sum minus the sum of the squares", so scoring is linear in the number of features.

A score depends only on the row's text and the configured metadata: duplicate rows get equal scores
and a null id stays null. Null text is treated as empty, and null metadata as a separate category.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from roaslake.functions.sql import named_columns
from roaslake.llm.batches import (
    WordBatch,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    chunk_batches,
    group_starts_and_sizes,
    select_id_and_text,
    concat_ranges,
)

MAX_TRAINING_ROWS = 10_000

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_NUM_STATISTICS = 7 + len(_BYTE_CLASSES)
_MAX_Z_SCORE = 5


@dataclass(frozen=True)
class FeatureSpace:
    """Feature vector layout: text statistics, then hashed metadata, then hashed words.

    ``metadata`` holds column names or SQL expressions, which are treated as categorical features.
    """

    metadata: Sequence[str] = ()
    metadata_slots: int = 1 << 10
    word_slots: int = 1 << 14

    @property
    def size(self) -> int:
        return _NUM_STATISTICS + self.metadata_slots + self.word_slots

    def inputs(self, docs: DataFrame) -> DataFrame:
        index_exprs = (
            f"{_NUM_STATISTICS} + pmod(xxhash64({i}, string({expr})), {self.metadata_slots})"
            for i, expr in enumerate(self.metadata)
        )
        return select_id_and_text(
            docs, f"CAST(array({', '.join(index_exprs)}) AS array<int>) AS metadata"
        )

    def extract(self, chunk: pa.RecordBatch) -> "SparseRows":
        """Extract sparse features. Word features are sqrt(term frequency), giving unit L2 norm."""
        words = WordBatch(chunk["text"])
        word_indices = (
            self.size - 1 - (words.hashes(1) >> 32).astype(np.int64) % self.word_slots
        )
        trigrams = words.hashes(3)
        class_masks = np.array(
            [np.isin(np.arange(256), list(chars)) for chars in _BYTE_CLASSES], float
        )
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        indices, values = [], []
        for text, metadata_indices, start, stop in zip(
            texts, chunk["metadata"].to_pylist(), words.bounds, words.bounds[1:]
        ):
            sorted_indices = np.sort(word_indices[start:stop])
            group_starts, counts = group_starts_and_sizes(
                run_start_mask(sorted_indices)
            )
            stats = _compute_text_statistics(
                text, counts, trigrams[start : max(start, stop - 2)], class_masks
            )
            indices.append(
                np.concatenate(
                    [
                        np.arange(_NUM_STATISTICS),
                        metadata_indices,
                        sorted_indices[group_starts],
                    ]
                )
            )
            values.append(
                np.concatenate(
                    [
                        stats,
                        np.ones(len(metadata_indices)),
                        np.sqrt(counts / (stop - start)),
                    ]
                )
            )
        return SparseRows(
            np.concatenate(indices).astype(np.int32),
            np.concatenate(values).astype(np.float32),
            np.array(list(map(len, indices))),
        )


def _compute_text_statistics(
    text: bytes, word_counts: np.ndarray, trigrams: np.ndarray, class_masks: np.ndarray
) -> list:
    n_words = max(word_counts.sum(), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_lines = max(len(lines), 1)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        np.log(n_words),
        np.log1p(len(text) / n_words),
        np.log(n_words / n_lines),
        len(word_counts) / n_words,
        (word_counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(~run_start_mask(np.sort(trigrams))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        *(class_masks @ histogram / max(len(text), 1)),
    ]


@dataclass(frozen=True)
class SparseRows:
    """Concatenated sparse feature vectors. Row i has ``sizes[i]`` entries, always at least one."""

    slots: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        entries = concat_ranges(
            sizes_to_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseRows(
            self.slots[entries], self.values[entries], self.sizes[row_indices]
        )

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``terms`` of each row along the last axis."""
        return np.add.reduceat(terms, sizes_to_offsets(self.sizes)[:-1], axis=-1)


@dataclass
class FactorisationMachine:
    """Model parameters. Each feature has a ``centre``, ``scale``, weight and ``factors`` column."""

    features: FeatureSpace
    centre: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def standardised(self, rows: SparseRows) -> np.ndarray:
        values = (rows.values - self.centre[rows.slots]) / self.scale[rows.slots]
        return values.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        values = self.standardised(rows)
        terms = self.factors.take(rows.slots, axis=1) * values
        interactions = sum(rows.sum(terms) ** 2 - rows.sum(terms**2)) / 2
        logits = self.bias + rows.sum(self.weights[rows.slots] * values) + interactions
        return (1 + np.tanh(logits / 2)) / 2

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean logistic loss gradients for ``bias``, ``weights`` and ``factors``."""

        def sum_by_feature(grads: np.ndarray) -> np.ndarray:
            return np.bincount(rows.slots, grads, self.features.size)

        errors = (self.probabilities(rows) - labels) / len(labels)
        values = self.standardised(rows)
        terms = self.factors.take(rows.slots, axis=1) * values
        linear_grads = np.repeat(errors, rows.sizes) * values
        other_terms = np.repeat(rows.sum(terms), rows.sizes, axis=1) - terms
        return [
            errors.sum(),
            sum_by_feature(linear_grads),
            np.array(list(map(sum_by_feature, linear_grads * other_terms))),
        ]


@dataclass(frozen=True)
class TrainingConfig:
    """Mini-batch AdaGrad settings. ``max_rows`` caps the training rows collected to the driver."""

    max_rows: int = MAX_TRAINING_ROWS
    rank: int = 8
    steps: int = 400
    batch_rows: int = 48
    linear_rate: float = 0.2
    factor_rate: float = 0.02
    decay: float = 1e-3
    seed: int = 0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureSpace = FeatureSpace(),
    config: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Fit a model to ``labels.quality``, sampling the labelled documents with the lowest id hashes.

    Labels other than 0 and 1 are ignored, and multiple labels for one id are averaged. With no
    usable labels, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(label="double(avg(quality))"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_rows)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows = features.extract(chunk)
            yield (
                chunk.select(["doc_id", "label"])
                .append_column("slots", to_list_array(rows.slots, rows.sizes))
                .append_column("values", to_list_array(rows.values, rows.sizes))
            )

    sample = (
        features.inputs(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .mapInArrow(
            extract_features,
            "doc_id long, label double, slots array<int>, values array<float>",
        )
        .groupBy("doc_id", "label")
        .agg(*named_columns(one_per_id="min(struct(slots, values))"))
        .select("doc_id", "label", "one_per_id.*")
        .toArrow()
        .sort_by("doc_id")
    )
    indices = sample["slots"].combine_chunks()
    values = sample["values"].combine_chunks()
    rows = SparseRows(
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
        indices.value_lengths().to_numpy(),
    )
    return _train_adagrad(rows, sample["label"].to_numpy(), features, config)


def _train_adagrad(
    rows: SparseRows, labels: np.ndarray, features: FeatureSpace, config: TrainingConfig
) -> FactorisationMachine:
    n_features = features.size
    rng = np.random.default_rng(config.seed)
    model = FactorisationMachine(
        features,
        centre=np.zeros(n_features),
        scale=np.ones(n_features),
        bias=np.zeros(1),
        weights=np.zeros(n_features),
        factors=np.zeros((config.rank, n_features)),
    )
    if not len(labels):
        return model
    stats = rows.values[rows.slots < _NUM_STATISTICS].reshape(-1, _NUM_STATISTICS)
    model.centre[:_NUM_STATISTICS] = stats.mean(axis=0)
    model.scale[:_NUM_STATISTICS] = np.maximum(stats.std(axis=0), 0.01)
    model.factors += rng.normal(0, 0.01, model.factors.shape)

    params = model.bias, model.weights, model.factors
    learning_rates = config.linear_rate, config.linear_rate, config.factor_rate
    accumulators = [np.full(param.shape, 1e-3) for param in params]
    for _ in range(config.steps):
        batch = rng.integers(len(labels), size=config.batch_rows)
        grads = model.gradients(rows.take(batch), labels[batch])
        for param, grad, accumulator, learning_rate in zip(
            params, grads, accumulators, learning_rates
        ):
            grad = grad + config.decay * param
            accumulator += grad**2
            param -= learning_rate * grad / np.sqrt(accumulator)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return each ``doc_id`` with its probability of high quality as ``score``. No shuffle."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            scores = model.probabilities(model.features.extract(chunk))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return model.features.inputs(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )

"""A quality classifier: a factorisation machine over hashed words, text structure and metadata.

Every feature has a weight and a latent vector, and every pair of features in a text adds the dot
product of their vectors to its score. These pairwise interactions equal half of "the square of the
sum minus the sum of the squares", so scoring is linear in the number of features (Rendle,
"Factorization Machines", 2010). The model is fitted on a bounded sample, and scoring requires no
shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64
from pyspark.sql.types import NumericType

from cellwave.functions import literal, named, quoted
from cellwave.llm.batches import (
    Batches,
    WordSpans,
    find_word_spans,
    get_group_indices,
    map_text_batches,
    slice_batches,
    hash_spans,
    get_utf8_buffer,
)
from cellwave.workspace import materialize

# Byte classes whose relative frequencies are used as text features.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(0x80, 0x100)),
)
_STEPS_PER_STATISTIC = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Feature settings and hyperparameters for training.

    ``max_examples`` caps the number of labelled documents sampled, and ``buckets`` caps the word
    features per document. ``metadata`` lists the columns to use as features besides the text. The
    penalties are the precisions of Gaussian priors, so their effect shrinks as data grows.
    """

    metadata: tuple[str, ...] = ()
    max_examples: int = 10_000
    buckets: int = 2**13
    rank: int = 8
    steps: int = 400
    batch_size: int = 128
    learning_rate: float = 0.03
    weight_penalty: float = 1.0
    factor_penalty: float = 8.0
    seed: int = 0


class SparseFeatures(NamedTuple):
    """A CSR sparse matrix. Row ``i`` has the entries ``borders[i]`` up to ``borders[i + 1]``."""

    borders: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True, eq=False)
class FactorisationMachine:
    """A fitted model, with one column of ``factors`` for each feature."""

    training: TrainingConfig
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and its weighted factor sums, which training reuses."""
        columns = features.columns
        values = features.values
        starts = features.borders[:-1]
        factor_sums = np.array(
            [np.add.reduceat(f[columns] * values, starts) for f in self.factors]
        )
        squares = (self.factors**2).sum(axis=0)[columns] * values**2
        unary_terms = np.add.reduceat(
            self.weights[columns] * values - squares / 2, starts
        )
        return self.bias + unary_terms + (factor_sums**2).sum(axis=0) / 2, factor_sums


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> FactorisationMachine:
    """Fit a model to ``labels.quality`` on a seeded sample of ``training.max_examples`` documents.

    Labels other than 0 and 1, conflicting labels and labels without a document are ignored.
    Duplicate rows count once. With no labels, every score is 0.5.
    """
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(*named(label="avg(quality)")).filter(
        "label IN (0, 1)"
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    randomised = matched_labels.orderBy(
        xxhash64(lit(training.seed), "doc_id"), "doc_id"
    )
    sample = broadcast(
        materialize(randomised.limit(training.max_examples), "training-labels")
    )

    def build_examples(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            offsets, columns, values = extract_features(batch, training)
            rows = batch.select(["doc_id", "label"])
            rows = rows.append_column(
                "columns", pa.ListArray.from_arrays(offsets, columns)
            )
            yield rows.append_column(
                "values", pa.ListArray.from_arrays(offsets, values)
            )

    labelled = (
        _prepare_inputs(docs, training)
        .join(sample, "doc_id")
        .groupBy("doc_id", "label")
    )
    deduplicated = labelled.agg(*named(first="min(struct(text, metadata))"))
    schema = "doc_id bigint, label double, columns array<int>, values array<float>"
    examples = map_text_batches(
        deduplicated.select("doc_id", "label", "first.*"), build_examples, schema
    )
    return _train_with_adam(examples.toArrow(), training)


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that the document is good.

    Null text is scored as empty, null metadata is a separate category, and long texts are not
    truncated. Identical rows get identical scores, with or without an id. Other columns are
    ignored, and empty input returns an empty result.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            logits, _ = model.logits(extract_features(batch, model.training))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(logits)}
            )

    return map_text_batches(
        _prepare_inputs(docs, model.training),
        score_batches,
        "doc_id bigint, score double",
    )


def extract_features(batch: pa.RecordBatch, training: TrainingConfig) -> SparseFeatures:
    """Concatenate L2-normalised hashed words, hashed metadata and piecewise-linear statistics."""
    content, offsets = get_utf8_buffer(batch["text"])
    words = find_word_spans(content, offsets)
    hashes = hash_spans(content, words.starts, words.ends)
    n_buckets = training.buckets
    keys = get_group_indices(words.first) * n_buckets + (
        hashes % np.uint64(n_buckets)
    ).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    bag_of_words = (
        keys // n_buckets,
        keys % n_buckets,
        np.sqrt(counts / np.diff(words.first)[keys // n_buckets]),
    )

    metadata_hashes = batch["metadata"].flatten().to_numpy()
    metadata_row_ids = np.repeat(np.arange(len(batch)), len(training.metadata))
    metadata = (
        metadata_row_ids,
        n_buckets + metadata_hashes % n_buckets,
        np.full(len(metadata_hashes), 0.5),
    )

    scaled_stats = (
        _compute_text_statistics(content, offsets, words, hashes)[:, :, None]
        * _STEPS_PER_STATISTIC
    )
    encoded_stats = np.clip(
        scaled_stats - np.arange(_STEPS_PER_STATISTIC), 0, 1
    ).reshape(len(batch), -1)
    row_ids, bin_ids = np.indices(encoded_stats.shape).reshape(2, -1)
    structure = (row_ids, 2 * n_buckets + bin_ids, encoded_stats.ravel() / 2)

    row_ids, columns, values = map(
        np.concatenate, zip(bag_of_words, metadata, structure)
    )
    order = np.argsort(row_ids, kind="stable")
    row_offsets = np.searchsorted(row_ids[order], np.arange(len(batch) + 1))
    return SparseFeatures(
        row_offsets, columns[order].astype(np.int32), values[order].astype(np.float32)
    )


def _prepare_inputs(docs: DataFrame, training: TrainingConfig) -> DataFrame:
    """Select model inputs, hashing metadata with its column name and log-bucketing numbers."""
    hash_exprs = []
    for name in training.metadata:
        value = quoted(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = f"sign({value}) * rint(log1p(abs(double({value}))))"
        hash_exprs.append(f"xxhash64({literal(name)}, {value})")
    metadata = f"CAST(array({', '.join(hash_exprs)}) AS ARRAY<BIGINT>)"
    return docs.select(
        *named(doc_id="bigint(doc_id)", text="string(text)", metadata=metadata)
    )


def _compute_text_statistics(
    content: np.ndarray, offsets: np.ndarray, words: WordSpans, hashes: np.ndarray
) -> np.ndarray:
    """Compute length, character and repetition statistics per text, scaled to roughly [0, 1]."""
    n_words = np.diff(words.first)
    row_ids = get_group_indices(words.first)
    lengths = words.ends - words.starts
    positions = np.arange(len(hashes))

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(n_words)) / np.maximum(n_words, 1)

    def duplicate_fraction(
        item_row_ids: np.ndarray, item_hashes: np.ndarray
    ) -> np.ndarray:
        keys = np.sort((item_row_ids << 40) | (item_hashes >> 24).astype(np.int64))
        n_duplicates = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(n_words)
        )
        return n_duplicates / np.maximum(
            np.bincount(item_row_ids, minlength=len(n_words)), 1
        )

    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        class_lookup[list(members)] = class_id
    class_ids = class_lookup[content]
    classified = np.flatnonzero(class_ids)
    class_counts = np.array(
        [
            np.diff(
                np.searchsorted(classified[class_ids[classified] == class_id], offsets)
            )
            for class_id in range(1, len(_BYTE_CLASSES) + 1)
        ]
    )
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(content == ord("\n")))
    line_offsets = np.union1d(line_breaks, words.first)
    trigrams = hash_spans(
        hashes, positions, np.minimum(positions + 3, words.first[row_ids + 1])
    )
    return np.column_stack(
        [
            np.log1p(n_words) / 12,
            mean_per_word(lengths) / 16,
            mean_per_word(lengths <= 3),
            duplicate_fraction(row_ids, hashes),
            duplicate_fraction(row_ids, trigrams),
            duplicate_fraction(
                row_ids[line_offsets[:-1]],
                hash_spans(hashes, line_offsets[:-1], line_offsets[1:]),
            ),
            *np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)),
        ]
    )


def _train_with_adam(
    examples: pa.Table, training: TrainingConfig
) -> FactorisationMachine:
    """Minimise L2-regularised log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    dummy_metadata = pa.array([[0] * len(training.metadata)], pa.list_(pa.int64()))
    dummy_features = extract_features(
        pa.record_batch({"text": [""], "metadata": dummy_metadata}), training
    )
    n_features = dummy_features.columns.max() + 1
    parameters = (
        np.zeros(1),
        np.zeros(n_features),
        np.zeros((training.rank, n_features)),
    )
    model = FactorisationMachine(training, *parameters)
    if not len(examples):
        return model

    (examples,) = examples.sort_by("doc_id").combine_chunks().to_batches()
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    penalties = np.array(
        [0.01, training.weight_penalty, training.factor_penalty]
    ) / len(examples)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, training.steps + 1):
        batch = examples.take(rng.integers(len(examples), size=training.batch_size))
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        for parameter, gradient, penalty, (first_moment, second_moment) in zip(
            parameters, _compute_gradients(model, batch), penalties, moments
        ):
            gradient = gradient + penalty * parameter
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-3
            parameter -= learning_rate * first_moment / (1 - 0.9**step) / scale
    return model


def _compute_gradients(
    model: FactorisationMachine, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the batch's mean log loss for the bias, weights and factors."""
    columns, values = (
        batch[name].flatten().to_numpy() for name in ("columns", "values")
    )
    offsets = batch["columns"].offsets.to_numpy()
    n_features = len(model.weights)
    logits, factor_sums = model.logits(SparseFeatures(offsets, columns, values))
    errors = (_sigmoid(logits) - batch["label"].to_numpy()) / len(batch)
    row_ids = get_group_indices(offsets)
    entry_grads = errors[row_ids] * values
    sum_term = np.array(
        [
            np.bincount(columns, entry_grads * total[row_ids], n_features)
            for total in factor_sums
        ]
    )
    self_term = model.factors * np.bincount(columns, entry_grads * values, n_features)
    return (
        errors.sum(keepdims=True),
        np.bincount(columns, entry_grads, n_features),
        sum_term - self_term,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2

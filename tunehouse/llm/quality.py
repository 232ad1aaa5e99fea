"""A fastText-style document quality classifier with learned subword embeddings.

Words, word bigrams and within-word character n-grams are hashed into a single embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to class probabilities (Joulin et al., "Bag of
Tricks for Efficient Text Classification"). Executors run stochastic gradient descent (SGD) on separate partitions of
the training sample, and their parameters are averaged after every round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from tunehouse.llm.columns import text_or_empty
from tunehouse.llm.hashing import (
    to_bucket_indices,
    code_points,
    ngram_hashes,
    word_hashes,
)
from tunehouse.llm.sampling import sample_within_budget
from tunehouse.llm.workers import map_values, ship_library
from tunehouse.session import materialize_with_metrics, short_lived_scratch

MIN_QUALITY_SCORE = 0.7

_LABELS = (0, 1)

# Number of zero vectors included in each mean for smoothing, so a few n-grams cannot produce an extreme score.
PADDING = 200

# Replaces the second word of a repeated bigram, because mean pooling alone cannot detect repetition.
_REPEAT_TOKEN = b"\0"

# Minimum SGD steps per worker per round. Small samples run for multiple epochs to reach it.
_MIN_STEPS = 1000

_MODEL_CHUNKS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Training uses at most `max_examples` labelled documents, half per label, split across at most `workers` tasks. The
    embedding table has 2^`bucket_bits` rows and `dimensions` columns, regardless of corpus size.
    """

    max_examples: int = 8000
    workers: int = 6
    rounds: int = 3
    learning_rate: float = 0.1
    bucket_bits: int = 18
    dimensions: int = 8
    word_ngrams: tuple[int, ...] = (1, 2)
    character_ngrams: tuple[int, ...] = (3, 4)
    seed: int = 0

    def features(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bucket indices of the text's n-grams in batches. Case and punctuation are kept as quality signals."""
        if words := _mask_repeated_bigrams(text.encode().split()):
            for hashes in ngram_hashes(word_hashes(words), self.word_ngrams):
                yield to_bucket_indices(hashes, self.bucket_bits)
            characters = code_points(f" {b' '.join(words).decode()} ")
            for hashes in ngram_hashes(
                characters, self.character_ngrams, separator=ord(" ")
            ):
                yield to_bucket_indices(hashes, self.bucket_bits)


@dataclass(frozen=True)
class QualityModel:
    """The classifier's per-bucket embeddings, softmax output layer and number of training `examples`."""

    settings: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    examples: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null or blank text is scored by the bias alone."""
        # The output layer is linear, so apply it once to the embedding table instead of to each document's mean.
        contrast = np.array([-1.0, 1.0])
        predict = partial(
            _predict_probability,
            self.settings,
            self.embeddings @ (self.output @ contrast),
            self.bias @ contrast,
        )
        return map_values(predict, text_or_empty(text), "double")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier to predict `quality` (0 or 1) from `text`, joining `labels` to `docs` on `doc_id`.

    Null and other label values are ignored, rows are deduplicated, and null text is treated as empty. Training uses a
    class-balanced sample, then corrects the bias for the true class priors. With no examples, every score is 0.5.
    """
    spark = docs.sparkSession
    ship_library(spark)
    valid_labels = labels.filter(col("quality").isin(*_LABELS)).selectExpr(
        "doc_id", "int(quality) as label"
    )
    sampled_labels = broadcast(
        sample_within_budget(valid_labels, settings.max_examples)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("text", text_or_empty("text"))
        .distinct()
    )
    with short_lived_scratch(spark):
        scale_exprs = {
            f"scale_{label}": f"max(if(label = {label}, stands_for, 1))"
            for label in _LABELS
        }
        sample, metrics = materialize_with_metrics(
            sample, "examples", examples="count(*)", **scale_exprs
        )
        model = _init_model(settings, metrics["examples"])
        for round_index in range(settings.rounds if model.examples else 0):
            model = _train_averaged_round(model, sample, round_index)
    bias = model.bias + np.log([metrics[name] or 1 for name in scale_exprs])
    return QualityModel(settings, model.embeddings, model.output, bias, model.examples)


def keep_good_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows whose `text` scores at least `min_score`. A model trained on no examples keeps all rows."""
    return docs.filter(model.score("text") >= min_score) if model.examples else docs


def _mask_repeated_bigrams(words: list[bytes]) -> list[bytes]:
    first_seen: dict[tuple[bytes, bytes], int] = {}
    bigrams = enumerate(pairwise(words))
    return words[:1] + [
        bigram[1] if first_seen.setdefault(bigram, i) == i else _REPEAT_TOKEN
        for i, bigram in bigrams
    ]


def _predict_probability(
    settings: TrainingConfig, bucket_logits: np.ndarray, bias_logit: float, text: str
) -> float:
    total, count = 0.0, PADDING
    for buckets in settings.features(text):
        total += bucket_logits[buckets].sum()
        count += len(buckets)
    return (1 + math.tanh((total / count + bias_logit) / 2)) / 2


def _init_model(settings: TrainingConfig, num_examples: int) -> QualityModel:
    """Initialize a model with zero embeddings, so n-grams unseen in training contribute no signal."""
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    shape = settings.dimensions, len(_LABELS)
    output = (
        np.random.default_rng(settings.seed)
        .normal(0, settings.dimensions**-0.5, shape)
        .astype(np.float32)
    )
    return QualityModel(
        settings, embeddings, output, np.zeros(len(_LABELS), np.float32), num_examples
    )


def _train_averaged_round(
    model: QualityModel, sample: DataFrame, round_index: int
) -> QualityModel:
    """Train one model replica per worker, then average their parameters chunk by chunk on the executors."""

    def train_replica(examples: pa.Table) -> pa.Table:
        parameters = np.concatenate(
            [model.embeddings.ravel(), model.output.ravel(), model.bias]
        )
        sorted_examples = examples.sort_by(
            [(name, "ascending") for name in ("doc_id", "label", "text")]
        )
        _run_sgd_round(
            _with_parameters(model, parameters), round_index, sorted_examples
        )
        chunks = [
            chunk.tobytes() for chunk in np.array_split(parameters, _MODEL_CHUNKS)
        ]
        return pa.table({"piece": range(_MODEL_CHUNKS), "numbers": chunks})

    def average_chunks(chunks: pa.Table) -> pa.Table:
        # Sort first so floating-point rounding does not depend on arrival order.
        mean = np.mean(
            [
                np.frombuffer(chunk, np.float32)
                for chunk in sorted(chunks["numbers"].to_pylist())
            ],
            axis=0,
        )
        return pa.table({"piece": chunks["piece"][:1], "numbers": [mean.tobytes()]})

    num_workers = min(model.settings.workers, math.ceil(model.examples / _MIN_STEPS))
    # Range partitioning gives each worker its own task; hash partitioning would put some in the same one.
    partitioned = sample.withColumn(
        "worker", pmod(xxhash64("doc_id"), num_workers)
    ).repartitionByRange(num_workers, "worker")
    replicas = partitioned.groupBy("worker").applyInArrow(
        train_replica, "piece bigint, numbers binary"
    )
    mean_chunks = sorted(
        replicas.groupBy("piece")
        .applyInArrow(average_chunks, replicas.schema)
        .collect()
    )
    return _with_parameters(
        model,
        np.concatenate([np.frombuffer(chunk, np.float32) for _, chunk in mean_chunks]),
    )


def _with_parameters(model: QualityModel, parameters: np.ndarray) -> QualityModel:
    """Return a model of the same shape whose arrays are views into the flat `parameters` vector."""
    embeddings, output, bias = np.split(
        parameters, [model.embeddings.size, -model.bias.size]
    )
    return replace(
        model,
        embeddings=embeddings.reshape(-1, len(model.output)),
        output=output.reshape(-1, len(bias)),
        bias=bias,
    )


def _run_sgd_round(model: QualityModel, round_index: int, examples: pa.Table) -> None:
    """Run one round of in-place, per-example SGD on cross-entropy loss. The learning rate decays to 0 over all rounds."""
    settings = model.settings
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    bags = [_bag_of_ngrams(settings, text) for text in examples["text"].to_pylist()]
    labels = examples["label"].to_numpy()
    rng = np.random.default_rng([settings.seed, round_index])
    indices = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(math.ceil(_MIN_STEPS / len(bags)))]
    )
    for step, example_index in enumerate(indices):
        learning_rate = settings.learning_rate * (
            1 - (round_index + step / len(indices)) / settings.rounds
        )
        buckets, weights = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[example_index]] -= 1
        # Normalize the update so the change in the mean embedding is independent of document length.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), learning_rate * (output @ error)
        )
        output -= learning_rate * np.outer(hidden, error) / max(1, hidden @ hidden)
        bias -= learning_rate * error


def _bag_of_ngrams(
    settings: TrainingConfig, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-gram bucket indices and their smoothed relative frequencies."""
    buckets, counts = np.unique(
        np.concatenate([np.empty(0, np.int64), *settings.features(text)]),
        return_counts=True,
    )
    return buckets.astype(np.int32), (counts / (counts.sum() + PADDING)).astype(
        np.float32
    )

"""Score document quality with logistic regression over hashed word n-grams.

Training uses the FTRL-Proximal updates of McMahan et al., "Ad Click Prediction: a View from the
Trenches" (2013). Each epoch trains on the shards of the examples in parallel from the same initial
state, then averages the resulting states. A score is the sigmoid of one sparse dot product, so
scoring is a single scan without a shuffle. Features are derived from the text only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from wattloom.llm.arrays import hash_ngrams, find_run_offsets
from wattloom.llm.batches import iter_sorted_groups, rebatch_by_bytes, values
from wattloom.llm.corpus import share, text_as_utf8
from wattloom.llm.vectors import BLOCKS_SCHEMA, sum_blocks, to_blocks
from wattloom.llm.words import NON_SPACE, PUNCTUATION, Words
from wattloom.workspace import cached

# Most features change by far less than the L1 threshold for a non-zero weight. Shard updates below
# this fraction of the threshold are dropped before the shuffle.
_NEGLIGIBLE_SHARE = 0.01


@dataclass(frozen=True)
class FeatureHasher:
    """Hash word n-grams and punctuation runs into `2 ** bits` buckets, plus a bias term.

    All n-grams of a given size that start and end with the same word share a bucket, so the model
    generalises from one stuffed keyword to any other.
    """

    longest_gram: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR rows as (indptr, indices, values): L2-normalised counts and a bias of 1."""
        shift, bias_index = self.bits + 1, 1 << self.bits
        keys = [np.arange(len(texts)) << shift | bias_index]
        for alphabet, max_n in ((NON_SPACE, self.longest_gram), (PUNCTUATION, 1)):
            words = Words(texts, alphabet)
            hashes, row_ids = words.hashes(), words.owners()
            for n in range(1, max_n + 1):
                buckets = (hash_ngrams(hashes, n) >> (64 - self.bits)).view(np.int64)
                first = slice(len(buckets))
                last = slice(n - 1, None)
                if n > 1:
                    buckets[hashes[first] == hashes[last]] = n
                keys.append(
                    (row_ids[first] << shift | buckets)[row_ids[first] == row_ids[last]]
                )
        keys = np.sort(np.concatenate(keys))
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        counts = np.diff(run_offsets).astype(float)
        indptr = find_run_offsets(keys >> shift)
        counts /= np.repeat(
            np.sqrt(np.add.reduceat(counts * counts, indptr[:-1])), np.diff(indptr)
        )
        counts[indptr[1:] - 1] = 1.0
        return indptr, keys & ((1 << shift) - 1), counts


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal. The state has two rows: sums of adjusted (z) and squared (n) gradients."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.05

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, x: np.ndarray, label: float
    ) -> None:
        z, n = state[0][indices], state[1][indices]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * x).sum()) - label) * x
        new_n = n + gradient * gradient
        state[0][indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1][indices] = new_n


@dataclass(frozen=True)
class QualityModel:
    features: FeatureHasher
    weights: np.ndarray

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        indptr, indices, x = self.features.of(texts)
        return _sigmoid(np.add.reduceat(self.weights[indices] * x, indptr[:-1]))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureHasher = FeatureHasher(),
    rule: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = 4,
    max_examples: int = 50_000,
    shard_examples: int = 4_000,
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `quality` of 0 or 1).

    At most `max_examples` labelled ids are sampled by a hash of the id, which bounds the size of
    the only broadcast join. Null ids and labels are ignored, conflicting labels for an id are
    averaged, and an id with several rows contributes one of its texts. Without examples every score
    is 0.5.
    """
    sampled_labels = _sample_labels(labels, max_examples)
    n_shards = max(1, math.ceil(sampled_labels.count() / shard_examples))
    examples = (
        docs.select("doc_id", text_as_utf8())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", xxhash64("doc_id"))
    )
    state = np.zeros((2, features.size))
    with cached(examples):
        for _ in range(epochs):
            state_broadcast = share(docs.sparkSession, state)
            train_partition = partial(_train_shards, features, rule, state_broadcast)
            delta = sum_blocks(
                examples.mapInArrow(train_partition, BLOCKS_SCHEMA), state.size
            )
            state = state + delta.reshape(state.shape) / n_shards
            state_broadcast.destroy()
    return QualityModel(features, rule.weights(*state).astype(np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] per row. Null or empty text uses only the bias."""
    model_broadcast = share(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            scores = model_broadcast.value.score(values(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = docs.select(col("doc_id").cast("long"), text_as_utf8())
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    return (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )


def _train_shards(
    features: FeatureHasher,
    rule: FtrlOptimizer,
    start: Broadcast[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train for one epoch on each shard and yield its state delta."""
    for _, shard in iter_sorted_groups(batches, "shard"):
        state = start.value.copy()
        for batch in rebatch_by_bytes(shard):
            indptr, indices, x = features.of(values(batch["text"]))
            for (low, high), label in zip(
                pairwise(indptr), values(batch["label"]), strict=True
            ):
                rule.learn(state, indices[low:high], x[low:high], label)
        delta = state - start.value
        significant = (
            np.maximum(np.abs(delta[0]), np.sqrt(delta[1]))
            > _NEGLIGIBLE_SHARE * rule.l1
        )
        yield to_blocks((delta * significant).ravel())


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margin))

"""Text quality scores from a logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (FTRL-proximal) on a bounded sample of labelled texts.
The sample is dealt into shards, one task trains each shard, and the shards' weights are averaged. A score is then one
sparse dot product per text, so scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.words import Words, mix, text_slices

#: Letters, digits and all non-ASCII bytes form words; runs of other visible characters are words of their own.
LETTERS_AND_MARKS = np.full(256, 2, np.uint8)
LETTERS_AND_MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LETTERS_AND_MARKS[:33] = 0

HASH_BITS = 18
SHARDS = 4
PASSES = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 1e-4, 1e-4
#: Feature values are relative frequencies times this factor.
SCALE = 20.0


def is_held_out(doc_id: str) -> F.Column:
    """One document in five, by the CRC-32 of its id, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> np.ndarray:
    """Weights for ``score_quality`` from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``max_rows`` labelled rows are used: those whose ids hash lowest, so the sample is the same at every run.
    Held-out documents, null labels and labels without a document are left out. Without rows all weights are zero and
    every text scores 0.5.
    """
    sample = labels.where("doc_id is not null and quality in (0, 1)").where(~is_held_out("doc_id")) \
        .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality").limit(max_rows)
    shards = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")) \
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(SHARDS))) \
        .groupBy("shard").applyInArrow(_train_shard, "rows long, weights binary").collect()
    shards.sort()  # sums of floats depend on their order
    if not shards:
        return np.zeros((1 << HASH_BITS) + 1, np.float32)
    return np.average([np.frombuffer(s.weights, np.float32) for s in shards], axis=0,
                      weights=[s.rows for s in shards]).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability of good quality; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores(batch.column("text"), shared.value))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """The rows of ``docs`` (any columns, ``text`` among them) that score ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(scores(batch.column("text"), shared.value) >= least))

    return docs.mapInArrow(kept, docs.schema)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    features, starts = _features(texts)
    sums = np.concatenate([[0.0], np.cumsum(weights[features], dtype=np.float64)])
    count = np.diff(starts)
    return _sigmoid(weights[-1] + SCALE * (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(count, 1))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all texts, and where each text's features start.

    Each word is paired with the word before it and the one before that. A pair hashes the difference of its words'
    hashes, so that every word that repeats is the same feature. A text's first words are paired with nothing.
    """
    words = Words(texts, LETTERS_AND_MARKS)
    place = np.arange(len(words.hashes)) - np.repeat(words.row_starts[:-1], np.diff(words.row_starts))
    hashes = [words.hashes]
    for back in (1, 2):
        earlier = np.roll(words.hashes, back)
        hashes.append(np.where(place < back, words.hashes, mix(words.hashes - earlier + np.uint64(back))))
    features = np.stack(hashes, axis=1).ravel() >> np.uint64(64 - HASH_BITS)
    return features.astype(np.int64), len(hashes) * words.row_starts


def _train_shard(table: pa.Table) -> pa.Table:
    table = table.sort_by("doc_id")
    examples = []
    for batch in text_slices(iter(table.combine_chunks().to_batches()), "text"):
        features, starts = _features(batch.column("text"))
        for first, last in zip(starts, starts[1:]):
            index, count = np.unique(features[first:last], return_counts=True)
            examples.append((np.append(index, 1 << HASH_BITS), np.append(SCALE * count / max(1, last - first), 1.0)))
    labels = table.column("quality").to_numpy()
    z, n = np.zeros((2, (1 << HASH_BITS) + 1))

    def weights_at(i):
        return np.where(np.abs(z[i]) <= L1, 0.0, (np.sign(z[i]) * L1 - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for row in order.permutation(len(examples)):
            index, value = examples[row]
            weights = weights_at(index)
            gradient = (_sigmoid(weights @ value) - labels[row]) * value
            z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / ALPHA * weights
            n[index] += gradient**2
    found = weights_at(slice(None)).astype(np.float32)
    return pa.table({"rows": pa.array([len(examples)], pa.int64()), "weights": pa.array([found.tobytes()], pa.binary())})


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

"""A quality classifier: logistic regression over hashed word n-grams.

Texts are cut into words and runs of punctuation; single words and pairs are
hashed into a fixed number of buckets.  Weights are learned with
follow-the-regularised-leader updates, which keep most of them at zero, on a
bounded sample of labelled documents.  Scoring is a sparse dot product with
the weight vector, whose size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import in_fold, labelled_sample
from tillroll.llm.text_hashing import ngram_hashes, word_hashes
from tillroll.llm.workers import with_package

BUCKET_BITS = 18
PER_CLASS = 3000
SCALE = 40.0


def _buckets(words: np.ndarray) -> np.ndarray:
    """Bucket of every word and word pair of a text, repeats included."""
    return (np.concatenate((words, ngram_hashes(words, 2))) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def text_buckets(texts) -> Iterator[np.ndarray]:
    words, offsets = word_hashes(texts, fold_case=True, split_marks=True)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield _buckets(words[start:end])


def fit_ftrl(
    examples: list[tuple[np.ndarray, int]],
    epochs: int = 4,
    alpha: float = 0.3,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Weights and bias from (buckets, label) pairs, one proximal update per example.

    The last bucket holds the bias.  An example's values are the shares of its
    n-grams, times ``SCALE``, so that long and short texts weigh alike.
    """
    size = (1 << BUCKET_BITS) + 1
    z, squares = np.zeros(size), np.zeros(size)
    rows = []
    for buckets, label in examples:
        index, counts = np.unique(buckets, return_counts=True)
        rows.append((np.append(index, size - 1), np.append(counts * (SCALE / max(1, len(buckets))), 1.0), label))

    def weights(index):
        lead = z[index]
        return -np.sign(lead) * np.maximum(np.abs(lead) - l1, 0) / ((beta + np.sqrt(squares[index])) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            index, values, label = rows[i]
            w = weights(index)
            gradient = (_sigmoid(w @ values) - label) * values
            step = (np.sqrt(squares[index] + gradient**2) - np.sqrt(squares[index])) / alpha
            z[index] += gradient - step * w
            squares[index] += gradient**2
    learned = weights(np.arange(size))
    return learned[:-1].astype(np.float32), float(learned[-1])


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> tuple[np.ndarray, float]:
    """Fit on at most ``per_class`` documents of each label (0 or 1) of ``labels`` (doc_id, label).

    Texts become buckets on the executors; only these reach the process that
    fits.  With fewer than two labels the model answers the share of label 1.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [b.astype("<i4").tobytes() for b in text_buckets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), batch.column(2)], ["doc_id", "buckets", "label"])

    sample = labelled_sample(docs, labels.select("doc_id", F.col("label").cast("int")), per_class)
    found = with_package(sample).mapInArrow(features, "doc_id long, buckets binary, label int").toArrow().sort_by("doc_id")
    examples = [(np.frombuffer(b, "<i4"), y) for b, y in zip(found["buckets"].to_pylist(), found["label"].to_pylist())]
    return fit_ftrl(examples)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the model's probability of label 1 for the whole text.

    A null or empty text gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            sums = [weights[b].sum(dtype=np.float64) / max(1, len(b)) for b in text_buckets(batch.column(1).to_pylist())]
            scores = _sigmoid(np.array(sums, dtype=np.float64) * SCALE + bias)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return with_package(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    model = train_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scores = score_quality(docs, model)
    return scores.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))

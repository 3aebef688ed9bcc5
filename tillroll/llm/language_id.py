"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams of one to four
bytes that both contain (a blended spectrum of presences), divided by the
geometric mean of their own counts.  A long text is cut into blocks, and counts
an n-gram by the share of blocks that contain it: in the whole of it, nearly
every n-gram occurs somewhere.  Landmark texts span a Nyström
approximation of its feature space; a ridge regression in that space learns
one output per language.  Scoring multiplies a batch of presence vectors with
the landmarks' and the result with the regression weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import in_fold, labelled_sample
from tillroll.llm.text_hashing import mix
from tillroll.llm.workers import with_package

GRAM_BITS = 13
LONGEST_GRAM = 4
BLOCK_BYTES = 2048
PER_LANGUAGE = 600
LANDMARKS_PER_LANGUAGE = 60
BATCH = 64
UNKNOWN = "und"
_BASE = np.uint64(0x100000001B3)


def gram_presence(text: str | None) -> np.ndarray:
    """The share of a lower-cased text's blocks that contain each hashed byte n-gram: 0 or 1 if it has one block."""
    row = np.zeros(1 << GRAM_BITS, dtype=np.float32)
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    blocks = max(1, -(-len(data) // BLOCK_BYTES))
    bounds = [len(data) * i // blocks for i in range(blocks + 1)]
    for start, end in zip(bounds[:-1], bounds[1:]):
        block = data[start : end + LONGEST_GRAM - 1].astype(np.uint64) + np.uint64(1)
        present = np.zeros(len(row), dtype=bool)
        codes = np.zeros(len(block), dtype=np.uint64)
        for length in range(1, min(LONGEST_GRAM, len(block)) + 1):
            codes = codes[: len(block) - length + 1] * _BASE + block[length - 1 :]
            present[mix(codes + np.uint64(length << 56)) >> np.uint64(64 - GRAM_BITS)] = True
        row += present
    return row / np.float32(blocks)


class LanguageModel:
    """One-versus-rest kernel ridge regression over landmark texts."""

    def __init__(self, rows: np.ndarray, languages: list[str], landmarks: np.ndarray, penalty: float = 0.01):
        self.languages = sorted(set(languages))
        self.landmarks = rows[landmarks]
        self.landmark_norms = _norms(self.landmarks)
        values, vectors = np.linalg.eigh(self.kernel(self.landmarks).astype(np.float64))
        kept = values > 1e-6 * values.max(initial=1e-9)
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        features = self.kernel(rows) @ whiten
        wanted = np.array([[1.0 if own == name else -1.0 for name in self.languages] for own in languages])
        self.centre = wanted.mean(axis=0)
        gram = features.T @ features + penalty * len(rows) * np.eye(features.shape[1])
        self.weights = (whiten @ np.linalg.solve(gram, features.T @ (wanted - self.centre))).astype(np.float32)

    def kernel(self, rows: np.ndarray) -> np.ndarray:
        return (rows @ self.landmarks.T) / np.outer(_norms(rows), self.landmark_norms)

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The best language of each row, and its share in a softmax over all."""
        outputs = self.kernel(rows) @ self.weights + self.centre
        likely = np.exp(4 * (outputs - outputs.max(axis=1, keepdims=True)))
        best = outputs.argmax(axis=1)
        return [self.languages[i] for i in best], (likely.max(axis=1) / likely.sum(axis=1)).astype(np.float64)


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(1, np.einsum("ij,ij->i", rows, rows)))


def train_language_model(docs: DataFrame, labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most ``per_language`` documents of each language of ``labelled`` (doc_id, label).

    Executors turn texts into presence rows of a fixed size; only these reach
    the process that fits.  Returns None when nothing is labelled.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress(gram_presence(t).astype(np.float16).tobytes(), 1) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), batch.column(2)], ["doc_id", "grams", "label"])

    sample = labelled_sample(docs, labelled, per_language).withColumn("label", F.col("label").cast("string"))
    found = with_package(sample).mapInArrow(features, "doc_id long, grams binary, label string").toArrow().sort_by("doc_id")
    if not len(found):
        return None
    rows = np.stack([np.frombuffer(zlib.decompress(g), np.float16).astype(np.float32) for g in found["grams"].to_pylist()])
    languages = found["label"].to_pylist()
    landmarks = [i for name in sorted(set(languages)) for i in [j for j, own in enumerate(languages) if own == name][:LANDMARKS_PER_LANGUAGE]]
    return LanguageModel(rows, languages, np.array(landmarks))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from the whole text.

    A text that is null or has no letter, and every text when there is no
    model, is ``und`` with score 0.  Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score")
    place = kept.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            texts = batch.column(place).to_pylist()
            for at in range(0, len(texts), BATCH):
                part = texts[at : at + BATCH]
                if known is None:
                    found, sure = [UNKNOWN] * len(part), [0.0] * len(part)
                else:
                    found, sure = known.predict(np.stack([gram_presence(t) for t in part]))
                lettered = [any(map(str.isalpha, t or "")) and known is not None for t in part]
                names += [name if ok else UNKNOWN for name, ok in zip(found, lettered)]
                scores += [float(s) if ok else 0.0 for s, ok in zip(sure, lettered)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "lang_score"])

    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "lang_score": F.lit(0.0)}).schema
    return with_package(kept).mapInArrow(predict, schema)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labelled = docs.where(~in_fold("doc_id", 4, 2)).select("doc_id", F.col("lang").alias("label"))
    predicted = identify_languages(docs.select("doc_id", "text"), train_language_model(docs, labelled))
    return predicted.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

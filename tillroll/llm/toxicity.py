"""Toxic documents, found with a subsequence string kernel.

The kernel of two words counts the letter triples they share as subsequences
of at most six letters, discounted for gaps, so an insult with letters
inserted, doubled or spaced out stays close to the plain one.  The start of a
word counts as its first letter, which ties stems to it.  Landmark words
span a Nyström approximation of the kernel's space, in which a support vector
machine separates words typical of toxic documents from other words.

Since the kernel's features are letter triples, the machine folds into one
table with a weight per triple.  A document's evidence is its two most toxic
words, whatever its length; a logistic curve fitted on labelled documents turns that
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.labelled import in_fold, labelled_sample
from tillroll.llm.workers import with_package

PER_CLASS = 2000
TYPICAL_WORDS = 300
OTHER_WORDS = 40000
HARD_WORDS = 1000
FULL_SCORE = 1.2
LANDMARKS = 100
LONGEST_WORD = 40
BLOCK_BYTES = 1 << 19
TRIPLES = 1 << 15
# Offsets of the second and third letter from the first, and the discount for the letters skipped.
PATTERNS = [(i, j, 0.5 ** (j - 2)) for j in range(2, 6) for i in range(1, j)]
_SPACE, _SKIP = 0, 255


def _letter_codes() -> np.ndarray:
    """Code of each byte: white space 0, a-z 1 to 26, bytes beyond ASCII 27 to 31; other marks are skipped."""
    codes = np.full(256, _SKIP, dtype=np.uint8)
    codes[[9, 10, 11, 12, 13, 32]] = _SPACE
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = 27 + np.arange(128) % 5
    for mark, letter in zip("01345@$", "oieasas"):  # digits and marks that stand in for letters
        codes[ord(mark)] = ord(letter) - 96
    return codes


_CODES = _letter_codes()


def letters(data: np.ndarray) -> np.ndarray:
    """Letter codes of some bytes, words parted by 0; single letters in a row become one word."""
    codes = _CODES[data]
    codes = np.concatenate(([_SPACE], codes[codes != _SKIP], [_SPACE])).astype(np.uint8)
    codes = codes[np.concatenate(([True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)))]
    gaps = np.flatnonzero(codes == _SPACE)
    single = np.diff(gaps) == 2
    joined = gaps[1:-1][single[:-1] & single[1:]]
    return np.delete(codes, joined)


def blocks(text: str | None) -> Iterator[np.ndarray]:
    """The letter codes of a whole text in blocks that end between words."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data) and _CODES[data[end - 1]] != _SPACE:
            later = np.flatnonzero(_CODES[data[end : end + BLOCK_BYTES]] == _SPACE)
            end = end + int(later[0]) + 1 if len(later) else min(len(data), end + BLOCK_BYTES)
        yield letters(data[at:end])
        at = end


def _norm(length: np.ndarray) -> np.ndarray:
    """Length of the feature vector of words of so many letters when no triple repeats."""
    return np.sqrt(sum(np.maximum(0, length + 1 - j) * discount**2 for _, j, discount in PATTERNS)) + 1e-9


def word_scores(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word of ``codes``, its normalised kernel features times ``table``, whose last entry is the bias."""
    gaps = np.flatnonzero(codes == _SPACE)
    lengths = np.diff(gaps) - 1
    if not len(lengths):
        return np.empty(0)
    wide = codes.astype(np.int32)
    left = np.zeros(len(codes), dtype=np.int32)
    left[: gaps[-1]] = np.repeat(gaps[1:], lengths + 1) - np.arange(gaps[-1]) - 1
    total = np.zeros(len(codes), dtype=np.float32)
    for i, j, discount in PATTERNS:
        end = len(codes) - j
        if end <= 0:
            continue
        index = (wide[:end] << 10) | (wide[i : end + i] << 5) | wide[j : end + j]
        total[:end] += np.where(left[:end] >= j, table[index], 0) * np.float32(discount)
    return np.add.reduceat(total, gaps[:-1]) / _norm(lengths) + table[-1]


def word_features(word: bytes) -> np.ndarray:
    """The normalised feature vector of one word of letter codes."""
    codes = np.frombuffer(b"\0" + word, dtype=np.uint8).astype(np.int64)
    row = np.zeros(TRIPLES, dtype=np.float32)
    for i, j, discount in PATTERNS:
        end = len(codes) - j
        if end > 0:
            np.add.at(row, (codes[:end] << 10) | (codes[i : end + i] << 5) | codes[j : end + j], discount)
    return row / _norm(np.array(len(word)))


def fit_word_table(words: list[bytes], toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Squared-hinge support vector machine on Nyström features, folded into a weight per triple; the bias comes last."""
    landmarks = np.concatenate((np.flatnonzero(toxic > 0)[:LANDMARKS], np.flatnonzero(toxic < 0)[:LANDMARKS]))
    bases = np.stack([word_features(words[i]) for i in landmarks])
    kernel = np.vstack([bases @ word_features(w) for w in words])
    values, vectors = np.linalg.eigh(kernel[landmarks].astype(np.float64))
    kept = values > 1e-4 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = np.hstack([kernel @ whiten, np.ones((len(words), 1))])
    solution = np.zeros(features.shape[1])
    for _ in range(20):
        inside = toxic * (features @ solution) < 1
        part = features[inside] * weight[inside, None]
        solution = np.linalg.solve(part.T @ features[inside] + 0.05 * np.eye(len(solution)), part.T @ toxic[inside])
    return np.append(bases.T @ (whiten @ solution[:-1]), solution[-1]).astype(np.float32)


def _fit_with_hard_words(typical: list[bytes], gain: np.ndarray, other: list[bytes]) -> np.ndarray:
    """Fit against the other words that look most toxic to the fit before, a few times over."""
    joined = np.frombuffer(b"\0" + b"\0".join(other) + b"\0", dtype=np.uint8)
    against = dict.fromkeys(range(min(HARD_WORDS, len(other))))
    for _ in range(4):
        words = typical + [other[i] for i in against]
        toxic = np.array([1.0] * len(typical) + [-1.0] * len(against))
        weight = np.concatenate((20 * np.sqrt(gain / gain.max()), np.ones(len(against))))
        table = fit_word_table(words, toxic, weight)
        hardest = np.argsort(-word_scores(joined, table))[:HARD_WORDS]
        against |= dict.fromkeys(hardest.tolist())
    return table


def _strongest(text: str | None, table: np.ndarray) -> float:
    """A text's evidence: its most toxic word, and half as much of the second."""
    top = [-1.0, -1.0]
    for codes in blocks(text):
        scores = np.clip(word_scores(codes, table), -1, FULL_SCORE)
        top = sorted([*top, *np.partition(scores, -2)[-2:].tolist()] if len(scores) > 2 else [*top, *scores.tolist()])[-2:]
    return top[1] + top[0] / 2


def _evidence(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """``docs`` (doc_id, text, other columns) with ``text`` replaced by ``evidence``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)
    names = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_strongest(text, shared.value) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(found, pa.float64())], [*names, "evidence"])

    return with_package(docs).mapInArrow(measure, docs.select(*names, F.lit(0.0).alias("evidence")).schema)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> tuple[np.ndarray, float, float]:
    """Fit on at most ``per_class`` documents of each label (0 or 1) of ``labels`` (doc_id, label).

    Words are counted on the executors, once per distinct text; a fixed number
    of typical and of other words reach the process that fits.  Returns the
    table of triple weights with the slope and middle of the logistic curve.
    Without toxic examples nothing scores as toxic.
    """
    sample = labelled_sample(docs, labels.select("doc_id", F.col("label").cast("int")), per_class)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                found = {w for codes in blocks(text) for w in codes.tobytes().split(b"\0") if 3 <= len(w) <= LONGEST_WORD}
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array([label] * len(found), pa.int32())], ["word", "label"])

    distinct = with_package(sample).groupBy("text").agg(F.max("label").alias("label"))
    totals = distinct.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals["toxic"]:
        return np.zeros(TRIPLES + 1, dtype=np.float32), 1.0, 10.0
    counts = distinct.mapInArrow(words, "word binary, label int").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    least = max(4, totals["toxic"] // 50)
    share = F.col("toxic") / F.lit(totals["toxic"])
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * F.lit((totals["clean"] + 1) / (totals["toxic"] + 1))
    rated = counts.withColumn("ratio", ratio).withColumn("gain", share * F.log("ratio"))
    typical = rated.where(F.col("ratio") > 5).where(F.col("toxic") >= least).orderBy(F.desc("gain"), "word").limit(TYPICAL_WORDS).collect()
    other = rated.where("ratio < 2").orderBy(F.xxhash64("word"), "word").limit(OTHER_WORDS).collect()
    if not typical or not other:
        return np.zeros(TRIPLES + 1, dtype=np.float32), 1.0, 10.0
    gain = np.array([r["gain"] for r in typical])
    table = _fit_with_hard_words([bytes(r["word"]) for r in typical], gain, [bytes(r["word"]) for r in other])
    found = _evidence(sample, table).select("evidence", "label").toArrow()
    slope, middle = _logistic_curve(np.array(found["evidence"]), np.array(found["label"]))
    return table, slope, middle


def _logistic_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """The threshold with the fewest errors of both kinds, and a slope from the spread around it."""
    order = np.argsort(evidence)
    values, marks = evidence[order], label[order]
    clean, toxic = np.cumsum(marks == 0), np.cumsum(marks == 1)
    wrong = (clean[-1] - clean) / max(1, clean[-1]) + toxic / max(1, toxic[-1])
    best = int(np.argmin(wrong[:-1])) if len(values) > 1 else 0
    middle = (values[best] + values[min(best + 1, len(values) - 1)]) / 2
    return 4.0 / max(0.05, float(np.std(values))), float(middle)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float, float]) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from the whole text.  A null or empty text scores near 0."""
    table, slope, middle = model
    evidence = _evidence(docs.select(F.col("doc_id").cast("long"), "text"), table)
    return evidence.select("doc_id", (1 / (1 + F.exp(-slope * (F.col("evidence") - middle)))).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    model = train_toxicity_model(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

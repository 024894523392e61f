"""Quality rules: fixed limits on length and repetition, and a classifier for the rest.

The classifier is a logistic regression on hashed n-grams of words and of characters,
trained on labelled documents that pass the fixed limits.  A second regression on rows
that the first has not seen turns its output into a probability, held against a fixed
threshold.  Texts are scored in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brasa.llm.corpus import SLICE, Scratch, documents
from brasa.llm.labelled import labelled_sample

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when found again.
REPEAT_WINDOW = 5
LEAST_PROBABILITY = 0.5
#: Labelled documents read for training at most; a quarter of them calibrates.
TRAINING_ROWS = 8000

_BITS = 15  # hashed features of words, and as many of characters
_WHITE = " \t\n\r\x0b\x0c"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space."""
    words = data.split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each window of ``n`` words, in order."""
    found = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n if len(found) else 0):
        found = (found ^ words[i:i + len(found)]) * _MIX
        found ^= found >> np.uint64(29)
    return found


def repeated_words(words: np.ndarray, n: int = REPEAT_WINDOW) -> int:
    """Words in windows of ``n`` that occur at least twice, first occurrences included."""
    windows = window_hashes(words, n)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edge[starts] += 1
    edge[starts + n] -= 1
    return int((np.cumsum(edge) > 0).sum())


def text_counts(text: str, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    lines = [x for x in text.split("\n") if x.strip(_WHITE)]
    return (len(words), len(text) - sum(map(text.count, _WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def features(data: bytes, words: np.ndarray) -> np.ndarray:
    """Hashed counts of words and word pairs, then of three-byte strings, each of length one."""
    grams = np.concatenate([words, window_hashes(words, 2)])
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    chars = (raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(0x9E3779B1)
    out = np.zeros((2, 1 << _BITS), np.float32)
    for part, hashed in zip(out, (grams >> np.uint64(64 - _BITS), chars >> np.uint32(32 - _BITS))):
        if len(hashed):
            part[:] = np.bincount(hashed.astype(np.int64), minlength=1 << _BITS)
            part /= np.sqrt(part @ part)
    return out.ravel()


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    return n_words < LEAST_WORDS or 100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words


@dataclass
class QualityModel:
    """Weights of the hashed features, and the line that maps their sum to log-odds."""
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, vector: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (vector @ self.weights) + self.intercept, -500, 500))))


@F.udf(VectorUDT())
def _vector(text):
    """Features of a training text, or null where the fixed limits decide."""
    data = (text or "").encode("utf-8", "replace")
    words = word_hashes(data)
    if base_failed(len(words), repeated_words(words)):
        return None
    found = features(data, words)
    at = np.flatnonzero(found)
    return Vectors.sparse(len(found), at, found[at].astype(float))


def train(rows: DataFrame) -> QualityModel:
    """Fit on ``text`` and ``label`` (1 is good); ``doc_id`` deals out the calibration rows.

    Without examples of both kinds, every text that passes the fixed limits is good.
    """
    fold = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4))
    # Stored before the features are made, as else those of all documents might be.
    rows = Scratch(rows.sparkSession, "quality").store(rows.select("doc_id", "text", "label"), "sample")
    rows = rows.select("label", fold.alias("fold"), _vector("text").alias("features")).where("features is not null")
    rows = Scratch(rows.sparkSession, "quality").store(rows, "examples")
    fit, rest = rows.where("fold > 0"), rows.where("fold = 0")
    if fit.select("label").distinct().count() < 2:
        return QualityModel(np.zeros(2 << _BITS, np.float32), intercept=10.0)
    linear = LogisticRegression(regParam=1e-4, maxIter=40, standardization=False).fit(fit)
    weights = linear.coefficients.toArray()
    if rest.select("label").distinct().count() < 2:
        return QualityModel(weights.astype(np.float32), 1.0, linear.intercept)
    margin = F.udf(lambda v: Vectors.dense([float(v.dot(weights))]), VectorUDT())
    line = LogisticRegression(regParam=1e-3, maxIter=40).fit(rest.select("label", margin("features").alias("features")))
    return QualityModel(weights.astype(np.float32), float(line.coefficients[0]), line.intercept)


_RESULT = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                     ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
                     ("probability", pa.float64()), ("kept", pa.bool_())])


def judge(text: str | Column, model: QualityModel) -> Column:
    """A struct with the text's counts, ``base_failed``, ``probability`` and ``kept``.

    Null and empty texts have no words and fail.
    """
    def one(value: str | None) -> tuple:
        data = (value or "").encode("utf-8", "replace")
        words = word_hashes(data)
        counts = text_counts(value or "", words)
        failed = base_failed(counts[0], counts[4])
        chance = 0.0 if failed else model.probability(features(data, words))
        return *counts, failed, chance, chance >= LEAST_PROBABILITY

    def run(column: pa.Array) -> pa.Array:
        rows = [one(x) for at in range(0, len(column), SLICE) for x in column.slice(at, SLICE).to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT)] if rows
            else [pa.array([], f.type) for f in _RESULT], fields=list(_RESULT))

    kinds = {"int64": "long", "bool": "boolean", "double": "double"}
    judged = F.arrow_udf(run, ", ".join(f"{f.name} {kinds[str(f.type)]}" for f in _RESULT))
    return judged.asNondeterministic()(text)  # so that a filter on it doesn't compute it twice


def train_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return train(labelled_sample(docs, labels, "quality", TRAINING_ROWS))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = documents(spark, data_dir)
    model = train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", judge("text", model).alias("_q")).select("doc_id", "_q.*")

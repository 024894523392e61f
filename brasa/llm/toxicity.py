"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon of words and word beginnings is learned from labelled documents: those that
many toxic texts hold and hardly any other.  A text's features are the densities of
lexicon words, plain and behind look-alike signs, how many stand near a
second-person pronoun, and its rates of capitals, punctuation and obfuscated words.
Trees are trained on documents that the lexicon has not seen, and an isotonic
regression on documents that neither has seen turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.corpus import SLICE, Scratch, documents, texts
from brasa.llm.labelled import labelled_sample

#: Labelled documents read for training, and entries of the lexicon, at most.
TRAINING_ROWS, LEXICON_SIZE = 16_000, 5_000
#: Toxic documents that must hold a lexicon entry, and how much more often than others do.
LEAST_DOCS, LEAST_RATIO = 4, 50.0
THRESHOLD = 0.3
#: Words around a pronoun that count as near it.
NEAR = 4

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre vos tú ti usted ustedes vosotros".split())
#: Signs that stand in for letters.
LOOKALIKES = str.maketrans("013457@$!|+", "oieastasilt")
EDGE = ".,;:!?\"'()[]{}<>«»¿¡-_*#%&|$"
MOST_WORDS = 1_000_000

CAPITAL = re.compile("[A-Z\xc0-\xd6\xd8-\xde]")

WORD, STEM, HIDDEN, PRONOUN, OBFUSCATED = 1, 2, 4, 8, 16


def entries(word: str) -> tuple[str, ...]:
    """The word itself, marked, and its beginnings."""
    return (f"={word}", *(word[:n] for n in (4, 5, 6) if len(word) >= n))


class _Kinds(dict):
    """Word as it stands in a lower-cased text -> what it is, as a sum of the kinds above."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon = lexicon

    def __missing__(self, raw: str) -> int:
        word = raw.strip(EDGE)
        kind = PRONOUN if word in SECOND_PERSON else 0
        found = [x in self.lexicon for x in entries(word)]
        kind |= WORD * found[0] | STEM * any(found[1:])
        if word and not word.isalpha() and any(map(str.isalpha, word)):
            plain = word.translate(LOOKALIKES).replace("*", "").replace(".", "").replace("-", "")
            if plain.isalpha() and not word.replace("-", "").replace("'", "").isalpha():
                kind |= OBFUSCATED | HIDDEN * any(x in self.lexicon for x in entries(plain))
        if len(self) < MOST_WORDS:
            self[raw] = kind
        return kind


def text_features(text: str, kinds: _Kinds) -> list[float]:
    words = text.lower().split()
    n = max(1, len(words))
    kind = np.fromiter(map(kinds.__getitem__, words), np.uint8, len(words))
    hits = (kind & (WORD | STEM | HIDDEN)) > 0
    near = np.convolve((kind & PRONOUN) > 0, np.ones(2 * NEAR + 1), "same") > 0 if len(words) > 2 * NEAR else \
        np.full(len(words), bool((kind & PRONOUN).any()))
    count = lambda flag: float(np.count_nonzero(kind & flag))
    letters = max(1, len(text))
    upper = len(CAPITAL.findall(text))
    return [count(WORD) / n, count(STEM) / n, count(HIDDEN) / n, math.log1p(float(hits.sum())),
            float((hits & near).sum()) / n, upper / letters, sum(map(text.count, "!?")) / letters,
            count(OBFUSCATED) / n, math.log(n)]


def learn_lexicon(rows: DataFrame) -> frozenset[str]:
    """Entries typical of toxic texts among ``doc_id``, ``text`` and ``label``.

    Texts of the same words, in whatever order and number, are copies and count once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, found = [], []
            for _, text in texts(iter([batch])):
                words = {w.strip(EDGE) for w in text.lower().split()} - {""}
                sets.append(sha256("\n".join(sorted(words)).encode("utf-8", "replace")).digest())
                found.append(list({x for w in words for x in entries(w)}))
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), pc.greater(batch.column(2), 0),
                                              pa.array(found, pa.list_(pa.string()))], names=["words", "toxic", "entries"])

    found = rows.select("doc_id", "text", "label").mapInArrow(read, "words binary, toxic boolean, entries array<string>")
    found = Scratch(rows.sparkSession, "toxicity").store(found.dropDuplicates(["words", "toxic"]), "words")
    sizes = {r.toxic: r.n for r in found.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    ratio = (F.col("toxic") / F.lit(sizes.get(True, 0) + 1.0)) / ((F.col("other") + 0.5) / F.lit(sizes.get(False, 0) + 1.0))
    counted = found.select("toxic", F.explode("entries").alias("entry")).groupBy("entry").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other"))
    best = (counted.where((F.col("toxic") >= LEAST_DOCS) & (ratio >= LEAST_RATIO))
            .orderBy(F.desc("toxic"), "entry").limit(LEXICON_SIZE))
    return frozenset(r.entry for r in best.collect())


def feature_vector(text: str | Column, lexicon: frozenset[str]) -> Column:
    """The dense features of a text; null counts as empty."""
    kinds = _Kinds(lexicon)

    def run(column: pa.Array) -> pa.Array:
        rows = [text_features(x or "", kinds) for at in range(0, len(column), SLICE)
                for x in column.slice(at, SLICE).to_pylist()]
        return pa.array(rows, pa.list_(pa.float64()))

    return array_to_vector(F.arrow_udf(run, "array<double>")(text))


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    #: Share of toxic examples, the score of every text if they were all alike.
    rate: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.rate).alias("score"))
        rows = docs.select("doc_id", feature_vector("text", self.lexicon).alias("features"))
        raw = self.trees.transform(rows).select("doc_id", vector_to_array("probability")[1].alias("raw"))
        if self.calibration is None:
            return raw.select("doc_id", F.col("raw").alias("score"))
        return self.calibration.transform(raw).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def train(rows: DataFrame) -> ToxicityModel:
    """Fit on ``doc_id``, ``text`` and ``label`` (1 is toxic).  With examples of one kind only, all texts score alike."""
    rows = Scratch(rows.sparkSession, "toxicity").store(rows, "examples")
    fold = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(10))
    lexicon = learn_lexicon(rows.where(fold < 5))
    made = rows.select("label", fold.alias("fold"), feature_vector("text", lexicon).alias("features"))
    made = Scratch(rows.sparkSession, "toxicity").store(made, "features")
    fit, rest = made.where("fold between 5 and 7"), made.where("fold > 7")
    if fit.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None, made.agg(F.avg("label")).first()[0] or 0.0)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(fit)
    if rest.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, trees, None)
    raw = trees.transform(rest).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raw))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned without the labels of a fixed quarter of them."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(labelled_sample(docs, labels, "toxic", TRAINING_ROWS, where=~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

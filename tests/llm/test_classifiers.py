"""Classifiers against labels that training has not seen, on small corpora made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brasa.llm import quality, toxicity

WORDS = [a + b + c for a in ("ta", "re", "lo", "mi") for b in ("na", "si", "du") for c in ("", "ra", "ko", "be")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


@pytest.mark.parametrize("text,want", [
    ("", (0, 0, 0, 0, 0)), (" \n\t\n", (0, 0, 0, 0, 0)), ("a b\na b\n\na b ", (6, 6, 0, 1, 0)), ("é# *\xa0x", (2, 5, 2, 0, 0)),
    ("one two three four five\nsix one two three  four five", (11, 41, 0, 0, 10)), ("x x x x x x", (6, 6, 0, 0, 6))])
def test_counts(text, want):
    words = text.encode().split()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    held = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    assert quality.text_counts(text, quality.word_hashes(text.encode())) == want and want[4] == len(held)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 60) if i % 3 else prose(rng, 60).replace(" ", "$$ "), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("label", F.col("label").cast("double"))
    model = quality.train(table.where("doc_id < 300"))
    odd = [(None, None, 0.0), (1, "", 0.0), (1, "word " * 60_000, 0.0), (2, "too short", 0.0)]
    seen = table.where("doc_id >= 300").unionByName(spark.createDataFrame(odd, table.schema))
    got = seen.select("label", quality.judge("text", model).alias("q")).collect()
    assert len(got) == 104 and sum(r.q.kept == (r.label > 0) for r in got) >= 102
    assert quality.train(table.limit(0)).probability(quality.features(b"any text", quality.word_hashes(b"any text"))) > 0.9


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(2)
    bad = ["zorgel", "zorgelix", "fnarbo"]
    rows = []
    for i in range(900):
        words = rng.choices(WORDS, k=50)
        if i % 4 == 0:
            for _ in range(4):
                words[rng.randrange(50)] = rng.choice(bad)
        rows.append((i, " ".join(words), float(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = toxicity.train(table.where("doc_id < 700"))
    assert "=fnarbo" in model.lexicon and "zorg" in model.lexicon
    odd = spark.createDataFrame([(None, None, 0.0), (1, "", 0.0), (1, "tana " * 60_000, 0.0)], table.schema)
    seen = table.where("doc_id >= 700").unionByName(odd).withColumn("score", F.lit("x"))
    got = model.score(seen).collect()
    assert len(got) == 203 and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in got if r.doc_id and r.doc_id >= 700) >= 196
    assert toxicity.train(table.limit(0)).score(seen).where("score = 0").count() == 203


def test_lexicon_is_the_same_for_any_batch(spark):
    """Made-up words stand for insults.  Texts that share one word, but are no copies, all count."""
    rows = [(i, f"aaa zorgon w{i} you" if i % 3 == 0 else f"aaa calm w{i} text", float(i % 3 == 0)) for i in range(240)]
    table = spark.createDataFrame(rows + [(999, "copied qwerton", 1.0)] * 9, "doc_id long, text string, label double")
    key, found = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(key)
    try:
        for size, parts in (("10000", 1), ("7", 3)):
            spark.conf.set(key, size)
            found.append(toxicity.learn_lexicon(table.repartition(parts)))
    finally:
        spark.conf.set(key, before)
    assert found[0] == found[1] and "=zorgon" in found[0] and "=qwerton" not in found[0]

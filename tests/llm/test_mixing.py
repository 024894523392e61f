import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brasa.llm.mixing import mix, repeated_documents, source_targets, word_count


def shared_out(sizes, weights=(5, 2, 1), share=1.5, epochs=2):
    """Share by weight again and again, as long as a source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        left = total - sum(target.values())
        got = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if got[s] > epochs * sizes[s]}
        if not over:
            return target | got
        target |= {s: epochs * sizes[s] for s in over}
        free -= over
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, rng.randint(1, 50), rng.randint(1, 9000)]) for s in [None, "", "a", "B", "é", "zz", "𝄞", "�"]}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "c", None]), rng.choice([0, 3, 40, 900]), "x") for i in range(3000)]
    rows += [(None, "b", None, None), (7, "a", 40, "x"), (7, "a", 40, "x"), (8, "only", 10_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    out = mix(docs).collect()
    again = mix(docs.repartition(5)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again)) and len(out) == len(rows)
    taken, target, part = defaultdict(int), {}, defaultdict(int)
    for r in out:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        part[r.source] += r.size > 0 and r.taken % r.size > 0
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and max(part.values()) <= 1
    assert mix(docs.limit(0)).count() == 0


def test_words(spark):
    texts = [(None, 0), ("", 0), (" \n\t", 0), ("a b\nc\x0bd\x0c e", 5), ("a\xa0b c", 2)]
    df = spark.createDataFrame(texts, "text string, n long")
    assert df.where(word_count("text") != F.col("n")).count() == 0


def test_rows_are_repeated(spark):
    rows = [(i, "w " * (i % 7), "ab"[i % 2], i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = repeated_documents(docs)
    assert mixed.columns == docs.columns
    total = sum(i % 7 for i in range(200))
    assert abs(mixed.agg(F.sum(word_count("text"))).first()[0] - 1.5 * total) <= 7


def test_columns_of_any_name_come_back_unchanged(spark):
    names = ["_order", "_bucket", "_cut", "_part", "_document", "_source", "a.b"]
    rows = [(i, "ab"[i % 2], i, *[f"{name} {i}" for name in names]) for i in range(50)]
    docs = spark.createDataFrame(rows, ["doc_id", "source", "size", *names])
    mixed = mix(docs)
    assert mixed.columns == [*docs.columns, "source_size", "target", "taken"]
    assert sorted(tuple(r)[:len(rows[0])] for r in mixed.collect()) == rows

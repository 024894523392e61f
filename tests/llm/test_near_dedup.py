import random
import re

import numpy as np
import pyarrow as pa
import pytest

from brasa.llm.corpus import Scratch
from brasa.llm.graph import components
from brasa.llm.near_dedup import near_duplicates, one_of_each_group, signatures
from brasa.llm.set_links import _compare_block, most_different, sketch, sketch_distance


def similar(a, b):
    shared = len(np.intersect1d(a, b))
    return 100 * shared >= 80 * (len(a) + len(b) - shared)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for _ in range(6000):
        n = int(rng.choice([4, 5, 6, 7, 9, 10, 14, 20, 33, 60, 150]))
        a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
        cut, new = int(rng.integers(0, n // 4 + 1)), int(rng.integers(0, n // 4 + 1))
        b = np.unique(np.concatenate([a[cut:], rng.integers(0, 1 << 63, new).astype(np.uint64)]))
        differ = len(np.setxor1d(a, b))
        assert sketch_distance(sketch(a), sketch(b)) <= differ
        assert similar(a, b) == (differ <= most_different(len(a), len(b)))
        if similar(a, b) and len(np.setxor1d(a, b)):
            assert len(np.intersect1d(signatures(a), signatures(b))), (len(a), differ)


def test_a_block_names_the_sets_that_have_more_than_one_near_them():
    rng = np.random.default_rng(5)
    new = lambda n: np.sort(rng.integers(0, 1 << 63, n).astype(np.uint64))
    base = new(200)
    sets = [base, np.sort(np.append(base[3:], new(3))), np.sort(np.append(base[9:], new(9))), new(200)]
    assert all(8 * len(sketch(s)) <= 4 * len(s) for s in sets)
    block = lambda sets: pa.table({
        "bucket": [7] * len(sets), "node": range(len(sets)), "label": range(len(sets)), "n": [len(s) for s in sets],
        "sketch": [sketch(s) for s in sets], "stray": [i > 0 for i in range(len(sets))], "other": [True] * len(sets)})
    assert _compare_block(True)(block(sets)).to_pylist() == [
        {"bucket": 7, "a": 0, "b": 1, "open": 1}, {"bucket": 7, "a": 0, "b": 2, "open": 2}]
    assert _compare_block(True)(block([base, sets[1], sets[3]])).to_pylist() == [{"bucket": 7, "a": 0, "b": 1, "open": None}]
    assert {(r["a"], r["b"]) for r in _compare_block(False)(block(sets)).to_pylist()} == {(0, 1), (0, 2), (1, 2)}


def shingles(text, size):
    """Distinct windows of words as plain strings."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def alike(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def groups_of(rows, size=5):
    sets, group = [shingles(t or "", size) for _, t in rows], list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if alike(sets[i], sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[top(i)] = min(key, least.get(top(i), key))
    return sorted((str(k), len(s), str(least.get(top(i)))) for i, ((k, _), s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_comparisons(spark, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows, key = [], iter(rng.sample(range(10_000), 2000))
    for size, copies in [(12, 60), (40, 80), (90, 60), (300, 20), (7, 20), (2500, 3)]:
        base = [word() for _ in range(size)]
        for _ in range(copies):  # around the limit, so that many are linked through others only
            text = base[:]
            for _ in range(rng.randint(0, max(1, size // 25))):
                text[rng.randrange(size)] = word()
            rows.append((next(key), " ".join(text)))
    passage = " ".join(word() for _ in range(60))
    rows += [(next(key), " ".join([word() for _ in range(15)] + [passage] + [word() for _ in range(15)])) for _ in range(60)]
    rows += [(next(key), t) for t in (None, "", " \n", "one", "ONE", "one two", "one\ttwo", "é É", "a b c d e", "A b c d E")]
    rows += [(rows[0][0], rows[0][1]), (None, rows[1][1])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, n int")
    got = near_duplicates(docs.repartition(5)).collect()
    want = groups_of(rows)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want


def test_one_stays_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, 1), (2, text + " end", 1), (5, "other", 1), (None, None, 1)], "doc_id long, text string, label int")
    left = one_of_each_group(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 5, None}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_path(spark):
    ids = random.Random(3).sample(range(1000), 60)
    edges = spark.createDataFrame(list(zip(ids[:40], ids[1:40])) + list(zip(ids[40:], ids[41:])) + [(7, 7)], "a long, b long")
    got = {r.node: r.label for r in components(edges, Scratch(spark, "test"), "path").collect()}
    assert got == {i: min(part) for part in (ids[:40], ids[40:]) for i in part}

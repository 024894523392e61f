import random

import numpy as np

from brasa.llm.minhash_dedup import BINS, band_keys, min_hashes, minhash_duplicates
from tests.llm.test_near_dedup import groups_of


def test_bins_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(3)
    for n in (5, 30, 400):
        agree = []
        for _ in range(400):
            a = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
            b = np.unique(np.concatenate([a[rng.permutation(n)[n // 5:]], rng.integers(0, 1 << 64, n // 5, dtype=np.uint64)]))
            agree.append((min_hashes(a) == min_hashes(b)).mean())
            assert len(min_hashes(a)) == BINS
        shared = n - n // 5
        assert abs(np.mean(agree) - shared / (n + n // 5)) < 0.03


def test_similar_sets_share_a_band():
    rng = np.random.default_rng(4)
    for _ in range(4000):
        n = int(rng.choice([4, 5, 8, 16, 40, 200, 900]))
        a = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        b = a[rng.permutation(n)[n // 5:]]
        assert (band_keys(a) == band_keys(np.sort(b))).any()


def test_groups_equal_all_comparisons(spark):
    """Made-up texts around the limit, so that many are linked through others only."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows, key = [], iter(rng.sample(range(10_000), 2000))
    for size, copies in [(12, 60), (40, 80), (90, 60), (300, 20), (7, 20), (2500, 3)]:
        base = [word() for _ in range(size)]
        for _ in range(copies):
            text = base[:]
            for _ in range(rng.randint(0, max(1, size // 25))):
                text[rng.randrange(size)] = word()
            rows.append((next(key), " ".join(text)))
    rows += [(next(key), t) for t in (None, "", " \n", "one", "ONE", "one two", "one\ttwo", "é É", "a b c d", "A b c D")]
    rows += [rows[0], (None, rows[1][1]), (None, "alone here")]
    docs = spark.createDataFrame([(*r, "x", True) for r in rows], "doc_id long, text string, node string, kept boolean")
    got = minhash_duplicates(docs.repartition(5)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == groups_of(rows, size=4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash_duplicates(docs.limit(0)).count() == 0

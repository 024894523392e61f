import random

import pytest

from brasa.llm import substring_dedup
from brasa.llm.substring_dedup import LENGTH, remove_repeats, sorted_groups


def test_groups_are_sorted():
    rng = random.Random(1)
    for _ in range(300):
        strings = [bytes(rng.choices(b"ab", k=5)) + rng.choice([b"x" * 9, b"x" * 8 + b"y", b"xy" + b"x" * 7]) for _ in range(rng.randint(1, 30))]
        groups = list(sorted_groups(strings))
        assert sorted(i for g in groups for i in g) == list(range(len(strings)))
        assert [strings[g[0]] for g in groups] == sorted(set(strings)) and all(len({strings[i] for i in g}) == 1 for g in groups)


def without_repeats(rows):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - LENGTH + 1) if key is not None else ():
            s = data[i:i + LENGTH]
            first[s] = min(key, first.get(s, key))
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1) if key is not None else ():
            if first[data[i:i + LENGTH]] < key:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        runs = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        yield str(key), len(data), sum(gone), runs, bytes(b for b, x in zip(data, gone) if not x)


@pytest.mark.parametrize("seed", [1, 2])
def test_bytes_equal_a_full_search(spark, seed):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared = [prose(n) for n in (30, 49, 50, 51, 60, 99, 130, 400)]
    rows = []
    for key in rng.sample(range(1000), 120):
        rows.append((key, "".join(rng.choice([prose(rng.randint(0, 80)), *(s[rng.randint(0, 5):] for s in rng.sample(shared, 2))]) for _ in range(5))))
    rows += [(2000, rows[0][1]), (2001, rows[0][1]), (2002, rows[0][1] + "!"), (2003, "ab " * 60), (2004, "b a" * 80), (2004, shared[7]),
             (2004, shared[7][3:]), (None, shared[7]), (2005, None), (2006, ""), (2007, "long " * 20_000), (2008, "long " * 30)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, at int, anchor string")
    got = remove_repeats(docs.repartition(4)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(without_repeats(rows))
    assert remove_repeats(docs.limit(0)).count() == 0


def test_equal_contexts_are_compared_once(spark, tmp_path, monkeypatch):
    compare = substring_dedup._compare

    def counted(batches):
        for i, batch in enumerate(held := list(batches)):
            (tmp_path / f"{id(held)}-{i}-{batch.num_rows}").touch()
        yield from compare(iter(held))

    monkeypatch.setattr(substring_dedup, "_compare", counted)
    rows = [(key, f"{key}\n{'=' * 80}\n") for key in range(300)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(without_repeats(rows))
    n = sum(int(f.name.split("-")[-1]) for f in tmp_path.iterdir())
    assert 0 < n < 300 * 61 / 2  # a line has 61 anchors, most with the same text around them in every document


def test_anchors_with_many_contexts(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "COMPARED", 20)
    rng = random.Random(3)
    shared = ["".join(rng.choices("abcd ", k=n)) for n in (20, 35, 50, 70)]
    rows = [(key, "".join(rng.choice(["=" * rng.randint(15, 90), rng.choice(shared), "".join(rng.choices("ab", k=9))]) for _ in range(6)))
            for key in range(150)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(without_repeats(rows))

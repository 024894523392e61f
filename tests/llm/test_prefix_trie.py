import hashlib
import random
from collections import defaultdict

import pytest

from brasa.llm import prefix_trie as module
from brasa.llm.prefix_trie import prefix_trie


def expected(sequences):
    """Nodes by the definition.  ``sequences``: conv_id to its list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(key)
        ends[tuple(turns)].append(key)
    out = []
    for node, keys in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        out.append((min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), sum(len(n) == len(node) + 1 for n in below),
                    sum(n not in inner for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits, piece", [(25, 1 << 20), (5, 3)])
def test_nodes_equal_the_definition(spark, monkeypatch, bits, piece):
    """Made-up turns.  A sketch of few counters passes single beginnings on, which must change nothing."""
    monkeypatch.setattr(module, "MOST_BITS", bits)
    monkeypatch.setattr(module, "PIECE", piece)
    rng, sequences = random.Random(4), {}
    for key in rng.sample(range(2000), 150):
        n = rng.choice([0, 1, 2, 3, 5, 8])
        sequences[key] = [(rng.choice("ua"), rng.choice(["", "é", "hello", "one two"])) if d < 4 else ("u", f"{key} {d}") for d in range(n)]
    sequences[7] = [("u", "same words")] * 60
    sequences[9] = [("u", "same words")] * 59
    rows = [(k, None if d == 0 else 10 * d, r, t or None, "x", 1) for k, turns in sequences.items() for d, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", "x", 1)], "conv_id long, turn long, role string, text string, a string, depth int").repartition(5)
    ids = spark.createDataFrame([(k,) for k in sequences], "conv_id long")
    assert sorted((tuple(r) for r in prefix_trie(turns, ids).collect()), key=str) == expected(sequences)


def test_tables_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    ids = spark.createDataFrame([(3,), (11,), (3,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(turns, ids).collect()] == expected({3: [], 11: []})

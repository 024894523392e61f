import random
from collections import defaultdict

import numpy as np
import pytest

from brasa.llm.packing import SumOfSquares, pack
from brasa.llm.tokens import Encoder, tokenizer_file

ODD = ["", " ", "   ", "a  b", "a   b ", "x\n\n y", " \n z", "tab\t\tend  ", "it's 'll can''t don't!", "naïve café 12²3",
       "Σίσυφος ΟΔΟΣ", "é ́x", "a  b", "日本語 テスト", "\x00 \x1c \x1fq", "<|endoftext|> x<|endoftext|>", "word," * 50]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_own(name):
    encoder = Encoder(tokenizer_file(name))
    rng = random.Random(1)
    parts = ODD + [" ", "\n", "word", "'s", "9", "é", "　"]
    for text in ODD + ["".join(rng.choices(parts, k=12)) for _ in range(400)]:
        for _ in range(2):  # the second time from memory
            got = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert got == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_least_sum_of_squares():
    rng, windows = random.Random(2), SumOfSquares(16)
    for i in range(500):
        size = rng.randint(1, 15)
        n = windows.counts.copy()

        def squares(level):
            m = n.copy()
            m[level] -= bool(level)
            m[level + size] += level + size < 16
            return int((m ** 2).sum())

        choices = [h for h in range(17 - size) if h == 0 or n[h]]
        assert squares(windows.level_for(size)) == min(map(squares, choices))
        list(windows.place(i, b"\1\0\0\0" * size))


@pytest.mark.parametrize("most_open", [2, 8192])
def test_pieces_hold_each_token_once(most_open):
    rng, windows = random.Random(3), SumOfSquares(64, most_open)
    docs = {i: np.arange(rng.choice([1, 5, 63, 64, 65, 700]) + i % 3, dtype="<u4") for i in range(300)}
    done = [w for i, ids in docs.items() for w in windows.place(i, ids.tobytes())] + list(windows.fill_up(last=True))
    got = defaultdict(dict)
    for pieces in done:
        size = sum(len(p[2]) // 4 for p in pieces)
        assert size <= 64 and size & (size - 1) == 0
        for doc, start, ids, _ in pieces:
            assert start not in got[doc]
            got[doc][start] = ids
    assert all(b"".join(x for _, x in sorted(got[i].items())) == ids.tobytes() for i, ids in docs.items())


def test_odd_rows(spark):
    rows = [(1, None, 9), (None, "hello there", 9), (2, "", 9), (2, "again", 9), (3, "long text " * 3000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int")
    got = pack(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert {r.doc_id for r in got} == {None, 1, 2, 3}
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    assert sum(r.length for r in got) == sum(len(encoder.encode(r[1] or "")) // 4 + 1 for r in rows)
    assert pack(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0

import numpy as np
import pytest

from brasa.llm.corpus import Scratch
from brasa.llm.tokens import Encoder, tokenizer_file
from brasa.llm.wavelet import WaveletFile, read_token_files, to_bytes, write_token_files


@pytest.mark.parametrize("n,planes", [(0, 3), (1, 1), (1000, 5), (150_000, 16), (70_000, 17)])
def test_queries_equal_a_scan(n, planes):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n) - 1, (1 << planes) - 1).astype("<u4")
    file = WaveletFile(to_bytes(ids, [None, 7], [0, n], planes))
    assert file.keys == [None, 7] and file.sizes.tolist() == [0, n]
    assert (file.decode() == ids).all()
    for i in rng.integers(0, n, 20 if n else 0).tolist():
        token = int(ids[i])
        at = np.flatnonzero(ids == token)
        assert file.access(i) == token and file.count(token) == len(at)
        assert file.count(token, i) == (at < i).sum() and file.locate(token, (at < i).sum()) == i
    assert file.count(1 << planes) == 0
    with pytest.raises(IndexError):
        file.access(n)


def test_files_return_every_document(spark):
    rows = [(5, "five five"), (None, "no key"), (2, None), (9, ""), (2, "again"), (7, "long text, long " * 4000), (1, "one")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(3)
    path = tokenizer_file("word_bpe_49k.json")
    scratch = Scratch(spark, "test")
    files = scratch.store(write_token_files(docs, scratch.path("files"), path, shard_tokens=10), "list")
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    encoder, start = Encoder(path), 0
    assert len(got) == len(rows)
    for row, (key, text) in zip(got, sorted(rows, key=lambda r: (r[0] or 0, r[1] or ""))):
        ids = encoder.encode(text or "") + b"\2\0\0\0"
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (key, start, len(ids) // 4, ids)
        start += len(ids) // 4
    none = scratch.store(write_token_files(docs.limit(0), scratch.path("none"), path), "none-list")
    assert read_token_files(none).count() == 0

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brasa.llm.corpus import Scratch
from brasa.llm.exact_dedup import deduplicate, distinct_documents, keep_state, sha256

ROWS = [(1, "a"), (2, "a"), (9, "a"), (3, "b"), (4, None), (5, ""), (6, "a "), (None, "b"), (None, "c"), (7, "d"), (7, "d"),
        (8, "long " * 50_000), (10, "long " * 50_000), (11, "A")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(*r, "x", 0) for r in ROWS], "doc_id long, text string, file string, n int")


@pytest.mark.parametrize("digest", [sha256, lambda t: F.length(t).cast("string").cast("binary")])
def test_equal_texts_meet_and_others_do_not(docs, digest):
    groups = defaultdict(list)
    for key, text in ROWS:
        groups[text or ""].append(key)
    want = sorted((str(k), str(max((i for i in groups[t or ""] if i is not None), default=None)), len(groups[t or ""]))
                  for k, t in ROWS)
    got = deduplicate(docs, digest).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    kept = [r.doc_id for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)


def test_rows_that_stay(docs):
    left = distinct_documents(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in left.collect()))) == sorted(map(str, [9, 3, 5, 6, None, 7, 10, 11]))
    assert distinct_documents(docs.limit(0)).count() == 0


def test_state_goes_on_after_a_stop(spark):
    scratch = Scratch(spark, "test")
    schema = "digest binary, doc_id long, file string, row long"

    def arrive(*ids):
        rows = [(bytes([i % 3]), i, "f", i) for i in ids]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(scratch.path("in"))
        state = keep_state(scratch.path("in"), schema, scratch.path("state"), scratch.path("updates"), spark)
        return {r.digest[0]: (r.n, r.keeper.doc_id) for r in state.collect()}

    assert arrive(0, 1, 4) == {0: (1, 0), 1: (2, 4)}
    assert arrive(3, 2) == {0: (2, 3), 1: (2, 4), 2: (1, 2)}
    assert arrive(1) == {0: (2, 3), 1: (3, 4), 2: (1, 2)}


def test_columns_of_any_name_come_back_unchanged(spark, tmp_path):
    names = ["_file", "_row", "file", "row", "digest", "document", "_metadata"]
    rows = [(i, "ab"[i % 2], *[f"{name} {i}" for name in names]) for i in range(6)]
    spark.createDataFrame(rows, ["doc_id", "text", *names]).write.parquet(f"{tmp_path}/docs")
    for docs in (spark.read.parquet(f"{tmp_path}/docs"), spark.createDataFrame(rows, ["doc_id", "text", *names])):
        left = distinct_documents(docs)
        assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == rows[4:]

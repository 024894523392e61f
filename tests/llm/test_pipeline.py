import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brasa.llm.corpus import Scratch
from brasa.llm.mixing import word_count


def test_stages_pass_on_what_they_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs, scratch, rows = spark.read.parquet(f"{folder}/documents.parquet"), Scratch(spark, "test"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = scratch.store(stage(spark, docs, folder), str(number))
        if number < 4:
            assert kept.columns == docs.columns
            assert kept.join(docs, docs.columns, "left_anti").count() == 0
        if number == 1:
            assert kept.select("text").distinct().count() == kept.count() == docs.select("text").distinct().count()
        if number == 3:
            words = [d.agg(F.sum(word_count("text"))).first()[0] for d in (docs, kept)]
            assert words[1] == pytest.approx(1.5 * words[0], rel=0.1)
        rows.append(kept.count())
        docs = kept
    assert 200 > rows[0] > rows[1] > rows[2] > 100


@pytest.mark.parametrize("stage", range(5))
def test_empty_input(spark, data_root, stage):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[stage][1](spark, docs, folder).count() == 0

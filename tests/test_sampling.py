"""Exact samples, splits and positions agree with brute force and ignore partitioning."""

import hashlib

from pyspark.sql import functions as F

from brasa.operators.sampling import ordered_positions, sample_rows, stratified_quotas, stratified_split


def _h(seed, salt, k):
    return hashlib.md5(f"{seed}:{salt}:{k}".encode()).hexdigest()


def test_sample_is_the_smallest_hash_keys(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    got = {r["k"] for r in sample_rows(df, "k", 300, 42, "s", rows_per_bucket=50).collect()}
    want = set(sorted(range(5000), key=lambda k: (_h(42, "s", k), k))[:300])
    assert got == want
    again = {r["k"] for r in sample_rows(df.repartition(13), "k", 300, 42, "s", rows_per_bucket=50).collect()}
    assert again == got


def test_sample_cap_above_row_count_takes_all(spark):
    df = spark.range(0, 40).select(F.col("id").alias("k"))
    assert sample_rows(df, "k", 1000).count() == 40


def test_stratified_split_matches_brute_force(spark):
    rows = [(k, "Alto" if k % 10 == 0 else ("Médio" if k % 10 < 3 else "Baixo")) for k in range(3000)]
    df = spark.createDataFrame(rows, "k long, c string")
    got = {r["k"]: r["split"] for r in stratified_split(df, "k", "c", 0.2, 42, "x", rows_per_bucket=40).collect()}
    counts = {}
    for _, c in rows:
        counts[c] = counts.get(c, 0) + 1
    quotas = stratified_quotas(counts)
    want = {}
    for c in counts:
        ks = sorted((k for k, cc in rows if cc == c), key=lambda k: (_h(42, "x", k), k))
        for i, k in enumerate(ks):
            want[k] = "test" if i < quotas[c] else "train"
    assert got == want


def test_ordered_positions_are_exact(spark, tmp_path):
    keys = [k * 7919 % 10007 for k in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)

    def store(rows):
        rows.write.parquet(str(tmp_path / "sorted"))
        return spark.read.parquet(str(tmp_path / "sorted"))

    got = {r["k"]: r["position"] for r in ordered_positions(df, "k", store).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}

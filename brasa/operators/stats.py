"""Distributions and summaries, each a small DataFrame built by aggregation.

Exact quantiles use Spark's ``percentile``, whose partial state is a map of
distinct values; that suits measured readings with a fixed number of
decimals.  The ``approx_*`` variants use ``percentile_approx`` (a mergeable
quantile sketch with a bounded state) for columns where that map would grow
with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORE_MEASURES = ["brightness", "frp", "confidence", "bright_t31"]
CORRELATION_MEASURES = ["brightness", "frp", "bright_t31", "confidence", "scan", "track"]
APPROX_ACCURACY = 10_000


def describe(df: DataFrame, measures: list[str] | None = None, approx: bool = False,
             digits: int = 2) -> DataFrame:
    """count, mean, std (n - 1), min, q25, median, q75, max per present measure.

    Every statistic but count is rounded half to even.  All measures are
    aggregated in one pass and then turned into one row per measure.
    """
    measures = [m for m in (measures or CORE_MEASURES) if m in df.columns]
    aggs = []
    for m in measures:
        x = F.col(m).cast("double")
        qs = (F.percentile_approx(x, [0.25, 0.5, 0.75], APPROX_ACCURACY) if approx
              else F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
        aggs.append(F.struct(
            F.lit(m).alias("measure"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"), qs.alias("q"),
            F.max(x).alias("max")).alias(m))
    if not measures:
        return df.sparkSession.createDataFrame(
            [], "measure string, count bigint, mean double, std double, min double, "
                "q25 double, median double, q75 double, max double")
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(m) for m in measures])).alias("s")).select("s.*")

    def r(c: Column) -> Column:
        return F.bround(c.cast("double"), digits)
    return long.select("measure", F.col("count").cast("bigint").alias("count"),
                       r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"),
                       r(F.col("min")).alias("min"), r(F.col("q")[0]).alias("q25"),
                       r(F.col("q")[1]).alias("median"), r(F.col("q")[2]).alias("q75"),
                       r(F.col("max")).alias("max"))


def exact_quantiles(df: DataFrame, col: str, qs: list[float]) -> DataFrame:
    """One row: ``n`` non-null values and the exact quantiles as array ``q``."""
    x = F.col(col).cast("double")
    return df.agg(F.count(x).alias("n"),
                  F.percentile(x, F.array(*[F.lit(q) for q in qs])).alias("q"))


def approx_quantiles(df: DataFrame, col: str, qs: list[float],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: exact ``n`` and sketch-based quantiles ``q`` (rank error about 1/accuracy)."""
    x = F.col(col).cast("double")
    return df.agg(F.count(x).alias("n"), F.percentile_approx(x, qs, accuracy).alias("q"))


def quantile_rows(stats: DataFrame, qs: list[float], value_name: str) -> DataFrame:
    """Turn the one-row output of the quantile helpers into ``(q, n, value)`` rows."""
    arr = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("q")[i].alias(value_name))
                    for i, q in enumerate(qs)])
    return stats.select("n", F.explode(arr).alias("s")) \
        .select("s.q", F.col("n").cast("bigint").alias("n"), F.col(f"s.{value_name}"))


def histogram(df: DataFrame, col: str, bins: int = 80) -> DataFrame:
    """Equal-width density histogram over [min, max] of the non-null values.

    Edges are ``lo + i * (hi - lo) / bins`` with the last edge exactly ``hi``; a
    bin holds [start, end), the last one also ``hi``.  A zero range is widened
    by 0.5 on each side.  Every bin is listed, empty ones with 0.  The range
    is one small aggregate read back as literals; the binning is one
    projection and one grouped count.
    """
    x = F.col(col).cast("double")
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    b = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n")).first()
    spark = df.sparkSession
    schema = "bin int, bin_start double, bin_end double, n bigint, density double"
    if not b["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, total = float(b["lo"]), float(b["hi"]), int(b["n"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [hi]
    edge_arr = F.array(*[F.lit(e) for e in edges])

    def edge(i: Column) -> Column:
        return F.element_at(edge_arr, i + 1)

    g = F.greatest(F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(step)).cast("int"),
                           F.lit(bins - 1)), F.lit(0))
    fixed = (F.when((F.col("x") < edge(F.col("g"))) & (F.col("g") > 0), F.col("g") - 1)
             .when((F.col("x") >= edge(F.col("g") + 1)) & (F.col("g") < bins - 1), F.col("g") + 1)
             .otherwise(F.col("g")))
    counts = vals.withColumn("g", g).select(fixed.alias("bin")) \
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)],
                                 "bin int, bin_start double, bin_end double")
    out = grid.join(F.broadcast(counts), "bin", "left") \
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    return out.select("bin", "bin_start", "bin_end", "n",
                      (F.col("n") / (F.lit(float(total)) * (F.col("bin_end") - F.col("bin_start"))))
                      .alias("density"))


def gaussian_kde(sample: DataFrame, col: str, lo: float | None, hi: float | None,
                 points: int = 300) -> DataFrame:
    """Gaussian kernel density of the sample at ``points`` even points over [lo, hi].

    Bandwidth is Scott's rule ``h = s * m^(-1/5)`` with ``s`` the sample
    standard deviation.  The sample is first reduced to (value, weight)
    pairs, so the work grows with (distinct values x points), not with
    (rows x points); each distinct value contributes an array of ``points``
    terms that are summed position by position.
    """
    spark = sample.sparkSession
    x = F.col(col).cast("double")
    vals = sample.select(x.alias("v")).where(F.col("v").isNotNull())
    p = vals.agg(F.count("v").alias("m"), F.stddev_samp("v").alias("s")).first()
    m, s = int(p["m"]), p["s"]
    if lo is None or hi is None:
        xs = [None] * points
    else:
        step = (hi - lo) / (points - 1)
        xs = [lo + i * step for i in range(points - 1)] + [hi]
    grid = spark.createDataFrame([(i, xs[i]) for i in range(points)], "point int, x double")
    if m < 2 or s is None or s == 0 or lo is None:
        return grid.withColumn("density", F.lit(None).cast("double"))
    h = float(s) * m ** (-0.2)
    weights = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    x_arr = F.array(*[F.lit(v) for v in xs])
    terms = weights.select(F.posexplode(F.transform(
        x_arr, lambda g: F.col("w") * F.exp(-F.pow((g - F.col("v")) / F.lit(h), 2) / 2)))
        .alias("point", "t"))
    sums = terms.groupBy("point").agg(F.sum("t").alias("t"))
    norm = m * h * math.sqrt(2 * math.pi)
    return grid.join(F.broadcast(sums), "point", "left").select(
        "point", "x", (F.coalesce(F.col("t"), F.lit(0.0)) / F.lit(norm)).alias("density"))


def correlation_pairs(df: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Pearson r over pairwise-complete rows, for the strict lower triangle.

    ``try_divide`` of the co-moment by the root of the moments gives NULL for
    fewer than two rows or a constant column instead of an error.
    """
    measures = [m for m in (measures or CORRELATION_MEASURES) if m in df.columns]
    pairs = [(measures[i], measures[j]) for i in range(len(measures)) for j in range(i)]
    if not pairs:
        return df.sparkSession.createDataFrame([], "row_measure string, col_measure string, r double")
    aggs = []
    for a, b in pairs:
        y, x = F.col(a).cast("double"), F.col(b).cast("double")
        sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
        aggs.append(F.struct(F.lit(a).alias("row_measure"), F.lit(b).alias("col_measure"),
                             F.try_divide(sxy, F.sqrt(sxx * syy)).alias("r")))
    return df.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per group: n, quartiles, Tukey whiskers (1.5 IQR) and the outlier count.

    The quartiles are a grouped aggregate; the fences are then joined back to
    the rows (one small row per group, broadcast) for the whisker pass.
    """
    x = F.col(value).cast("double")
    rows = df.select(F.col(group), x.alias("v")).where(F.col("v").isNotNull())
    q = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"))
    fences = q.select(group, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    wh = rows.join(F.broadcast(fences), group).groupBy(group).agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        # Beyond a whisker is beyond its fence.
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("n_outliers"))
    return q.join(wh, group).select(
        group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "lower_whisker",
        "upper_whisker", F.col("n_outliers").cast("bigint").alias("n_outliers"))


def counts_over_domain(df: DataFrame, col: str, domain: list[str], order_name: str = "ordem") -> DataFrame:
    """``(ordem, value, n)`` for every member of an ordered domain, 0 when absent."""
    spark = df.sparkSession
    dom = spark.createDataFrame([(i + 1, v) for i, v in enumerate(domain)], f"{order_name} int, {col} string")
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return dom.join(counts, col, "left").select(
        order_name, col, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def top_one(df: DataFrame, count_col: str, tie_cols: list[str]) -> DataFrame:
    """The row with the largest count; the smallest tie columns win a tie."""
    return df.orderBy(F.col(count_col).desc(), *[F.col(c).asc() for c in tie_cols]).limit(1)

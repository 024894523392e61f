"""Exact, repeatable samples, splits and row positions that scale out.

Spark's ``sample`` and ``randomSplit`` return sizes that vary with the
partitioning, and a window over a whole table (or over one large class) runs
in a single task.  The helpers here avoid both:

* Every row gets a pseudo-random key ``md5(seed:salt:key)``; "draw n rows
  uniformly without replacement" becomes "take the n smallest keys", which is
  the same however the data is partitioned.
* The smallest keys are found through a histogram of key prefixes: whole
  prefix buckets below the cut are taken as they are, and only the rows of
  the one bucket that straddles the cut are ranked.  Buckets are sized from
  the row count, so no task ever sorts more than about a million rows.
* Exact positions in the order of a key (for stride samples) come from sorted
  range partitions and running counts, see ``positions``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.operators.positions import in_order, running

DEFAULT_SEED = 42
ROWS_PER_BUCKET = 1_000_000
# Largest per-bucket count table shipped whole to every task.
BROADCAST_ROWS = 200_000


def hash_key(key: Column, seed: int = DEFAULT_SEED, salt: str = "") -> Column:
    """Pseudo-random, partition-independent sort key of a row: ``md5(seed:salt:key)``."""
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    return F.md5(F.concat(F.lit(prefix), key.cast("string")))


def _prefix_digits(n_rows: int, groups: int, rows_per_bucket: int) -> int:
    need = max(1.0, n_rows / max(groups, 1) / rows_per_bucket)
    return max(1, min(8, math.ceil(math.log(need * 16, 16))))


def flag_smallest(df: DataFrame, order_key: Column, tie_key: Column, quotas: dict,
                  group: str | None = None, flag: str = "_taken",
                  rows_per_bucket: int = ROWS_PER_BUCKET, n_rows: int | None = None) -> DataFrame:
    """Add boolean ``flag``: the row is among the ``quotas[g]`` smallest of its group.

    ``order_key`` is a hex string such as :func:`hash_key`; ``tie_key`` breaks
    equal keys.  ``quotas`` maps group value to count (key ``None`` when
    ``group`` is None).  Only the rows of one straddling bucket per group are
    ranked with a window.
    """
    if n_rows is None:
        n_rows = df.count()
    digits = _prefix_digits(n_rows, len(quotas), rows_per_bucket)
    gcol = F.col(group).cast("string") if group else F.lit("*")
    base = df.withColumn("_g", gcol).withColumn("_h", order_key) \
        .withColumn("_b", F.conv(F.substring("_h", 1, digits), 16, 10).cast("long"))
    hist = base.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_n"))
    quota_rows = [(str(k) if group else "*", int(v)) for k, v in quotas.items()]
    qdf = df.sparkSession.createDataFrame(quota_rows, "_g string, _q long")
    w = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = (hist.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
            .join(F.broadcast(qdf), "_g", "left")
            .withColumn("_q", F.coalesce("_q", F.lit(0)))
            .select("_g", "_b",
                    F.when(F.col("_before") + F.col("_n") <= F.col("_q"), F.lit("all"))
                    .when(F.col("_before") >= F.col("_q"), F.lit("none"))
                    .otherwise(F.lit("part")).alias("_status"),
                    (F.col("_q") - F.col("_before")).alias("_need")))
    n_hist = (16 ** digits) * max(len(quotas), 1)
    hist_side = F.broadcast(hist) if n_hist <= BROADCAST_ROWS else hist
    joined = base.join(hist_side, ["_g", "_b"], "left")
    whole = joined.where(F.col("_status") != "part").withColumn(flag, F.col("_status") == "all")
    wr = Window.partitionBy("_g", "_b").orderBy("_h", tie_key)
    part = joined.where(F.col("_status") == "part") \
        .withColumn(flag, F.row_number().over(wr) <= F.col("_need"))
    out = whole.unionByName(part)
    return out.drop("_g", "_h", "_b", "_status", "_need")


def sample_rows(df: DataFrame, key: str, cap: int, seed: int = DEFAULT_SEED,
                salt: str = "sample", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Exactly ``min(cap, rows)`` rows drawn uniformly without replacement, repeatably."""
    n = df.count()
    flagged = flag_smallest(df, hash_key(F.col(key), seed, salt), F.col(key), {None: min(cap, n)},
                            rows_per_bucket=rows_per_bucket, n_rows=n)
    return flagged.where("_taken").drop("_taken")


def stratified_quotas(class_counts: dict, test_fraction: float = 0.2) -> dict:
    """Test rows per class: ``ceil(f * N)`` shared by largest remainder.

    Each class gets ``floor(T * N_c / N)``; the slots left go one each to the
    classes with the largest fractional parts, ties to the class first in
    code-point order.  Exact integer arithmetic avoids rounding surprises.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    num, den = _as_fraction(test_fraction)
    t = -((-num * n) // den)
    base = {c: (t * nc) // n for c, nc in class_counts.items()}
    rem = {c: (t * nc) % n for c, nc in class_counts.items()}
    left = t - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def _as_fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction
    f = Fraction(str(x))
    return f.numerator, f.denominator


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.2,
                     seed: int = DEFAULT_SEED, salt: str = "split",
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``split`` ('test' or 'train'), keeping class proportions, repeatably."""
    counts = {r[label]: int(r["n"]) for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratified_quotas(counts, test_fraction)
    flagged = flag_smallest(df, hash_key(F.col(key), seed, salt), F.col(key), quotas,
                            group=label, rows_per_bucket=rows_per_bucket,
                            n_rows=sum(counts.values()))
    return flagged.withColumn("split", F.when(F.col("_taken"), "test").otherwise("train")) \
        .drop("_taken")


def ordered_positions(df: DataFrame, key: str, store: Callable[[DataFrame], DataFrame], position: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ascending order of ``key`` (unique, no nulls).

    ``store`` writes the sorted rows and returns the stored copy; see ``positions.in_order``.
    """
    rows = running(in_order(df, [key], store), [], {position: F.lit(1).cast("bigint")})
    return rows.withColumn(position, F.col(position) - 1).drop("at", "part")


def stride_rows(df: DataFrame, key: str, store: Callable[[DataFrame], DataFrame], step: int = 50) -> DataFrame:
    """Rows at positions 0, step, 2*step, ... in ascending ``key`` order, with ``position``."""
    return ordered_positions(df, key, store).where(F.col("position") % step == 0)

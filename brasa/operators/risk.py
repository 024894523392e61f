"""Risk levels from fire radiative power, for rows without brightness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions import features as fx
from brasa.operators.stats import APPROX_ACCURACY

#: Quantiles of frp at which the medium and the high level begin.
RISK_CUTS = [0.33, 0.66]


def frp_cuts(rows: DataFrame, approx: bool = False) -> tuple[float | None, float | None]:
    """The 0.33 and 0.66 quantiles of frp, exact or sketch-based."""
    x = F.col("frp").cast("double")
    q = (F.percentile_approx(x, RISK_CUTS, APPROX_ACCURACY) if approx
         else F.percentile(x, F.array(*[F.lit(v) for v in RISK_CUTS])))
    r = rows.agg(q.alias("q")).first()["q"]
    return (None, None) if r is None else (r[0], r[1])


def label_by_frp(rows: DataFrame, cuts: tuple[float | None, float | None]) -> DataFrame:
    lo, hi = cuts
    return rows.withColumn("cut_low", F.lit(lo).cast("double")) \
        .withColumn("cut_high", F.lit(hi).cast("double")) \
        .withColumn("nivel_risco", fx.risk_by_cuts(F.col("frp"), F.col("cut_low"), F.col("cut_high")))

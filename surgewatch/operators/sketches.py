"""Approximate aggregates for screening large logs cheaply."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, min_share: float, tracked: int = 10_000) -> DataFrame:
    """Values of `col` holding at least `min_share` of the non-null rows, in
    one pass over the data.

    `tracked` values are counted in a frequent-items sketch, whose error stays
    within a few rows in `tracked`.
    Output: `col`, share_est.
    """
    most = min(tracked, int(2 / min_share) + 1)
    top = df.filter(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    found = top.select("n", F.inline("top")).select(F.col("item").alias(col), (F.col("count") / F.col("n")).alias("share_est"))
    return found.filter(F.col("share_est") >= min_share)


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, precision: int = 14) -> DataFrame:
    """Distinct `value` per key from one HyperLogLog sketch each, in one pass;
    keys with few values are exact. Output: *keys, n_est."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, precision))
    return df.groupBy(*keys).agg(F.coalesce(sketch, F.lit(0)).cast("long").alias("n_est"))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """percentile_approx of `col`: rank error at most 1/accuracy of the rows.
    Output: probability, value."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("_q").alias("value")))
    ).select("probability", F.col("value").cast("long").alias("value"))

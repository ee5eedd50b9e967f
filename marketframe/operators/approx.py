"""Sketch-based statistics that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import is_missing

COVERAGE_MIN_ASSETS = 5


def approx_asset_coverage(prices: DataFrame, min_assets: int = COVERAGE_MIN_ASSETS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct assets; warns below ``min_assets``, never fails."""
    est = F.approx_count_distinct("coin", rsd).cast("double")
    return prices.agg(est.alias("estimated_distinct_coins")).select(
        F.lit("asset_coverage_approx").alias("check"),
        "estimated_distinct_coins",
        F.when(F.col("estimated_distinct_coins") < min_assets, "warn").otherwise("pass").alias("status"),
    )


def approx_return_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each asset's daily returns.

    ``percentile_approx`` merges per-task sketches, so a hot asset's returns are
    summarised where they sit; rank error is at most ``1/accuracy`` of the count.
    """
    r = F.col("daily_return")
    q = F.percentile_approx(r, [0.05, 0.5, 0.95], accuracy)
    stats = (
        daily.filter(~is_missing("daily_return"))
        .groupBy("coin_id")
        .agg(F.count(r).alias("n_returns"), q.alias("_q"))
    )
    return stats.select(
        "coin_id",
        "n_returns",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )

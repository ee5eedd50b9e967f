"""Forecasts of the next daily return and of monthly volatility.

The return forecast is a per-asset AR(1) fit of daily returns: for each asset the model r[t] = a + b * r[t-1] is fitted by least squares
over consecutive days of its history, entirely with built-in aggregates
(``covar_samp``, ``var_samp``, ``avg``); the forecast applies it to the last
observed return and converts it to a price.  Returns that are NULL, NaN or
infinite are left out of the fit; the last price counts even on a day without a return.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.monthly import VOLATILITY_CUT_PCT

MIN_PAIRS = 3


def _daily_returns(daily: DataFrame) -> DataFrame:
    r = F.col("daily_return")
    finite = r.isNotNull() & ~F.isnan(r) & (F.abs(r) < F.lit(float("inf")))
    return daily.groupBy("coin_id", "date").agg(
        F.avg(F.when(finite, r)).alias("r"), F.max(F.when(~F.isnan("price"), F.col("price"))).alias("price")
    )


def next_day_return_forecast(daily: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """One row per asset: AR(1) coefficients, last observation and next-day forecast.

    With fewer than ``min_pairs`` consecutive pairs, or no variation in the
    lagged return, the slope is 0 and the forecast is the mean return.
    """
    per_day = _daily_returns(daily)
    w = Window.partitionBy("coin_id").orderBy("date")
    follows = F.date_diff("date", F.lag("date", 1).over(w)) == 1
    pairs = per_day.withColumn("x", F.when(follows & F.col("r").isNotNull(), F.lag("r", 1).over(w))).withColumnRenamed("r", "y")
    stats = pairs.groupBy("coin_id").agg(
        F.count("x").alias("n_pairs"),
        F.covar_samp(F.when(F.col("x").isNotNull(), F.col("x")), F.when(F.col("x").isNotNull(), F.col("y"))).alias("_cov"),
        F.var_samp("x").alias("_var"),
        F.avg(F.when(F.col("x").isNotNull(), F.col("x"))).alias("_mx"),
        F.avg(F.when(F.col("x").isNotNull(), F.col("y"))).alias("_my"),
        F.avg("y").alias("mean_return"),
        F.max("date").alias("last_date"),
        F.max_by("y", F.when(F.col("y").isNotNull(), F.col("date"))).alias("last_return"),
        F.max_by("price", F.when(F.col("price").isNotNull(), F.col("date"))).alias("last_price"),
    )
    fit = (F.col("n_pairs") >= min_pairs) & F.col("_var").isNotNull() & (F.col("_var") > 0)
    slope = F.when(fit, F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0))
    out = stats.withColumn("ar_slope", slope).withColumn(
        "ar_intercept", F.when(fit, F.col("_my") - F.col("ar_slope") * F.col("_mx")).otherwise(F.col("mean_return"))
    )
    out = out.withColumn("forecast_return", F.col("ar_intercept") + F.col("ar_slope") * F.col("last_return"))
    return out.select(
        "coin_id",
        "last_date",
        F.date_add("last_date", 1).alias("forecast_date"),
        "last_price",
        "last_return",
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        "ar_intercept",
        "ar_slope",
        "forecast_return",
        (F.col("last_price") * (F.lit(1.0) + F.col("forecast_return"))).alias("forecast_price"),
    )


# Weights of (1, last month, the asset's mean so far) before any month is known, and how many asset-months they count for.
START_WEIGHTS, START_COUNT = (0.0, 0.5, 0.5), 10.0


def volatility_forecast(daily: DataFrame, cut_pct: float = VOLATILITY_CUT_PCT) -> DataFrame:
    """Each asset's volatility in a month, forecast from the months before it; the month after the newest included.

    Volatility is the sample deviation of the finite daily returns in percent, the largest of a repeated day.
    Its logarithm is a weighted sum of last month's and the asset's mean so far.  For each month the weights are fitted
    by least squares to all assets' earlier months, from sums of one row a month.
    """
    usable = daily.where(F.abs("daily_return") < float("inf"))
    days = usable.groupBy("coin_id", "date").agg(F.max("daily_return").alias("daily_return"))
    months = days.groupBy("coin_id", F.trunc("date", "month").alias("month")).agg(
        (100.0 * F.stddev_samp("daily_return")).alias("actual_pct")
    ).where(F.abs("actual_pct") < float("inf"))
    so_far = Window.partitionBy("coin_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    known = months.select(
        "coin_id", F.add_months("month", 1).alias("month"), F.col("actual_pct").alias("last_pct"),
        F.avg(F.log1p("actual_pct")).over(so_far).alias("mean"),
    )
    rows = known.join(months, ["coin_id", "month"], "left")
    inputs = [F.lit(1.0), F.log1p("last_pct"), F.col("mean")]
    found = F.col("actual_pct").isNotNull()
    products = [F.sum(F.when(found, a * b)) for a in inputs for b in [*inputs, F.log1p("actual_pct")]]
    sums = rows.groupBy("month").agg(F.array(*(F.coalesce(p, F.lit(0.0)) for p in products)).alias("sums"))
    weights = sums.groupBy().applyInPandas(_monthly_weights, "month date, weights array<double>")
    value = sum((x * F.col("weights")[i] for i, x in enumerate(inputs)), F.lit(0.0))
    # No forecast exceeds the largest volatility known or twice it, so all are finite.
    bounded = F.least(F.greatest(value, F.lit(0.0)), F.greatest(inputs[1], inputs[2]) + F.log(F.lit(2.0)))
    forecast = rows.join(weights, "month").withColumn("forecast_pct", F.expm1(bounded))
    meets = F.col("forecast_pct") <= (1.0 - cut_pct / 100.0) * F.col("last_pct")
    return forecast.select("coin_id", "month", "last_pct", "forecast_pct", "actual_pct", meets.alias("meets_target"))


def _monthly_weights(months: pd.DataFrame) -> pd.DataFrame:
    """Weights for each month from the sums of all months before it."""
    months = months.sort_values("month")
    sums = np.array(months["sums"].to_list(), dtype=float).reshape(-1, 3, 4)
    before = np.cumsum(sums, axis=0) - sums
    start = np.array(START_WEIGHTS)
    left = before[:, :, :3] + START_COUNT * np.eye(3)
    right = before[:, :, 3] + START_COUNT * start
    return pd.DataFrame({"month": months["month"], "weights": list(np.linalg.solve(left, right[:, :, None])[:, :, 0])})

"""The whole market: its monthly size and volume, a summary of each asset, and a simulated strategy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.monthly import PROFIT_TARGET_PCT, monthly_profitability
from marketframe.operators.ranking import with_rank


def _finite(column: str) -> Column:
    """The value, or NULL if it is NaN or infinite."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def _not_nan(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def market_evolution(daily: DataFrame) -> DataFrame:
    """Monthly market capitalization and volume of all assets, their growth, and the distance from the peak.

    An asset counts with its last known capitalization of the month, and repeated rows of a day count once.
    Assets are summed before months are ordered, so the only unkeyed window runs over one row a month.
    """
    days = daily.groupBy("coin_id", "date").agg(
        F.max(_finite("market_cap")).alias("market_cap"), F.max(_finite("volume")).alias("volume")
    )
    assets = days.groupBy("coin_id", F.trunc("date", "month").alias("month")).agg(
        F.max_by("market_cap", F.when(F.col("market_cap").isNotNull(), F.col("date"))).alias("market_cap"),
        F.sum("volume").alias("volume"),
    )
    months = assets.groupBy("month").agg(
        F.count("market_cap").alias("n_assets"), F.sum("market_cap").alias("total_market_cap"), F.sum("volume").alias("total_volume")
    )
    by_month = Window.orderBy("month")

    def change(total: str) -> Column:
        earlier = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag(total).over(by_month))
        return F.when(earlier != 0, 100.0 * (F.col(total) / earlier - 1.0))

    peak = F.max("total_market_cap").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    return months.select(
        "month", "n_assets", "total_market_cap", change("total_market_cap").alias("market_cap_change_pct"),
        "total_volume", change("total_volume").alias("volume_change_pct"),
        F.when(peak != 0, 100.0 * F.col("total_market_cap") / peak).alias("pct_of_peak"),
    )


MARKET_EVOLUTION_SQL = """
WITH d AS (SELECT coin_id, date, MAX(CASE WHEN isfinite(market_cap) THEN market_cap END) AS market_cap,
                  MAX(CASE WHEN isfinite(volume) THEN volume END) AS volume FROM asset_daily GROUP BY 1, 2),
a AS (SELECT coin_id, CAST(date_trunc('month', date) AS DATE) AS month,
             arg_max(market_cap, date) FILTER (WHERE market_cap IS NOT NULL) AS market_cap, SUM(volume) AS volume
      FROM d GROUP BY 1, 2),
m AS (SELECT month, COUNT(market_cap) AS n_assets, SUM(market_cap) AS caps, SUM(volume) AS volume FROM a GROUP BY 1),
p AS (SELECT m.*, e.caps AS caps_before, e.volume AS volume_before,
             MAX(m.caps) OVER (ORDER BY m.month ROWS UNBOUNDED PRECEDING) AS peak
      FROM m LEFT JOIN m e ON e.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))
SELECT month, n_assets, caps, 100 * (caps / NULLIF(caps_before, 0) - 1), volume,
       100 * (volume / NULLIF(volume_before, 0) - 1), 100 * caps / NULLIF(peak, 0) FROM p
"""


def strategy_simulation(daily: DataFrame, target_pct: float = PROFIT_TARGET_PCT) -> DataFrame:
    """Hold, in equal amounts, the assets whose price rose by more than the target in the month before.

    One row per month: assets held, their mean return, the value that a starting capital of 1 has grown to, and
    whether the month met the target.  A held asset without a return counts as unchanged.
    """
    rows = monthly_profitability(daily, target_pct).select("coin_id", "month", _finite("profitability_pct").alias("gain"))
    picks = rows.where(F.col("gain") > target_pct).select("coin_id", F.add_months("month", 1).alias("month"))
    held = picks.join(rows, ["coin_id", "month"], "left").groupBy("month").agg(
        F.count("*").alias("n_held"), F.avg(F.coalesce("gain", F.lit(0.0))).alias("return_pct")
    )
    months = rows.select("month").distinct().join(held, "month", "left").select(
        "month", F.coalesce("n_held", F.lit(0)).alias("n_held"), F.coalesce("return_pct", F.lit(0.0)).alias("return_pct")
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    factors = F.collect_list(1.0 + F.col("return_pct") / 100.0).over(so_far)
    return months.select(
        "month", "n_held", "return_pct", F.aggregate(factors, F.lit(1.0), lambda value, factor: value * factor).alias("portfolio_value"),
        (F.col("return_pct") > target_pct).alias("meets_target"),
    )


SUMMARY_CHANGES = ("price_change_24h", "price_change_7d", "price_change_30d")


def market_summary(universe: DataFrame, prices: DataFrame, metrics: DataFrame, daily: DataFrame) -> DataFrame:
    """Each tracked asset with its newest stored price, its rank by size, recent changes and volatility.

    NaN counts as NULL.  Of several rows at the newest timestamp the one with the greatest price, volume and
    market capitalization counts.  Assets without a stored price keep their row.
    """
    newest = F.max(F.struct("price_timestamp", *(_not_nan(c).alias(c) for c in ("price", "volume", "market_cap"))))
    latest = prices.where(_not_nan("price").isNotNull()).groupBy("coin").agg(newest.alias("newest")).select("coin", "newest.*")
    tracked = universe.where("tracked").select("coin_id", "name", "symbol", "category")
    latest = tracked.select("coin_id").distinct().join(latest, F.col("coin_id") == F.col("coin")).drop("coin")
    changes = (
        metrics.join(latest, (F.col("coin") == F.col("coin_id")) & (metrics["price_timestamp"] == latest["price_timestamp"]))
        .groupBy("coin_id").agg(*(F.max(_not_nan(c)).alias(c) for c in SUMMARY_CHANGES))
    )
    day = latest.select("coin_id", F.col("price_timestamp").cast("date").alias("date"))
    risk = daily.join(day, ["coin_id", "date"]).groupBy("coin_id").agg(F.max(_not_nan("volatility_30d")).alias("volatility_30d"))
    rows = tracked.join(latest, "coin_id", "left").join(changes, "coin_id", "left").join(risk, "coin_id", "left")
    return with_rank(rows, "market_cap", "market_cap_rank", nulls_first=False).select(
        "coin_id", "name", "symbol", "category", "price_timestamp", "price", "volume", "market_cap", "market_cap_rank",
        *SUMMARY_CHANGES, "volatility_30d",
    )


MARKET_SUMMARY_SQL = """
WITH p AS (SELECT coin, price_timestamp, price, CASE WHEN NOT isnan(volume) THEN volume END AS volume,
                  CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap
           FROM asset_prices WHERE price IS NOT NULL AND NOT isnan(price)),
l AS (SELECT * FROM p QUALIFY ROW_NUMBER() OVER (PARTITION BY coin
        ORDER BY price_timestamp DESC, price DESC, volume DESC NULLS LAST, market_cap DESC NULLS LAST) = 1),
s AS (SELECT u.coin_id, u.name, u.symbol, u.category, l.price_timestamp, l.price, l.volume, l.market_cap
      FROM asset_universe u LEFT JOIN l ON l.coin = u.coin_id WHERE u.tracked)
SELECT s.*, CASE WHEN market_cap IS NOT NULL THEN 1 + (SELECT COUNT(*) FROM s o WHERE o.market_cap > s.market_cap) END,
  (SELECT MAX(price_change_24h) FROM asset_metrics m WHERE m.coin = s.coin_id AND m.price_timestamp = s.price_timestamp AND NOT isnan(price_change_24h)),
  (SELECT MAX(price_change_7d) FROM asset_metrics m WHERE m.coin = s.coin_id AND m.price_timestamp = s.price_timestamp AND NOT isnan(price_change_7d)),
  (SELECT MAX(price_change_30d) FROM asset_metrics m WHERE m.coin = s.coin_id AND m.price_timestamp = s.price_timestamp AND NOT isnan(price_change_30d)),
  (SELECT MAX(volatility_30d) FROM asset_daily d WHERE d.coin_id = s.coin_id AND d.date = CAST(s.price_timestamp AS DATE) AND NOT isnan(volatility_30d))
FROM s
"""

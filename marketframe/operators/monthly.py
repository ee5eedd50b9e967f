"""Market-cycle KPIs: daily dominance and month-over-month profitability/volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import is_missing
from marketframe.operators.ranking import with_place_in_group

# Business targets for a month: at least this gain in percent ...
PROFIT_TARGET_PCT = 5.0
# ... and at least this relative cut in volatility, in percent.
VOLATILITY_CUT_PCT = 1.0


def _month(c: str = "date") -> F.Column:
    return F.trunc(F.col(c), "month")


def _previous_month_value(value: str) -> F.Column:
    """``value`` of the same asset's immediately preceding calendar month, else NULL."""
    w = Window.partitionBy("coin_id").orderBy("month")
    prev_month = F.lag("month", 1).over(w)
    return F.when(prev_month == F.add_months("month", -1), F.lag(value, 1).over(w))


def market_cap_dominance(daily: DataFrame) -> DataFrame:
    """Each asset's percent of the day's total market capitalization.

    Repeated rows count once (largest valid value per asset-day); the day total
    is a window over one row per asset of that day.
    """
    per_day = (
        daily.filter(~is_missing("market_cap"))
        .groupBy("date", "coin_id")
        .agg(F.max("market_cap").alias("market_cap"))
    )
    total = F.sum("market_cap").over(Window.partitionBy("date"))
    return per_day.select(
        "date",
        "coin_id",
        "market_cap",
        total.alias("total_market_cap"),
    ).withColumn(
        "dominance_pct",
        F.when(F.col("total_market_cap") != 0, F.col("market_cap") * 100.0 / F.col("total_market_cap")),
    )


MARKET_CAP_DOMINANCE_SQL = """
WITH d AS (
  SELECT date, coin_id, MAX(market_cap) AS market_cap FROM asset_daily
  WHERE market_cap IS NOT NULL AND NOT isnan(market_cap) GROUP BY 1, 2)
SELECT date, coin_id, market_cap, SUM(market_cap) OVER (PARTITION BY date) AS total_market_cap,
       100 * market_cap / NULLIF(SUM(market_cap) OVER (PARTITION BY date), 0) AS dominance_pct
FROM d
"""


def monthly_profitability(daily: DataFrame, target_pct: float = PROFIT_TARGET_PCT) -> DataFrame:
    """Month-over-month percent change of the month-end price, with the target flag."""
    day_price = (
        daily.filter(F.col("price").isNotNull())
        .groupBy("coin_id", "date")
        .agg(F.max("price").alias("price"))
    )
    month_end = day_price.groupBy("coin_id", _month().alias("month")).agg(
        F.max_by("price", "date").alias("month_end_price")
    )
    prev = _previous_month_value("month_end_price")
    prof = F.when(prev.isNotNull() & (prev != 0), (F.col("month_end_price") / prev - 1.0) * 100.0)
    out = month_end.withColumn("profitability_pct", prof)
    p = F.col("profitability_pct")
    meets = F.when(p.isNotNull(), ~F.isnan(p) & (p > target_pct))
    return out.withColumn("meets_target", meets).select(
        "coin_id", "month", "month_end_price", "profitability_pct", "meets_target"
    )


MONTHLY_PROFITABILITY_SQL = """
WITH d AS (SELECT coin_id, date, MAX(price) AS price FROM asset_daily WHERE price IS NOT NULL GROUP BY 1, 2),
m AS (SELECT coin_id, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(price, date) AS month_end_price
      FROM d GROUP BY 1, 2),
l AS (SELECT m.*, LAG(month) OVER (PARTITION BY coin_id ORDER BY month) AS pm,
             LAG(month_end_price) OVER (PARTITION BY coin_id ORDER BY month) AS pp FROM m),
r AS (SELECT coin_id, month, month_end_price,
             CASE WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) AND pp <> 0
                  THEN (month_end_price / pp - 1) * 100 END AS profitability_pct FROM l)
SELECT *, profitability_pct > 5 AS meets_target FROM r
"""


def monthly_volatility(daily: DataFrame) -> DataFrame:
    """Sample deviation of daily returns per asset-month, in percent, and its change."""
    change = F.col("volatility_pct") - F.col("volatility_before")
    return _volatility_with_previous(daily).select(
        "coin_id", "month", "n_returns", "volatility_pct", change.alias("change_pct_points")
    )


def _volatility_with_previous(daily: DataFrame) -> DataFrame:
    stats = daily.groupBy("coin_id", _month().alias("month")).agg(
        F.count("daily_return").alias("n_returns"),
        (F.stddev_samp("daily_return") * 100.0).alias("volatility_pct"),
    )
    return stats.withColumn("volatility_before", _previous_month_value("volatility_pct"))


MONTHLY_VOLATILITY_SQL = """
WITH m AS (SELECT coin_id, CAST(date_trunc('month', date) AS DATE) AS month,
                  CAST(COUNT(daily_return) AS BIGINT) AS n_returns,
                  STDDEV_SAMP(daily_return) * 100 AS volatility_pct
           FROM asset_daily GROUP BY 1, 2),
l AS (SELECT m.*, LAG(month) OVER (PARTITION BY coin_id ORDER BY month) AS pm,
             LAG(volatility_pct) OVER (PARTITION BY coin_id ORDER BY month) AS pv FROM m)
SELECT coin_id, month, n_returns, volatility_pct,
       CASE WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) THEN volatility_pct - pv END AS change_pct_points
FROM l
"""


def monthly_kpi_targets(
    daily: DataFrame,
    profit_target_pct: float = PROFIT_TARGET_PCT,
    volatility_cut_pct: float = VOLATILITY_CUT_PCT,
) -> DataFrame:
    """Judge each asset-month against the gain and volatility-cut targets.

    ``volatility_change_pct`` is the relative change of monthly volatility
    against the preceding calendar month; the cut target is met when it is at
    most ``-volatility_cut_pct``.  ``meets_all_targets`` needs both.  Flags are
    NULL where the KPI behind them is undefined.
    """
    prof = monthly_profitability(daily, profit_target_pct).withColumnRenamed("meets_target", "meets_profit_target")
    vol, prev_vol = _volatility_with_previous(daily), F.col("volatility_before")
    rel = F.when(prev_vol.isNotNull() & (prev_vol != 0), (F.col("volatility_pct") / prev_vol - 1.0) * 100.0)
    joined = vol.join(prof, ["coin_id", "month"], "left").withColumn("volatility_change_pct", rel)
    v = F.col("volatility_change_pct")
    meets_vol = F.when(v.isNotNull(), ~F.isnan(v) & (v <= -volatility_cut_pct))
    both = F.when(
        F.col("meets_profit_target").isNotNull() & meets_vol.isNotNull(),
        F.col("meets_profit_target") & meets_vol,
    )
    return joined.select(
        "coin_id",
        "month",
        "month_end_price",
        "profitability_pct",
        "meets_profit_target",
        "n_returns",
        "volatility_pct",
        "volatility_change_pct",
        meets_vol.alias("meets_volatility_target"),
        both.alias("meets_all_targets"),
    )


def returns_by_market_size(daily: DataFrame, target_pct: float = PROFIT_TARGET_PCT) -> DataFrame:
    """Monthly return and volatility of the largest, middle and smallest third of the assets.

    Assets are ordered by their last capitalization of the month before, so growth within a month never
    decides its groups.  Only assets with that size and a finite return in the month count.
    """
    cap, infinity = F.col("market_cap"), float("inf")
    sizes = daily.where((cap > 0) & (cap < infinity)).groupBy("coin_id", F.add_months(_month(), 1).alias("month")).agg(
        F.max(F.struct("date", "market_cap"))["market_cap"].alias("size")
    )
    gains = monthly_profitability(daily, target_pct).where(F.abs("profitability_pct") < infinity)
    risk = monthly_volatility(daily).where(F.abs("volatility_pct") < infinity).select("coin_id", "month", "volatility_pct")
    assets = sizes.join(gains, ["coin_id", "month"]).join(risk, ["coin_id", "month"], "left")
    placed = with_place_in_group(assets, "month", "size", "coin_id", "place", "n")
    group = (1 + F.floor(3 * F.col("place") / F.col("n"))).cast("int")
    return placed.groupBy("month", group.alias("size_group")).agg(
        F.count("*").alias("n_assets"),
        F.avg("profitability_pct").alias("avg_return_pct"),
        F.avg("volatility_pct").alias("avg_volatility_pct"),
        F.count_if("meets_target").alias("n_meeting_target"),
    )


RETURNS_BY_MARKET_SIZE_SQL = f"""
WITH s AS (SELECT coin_id, CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS month, date, market_cap
           FROM asset_daily WHERE isfinite(market_cap) AND market_cap > 0
           QUALIFY ROW_NUMBER() OVER (PARTITION BY coin_id, date_trunc('month', date) ORDER BY date DESC, market_cap DESC) = 1),
a AS (SELECT p.month, p.profitability_pct, p.meets_target, CASE WHEN isfinite(v.volatility_pct) THEN v.volatility_pct END AS volatility_pct,
             ROW_NUMBER() OVER (PARTITION BY p.month ORDER BY s.market_cap DESC, s.coin_id) - 1 AS i, COUNT(*) OVER (PARTITION BY p.month) AS n
      FROM s JOIN ({MONTHLY_PROFITABILITY_SQL}) p USING (coin_id, month) LEFT JOIN ({MONTHLY_VOLATILITY_SQL}) v USING (coin_id, month)
      WHERE isfinite(p.profitability_pct))
SELECT month, CAST(1 + 3 * i // n AS INT) AS size_group, COUNT(*), AVG(profitability_pct), AVG(volatility_pct),
       COUNT(*) FILTER (WHERE meets_target) FROM a GROUP BY 1, 2
"""

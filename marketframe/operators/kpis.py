"""Daily KPIs over the clean series: returns, 1/7/30-row changes, volatility.

All KPIs share one window, ``partitionBy(coin_id).orderBy(date)``; Spark plans
the lags and the rolling deviation as adjacent Window nodes over a single
shuffle and sort.  A partition holds one asset's *daily* rows, bounded by the
number of calendar days, however many ticks the asset had.

Offsets count rows, not days: across a calendar gap "24h" spans several days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import asset_window, pct_change
from marketframe.operators.clean import CLEAN_DAILY_SERIES_SQL

# Row offsets behind the 24h, 7d and 30d suffixes.
PERIODS = {"24h": 1, "7d": 7, "30d": 30}
VOLATILITY_ROWS = 30


def _changes(column: str, prefix: str) -> dict:
    w = asset_window()
    return {f"{prefix}_{suffix}": pct_change(column, n, w) * 100.0 for suffix, n in PERIODS.items()}


def _raw_return() -> F.Column:
    """price / previous price - 1; NULL when undefined (first row, or 0/0)."""
    w = asset_window()
    prev = F.lag("price", 1).over(w)
    p = F.col("price")
    return (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when((prev == 0) & (p == 0), F.lit(None).cast("double"))
        .when(prev == 0, F.when(p > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
        .otherwise(p / prev - F.lit(1.0))
    )


def with_volatility(df: DataFrame, rows: int = VOLATILITY_ROWS) -> DataFrame:
    """``volatility_30d``: 100 x sample deviation of the last ``rows`` returns.

    Only full windows of defined, finite returns count; anything else is 0, so
    the first possible value is on an asset's 31st row.
    """
    frame = asset_window().rowsBetween(-(rows - 1), 0)
    r = F.col("_r")
    finite = F.when(r.isNotNull() & (F.abs(r) < F.lit(float("inf"))), r)
    staged = df.withColumn("_r", _raw_return()).withColumn("_rf", finite)
    vol = F.when(
        F.count("_rf").over(frame) == rows, F.stddev_samp("_rf").over(frame) * 100.0
    ).otherwise(F.lit(0.0))
    return staged.withColumn("volatility_30d", vol).drop("_r", "_rf")


def daily_return(clean: DataFrame) -> DataFrame:
    """Day-over-day price return as a fraction (first row 0, IEEE zero rules)."""
    return clean.select("coin_id", "date", pct_change("price", 1, asset_window()).alias("daily_return"))


def price_change(clean: DataFrame) -> DataFrame:
    """Percent price change over 1, 7 and 30 rows."""
    return clean.select("coin_id", "date", *[c.alias(n) for n, c in _changes("price", "price_change").items()])


def market_cap_change(clean: DataFrame) -> DataFrame:
    """Percent market-cap change over 1, 7 and 30 rows."""
    cols = _changes("market_cap", "market_cap_change")
    return clean.select("coin_id", "date", *[c.alias(n) for n, c in cols.items()])


def volume_change(clean: DataFrame) -> DataFrame:
    """Percent volume change over 1, 7 and 30 rows."""
    cols = _changes("volume", "volume_change")
    return clean.select("coin_id", "date", *[c.alias(n) for n, c in cols.items()])


def profitability_30d(clean: DataFrame) -> DataFrame:
    """30-row percent return, the monthly profitability KPI."""
    return clean.select(
        "coin_id", "date", (pct_change("price", 30, asset_window()) * 100.0).alias("profitability_30d")
    )


def volatility_30d(clean: DataFrame) -> DataFrame:
    """Rolling 30-row volatility of returns, in percent."""
    return with_volatility(clean.select("coin_id", "date", "price")).select("coin_id", "date", "volatility_30d")


def build_kpi_frame(clean: DataFrame) -> DataFrame:
    """The clean series plus the twelve KPI columns; no KPI is NULL or NaN."""
    w = asset_window()
    cols = {"daily_return": pct_change("price", 1, w)}
    cols.update(_changes("price", "price_change"))
    cols.update(_changes("market_cap", "market_cap_change"))
    cols.update(_changes("volume", "volume_change"))
    cols["profitability_30d"] = pct_change("price", 30, w) * 100.0
    base = clean.select("coin_id", "date", "timestamp", "price", "volume", "market_cap")
    return with_volatility(base.withColumns(cols))


def _pct_sql(c: str, n: int) -> str:
    lag = f"LAG({c}, {n}) OVER (PARTITION BY coin_id ORDER BY date)"
    return (
        f"CASE WHEN {lag} IS NULL THEN 0.0 WHEN {lag} = 0 THEN "
        f"(CASE WHEN {c} > 0 THEN 'inf'::DOUBLE WHEN {c} < 0 THEN '-inf'::DOUBLE ELSE 0.0 END) "
        f"ELSE {c} / {lag} - 1 END"
    )


# Equivalent DuckDB SQL of the KPI frame over a ``market_ticks`` view.
KPI_FRAME_SQL = f"""
WITH c AS ({CLEAN_DAILY_SERIES_SQL}),
r AS (
  SELECT c.*,
         {_pct_sql('price', 1)} AS daily_return,
         100 * ({_pct_sql('price', 1)}) AS price_change_24h,
         100 * ({_pct_sql('price', 7)}) AS price_change_7d,
         100 * ({_pct_sql('price', 30)}) AS price_change_30d,
         100 * ({_pct_sql('market_cap', 1)}) AS market_cap_change_24h,
         100 * ({_pct_sql('market_cap', 7)}) AS market_cap_change_7d,
         100 * ({_pct_sql('market_cap', 30)}) AS market_cap_change_30d,
         100 * ({_pct_sql('volume', 1)}) AS volume_change_24h,
         100 * ({_pct_sql('volume', 7)}) AS volume_change_7d,
         100 * ({_pct_sql('volume', 30)}) AS volume_change_30d,
         100 * ({_pct_sql('price', 30)}) AS profitability_30d,
         CASE WHEN LAG(price) OVER (PARTITION BY coin_id ORDER BY date) IS NULL THEN NULL
              WHEN LAG(price) OVER (PARTITION BY coin_id ORDER BY date) = 0 AND price = 0 THEN NULL
              WHEN LAG(price) OVER (PARTITION BY coin_id ORDER BY date) = 0 THEN 'inf'::DOUBLE
              ELSE price / LAG(price) OVER (PARTITION BY coin_id ORDER BY date) - 1 END AS raw_r
  FROM c),
f AS (SELECT r.*, CASE WHEN isfinite(raw_r) THEN raw_r END AS rf FROM r)
SELECT coin_id, date, timestamp, price, volume, market_cap, daily_return,
       price_change_24h, price_change_7d, price_change_30d,
       market_cap_change_24h, market_cap_change_7d, market_cap_change_30d,
       volume_change_24h, volume_change_7d, volume_change_30d, profitability_30d,
       CASE WHEN COUNT(rf) OVER w = 30 THEN 100 * STDDEV_SAMP(rf) OVER w ELSE 0.0 END AS volatility_30d
FROM f
WINDOW w AS (PARTITION BY coin_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""


def _kpi_columns_sql(*columns: str) -> str:
    return f"SELECT coin_id, date, {', '.join(columns)} FROM ({KPI_FRAME_SQL}) k"


DAILY_RETURN_SQL = _kpi_columns_sql("daily_return")
PRICE_CHANGE_SQL = _kpi_columns_sql("price_change_24h", "price_change_7d", "price_change_30d")
MARKET_CAP_CHANGE_SQL = _kpi_columns_sql("market_cap_change_24h", "market_cap_change_7d", "market_cap_change_30d")
VOLUME_CHANGE_SQL = _kpi_columns_sql("volume_change_24h", "volume_change_7d", "volume_change_30d")
PROFITABILITY_30D_SQL = _kpi_columns_sql("profitability_30d")
VOLATILITY_30D_SQL = _kpi_columns_sql("volatility_30d")

# The return statistics of the last 30 days ranked, starting from raw ticks.
RISKIEST_ASSETS_30D_SQL = f"""
WITH s AS (
  SELECT coin_id, STDDEV_SAMP(daily_return) * 100 AS volatility_stddev, AVG(daily_return) * 100 AS avg_daily_return
  FROM ({KPI_FRAME_SQL}) k
  WHERE CAST(date AS TIMESTAMP) > TIMESTAMP '{{as_of}}' - INTERVAL 30 DAY
  GROUP BY coin_id)
SELECT coin_id, volatility_stddev, avg_daily_return,
       CAST(RANK() OVER (ORDER BY volatility_stddev DESC NULLS FIRST) AS BIGINT) AS risk_rank
FROM s
"""

PREVIEW_TAIL_SQL = f"""
SELECT coin_id, date, price, profitability_30d, volatility_30d FROM (
  SELECT * FROM ({KPI_FRAME_SQL}) k ORDER BY coin_id DESC, date DESC LIMIT 5) t
ORDER BY coin_id, date
"""

"""Point lookups, previews, sorted exports and table-level counts.

Top-five lookups are ``orderBy(...).limit(5)``, which Spark plans as a
per-task top-k merged once (``TakeOrderedAndProject``): no full sort.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import trailing_cutoff

AsOf = str | datetime | None
DEFAULT_COIN = "aurumchain"
PREVIEW_ROWS = 5


def latest_prices(prices: DataFrame, coin: str = DEFAULT_COIN, n: int = PREVIEW_ROWS) -> DataFrame:
    """One asset's ``n`` newest stored price rows, newest first."""
    return (
        prices.filter(F.col("coin") == F.lit(coin))
        .orderBy(
            F.col("price_timestamp").desc(),
            F.col("price").desc_nulls_last(),
            F.col("volume").desc_nulls_last(),
            F.col("market_cap").desc_nulls_last(),
        )
        .limit(n)
        .select("coin", "price_timestamp", "price", "volume", "market_cap")
    )


def latest_metrics(metrics: DataFrame, coin: str = DEFAULT_COIN, n: int = PREVIEW_ROWS) -> DataFrame:
    """One asset's ``n`` newest stored metric rows, newest first."""
    return (
        metrics.filter(F.col("coin") == F.lit(coin))
        .orderBy(
            F.col("price_timestamp").desc(),
            F.col("price_change_24h").desc_nulls_last(),
            F.col("price_change_7d").desc_nulls_last(),
            F.col("price_change_30d").desc_nulls_last(),
        )
        .limit(n)
        .select("coin", "price_timestamp", "price_change_24h", "price_change_7d", "price_change_30d")
    )


def prices_metrics_join(
    prices: DataFrame, metrics: DataFrame, coin: str = DEFAULT_COIN, n: int = PREVIEW_ROWS
) -> DataFrame:
    """One asset's ``n`` newest (price, metric) pairs joined on coin and timestamp."""
    p = prices.filter(F.col("coin") == F.lit(coin)).select("coin", "price_timestamp", "price")
    m = metrics.filter(F.col("coin") == F.lit(coin)).select("coin", "price_timestamp", "price_change_24h")
    return (
        p.join(m, ["coin", "price_timestamp"])
        .orderBy(
            F.col("price_timestamp").desc(),
            F.col("price").desc_nulls_last(),
            F.col("price_change_24h").desc_nulls_last(),
        )
        .limit(n)
    )


def preview_tail(kpi: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The last ``n`` KPI rows in asset, day order, presented ascending."""
    tail = kpi.orderBy(F.col("coin_id").desc(), F.col("date").desc()).limit(n)
    return tail.select("coin_id", "date", "price", "profitability_30d", "volatility_30d").orderBy("coin_id", "date")


def asset_series(prices: DataFrame, coin: str = DEFAULT_COIN) -> DataFrame:
    """One asset's full stored price history in time order, for charting."""
    return prices.filter(F.col("coin") == F.lit(coin)).orderBy("price_timestamp")


def sort_series(daily: DataFrame) -> DataFrame:
    """The whole daily table ordered by asset then day (range-partitioned sort)."""
    return daily.orderBy("coin_id", "date")


def table_counts(prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Row counts of the stored prices and metrics tables."""
    p = prices.agg(F.count("*").alias("row_count")).select(F.lit("prices").alias("table_name"), "row_count")
    m = metrics.agg(F.count("*").alias("row_count")).select(F.lit("metrics").alias("table_name"), "row_count")
    return p.unionByName(m)


def trailing_period(prices: DataFrame, as_of: AsOf = None, period: str = "30 days") -> DataFrame:
    """Stored price rows strictly after as_of minus period (later rows kept too)."""
    return prices.filter(F.col("price_timestamp") > trailing_cutoff(as_of, period))


def metrics_holes(prices: DataFrame, metrics: DataFrame) -> DataFrame:
    """Stored price keys without a metrics row, with how many price rows carry them."""
    keys = (
        prices.filter(F.col("coin").isNotNull() & F.col("price_timestamp").isNotNull())
        .groupBy("coin", "price_timestamp")
        .agg(F.count("*").alias("n_price_rows"))
    )
    return keys.join(metrics.select("coin", "price_timestamp"), ["coin", "price_timestamp"], "left_anti")


LATEST_PRICES_SQL = """
SELECT coin, price_timestamp, price, volume, market_cap FROM asset_prices WHERE coin = 'aurumchain'
ORDER BY price_timestamp DESC, price DESC NULLS LAST, volume DESC NULLS LAST, market_cap DESC NULLS LAST LIMIT 5
"""

LATEST_METRICS_SQL = """
SELECT coin, price_timestamp, price_change_24h, price_change_7d, price_change_30d FROM asset_metrics
WHERE coin = 'aurumchain'
ORDER BY price_timestamp DESC, price_change_24h DESC NULLS LAST, price_change_7d DESC NULLS LAST,
         price_change_30d DESC NULLS LAST LIMIT 5
"""

PRICES_METRICS_JOIN_SQL = """
SELECT p.coin, p.price_timestamp, p.price, m.price_change_24h
FROM asset_prices p JOIN asset_metrics m ON p.coin = m.coin AND p.price_timestamp = m.price_timestamp
WHERE p.coin = 'aurumchain'
ORDER BY p.price_timestamp DESC, p.price DESC NULLS LAST, m.price_change_24h DESC NULLS LAST LIMIT 5
"""

ASSET_SERIES_SQL = "SELECT * FROM asset_prices WHERE coin = 'aurumchain' ORDER BY price_timestamp"
SORT_SERIES_SQL = "SELECT * FROM asset_daily ORDER BY coin_id, date"
TABLE_COUNTS_SQL = """
SELECT 'prices' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM asset_prices
UNION ALL SELECT 'metrics', CAST(COUNT(*) AS BIGINT) FROM asset_metrics
"""
TRAILING_PERIOD_SQL = """
SELECT * FROM asset_prices WHERE price_timestamp > TIMESTAMP '{as_of}' - INTERVAL 30 DAY
"""
METRICS_HOLES_SQL = """
SELECT coin, price_timestamp, CAST(COUNT(*) AS BIGINT) AS n_price_rows FROM asset_prices p
WHERE coin IS NOT NULL AND price_timestamp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM asset_metrics m WHERE m.coin = p.coin AND m.price_timestamp = p.price_timestamp)
GROUP BY 1, 2
"""

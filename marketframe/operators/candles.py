"""Daily OHLC candles from raw ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import is_missing, utc_day

# Ticks of an asset-day whose ``seq`` agrees but for so many low bits go to one task: 262,144 different ones at most.
PART_BITS = 18


def candle_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that can enter a candle: a price that is present and not NaN."""
    return ticks.filter(~is_missing("price")).withColumn("date", utc_day("timestamp"))


def candle_aggregates(distinct_ticks: bool, order: Column | None = None) -> list:
    """Candle aggregates over ticks of one asset-day.

    Open and close are the prices at the smallest and largest (timestamp, seq);
    copies share a seq, so they never change open, close, high or low, and
    ``n_ticks`` counts distinct seq values unless the input is already distinct.
    """
    if order is None:
        # One number orders by timestamp, then seq, and lets Spark aggregate by hash.
        order = F.col("timestamp").cast("decimal(19,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("seq").cast("decimal(19,0)")
    n = F.count("*") if distinct_ticks else F.count_distinct("seq")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        n.alias("n_ticks"),
    ]


def daily_candles(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count per asset and UTC day.

    Each tick is shuffled once, to the task that has its part of the day, and then only the candles of the
    parts are.  Copies share a ``seq`` and so a part.  As ``seq`` follows arrival, most days have few parts,
    while a very busy day is spread over many tasks.
    """
    day = ["coin_id", "date"]
    # With a pair as order Spark sorts a task's ticks once and needs no hash tables of them.
    order = F.when(F.col("timestamp").isNotNull() & F.col("seq").isNotNull(), F.struct("timestamp", "seq"))
    used = candle_ticks(ticks).select(*day, "timestamp", "seq", "price", F.shiftright("seq", PART_BITS).alias("part"))
    parts = used.repartition(*day, "part").groupBy(*day, "part").agg(
        *candle_aggregates(False, order), F.min(order).alias("first"), F.max(order).alias("last")
    )
    return parts.groupBy(*day).agg(
        F.min_by("open", "first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"),
        F.sum("n_ticks").alias("n_ticks"),
    )


DAILY_CANDLES_SQL = """
WITH t AS (SELECT DISTINCT coin_id, CAST(epoch_ms(timestamp) AS DATE) AS date, timestamp, price, seq
           FROM market_ticks WHERE price IS NOT NULL AND NOT isnan(price))
SELECT coin_id, date,
       arg_min(price, (timestamp, seq)) AS open, MAX(price) AS high, MIN(price) AS low,
       arg_max(price, (timestamp, seq)) AS close, CAST(COUNT(DISTINCT seq) AS BIGINT) AS n_ticks
FROM t GROUP BY 1, 2
"""

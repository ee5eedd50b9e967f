"""Reduce raw ticks to one clean row per asset and UTC day.

The kept tick of a day is the first to arrive (smallest ``seq``), chosen by a
hash aggregation with ``min_by``: every map task collapses its share of a day to
one candidate before the shuffle, so a hot asset or a flood of copies never
gathers in one task.  Dropping incomplete days happens *after* that choice, so a
day whose first tick lacks a measure disappears even if a later tick is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import is_missing, utc_day

MEASURES = ["price", "volume", "market_cap"]


def dedup_first_arrival(ticks: DataFrame) -> DataFrame:
    """The tick with the smallest ``seq`` per (coin_id, UTC day), measures as they are.

    Rows sharing a ``seq`` are copies, so whichever copy wins is the same row.
    Columns: coin_id, date, timestamp, price, volume, market_cap, seq.
    """
    def first(c: str):
        return F.min_by(c, "seq").alias(c)

    return (
        ticks.withColumn("date", utc_day("timestamp"))
        .groupBy("coin_id", "date")
        .agg(first("timestamp"), *[first(c) for c in MEASURES], F.min("seq").alias("seq"))
    )


def drop_incomplete(ticks: DataFrame) -> DataFrame:
    """Rows whose price, volume and market_cap are all present and not NaN."""
    cond = None
    for c in MEASURES:
        ok = ~is_missing(c)
        cond = ok if cond is None else cond & ok
    return ticks.filter(cond)


def clean_daily_series(ticks: DataFrame) -> DataFrame:
    """First-arriving tick per asset and UTC day, then days missing a measure dropped.

    Idempotent: run on its own output (``date`` recomputed from ``timestamp``,
    ``seq`` absent) it changes nothing.
    """
    if "seq" not in ticks.columns:
        ticks = ticks.withColumn("seq", F.lit(0).cast("bigint"))
    return drop_incomplete(dedup_first_arrival(ticks)).select(
        "coin_id", "date", "timestamp", *MEASURES
    )


def clean_extracted_ticks(ticks: DataFrame, *response: str) -> DataFrame:
    """Clean ticks decoded from payloads, where timestamp joins may repeat a ``seq``.

    A price point matched by several volume or market-cap points shares its
    ``seq``; the first match by ``volume_pos`` then ``market_cap_pos`` (missing
    matches last) is kept.  Extraction keeps one payload per asset, so each day
    holds only a handful of candidates and a ranking window is cheap.  Where ticks of several
    payloads per asset are given, the columns ``response`` tell them apart and each is cleaned by itself.
    """
    w = Window.partitionBy("coin_id", *response, "date").orderBy(
        F.col("seq").asc(),
        F.col("volume_pos").asc_nulls_last(),
        F.col("market_cap_pos").asc_nulls_last(),
    )
    first = (
        ticks.withColumn("date", utc_day("timestamp"))
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )
    return drop_incomplete(first).select("coin_id", *response, "date", "timestamp", *MEASURES)


# Equivalent DuckDB SQL over a ``market_ticks`` view.
FIRST_ARRIVAL_SQL = """
SELECT coin_id, date, timestamp, price, volume, market_cap, seq FROM (
  SELECT *, CAST(epoch_ms(timestamp) AS DATE) AS date,
         ROW_NUMBER() OVER (PARTITION BY coin_id, CAST(epoch_ms(timestamp) AS DATE) ORDER BY seq) AS rn
  FROM market_ticks) WHERE rn = 1
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM market_ticks
WHERE price IS NOT NULL AND volume IS NOT NULL AND market_cap IS NOT NULL
  AND NOT isnan(price) AND NOT isnan(volume) AND NOT isnan(market_cap)
"""

CLEAN_DAILY_SERIES_SQL = f"""
SELECT coin_id, date, timestamp, price, volume, market_cap FROM ({FIRST_ARRIVAL_SQL}) f
WHERE price IS NOT NULL AND volume IS NOT NULL AND market_cap IS NOT NULL
  AND NOT isnan(price) AND NOT isnan(volume) AND NOT isnan(market_cap)
"""

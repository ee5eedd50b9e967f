"""What a daily series went through: its deepest fall, and the days that it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asset_drawdown(daily: DataFrame) -> DataFrame:
    """Per asset, the largest fall from a peak to a later price, in percent, with its dates.

    Prices that are NULL, NaN or infinite are left out, and a day's largest price counts.  The peak's
    date is the latest one with that price; an asset that never fell has 0 and no dates.
    """
    price = F.col("price")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))
    days = daily.filter(finite).groupBy("coin_id", "date").agg(F.max("price").alias("price"))
    until = Window.partitionBy("coin_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peaks = days.withColumn("peak", F.max(F.struct("price", "date")).over(until)).filter(F.col("peak.price") > 0)
    fall = (F.col("peak.price") - price) / F.col("peak.price")
    deepest = peaks.groupBy("coin_id").agg(
        F.max(F.struct(fall.alias("fall"), (-F.unix_date("date")).alias("early"), "peak", "date", "price")).alias("d")
    )
    fell = F.col("d.fall") > 0
    return deepest.select(
        "coin_id",
        (F.col("d.fall") * 100.0).alias("max_drawdown_pct"),
        F.when(fell, F.col("d.peak.date")).alias("peak_date"),
        F.when(fell, F.col("d.peak.price")).alias("peak_price"),
        F.when(fell, F.col("d.date")).alias("trough_date"),
        F.when(fell, F.col("d.price")).alias("trough_price"),
    )


def series_gaps(prices: DataFrame) -> DataFrame:
    """Unbroken stretches of days without a stored row, from an asset's first day to the newest of all.

    ``still_open`` marks a stretch that lasts until the newest day, so the asset has gone stale.
    """
    days = prices.select("coin", F.to_date("price_timestamp").alias("day")).distinct()
    newest = prices.agg(F.to_date(F.max("price_timestamp")).alias("newest"))
    following = F.lead("day").over(Window.partitionBy("coin").orderBy("day"))
    spans = days.withColumn("following", following).crossJoin(F.broadcast(newest)).select(
        "coin",
        F.date_add("day", 1).alias("gap_start"),
        F.when(F.col("following").isNull(), F.col("newest")).otherwise(F.date_sub("following", 1)).alias("gap_end"),
        F.col("following").isNull().alias("still_open"),
    )
    length = (F.date_diff("gap_end", "gap_start") + 1).cast("bigint")
    return spans.filter(length > 0).select("coin", "gap_start", "gap_end", length.alias("n_days"), "still_open")


# Equivalent DuckDB SQL over the tables registered under their own names.
SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT coin, CAST(price_timestamp AS DATE) AS day FROM asset_prices),
n AS (SELECT MAX(day) AS newest FROM d),
s AS (SELECT coin, day, LEAD(day) OVER (PARTITION BY coin ORDER BY day) AS following FROM d)
SELECT coin, day + 1 AS gap_start, COALESCE(following - 1, newest) AS gap_end,
       CAST(COALESCE(following - 1, newest) - day AS BIGINT) AS n_days, following IS NULL AS still_open
FROM s, n WHERE COALESCE(following - 1, newest) > day
"""

"""Bull and bear phases of the whole market."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A phase ends once the market stands this far from the phase's extreme.
TURN = 0.2


def market_cycles(daily: DataFrame) -> DataFrame:
    """Phases of the market's level, from one turning date to the next; the last one is still open.

    The level changes each day as the total capitalization of the assets known on that day and the day
    before, so new listings do not move it.  An asset keeps its last capitalization over missing days.  Assets are
    summed by day first; only one row a calendar day is then read in order.
    """
    cap = F.col("market_cap")
    known = daily.where((cap > 0) & (cap < float("inf")) & F.col("date").isNotNull() & F.col("coin_id").isNotNull())
    series = known.groupBy("coin_id", "date").agg(F.max("market_cap").alias("market_cap"))
    by_date = Window.partitionBy("coin_id").orderBy("date")
    steps = series.withColumn("before", F.lag("market_cap").over(by_date)).withColumn("date_before", F.lag("date").over(by_date))
    since = F.coalesce(F.date_add("date_before", 1), "date")
    days = steps.select("*", F.explode(F.sequence(since, F.col("date"))).alias("day"))
    now = F.when(F.col("day") < F.col("date"), F.col("before")).when(F.col("before").isNotNull(), cap)
    ratios = days.groupBy("day").agg(F.coalesce(F.sum(now) / F.sum("before"), F.lit(1.0)).alias("ratio"))
    return ratios.groupBy().applyInPandas(
        _phases, "start_date date, end_date date, phase string, change_pct double, is_open boolean"
    )


def _phases(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    found, phase, start = [], None, None
    high, low = (0.0, None), (float("inf"), None)
    for level, day in zip(days["ratio"].cumprod(), days["day"], strict=True):
        high = (level, day) if level > high[0] else high
        low = (level, day) if level < low[0] else low
        if phase != "bear" and level <= high[0] * (1 - TURN):
            found.append((phase, start, high, False))
            phase, start, low = "bear", high, (level, day)
        elif phase != "bull" and level >= low[0] * (1 + TURN):
            found.append((phase, start, low, False))
            phase, start, high = "bull", low, (level, day)
    found.append((phase, start, high if phase == "bull" else low, True))
    rows = [(s[1], e[1], name, 100.0 * (e[0] / s[0] - 1.0), is_open) for name, s, e, is_open in found if name]
    return pd.DataFrame(rows, columns=["start_date", "end_date", "phase", "change_pct", "is_open"])

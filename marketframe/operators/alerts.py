"""Threshold alerts over the stored metrics table and over raw ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import MS_PER_DAY, is_missing, utc_day

# Alert rules: (alert name, metric column, direction, threshold in percent).
ALERT_RULES = [
    ("pump_24h", "price_change_24h", ">", 10.0),
    ("dump_24h", "price_change_24h", "<", -10.0),
    ("rally_7d", "price_change_7d", ">", 25.0),
    ("drawdown_30d", "price_change_30d", "<", -30.0),
    ("market_cap_drop_24h", "market_cap_change_24h", "<", -15.0),
    ("volume_spike_24h", "volume_change_24h", ">", 200.0),
]


def price_alerts(metrics: DataFrame, rules: list | None = None) -> DataFrame:
    """One row per stored metric key and crossed rule: coin, price_timestamp, alert, metric, value, threshold.

    Rules are evaluated as one array of structs per row and exploded, so the
    table is scanned once whatever the number of rules; NaN never crosses and
    repeated identical metric rows raise one alert.
    """
    rules = rules or ALERT_RULES
    cases = []
    for name, metric, direction, threshold in rules:
        v = F.col(metric)
        crossed = (v > threshold) if direction == ">" else (v < threshold)
        hit = v.isNotNull() & ~F.isnan(v) & crossed
        cases.append(
            F.struct(
                F.lit(name).alias("alert"),
                F.lit(metric).alias("metric"),
                v.alias("value"),
                F.lit(float(threshold)).alias("threshold"),
                hit.alias("hit"),
            )
        )
    exploded = metrics.select("coin", "price_timestamp", F.explode(F.array(*cases)).alias("a"))
    return (
        exploded.filter(F.col("a.hit"))
        .select("coin", "price_timestamp", "a.alert", "a.metric", "a.value", "a.threshold")
        .dropDuplicates(["coin", "price_timestamp", "alert", "value"])
    )


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a finite price above 0, and their UTC day: coin_id, date, seq, timestamp, price."""
    usable = ticks.where(~is_missing("price") & (F.col("price") > 0) & (F.col("price") < float("inf")))
    return usable.select("coin_id", utc_day("timestamp").alias("date"), "seq", "timestamp", "price")


def intraday_alerts(priced: DataFrame, percent: float = 10.0, days: DataFrame | None = None) -> DataFrame:
    """Days on which an asset's price moved by more than ``percent`` within 24 hours.

    Takes the rows of :func:`priced_ticks`; rows with one ``seq`` are copies.  Each tick is compared
    with the lowest and highest price of the 24 hours before it, its own millisecond excluded.
    Returns coin_id, date, direction ('up' or 'down'), first_timestamp, change_pct (the one
    farthest from 0) and n_alerts (ticks that raised one).  ``days`` (coin_id, date) limits the asset-days judged.

    The 24 hours before a tick are the start of its own day and the end of the day before.  So every
    tick also counts in the next day, 24 hours later, and two running extremes, one forwards
    and one backwards, cover the span.  No task holds more than two days of one asset.  Copies change
    no extreme, so they are told apart only among the ticks that raise an alert, and ticks are
    shuffled once.
    """
    ticks = priced.select("coin_id", "seq", "timestamp", "price", F.explode(F.array(F.lit(True), F.lit(False))).alias("own"))
    both = ticks.withColumn("timestamp", F.col("timestamp") + F.when(F.col("own"), 0).otherwise(MS_PER_DAY))
    both = both.withColumn("date", utc_day("timestamp"))
    if days is not None:
        both = both.join(days, ["coin_id", "date"], "left_semi")
    day = Window.partitionBy("coin_id", "date")
    today = day.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    yesterday = day.orderBy(F.desc("timestamp")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    mine, others = F.when(F.col("own"), F.col("price")), F.when(~F.col("own"), F.col("price"))
    spans = both.select(
        "coin_id", "date", "seq", "timestamp", "price", "own",
        F.least(F.min(mine).over(today), F.min(others).over(yesterday)).alias("low"),
        F.greatest(F.max(mine).over(today), F.max(others).over(yesterday)).alias("high"),
    ).where("own AND low IS NOT NULL")
    up, down = (F.lit(100.0) * (F.col("price") / F.col(c) - 1) for c in ("low", "high"))
    moves = F.array(
        F.struct(F.lit("up").alias("direction"), F.when(up > percent, up).alias("change")),
        F.struct(F.lit("down").alias("direction"), F.when(down < -percent, down).alias("change")),
    )
    raised = spans.select("coin_id", "date", "seq", "timestamp", F.inline(moves)).where("change IS NOT NULL")
    return raised.groupBy("coin_id", "date", "direction").agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max_by("change", F.abs("change")).alias("change_pct"),
        F.count_distinct("seq").alias("n_alerts"),
    )


INTRADAY_ALERTS_SQL = """
WITH ticks AS (
    SELECT DISTINCT ON (seq) coin_id, "timestamp" AS ms, price
    FROM market_ticks WHERE isfinite(price) AND price > 0
), spans AS (
    SELECT coin_id, ms, price, min(price) OVER day_before AS low, max(price) OVER day_before AS high
    FROM ticks
    WINDOW day_before AS (PARTITION BY coin_id ORDER BY ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING)
), moves AS (
    SELECT coin_id, ms, 'up' AS direction, 100 * (price / low - 1) AS change FROM spans WHERE 100 * (price / low - 1) > 10
    UNION ALL
    SELECT coin_id, ms, 'down', 100 * (price / high - 1) FROM spans WHERE 100 * (price / high - 1) < -10
)
SELECT coin_id, CAST(epoch_ms(ms) AS DATE) AS date, direction, min(ms) AS first_timestamp,
       arg_max(change, abs(change)) AS change_pct, count(*) AS n_alerts
FROM moves GROUP BY ALL
"""

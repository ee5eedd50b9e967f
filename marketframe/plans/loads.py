"""Loading the stored prices and metrics tables, in full or incrementally.

A load builds the clean KPI frame from landed payloads as one lazy plan and
writes it once to a staging table in the shared working folder; both table
writes and the returned rows read that staged copy, so the payload decoding
and the windows run once and a lost executor recomputes from the staged files,
not from the payloads.  Only the high-water marks (one value each) and the
quality report rows come back to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import day_start
from marketframe.operators.clean import CLEAN_DAILY_SERIES_SQL, clean_extracted_ticks
from marketframe.operators.indexing import with_row_index
from marketframe.operators.kpis import KPI_FRAME_SQL, build_kpi_frame
from marketframe.operators.quality import QualityGateError, dq_suite_basic, enforce_report
from marketframe.schemas import ASSET_METRICS, ASSET_PRICES, CHANGE_COLUMNS
from marketframe.sources.payloads import extract_ticks, history_ticks
from marketframe.sources.tables import TableStore, stage

AsOf = str | datetime | None


class KeyViolationError(ValueError):
    """Candidate rows break the (coin, price_timestamp) key; the load is refused."""


@dataclass
class LoadResult:
    """Rows appended to each table by a load, and the gate's report rows."""

    prices: DataFrame
    metrics: DataFrame
    report: list


def price_rows(daily: DataFrame) -> DataFrame:
    """Daily rows in the stored prices shape, without row_index."""
    return daily.select(
        F.col("coin_id").alias("coin"),
        day_start("date").alias("price_timestamp"),
        "price",
        "volume",
        "market_cap",
    )


def numbered_price_rows(daily: DataFrame) -> DataFrame:
    """Daily rows as stored prices, numbered 0..N-1 in coin then day order."""
    return with_row_index(daily).select(
        "row_index",
        F.col("coin_id").alias("coin"),
        day_start("date").alias("price_timestamp"),
        "price",
        "volume",
        "market_cap",
    )


EXTENDED_METRICS = ["profitability_30d", "volatility_30d"]


def metric_rows(kpi: DataFrame, extended: bool = False) -> DataFrame:
    """KPI rows in the stored metrics shape: key plus the nine change columns.

    ``extended`` adds profitability_30d and volatility_30d for metrics tables
    declared with those two columns.
    """
    extra = EXTENDED_METRICS if extended else []
    return kpi.select(
        F.col("coin_id").alias("coin"), day_start("date").alias("price_timestamp"), *CHANGE_COLUMNS, *extra
    )


def high_water_mark(prices: DataFrame) -> DataFrame:
    """One row: the newest stored price_timestamp over all assets (NULL if empty)."""
    return prices.agg(F.max("price_timestamp").alias("mark"))


def read_mark(table: DataFrame, column: str = "price_timestamp") -> str | None:
    """The newest value of ``column`` as ISO text, or None for an empty table."""
    row = table.agg(F.max(column).cast("string").alias("m")).first()
    return row["m"] if row else None


def filter_new_rows(daily: DataFrame, mark: str | None) -> DataFrame:
    """Daily rows whose day at 00:00 is strictly after ``mark``; all when no mark."""
    if mark is None:
        return daily
    return daily.filter(day_start("date") > F.lit(mark).cast("timestamp_ntz"))


def enforce_keys(candidates: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Candidate keys that are NULL, repeated in the batch or already stored.

    ``candidates`` is keyed by (coin_id, date); ``stored`` by (coin,
    price_timestamp), matched at 00:00 of the date.  One row per key and
    violation with the key's batch row count.
    """
    counts = candidates.groupBy("coin_id", "date").agg(F.count("*").alias("n_rows"))
    nulls = counts.filter(F.col("coin_id").isNull() | F.col("date").isNull()).withColumn("violation", F.lit("null_key"))
    repeated = counts.filter(F.col("n_rows") > 1).withColumn("violation", F.lit("repeated"))
    out = nulls.unionByName(repeated)
    if stored is not None:
        keys = stored.select(F.col("coin").alias("_coin"), F.col("price_timestamp").alias("_ts"))
        hit = counts.join(
            keys, (counts.coin_id == keys._coin) & (day_start(counts.date) == keys._ts), "left_semi"
        ).withColumn("violation", F.lit("stored"))
        out = out.unionByName(hit)
    return out.select("coin_id", "date", "violation", "n_rows")


def refuse_violations(violations: DataFrame) -> None:
    """Raise ``KeyViolationError`` when any violation exists."""
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['coin_id']}/{r['date']}:{r['violation']}" for r in sample)
        raise KeyViolationError(f"load refused, key violations such as {shown}")


def append_table(spark: SparkSession, rows: DataFrame, path: str, label: str) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``path``; return exactly the appended rows."""
    staged = stage(spark, rows, label)
    if staged.isEmpty():
        return staged
    staged.write.mode("append").parquet(path)
    return staged


def write_prices(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Append clean daily rows to the prices table at ``path``, numbered in coin, day order."""
    return append_table(spark, numbered_price_rows(clean).select(*ASSET_PRICES.fieldNames()), path, "prices-batch")


def write_metrics(spark: SparkSession, kpi: DataFrame, path: str) -> DataFrame:
    """Append the nine change KPIs of ``kpi`` to the metrics table at ``path``."""
    return append_table(spark, metric_rows(kpi).select(*ASSET_METRICS.fieldNames()), path, "metrics-batch")


def extracted_kpi_frame(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Clean KPI rows over the whole history of each asset's newest usable payload."""
    return build_kpi_frame(clean_extracted_ticks(extract_ticks(payloads, universe)))


def checked(result: LoadResult, report: DataFrame, gate: bool) -> LoadResult:
    """Add the report to a load's result; with ``gate``, a failing check raises.

    The tables are written by then, so the error carries the result as ``result``.
    """
    result.report = report.collect()
    try:
        if gate:
            enforce_report(report)
    except QualityGateError as failure:
        failure.result = result
        raise
    return result


def full_refresh_load(
    spark: SparkSession,
    payloads: DataFrame,
    universe: DataFrame,
    store: TableStore,
    as_of: AsOf = None,
    gate: bool = True,
) -> LoadResult:
    """Rebuild both stored tables from the landed payloads, then gate on the basic suite.

    Empty input leaves both tables untouched.  NULL or repeated keys refuse the
    load before anything is written.  A failing check raises after the write,
    as the tables are already replaced.
    """
    return _replace_tables(spark, extracted_kpi_frame(payloads, universe), store, as_of, gate)


def _replace_tables(spark: SparkSession, frame: DataFrame, store: TableStore, as_of: AsOf, gate: bool) -> LoadResult:
    kpi = stage(spark, frame, "kpi")
    empty_prices = spark.createDataFrame([], ASSET_PRICES)
    if kpi.isEmpty():
        return LoadResult(empty_prices, spark.createDataFrame([], ASSET_METRICS), [])
    refuse_violations(enforce_keys(kpi))
    prices = stage(spark, numbered_price_rows(kpi).select(*ASSET_PRICES.fieldNames()), "prices-batch")
    metrics = metric_rows(kpi)
    store.replace("prices", prices)
    store.replace("metrics", metrics)
    result = LoadResult(prices, store.read(spark, "metrics"), [])
    return checked(result, dq_suite_basic(store.read(spark, "prices"), as_of), gate)


def merged_history(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Clean daily rows of all usable payloads together, so the series reach back to the oldest one.

    Each payload is cleaned by itself.  Of several rows for one asset and day that with the earliest tick
    stays, then the one fetched last, then that of the greatest payload text.
    """
    rows = clean_extracted_ticks(history_ticks(payloads, universe), "fetched_at")
    values = ("timestamp", "price", "volume", "market_cap")
    best = F.max(F.struct((-F.col("timestamp")).alias("earliest"), "fetched_at", *values)).alias("best")
    return rows.groupBy("coin_id", "date").agg(best).select("coin_id", "date", *(f"best.{c}" for c in values))


def backfill_history(
    spark: SparkSession, payloads: DataFrame, universe: DataFrame, store: TableStore, as_of: AsOf = None, gate: bool = True
) -> LoadResult:
    """Rebuild both stored tables over all years that any landed payload covers, then gate on the basic suite.

    One payload reaches back a year at most and a full refresh uses each asset's newest only.  Empty input,
    bad keys and failing checks are treated as in ``full_refresh_load``.
    """
    return _replace_tables(spark, build_kpi_frame(merged_history(payloads, universe)), store, as_of, gate)


def incremental_load(
    spark: SparkSession,
    payloads: DataFrame,
    universe: DataFrame,
    store: TableStore,
    as_of: AsOf = None,
    gate: bool = True,
    suite: Callable[[DataFrame, AsOf], DataFrame] = dq_suite_basic,
) -> LoadResult:
    """Append asset-days newer than each table's newest stored day, then gate.

    KPIs are computed over the full extracted history first, so the appended
    rows carry the same values a full refresh would.  Prices use the prices
    mark and metrics the metrics mark, so metrics lost after a failed write are
    filled by the next run.  A rerun on the same inputs appends nothing.
    """
    kpi = stage(spark, extracted_kpi_frame(payloads, universe), "kpi")
    stored_prices = store.read(spark, "prices")
    new_prices = filter_new_rows(kpi, read_mark(stored_prices))
    new_metrics = filter_new_rows(kpi, read_mark(store.read(spark, "metrics")))
    refuse_violations(enforce_keys(new_prices, stored_prices))
    prices = stage(spark, numbered_price_rows(new_prices).select(*ASSET_PRICES.fieldNames()), "prices-batch")
    metrics = stage(spark, metric_rows(new_metrics), "metrics-batch")
    if not prices.isEmpty():
        store.append("prices", prices)
    if not metrics.isEmpty():
        store.append("metrics", metrics)
    return checked(LoadResult(prices, metrics, []), suite(store.read(spark, "prices"), as_of), gate)


def missed_by_incremental(payloads: DataFrame, universe: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Extracted asset-days on or before the global mark that the stored table lacks.

    These are late days, filled gaps and new assets' history that only a full
    refresh would load.  The mark is one value, applied as a literal filter.
    """
    rows = price_rows(clean_extracted_ticks(extract_ticks(payloads, universe)))
    mark = read_mark(stored_prices)
    if mark is None:
        return rows.limit(0)
    old = rows.filter(F.col("price_timestamp") <= F.lit(mark).cast("timestamp_ntz"))
    return old.join(stored_prices.select("coin", "price_timestamp"), ["coin", "price_timestamp"], "left_anti")


def run_pipeline(
    spark: SparkSession,
    payloads: DataFrame,
    universe: DataFrame,
    store: TableStore,
    incremental: bool = False,
    as_of: AsOf = None,
    preview: bool = True,
) -> LoadResult:
    """The whole batch job: extract, clean, add KPIs, load in either mode, check.

    An extract with no usable rows returns without writing.  With ``preview``
    the last five KPI rows are printed on the Spark driver (five rows only).
    """
    from marketframe.operators.lookups import preview_tail

    if preview:
        preview_tail(extracted_kpi_frame(payloads, universe)).show(truncate=False)
    load = incremental_load if incremental else full_refresh_load
    return load(spark, payloads, universe, store, as_of)


# Equivalent DuckDB SQL over the tables registered under their own names.
HIGH_WATER_MARK_SQL = "SELECT MAX(price_timestamp) AS mark FROM asset_prices"

FILTER_NEW_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_DAILY_SERIES_SQL}) c
WHERE (SELECT MAX(price_timestamp) FROM asset_prices) IS NULL
   OR CAST(date AS TIMESTAMP) > (SELECT MAX(price_timestamp) FROM asset_prices)
"""

ENFORCE_KEYS_SQL = """
WITH k AS (SELECT coin_id, date, CAST(COUNT(*) AS BIGINT) AS n_rows FROM asset_daily GROUP BY ALL)
SELECT coin_id, date, 'null_key' AS violation, n_rows FROM k WHERE coin_id IS NULL OR date IS NULL
UNION ALL SELECT coin_id, date, 'repeated', n_rows FROM k WHERE n_rows > 1
UNION ALL SELECT coin_id, date, 'stored', n_rows FROM k
  WHERE EXISTS (SELECT 1 FROM asset_prices p WHERE p.coin = k.coin_id AND p.price_timestamp = CAST(k.date AS TIMESTAMP))
"""

WRITE_PRICES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY coin_id, date) - 1 AS BIGINT) AS row_index, coin_id AS coin,
       CAST(date AS TIMESTAMP) AS price_timestamp, price, volume, market_cap
FROM ({CLEAN_DAILY_SERIES_SQL}) c
"""

WRITE_METRICS_SQL = f"""
SELECT coin_id AS coin, CAST(date AS TIMESTAMP) AS price_timestamp,
       price_change_24h, price_change_7d, price_change_30d, market_cap_change_24h, market_cap_change_7d,
       market_cap_change_30d, volume_change_24h, volume_change_7d, volume_change_30d
FROM ({KPI_FRAME_SQL}) k
"""

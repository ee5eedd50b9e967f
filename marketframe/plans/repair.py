"""Repairing the stored tables: one complete row per key, missed days filled in, metrics recomputed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import is_missing
from marketframe.operators.clean import clean_extracted_ticks
from marketframe.operators.kpis import build_kpi_frame
from marketframe.operators.quality import dq_suite_basic
from marketframe.operators.ranking import with_position
from marketframe.plans.loads import AsOf, LoadResult, checked, metric_rows, price_rows
from marketframe.schemas import ASSET_PRICES
from marketframe.sources.payloads import extract_ticks
from marketframe.sources.tables import TableStore

MEASURES = ("price", "volume", "market_cap")


def _incomplete() -> Column:
    return is_missing("price") | is_missing("volume") | is_missing("market_cap")


def repaired_prices(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """One complete row per (coin, price_timestamp), numbered in that order.

    An extracted row wins over stored ones; of several stored ones that with the greatest price, then volume, then
    market capitalization stays.
    """
    columns = ["coin", "price_timestamp", *MEASURES]
    both = stored.select(*columns, F.lit(0).alias("fresh")).union(extracted.select(*columns, F.lit(1)))
    best = both.where(~_incomplete()).groupBy("coin", "price_timestamp").agg(F.max(F.struct("fresh", *MEASURES)).alias("best"))
    rows = best.select("coin", "price_timestamp", *(f"best.{c}" for c in MEASURES))
    return with_position(rows, ["coin", "price_timestamp"], "row_index").select(*ASSET_PRICES.fieldNames())


def repaired_metrics(prices: DataFrame) -> DataFrame:
    """The nine change columns over each coin's rows in the order of their timestamps."""
    series = prices.select(
        F.col("coin").alias("coin_id"), F.col("price_timestamp").alias("date"), F.lit(None).cast("bigint").alias("timestamp"), *MEASURES
    )
    return metric_rows(build_kpi_frame(series))


def repair_stored_tables(
    spark: SparkSession, stored: DataFrame, payloads: DataFrame, universe: DataFrame, store: TableStore,
    as_of: AsOf = None, gate: bool = True,
) -> LoadResult:
    """Replace the prices and metrics of ``store`` by repaired ones and set incomplete stored rows aside.

    Both tables and ``quarantine`` become visible together as a new version, after all are written; a
    stop before that leaves the old pair in use.  The basic suite runs last and can fail the run.
    """
    extracted = price_rows(clean_extracted_ticks(extract_ticks(payloads, universe)))
    with store.new_version(spark) as version:
        version.replace("prices", repaired_prices(stored, extracted))
        version.replace("metrics", repaired_metrics(version.read(spark, "prices")))
        version.replace("quarantine", stored.where(_incomplete()))
    result = LoadResult(store.read(spark, "prices"), store.read(spark, "metrics"), [])
    return checked(result, dq_suite_basic(result.prices, as_of), gate)

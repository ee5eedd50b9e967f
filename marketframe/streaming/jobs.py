"""Streaming jobs over landed ticks and payloads.

Every job reads a folder of Parquet files as a stream with an explicit schema,
keeps its progress (and any aggregation state) in ``checkpoint_dir`` and runs
with ``trigger(availableNow=True)``: it processes everything landed so far and
stops, so any scheduler can start it again later and it resumes where it left
off.  Sinks are idempotent per micro-batch, so a batch replayed after a crash
neither loses nor repeats rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from marketframe.functions.columns import is_missing, utc_day
from marketframe.operators.alerts import intraday_alerts, priced_ticks
from marketframe.operators.candles import candle_aggregates, candle_ticks
from marketframe.operators.clean import MEASURES
from marketframe.operators.quality import QualityGateError, dq_suite_daily
from marketframe.plans.loads import LoadResult, incremental_load
from marketframe.schemas import CHART_PAYLOADS, MARKET_TICKS, TICKS_EXTRACTED
from marketframe.sources.payloads import align_parsed, payload_validation, usable_payloads
from marketframe.sources.tables import TableStore
from marketframe.streaming.upsert import read_current, read_table_or_empty, write_changes

AsOf = str | datetime | None

CANDLES = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("n_ticks", LongType()),
    ]
)

FIRST_TICKS = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("date", DateType()),
        StructField("seq", LongType()),
        StructField("timestamp", LongType()),
        StructField("price", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("market_cap", DoubleType()),
    ]
)

PRICED_TICKS = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("seq", LongType()),
        StructField("timestamp", LongType()),
        StructField("price", DoubleType()),
        StructField("date", DateType()),
        StructField("batch_id", LongType()),
        StructField("month", DateType()),
    ]
)

INTRADAY_ALERTS = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("date", DateType()),
        StructField("direction", StringType()),
        StructField("first_timestamp", LongType()),
        StructField("change_pct", DoubleType()),
        StructField("n_alerts", LongType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("vs_currency", StringType()),
        StructField("fetched_at", CHART_PAYLOADS["fetched_at"].dataType),
        StructField("reason", StringType()),
    ]
)

RUN_LOG = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("prices_appended", LongType()),
        StructField("metrics_appended", LongType()),
        StructField("check", StringType()),
        StructField("observed", LongType()),
        StructField("status", StringType()),
    ]
)


def _ticks_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(MARKET_TICKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _payload_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(CHART_PAYLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- daily candles


def stream_daily_candles(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily candles from landed tick files; returns the candle table.

    Copies are dropped by ``seq`` in the dedup state, candles are a keyed
    streaming aggregation in update mode, and the newest candle of each
    (coin_id, date) counts.  No watermark: rows weeks late still count.
    """
    ticks = candle_ticks(_ticks_stream(spark, source_dir, files_per_batch))
    candles = ticks.dropDuplicates(["seq"]).groupBy("coin_id", "date").agg(*candle_aggregates(True))

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_dir, batch_id)

    _run(
        candles.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(keep)
    )
    return read_current(spark, table_dir, ["coin_id", "date"], CANDLES)


# ---------------------------------------------------------------- clean daily series


def stream_clean_ticks(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the clean daily series from landed tick files; returns the clean rows.

    The state holds, per asset-day, the tick with the smallest ``seq`` seen so
    far; a later-arriving tick with a smaller ``seq`` replaces it.  The table
    keeps that choice even when incomplete, and the clean series is its
    complete rows, so a day whose final choice lacks a measure is absent.
    """
    ticks = _ticks_stream(spark, source_dir, files_per_batch).withColumn("date", utc_day("timestamp"))
    first = ticks.groupBy("coin_id", "date").agg(
        F.min("seq").alias("seq"),
        F.min_by("timestamp", "seq").alias("timestamp"),
        *[F.min_by(c, "seq").alias(c) for c in MEASURES],
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table_dir, batch_id)

    _run(
        first.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(keep)
    )
    chosen = read_current(spark, table_dir, ["coin_id", "date"], FIRST_TICKS)
    complete = None
    for c in MEASURES:
        ok = ~is_missing(c)
        complete = ok if complete is None else complete & ok
    return chosen.filter(complete).select("coin_id", "date", "timestamp", *MEASURES)


# ---------------------------------------------------------------- intraday alerts


def stream_intraday_alerts(
    spark: SparkSession,
    source_dir: str,
    ticks_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise alerts on price moves of more than 10% within 24 hours as ticks land; returns the alert table.

    Ticks may arrive weeks late, so they are kept in ``ticks_dir`` by month instead of in stream state.  The
    stream only adds ticks there.  All that the alert table does not cover yet are then judged at
    once, however many micro-batches brought them: the asset-days that they can change, which are
    their own and the following ones.  More ticks never take an alert back, so changed rows
    replace old ones by key, and a stop in between only leaves more to judge for the next run.
    """
    ticks = priced_ticks(_ticks_stream(spark, source_dir, files_per_batch))

    def keep(batch: DataFrame, batch_id: int) -> None:
        by_month = batch.withColumn("month", F.trunc("date", "month")).repartitionByRange("date", "coin_id")
        by_month.write.partitionBy("month").mode("overwrite").parquet(f"{ticks_dir}/batch_id={batch_id}")

    _run(ticks.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(keep))
    known = read_table_or_empty(spark, ticks_dir, PRICED_TICKS)
    log = read_table_or_empty(spark, table_dir, StructType([*INTRADAY_ALERTS.fields, StructField("batch_id", LongType())]))
    judged = log.agg(F.max("batch_id")).first()[0]
    fresh = known if judged is None else known.where(F.col("batch_id") > judged)
    last = fresh.agg(F.max("batch_id")).first()[0]
    if last is not None:
        days = fresh.select("coin_id", "date").distinct()
        near = lambda first: F.explode(F.array(*(F.date_add("date", i) for i in range(first, 2)))).alias("date")
        months = days.select(near(-1)).select(F.trunc("date", "month")).distinct().collect()
        seen = known.where(F.col("month").isin([m[0] for m in months]))
        alerts = intraday_alerts(seen, days=days.select("coin_id", near(0)).distinct())
        write_changes(alerts.select(*INTRADAY_ALERTS.fieldNames()), table_dir, last)
    return read_current(spark, table_dir, ["coin_id", "date", "direction"], INTRADAY_ALERTS)


# ---------------------------------------------------------------- payload ticks


def _row_id() -> F.Column:
    return F.sha2(
        F.concat_ws("\u0001", "coin_id", "vs_currency", F.col("fetched_at").cast("string"), "payload"), 256
    )


def stream_payload_ticks(
    spark: SparkSession,
    source_dir: str,
    universe: DataFrame,
    ticks_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append tick rows of every usable landed payload as payloads arrive.

    Every unusable row is quarantined, repeats included; for ticks, identical
    landed rows are dropped by content hash in the dedup state.  Each
    micro-batch writes its ticks and its quarantined rows under
    ``batch_id=<n>`` with overwrite, so a replayed batch replaces its own
    output instead of adding to it.  Returns the tick table.
    """
    landed = _payload_stream(spark, source_dir, files_per_batch)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        payload_validation(batch, universe).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("_rid")
        ticks = align_parsed(usable_payloads(rows, universe))
        ticks.write.mode("overwrite").parquet(f"{ticks_dir}/batch_id={batch_id}")

    _run(landed.writeStream.option("checkpointLocation", f"{checkpoint_dir}/quarantine").foreachBatch(quarantine))
    fresh = landed.withColumn("_rid", _row_id()).dropDuplicates(["_rid"])
    _run(fresh.writeStream.option("checkpointLocation", f"{checkpoint_dir}/ticks").foreachBatch(process))
    return _read_batches(spark, ticks_dir, TICKS_EXTRACTED)


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    return read_table_or_empty(spark, path, full).drop("batch_id")


# ---------------------------------------------------------------- daily load


class NothingUsableError(ValueError):
    """Payloads arrived, but none can be used; they are offered again with the next run's."""


def collect_payloads(
    spark: SparkSession, source_dir: str, inbox_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Copy newly landed payloads to the inbox; returns the inbox with its ``batch_id``.

    Each micro-batch overwrites its own folder, so a replay neither loses nor repeats rows.
    """
    landed = _payload_stream(spark, source_dir, files_per_batch)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{inbox_dir}/batch_id={batch_id}")

    _run(landed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(keep))
    full = StructType(list(CHART_PAYLOADS.fields) + [StructField("batch_id", LongType())])
    return read_table_or_empty(spark, inbox_dir, full)


def daily_stream_append(
    spark: SparkSession,
    source_dir: str,
    universe: DataFrame,
    store: TableStore,
    log_dir: str,
    checkpoint_dir: str,
    as_of: AsOf = None,
    files_per_batch: int | None = None,
    gate: bool = True,
) -> LoadResult | None:
    """Load the payloads that landed since the last run: one load, however they arrived.

    The stream only collects payloads.  All that the run log does not cover yet then go through one
    incremental load with the daily quality suite, so the grouping into micro-batches and a stop
    in between change nothing.  The log is written before the gate raises; the error carries the
    load's result.  Returns None when nothing new arrived.
    """
    inbox = collect_payloads(spark, source_dir, f"{checkpoint_dir}-payloads", checkpoint_dir, files_per_batch)
    done = read_run_log(spark, log_dir).agg(F.max("batch_id")).first()[0]
    waiting = inbox if done is None else inbox.filter(F.col("batch_id") > done)
    last = waiting.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    payloads = waiting.drop("batch_id")
    if usable_payloads(payloads, universe).isEmpty():
        raise NothingUsableError("none of the payloads that arrived can be used")
    failure = None
    try:
        result = incremental_load(spark, payloads, universe, store, as_of, gate, dq_suite_daily)
    except QualityGateError as error:
        failure, result = error, error.result
    counts = result.prices.count(), result.metrics.count()
    entries = [(last, *counts, r["check"], r["observed"], r["status"]) for r in result.report]
    spark.createDataFrame(entries, RUN_LOG).write.mode("overwrite").parquet(f"{log_dir}/batch={last}")
    if failure:
        raise failure
    return result


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row per load and check: last batch covered, rows appended, the check's outcome."""
    full = StructType(list(RUN_LOG.fields) + [StructField("batch", LongType())])
    return read_table_or_empty(spark, log_dir, full).drop("batch")


def daily_stream_load(spark: SparkSession, source_dir: str, universe: DataFrame, store: TableStore, log_dir: str,
                      checkpoint_dir: str, **options) -> DataFrame:
    """Run :func:`daily_stream_append` and return the run log."""
    daily_stream_append(spark, source_dir, universe, store, log_dir, checkpoint_dir, **options)
    return read_run_log(spark, log_dir)

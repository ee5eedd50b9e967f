"""Streams equal their batch counterparts, across restarts and late rows."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketframe.operators.alerts import INTRADAY_ALERTS_SQL, intraday_alerts, priced_ticks
from marketframe.operators.candles import daily_candles
from marketframe.operators.clean import clean_daily_series
from marketframe.schemas import ASSET_UNIVERSE, CHART_PAYLOADS, MARKET_TICKS
from marketframe.sources.payloads import align_parsed, parse_payloads, usable_payloads
from marketframe.sources.tables import TableStore, read_table
from marketframe.streaming import jobs as streams
from marketframe.streaming.upsert import read_current, write_changes
from tests.conftest import data_dir
from tests.oracle import compare, duck

DAY = 86_400_000
JAN1 = 1704067200000  # 2024-01-01 00:00:00 UTC


def land(df, folder, wave, key):
    df.filter(F.pmod(F.xxhash64(key), F.lit(2)) == wave).repartition(2).write.mode("append").parquet(folder)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_candles_and_clean_series_equal_batch_after_restart(spark, scratch):
    ticks = read_table(spark, data_dir("sf0.001"), "market_ticks")
    src = os.path.join(scratch, "landing")
    for wave in (0, 1):
        land(ticks, src, wave, F.col("seq"))
        candles = streams.stream_daily_candles(
            spark, src, os.path.join(scratch, "candles"), os.path.join(scratch, "ck1"), files_per_batch=1
        )
        first = streams.stream_clean_ticks(
            spark, src, os.path.join(scratch, "first"), os.path.join(scratch, "ck2"), files_per_batch=1
        )
    assert rows(candles) == rows(daily_candles(ticks))
    assert rows(first) == rows(clean_daily_series(ticks))


def test_late_tick_with_smaller_seq_replaces_choice(spark, scratch):
    src = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "first"), os.path.join(scratch, "ck")
    early = [("a", JAN1 + 5, 2.0, 1.0, 1.0, 10), ("a", JAN1 + DAY, 3.0, 1.0, 1.0, 11)]
    late = [("a", JAN1 + 9, 1.0, None, 1.0, 4), ("a", JAN1 + DAY + 1, 5.0, 1.0, 1.0, 2)]
    spark.createDataFrame(early, MARKET_TICKS).write.mode("append").parquet(src)
    got = streams.stream_clean_ticks(spark, src, table, ckpt)
    assert [(r["date"].day, r["price"]) for r in got.orderBy("date").collect()] == [(1, 2.0), (2, 3.0)]
    spark.createDataFrame(late, MARKET_TICKS).write.mode("append").parquet(src)
    got = streams.stream_clean_ticks(spark, src, table, ckpt)
    assert [(r["date"].day, r["price"]) for r in got.collect()] == [(2, 5.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_intraday_alerts_equal_sql(spark, folder):
    got = intraday_alerts(priced_ticks(read_table(spark, data_dir(folder), "market_ticks"))).collect()
    assert got
    assert compare(got, duck(data_dir(folder)).execute(INTRADAY_ALERTS_SQL).fetchall()) == []


def test_stream_alerts_equal_batch_after_restart(spark, scratch):
    ticks = read_table(spark, data_dir("sf0.001"), "market_ticks")
    src, seen, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "seen", "alerts", "ck"))
    for wave in (0, 1):
        land(ticks, src, wave, F.col("seq"))
        got = streams.stream_intraday_alerts(spark, src, seen, table, ckpt, files_per_batch=1)
    assert rows(got) == rows(intraday_alerts(priced_ticks(ticks)))


def test_alerts_reach_back_24_hours_and_late_ticks_count(spark, scratch):
    src, seen, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "seen", "alerts", "ck"))
    noon = JAN1 + DAY // 2

    def run(*ticks):
        spark.createDataFrame([("a", at, price, 1.0, 1.0, seq) for at, price, seq in ticks], MARKET_TICKS).write.mode("append").parquet(src)
        found = streams.stream_intraday_alerts(spark, src, seen, table, ckpt)
        return [(r["date"].day, r["direction"], r["first_timestamp"] - noon, round(r["change_pct"], 6), r["n_alerts"]) for r in found.orderBy("date", "direction").collect()]

    # Unusable prices, a copy, and a tick one millisecond too late to be compared.
    assert run((noon, 100.0, 1), (noon, 100.0, 1), (noon + DAY + 1, 120.0, 2), (noon, None, 3), (noon, 0.0, 4), (noon, float("inf"), 5), (noon, float("nan"), 6)) == []
    # Exactly 24 hours later counts; ticks of one millisecond are not compared.
    assert run((noon + DAY, 115.0, 7), (noon + DAY, 50.0, 8)) == [(2, "down", DAY, -50.0, 1), (2, "up", DAY, 140.0, 2)]
    # A late tick of the day before changes alerts of the next day.
    assert run((noon + 5, 200.0, 9)) == [(1, "up", 5, 100.0, 1), (2, "down", DAY, -75.0, 3), (2, "up", DAY, 140.0, 2)]


def test_alerts_judge_once_what_several_micro_batches_brought(spark, scratch):
    src, seen, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "seen", "alerts", "ck"))
    for seq, price in enumerate((100.0, 115.0, 130.0)):
        tick = [("a", JAN1 + seq, price, 1.0, 1.0, seq)]
        spark.createDataFrame(tick, MARKET_TICKS).coalesce(1).write.mode("append").parquet(src)
    got = streams.stream_intraday_alerts(spark, src, seen, table, ckpt, files_per_batch=1)
    assert [(r["direction"], r["first_timestamp"], r["n_alerts"]) for r in got.collect()] == [("up", JAN1 + 1, 2)]
    folders = lambda path: [n for n in os.listdir(path) if n.startswith("batch_id=")]
    assert len(folders(seen)) == 3 and len(folders(table)) == 1


def test_stream_payload_ticks_counts_each_usable_row_once(spark, scratch):
    folder = data_dir("odd")
    payloads = read_table(spark, folder, "chart_payloads")
    universe = read_table(spark, folder, "asset_universe")
    src = os.path.join(scratch, "landing")
    key = F.concat_ws("|", "coin_id", F.col("fetched_at").cast("string"))
    for wave in (0, 1):
        land(payloads, src, wave, key)
        got = streams.stream_payload_ticks(
            spark, src, universe, os.path.join(scratch, "ticks"), os.path.join(scratch, "q"),
            os.path.join(scratch, "ck"), files_per_batch=1,
        )
    want = align_parsed(usable_payloads(payloads.dropDuplicates(), universe))
    assert rows(got) == rows(want)
    assert parse_payloads(payloads).count() == payloads.count()


@pytest.mark.parametrize("stop", [False, True])
def test_daily_load_does_not_depend_on_how_payloads_arrive(spark, scratch, stop):
    universe = spark.createDataFrame([(c, c, c, True, None, None) for c in "ab"], ASSET_UNIVERSE)
    day = lambda value: [[JAN1 + i * DAY, value + i] for i in range(4)]
    # Market charts made up for the test.
    texts = [(c, "usd", datetime(2024, 1, 5), json.dumps(dict.fromkeys(("prices", "market_caps", "total_volumes"), day(v)))) for c, v in (("a", 1.0), ("b", 5.0))]
    results = []
    for files in (1, 2, None):
        root = os.path.join(scratch, f"{files}-{stop}")
        source, store = f"{root}/landing", TableStore(f"{root}/store")
        for text in texts:
            spark.createDataFrame([text], CHART_PAYLOADS).coalesce(1).write.mode("append").parquet(source)
            if stop and text is texts[0]:
                streams.collect_payloads(spark, source, f"{root}/ckpt-payloads", f"{root}/ckpt", files)
        log = streams.daily_stream_load(
            spark, source, universe, store, f"{root}/log", f"{root}/ckpt", as_of="2024-01-05 00:00:00", files_per_batch=files
        )
        assert {r["prices_appended"] for r in log.collect()} == {8}
        again = streams.daily_stream_append(spark, source, universe, store, f"{root}/log", f"{root}/ckpt")
        assert again is None
        results.append((rows(store.read(spark, "prices")), rows(store.read(spark, "metrics"))))
    assert results[0] == results[1] == results[2] and len(results[0][0]) == 8


def test_daily_load_fails_when_nothing_usable_arrived(spark, scratch):
    universe = spark.createDataFrame([("a", "a", "a", True, None, None)], ASSET_UNIVERSE)
    # A broken payload made for the test.
    spark.createDataFrame([("a", "usd", datetime(2024, 1, 5), "{")], CHART_PAYLOADS).write.parquet(f"{scratch}/landing")
    with pytest.raises(streams.NothingUsableError):
        streams.daily_stream_load(spark, f"{scratch}/landing", universe, TableStore(f"{scratch}/store"), f"{scratch}/log", f"{scratch}/ckpt")


def test_newest_change_of_a_key_counts_and_replays_change_nothing(spark, scratch):
    table, shape = f"{scratch}/table", "k string, v int"
    schema = spark.createDataFrame([], shape).schema
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2), ("c", 2)]]
    for number in (0, 1, 1):
        write_changes(spark.createDataFrame(batches[number], shape), table, number)
    got = {tuple(r) for r in read_current(spark, table, ["k"], schema).collect()}
    assert got == {("a", 2), ("b", 1), ("c", 2), (None, 1)}

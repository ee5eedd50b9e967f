"""Plan shape: no Python in the hot path, filters at the scan, no single-task raw windows."""

from __future__ import annotations

import re

import pytest

from marketframe.plans import jobs
from tests.conftest import data_dir

AS_OF = "2024-06-30 12:00:00"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["riskiest_assets_30d", "build_kpi_frame_plan", "daily_candles", "align_series", "pump_days", "batch_row_index"],
)
def test_no_python_udf(spark, name):
    folder = data_dir("sf0.001")
    if name == "build_kpi_frame_plan":
        from marketframe.operators.clean import clean_daily_series
        from marketframe.operators.kpis import build_kpi_frame
        from marketframe.sources.tables import read_table

        df = build_kpi_frame(clean_daily_series(read_table(spark, folder, "market_ticks")))
    elif name == "riskiest_assets_30d":
        df = jobs.riskiest_assets_30d(spark, folder, AS_OF)
    else:
        df = getattr(jobs, name)(spark, folder)
    text = plan(df)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_trailing_filter_and_projection_reach_the_scan(spark):
    df = jobs.trailing_period(spark, data_dir("sf0.001"), AS_OF).select("coin", "price")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(price_timestamp), GreaterThan(price_timestamp" in text
    assert "ReadSchema: struct<coin:string,price_timestamp:timestamp_ntz,price:double>" in text


def test_tick_dedup_is_a_partial_hash_aggregate(spark):
    text = plan(jobs.dedup_first_arrival(spark, data_dir("sf0.001")))
    assert "partial_min_by" in text and "HashAggregate" in text
    assert "Window" not in text


def test_candles_shuffle_each_tick_once(spark):
    text = plan(jobs.daily_candles(spark, data_dir("sf0.001")))
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", text)
    assert [re.findall(r"(\w+)#", k) for k in keys] == [["coin_id", "date"], ["coin_id", "date", "part"]]

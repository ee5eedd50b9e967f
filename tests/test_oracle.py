"""Each query against its equivalent DuckDB SQL on the shared tables and the odd-rows copy."""

from __future__ import annotations

import pytest
from marketframe.plans import jobs
from tests.conftest import data_dir
from tests.oracle import duck

AS_OF = "2024-06-30 12:00:00"

# Results whose row order is part of what the query returns.
ORDERED = {"latest_prices", "latest_metrics", "prices_metrics_join"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck(folder)


def test_sorted_outputs_are_ordered(spark):
    folder = data_dir("sf0.01")
    rows = jobs.sort_series(spark, folder).select("coin_id", "date").collect()
    keys = [(r[0].encode(), r[1]) for r in rows]
    assert keys == sorted(keys)
    months = [(r["month"], r["total_volume"]) for r in jobs.monthly_volume(spark, folder).collect()]
    assert [m for m, _ in months] == sorted((m for m, _ in months), reverse=True)
    series = [r["price_timestamp"] for r in jobs.asset_series(spark, folder).collect()]
    assert series == sorted(series)

"""Path-level jobs: each reads the tables it needs from ``data_dir`` and runs one query.

``data_dir`` is a folder holding the tables as ``<name>.parquet`` (or
``<name>/``).  Jobs whose purpose is to write a table write it under
``output_dir`` (default: a fresh folder inside the cluster's shared
``spark.checkpoint.dir``) and return what they wrote, read back.
Trailing-period jobs take ``as_of`` (default: now, UTC).  Quality checks return their
report; with ``gate`` a failing check raises ``QualityGateError``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import approx, candles, clean, kpis, lookups, market, monthly, quality, trends
from marketframe.operators.alerts import price_alerts as _price_alerts
from marketframe.operators.comovement import return_correlations as _return_correlations
from marketframe.operators.cycles import market_cycles as _market_cycles
from marketframe.operators.forecast import next_day_return_forecast as _forecast
from marketframe.operators.forecast import volatility_forecast as _volatility_forecast
from marketframe.operators.indexing import batch_row_index as _batch_row_index
from marketframe.operators.quality import QualityGateError
from marketframe.operators.series import asset_drawdown as _asset_drawdown
from marketframe.operators.series import series_gaps as _series_gaps
from marketframe.plans import loads, repair
from marketframe.plans.sql_access import CATEGORY_VOLUME_SQL, run_sql
from marketframe.plans.verify import verify_report as _verify_report
from marketframe.sources import payloads as pl
from marketframe.sources.tables import TableStore, fresh_dir, read_table

AsOf = str | datetime | None


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _written(spark: SparkSession, df: DataFrame, output_dir: str | None, label: str) -> DataFrame:
    path = output_dir or fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_daily_series(_t(spark, data_dir, "market_ticks"))


# ------------------------------------------------------------------ analytical queries


def moving_averages(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return trends.moving_averages(_t(spark, data_dir, "asset_daily"), as_of)


def return_stats(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return trends.return_stats(_t(spark, data_dir, "asset_daily"), as_of)


def volatility_rank(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return trends.volatility_rank(_t(spark, data_dir, "asset_daily"), as_of)


def riskiest_assets_30d(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Volatility ranking from raw ticks: clean, KPIs over whole history, then trail."""
    kpi = kpis.build_kpi_frame(_clean(spark, data_dir))
    stats = trends.return_stats(kpi, as_of)
    return trends.rank_riskiest(stats, "volatility_stddev").select(
        "coin_id", "volatility_stddev", "avg_daily_return", "risk_rank"
    )


def price_cv(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return trends.price_cv(_t(spark, data_dir, "asset_prices"), as_of)


def cv_rank(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return trends.cv_rank(_t(spark, data_dir, "asset_prices"), as_of)


def cumulative_monthly_volume(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return trends.cumulative_monthly_volume(_t(spark, data_dir, "asset_daily"), as_of)


def monthly_volume_share(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    return trends.monthly_volume_share(_t(spark, data_dir, "asset_daily"), as_of)


def yearly_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yearly_return_stats(_t(spark, data_dir, "asset_daily"))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.zscore_outliers(_t(spark, data_dir, "asset_daily"))


def pump_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.pump_days(_t(spark, data_dir, "asset_prices"))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_volume(_t(spark, data_dir, "asset_prices"))


def market_cap_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.market_cap_dominance(_t(spark, data_dir, "asset_daily"))


def monthly_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_profitability(_t(spark, data_dir, "asset_daily"))


def monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_volatility(_t(spark, data_dir, "asset_daily"))


def monthly_kpi_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_kpi_targets(_t(spark, data_dir, "asset_daily"))


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.daily_candles(_t(spark, data_dir, "market_ticks"))


def approx_asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_asset_coverage(_t(spark, data_dir, "asset_prices"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_return_quantiles(_t(spark, data_dir, "asset_daily"))


def next_day_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast(_t(spark, data_dir, "asset_daily"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's volatility forecast for the coming month and, as a backtest, for every past one."""
    return _volatility_forecast(_t(spark, data_dir, "asset_daily"))


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _price_alerts(_t(spark, data_dir, "asset_metrics"))


# ------------------------------------------------------------------ payload extraction


def read_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.read_market_chart(_t(spark, data_dir, "chart_payloads"))


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.align_series(_t(spark, data_dir, "chart_payloads"))


def extract_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.extract_universe(_t(spark, data_dir, "chart_payloads"), _t(spark, data_dir, "asset_universe"))


def extract_ticks(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the tick table of each tracked asset's newest usable payload."""
    ticks = pl.extract_ticks(_t(spark, data_dir, "chart_payloads"), _t(spark, data_dir, "asset_universe"))
    return _written(spark, ticks, output_dir, "ticks")


def payload_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write rejected landed rows with their reason to a quarantine table."""
    rejected = pl.payload_validation(_t(spark, data_dir, "chart_payloads"), _t(spark, data_dir, "asset_universe"))
    return _written(spark, rejected, output_dir, "quarantine")


# ------------------------------------------------------------------ cleaning and KPIs


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedup_first_arrival(_t(spark, data_dir, "market_ticks"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_incomplete(_t(spark, data_dir, "market_ticks"))


def clean_daily_series(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean daily table."""
    return _written(spark, _clean(spark, data_dir), output_dir, "clean-daily")


def build_kpi_frame(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the KPI table."""
    return _written(spark, kpis.build_kpi_frame(_clean(spark, data_dir)), output_dir, "kpi")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.daily_return(_clean(spark, data_dir))


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.price_change(_clean(spark, data_dir))


def market_cap_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.market_cap_change(_clean(spark, data_dir))


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.volume_change(_clean(spark, data_dir))


def profitability_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.profitability_30d(_clean(spark, data_dir))


def volatility_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.volatility_30d(_clean(spark, data_dir))


def batch_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch_row_index(_clean(spark, data_dir))


def preview_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.preview_tail(kpis.build_kpi_frame(_clean(spark, data_dir)))


# ------------------------------------------------------------------ stored-table lookups


def latest_prices(spark: SparkSession, data_dir: str, coin: str = lookups.DEFAULT_COIN) -> DataFrame:
    return lookups.latest_prices(_t(spark, data_dir, "asset_prices"), coin)


def latest_metrics(spark: SparkSession, data_dir: str, coin: str = lookups.DEFAULT_COIN) -> DataFrame:
    return lookups.latest_metrics(_t(spark, data_dir, "asset_metrics"), coin)


def prices_metrics_join(spark: SparkSession, data_dir: str, coin: str = lookups.DEFAULT_COIN) -> DataFrame:
    return lookups.prices_metrics_join(_t(spark, data_dir, "asset_prices"), _t(spark, data_dir, "asset_metrics"), coin)


def asset_series(spark: SparkSession, data_dir: str, coin: str = lookups.DEFAULT_COIN) -> DataFrame:
    return lookups.asset_series(_t(spark, data_dir, "asset_prices"), coin)


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.sort_series(_t(spark, data_dir, "asset_daily"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.table_counts(_t(spark, data_dir, "asset_prices"), _t(spark, data_dir, "asset_metrics"))


def trailing_period(spark: SparkSession, data_dir: str, as_of: AsOf = None, period: str = "30 days") -> DataFrame:
    return lookups.trailing_period(_t(spark, data_dir, "asset_prices"), as_of, period)


def metrics_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.metrics_holes(_t(spark, data_dir, "asset_prices"), _t(spark, data_dir, "asset_metrics"))


def verify_report(spark: SparkSession, data_dir: str, coin: str = lookups.DEFAULT_COIN) -> DataFrame:
    return _verify_report(_t(spark, data_dir, "asset_prices"), _t(spark, data_dir, "asset_metrics"), coin)


# ------------------------------------------------------------------ quality checks


def dq_null_keys(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_null_keys(_t(spark, data_dir, "asset_prices")), gate)


def dq_null_measures(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_null_measures(_t(spark, data_dir, "asset_prices")), gate)


def dq_duplicate_keys(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_duplicate_keys(_t(spark, data_dir, "asset_prices")), gate)


def dq_duplicate_groups(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_duplicate_groups(_t(spark, data_dir, "asset_prices")), gate)


def dq_freshness(spark: SparkSession, data_dir: str, as_of: AsOf = None, max_days_lag: int = 2, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_freshness(_t(spark, data_dir, "asset_prices"), as_of, max_days_lag), gate)


def dq_freshness_elapsed(spark: SparkSession, data_dir: str, as_of: AsOf = None, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_freshness_elapsed(_t(spark, data_dir, "asset_prices"), as_of), gate)


def dq_not_empty(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_not_empty(_t(spark, data_dir, "asset_prices")), gate)


def dq_asset_coverage(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_asset_coverage(_t(spark, data_dir, "asset_prices")), gate)


def dq_suite_basic(spark: SparkSession, data_dir: str, as_of: AsOf = None, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_suite_basic(_t(spark, data_dir, "asset_prices"), as_of), gate)


def dq_suite_daily(spark: SparkSession, data_dir: str, as_of: AsOf = None, gate: bool = False) -> DataFrame:
    return quality.gated(quality.dq_suite_daily(_t(spark, data_dir, "asset_prices"), as_of), gate)


# ------------------------------------------------------------------ loads


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.high_water_mark(_t(spark, data_dir, "asset_prices"))


def filter_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.filter_new_rows(_clean(spark, data_dir), loads.read_mark(_t(spark, data_dir, "asset_prices")))


def enforce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.enforce_keys(_t(spark, data_dir, "asset_daily"), _t(spark, data_dir, "asset_prices"))


def write_prices(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the clean daily series of the ticks to a prices table."""
    return loads.write_prices(spark, _clean(spark, data_dir), table_dir or fresh_dir(spark, "prices"))


def write_metrics(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the nine change KPIs of the ticks' KPI frame to a metrics table."""
    kpi = kpis.build_kpi_frame(_clean(spark, data_dir))
    return loads.write_metrics(spark, kpi, table_dir or fresh_dir(spark, "metrics"))


def _written_prices(load: Callable[[], loads.LoadResult]) -> DataFrame:
    """The price rows that a load wrote.

    A failing check undoes no write, so it is logged as an error and the rows are returned all the same.
    """
    try:
        return load().prices
    except QualityGateError as failure:
        logging.getLogger(__name__).error("load failed after its write: %s", failure)
        return failure.result.prices


def full_refresh_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of: AsOf = None
) -> DataFrame:
    """Rebuild the prices and metrics tables under ``store_dir`` from the landed payloads."""
    store = TableStore(store_dir or fresh_dir(spark, "store"))
    payloads, universe = _t(spark, data_dir, "chart_payloads"), _t(spark, data_dir, "asset_universe")
    return _written_prices(lambda: loads.full_refresh_load(spark, payloads, universe, store, as_of))


def backfill_history(spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Rebuild the tables under ``store_dir`` from all landed payloads, old and new, over their whole time span."""
    payloads = _t(spark, data_dir, "chart_payloads").union(_t(spark, data_dir, "new_payloads"))
    universe, store = _t(spark, data_dir, "asset_universe"), TableStore(store_dir or fresh_dir(spark, "store"))
    return _written_prices(lambda: loads.backfill_history(spark, payloads, universe, store, as_of))


def incremental_load(spark: SparkSession, data_dir: str, store_dir: str, as_of: AsOf = None) -> DataFrame:
    """Append new asset-days from all landed payloads, old and new, to the tables under ``store_dir``."""
    payloads = _t(spark, data_dir, "chart_payloads").union(_t(spark, data_dir, "new_payloads"))
    universe, store = _t(spark, data_dir, "asset_universe"), TableStore(store_dir)
    return _written_prices(lambda: loads.incremental_load(spark, payloads, universe, store, as_of))


def missed_by_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.missed_by_incremental(
        _t(spark, data_dir, "chart_payloads"), _t(spark, data_dir, "asset_universe"), _t(spark, data_dir, "asset_prices")
    )


def asset_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each asset's deepest fall from a peak and the dates it spans."""
    return _asset_drawdown(_t(spark, data_dir, "asset_daily"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days that the stored prices lack, by asset."""
    return _series_gaps(_t(spark, data_dir, "asset_prices"))


# ------------------------------------------------------------------ the whole market


def market_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly size and volume of the whole market and its distance from the peak."""
    return market.market_evolution(_t(spark, data_dir, "asset_daily"))


def strategy_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly results of holding the assets that met the profitability target in the month before."""
    return market.strategy_simulation(_t(spark, data_dir, "asset_daily"))


def market_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bull and bear phases of the whole market."""
    return _market_cycles(_t(spark, data_dir, "asset_daily"))


def returns_by_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return and volatility of large, middle and small assets."""
    return monthly.returns_by_market_size(_t(spark, data_dir, "asset_daily"))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the daily returns of each two assets move together."""
    return _return_correlations(_t(spark, data_dir, "asset_daily"))


def market_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the dashboard's summary table: one row per tracked asset."""
    tables = (_t(spark, data_dir, name) for name in ("asset_universe", "asset_prices", "asset_metrics", "asset_daily"))
    return _written(spark, market.market_summary(*tables), output_dir, "market-summary")


def sql_on_tables(spark: SparkSession, data_dir: str, text: str = CATEGORY_VOLUME_SQL) -> DataFrame:
    """The result of an analyst's SQL text over the tables."""
    return run_sql(spark, data_dir, text)


def repair_stored_tables(spark: SparkSession, data_dir: str, store_dir: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Write repaired prices and metrics tables to ``store_dir``, made from the stored prices and the landed payloads."""
    store = TableStore(store_dir or fresh_dir(spark, "store"))
    tables = (_t(spark, data_dir, name) for name in ("asset_prices", "chart_payloads", "asset_universe"))
    return _written_prices(lambda: repair.repair_stored_tables(spark, *tables, store, as_of))

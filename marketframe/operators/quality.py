"""Data-quality checks on the stored prices table and the gates built on them.

Each check returns a one-row report ``(check, observed, status)`` with status
'pass', 'warn' or 'fail'.  The suites fuse their checks into one grouping by
key plus one global aggregation, then unpivot to report rows in suite order.
Only these few report rows ever reach the Spark driver, when a gate reads them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import as_of_column

AsOf = str | datetime | None
KEY = ["coin", "price_timestamp"]
MAX_DAYS_LAG = 2
MIN_ASSETS = 5
US_PER_DAY = 86_400_000_000


class QualityGateError(ValueError):
    """A quality suite found a failing check; ``report`` holds the report rows."""

    def __init__(self, message: str, report: list | None = None):
        super().__init__(message)
        self.report = report or []


def _report(df: DataFrame, check: str, observed: F.Column, status: F.Column) -> DataFrame:
    return df.select(F.lit(check).alias("check"), observed.cast("bigint").alias("observed"), status.alias("status"))


def _fail_above(observed: str, limit: int = 0) -> F.Column:
    return F.when(F.col(observed) > limit, "fail").otherwise("pass")


def _null_keys_expr() -> F.Column:
    return F.count_if(F.col("coin").isNull() | F.col("price_timestamp").isNull() | F.col("price").isNull())


def _null_measures_expr() -> F.Column:
    return F.count_if(F.col("price").isNull() | F.col("volume").isNull() | F.col("market_cap").isNull())


def _days_lag(max_ts: F.Column, as_of: AsOf) -> F.Column:
    return F.datediff(as_of_column(as_of).cast("date"), max_ts.cast("date"))


def _days_elapsed(max_ts: F.Column, as_of: AsOf) -> F.Column:
    us = F.timestamp_diff("MICROSECOND", max_ts, as_of_column(as_of))
    return (us - F.pmod(us, F.lit(US_PER_DAY))) / F.lit(US_PER_DAY)


def dq_null_keys(prices: DataFrame) -> DataFrame:
    """Rows with a NULL coin, price_timestamp or price; any fails the load."""
    agg = prices.agg(_null_keys_expr().alias("n"))
    return _report(agg, "null_keys", F.col("n"), _fail_above("n"))


def dq_null_measures(prices: DataFrame) -> DataFrame:
    """Rows with a NULL price, volume or market_cap; any fails the daily check."""
    agg = prices.agg(_null_measures_expr().alias("n"))
    return _report(agg, "null_measures", F.col("n"), _fail_above("n"))


def dq_duplicate_keys(prices: DataFrame) -> DataFrame:
    """Every (coin, price_timestamp) on more than one row, with its row count."""
    return prices.groupBy(*KEY).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)


def dq_duplicate_groups(prices: DataFrame) -> DataFrame:
    """Number of repeated keys (not surplus rows); any fails the daily check."""
    agg = dq_duplicate_keys(prices).agg(F.count("*").alias("n"))
    return _report(agg, "duplicate_groups", F.col("n"), _fail_above("n"))


def dq_freshness(prices: DataFrame, as_of: AsOf = None, max_days_lag: int = MAX_DAYS_LAG) -> DataFrame:
    """Calendar days from the newest stored day to as_of; warns on an empty table."""
    agg = prices.agg(F.max("price_timestamp").alias("m")).withColumn("n", _days_lag(F.col("m"), as_of))
    status = F.when(F.col("n").isNull(), "warn").when(F.col("n") > max_days_lag, "fail").otherwise("pass")
    return _report(agg, "freshness", F.col("n"), status)


def dq_freshness_elapsed(prices: DataFrame, as_of: AsOf = None, max_days: int = MAX_DAYS_LAG) -> DataFrame:
    """Whole days elapsed since the newest stored timestamp (fails from 72 hours)."""
    agg = prices.agg(F.max("price_timestamp").alias("m")).withColumn("n", _days_elapsed(F.col("m"), as_of))
    return _report(agg, "freshness_elapsed", F.col("n"), _fail_above("n", max_days))


def dq_not_empty(prices: DataFrame) -> DataFrame:
    """Fails when the stored prices table has no rows."""
    agg = prices.agg(F.count("*").alias("n"))
    return _report(agg, "not_empty", F.col("n"), F.when(F.col("n") == 0, "fail").otherwise("pass"))


def dq_asset_coverage(prices: DataFrame, min_assets: int = MIN_ASSETS) -> DataFrame:
    """Distinct assets present; warns below ``min_assets`` and never fails."""
    agg = prices.agg(F.count_distinct("coin").alias("n"))
    return _report(agg, "asset_coverage", F.col("n"), F.when(F.col("n") < min_assets, "warn").otherwise("pass"))


def _key_profile(prices: DataFrame) -> DataFrame:
    """One pass: per key counts, folded to one row of suite inputs."""
    per_key = prices.groupBy(*KEY).agg(
        F.count("*").alias("rows"),
        _null_keys_expr().alias("null_keys"),
        _null_measures_expr().alias("null_measures"),
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("null_keys"), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum("null_measures"), F.lit(0)).alias("null_measures"),
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
        F.max("price_timestamp").alias("max_ts"),
        F.count_distinct("coin").alias("assets"),
    )


def _unpivot(profile: DataFrame, checks: list[tuple[str, F.Column, F.Column]]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(name).alias("check"), obs.cast("bigint").alias("observed"), st.alias("status"))
            for i, (name, obs, st) in enumerate(checks)
        ]
    )
    return (
        profile.select(F.explode(rows).alias("r"))
        .select("r.*")
        .orderBy("pos")
        .drop("pos")
    )


def dq_suite_basic(prices: DataFrame, as_of: AsOf = None, max_days_lag: int = MAX_DAYS_LAG) -> DataFrame:
    """null_keys, duplicate_keys, freshness, in that order, as one report."""
    lag = _days_lag(F.col("max_ts"), as_of)
    checks = [
        ("null_keys", F.col("null_keys"), _fail_above("null_keys")),
        ("duplicate_keys", F.col("duplicate_keys"), _fail_above("duplicate_keys")),
        ("freshness", lag, F.when(lag.isNull(), "warn").when(lag > max_days_lag, "fail").otherwise("pass")),
    ]
    return _unpivot(_key_profile(prices), checks)


def dq_suite_daily(
    prices: DataFrame, as_of: AsOf = None, max_days: int = MAX_DAYS_LAG, min_assets: int = MIN_ASSETS
) -> DataFrame:
    """not_empty, freshness_elapsed, null_measures, duplicate_groups, asset_coverage."""
    elapsed = _days_elapsed(F.col("max_ts"), as_of)
    checks = [
        ("not_empty", F.col("rows"), F.when(F.col("rows") == 0, "fail").otherwise("pass")),
        ("freshness_elapsed", elapsed, F.when(elapsed > max_days, "fail").otherwise("pass")),
        ("null_measures", F.col("null_measures"), _fail_above("null_measures")),
        ("duplicate_groups", F.col("duplicate_keys"), _fail_above("duplicate_keys")),
        ("asset_coverage", F.col("assets"), F.when(F.col("assets") < min_assets, "warn").otherwise("pass")),
    ]
    return _unpivot(_key_profile(prices), checks)


def enforce_report(report: DataFrame) -> list:
    """Raise ``QualityGateError`` at the first failing check, in report order.

    Returns the collected report rows (a handful) when nothing fails.  A list of repeated keys
    has no status: any row fails, and the error shows five.
    """
    if "status" not in report.columns:
        rows = report.limit(5).collect()
        if rows:
            raise QualityGateError(f"repeated keys, such as {rows[0].asDict()}", rows)
        return rows
    rows = report.collect()
    for row in rows:
        if row["status"] == "fail":
            raise QualityGateError(
                f"data quality check {row['check']!r} failed (observed {row['observed']})", rows
            )
    return rows


def gated(report: DataFrame, gate: bool) -> DataFrame:
    """The report itself; with ``gate``, a failing check raises first."""
    if gate:
        enforce_report(report)
    return report


DQ_SUITE_BASIC_SQL = """
WITH k AS (SELECT coin, price_timestamp, COUNT(*) AS n FROM asset_prices GROUP BY ALL),
p AS (SELECT (SELECT COUNT(*) FILTER (WHERE coin IS NULL OR price_timestamp IS NULL OR price IS NULL) FROM asset_prices) AS nk,
             (SELECT COUNT(*) FILTER (WHERE n > 1) FROM k) AS dk,
             (SELECT CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(MAX(price_timestamp) AS DATE) FROM asset_prices) AS lag)
SELECT 'null_keys' AS "check", CAST(nk AS BIGINT) AS observed, CASE WHEN nk > 0 THEN 'fail' ELSE 'pass' END AS status FROM p
UNION ALL SELECT 'duplicate_keys', CAST(dk AS BIGINT), CASE WHEN dk > 0 THEN 'fail' ELSE 'pass' END FROM p
UNION ALL SELECT 'freshness', CAST(lag AS BIGINT),
  CASE WHEN lag IS NULL THEN 'warn' WHEN lag > 2 THEN 'fail' ELSE 'pass' END FROM p
"""

DQ_SUITE_DAILY_SQL = """
WITH k AS (SELECT coin, price_timestamp, COUNT(*) AS n FROM asset_prices GROUP BY ALL),
p AS (SELECT (SELECT COUNT(*) FROM asset_prices) AS rows_,
             (SELECT floor(epoch_us(TIMESTAMP '{as_of}' - MAX(price_timestamp)) / 86400000000) FROM asset_prices) AS el,
             (SELECT COUNT(*) FILTER (WHERE price IS NULL OR volume IS NULL OR market_cap IS NULL) FROM asset_prices) AS nm,
             (SELECT COUNT(*) FILTER (WHERE n > 1) FROM k) AS dk,
             (SELECT COUNT(DISTINCT coin) FROM asset_prices) AS na)
SELECT 'not_empty' AS "check", CAST(rows_ AS BIGINT) AS observed, CASE WHEN rows_ = 0 THEN 'fail' ELSE 'pass' END AS status FROM p
UNION ALL SELECT 'freshness_elapsed', CAST(el AS BIGINT), CASE WHEN el > 2 THEN 'fail' ELSE 'pass' END FROM p
UNION ALL SELECT 'null_measures', CAST(nm AS BIGINT), CASE WHEN nm > 0 THEN 'fail' ELSE 'pass' END FROM p
UNION ALL SELECT 'duplicate_groups', CAST(dk AS BIGINT), CASE WHEN dk > 0 THEN 'fail' ELSE 'pass' END FROM p
UNION ALL SELECT 'asset_coverage', CAST(na AS BIGINT), CASE WHEN na < 5 THEN 'warn' ELSE 'pass' END FROM p
"""

DQ_DUPLICATE_KEYS_SQL = """
SELECT coin, price_timestamp, COUNT(*) AS n_rows FROM asset_prices GROUP BY ALL HAVING COUNT(*) > 1
"""

DQ_NULL_KEYS_SQL = """
SELECT 'null_keys' AS "check", CAST(n AS BIGINT) AS observed, CASE WHEN n > 0 THEN 'fail' ELSE 'pass' END AS status
FROM (SELECT COUNT(*) FILTER (WHERE coin IS NULL OR price_timestamp IS NULL OR price IS NULL) AS n FROM asset_prices)
"""

DQ_NULL_MEASURES_SQL = """
SELECT 'null_measures' AS "check", CAST(n AS BIGINT) AS observed, CASE WHEN n > 0 THEN 'fail' ELSE 'pass' END AS status
FROM (SELECT COUNT(*) FILTER (WHERE price IS NULL OR volume IS NULL OR market_cap IS NULL) AS n FROM asset_prices)
"""

DQ_DUPLICATE_GROUPS_SQL = f"""
SELECT 'duplicate_groups' AS "check", CAST(COUNT(*) AS BIGINT) AS observed,
       CASE WHEN COUNT(*) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM ({DQ_DUPLICATE_KEYS_SQL}) d
"""

DQ_FRESHNESS_SQL = """
SELECT 'freshness' AS "check", CAST(n AS BIGINT) AS observed,
       CASE WHEN n IS NULL THEN 'warn' WHEN n > 2 THEN 'fail' ELSE 'pass' END AS status
FROM (SELECT CAST(TIMESTAMP '{as_of}' AS DATE) - CAST(MAX(price_timestamp) AS DATE) AS n FROM asset_prices)
"""

DQ_FRESHNESS_ELAPSED_SQL = """
SELECT 'freshness_elapsed' AS "check", CAST(n AS BIGINT) AS observed, CASE WHEN n > 2 THEN 'fail' ELSE 'pass' END AS status
FROM (SELECT floor(epoch_us(TIMESTAMP '{as_of}' - MAX(price_timestamp)) / 86400000000) AS n FROM asset_prices)
"""

DQ_NOT_EMPTY_SQL = """
SELECT 'not_empty' AS "check", CAST(COUNT(*) AS BIGINT) AS observed,
       CASE WHEN COUNT(*) = 0 THEN 'fail' ELSE 'pass' END AS status FROM asset_prices
"""

DQ_ASSET_COVERAGE_SQL = """
SELECT 'asset_coverage' AS "check", CAST(COUNT(DISTINCT coin) AS BIGINT) AS observed,
       CASE WHEN COUNT(DISTINCT coin) < 5 THEN 'warn' ELSE 'pass' END AS status FROM asset_prices
"""

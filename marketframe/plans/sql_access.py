"""Analysts' own SQL texts over the stored tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketframe.schemas import TABLE_SCHEMAS
from marketframe.sources.tables import is_missing_path, read_table

# Names that saved analytical texts use for the stored tables.
OTHER_NAMES = {
    "crypto_market_data": "asset_daily",
    "cryptocurrency_prices": "asset_prices",
    "cryptocurrency_metrics": "asset_metrics",
}


def table_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """A session in which every table below ``data_dir`` has its name, and those that saved texts use.

    The names are temporary views of that session alone, so they hide nothing from the caller.  Divisions by
    zero give NULL, so that one empty month does not end a query over all assets.
    """
    session = spark.newSession()
    for setting in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(setting, spark.conf.get(setting))
    session.conf.set("spark.sql.ansi.enabled", "false")
    for name in TABLE_SCHEMAS:
        try:
            read_table(session, data_dir, name).createOrReplaceTempView(name)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
    known = {row["tableName"] for row in session.sql("SHOW TABLES").collect()}
    for other, name in OTHER_NAMES.items():
        if name in known:
            session.table(name).createOrReplaceTempView(other)
    return session


def run_sql(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """The result of a SQL query that uses the tables below ``data_dir`` by name."""
    return table_session(spark, data_dir).sql(text)


# Stored assets and their traded volume by category.
CATEGORY_VOLUME_SQL = """
SELECT u.category, COUNT(DISTINCT p.coin) AS n_assets, SUM(p.volume) AS total_volume
FROM asset_prices p JOIN asset_universe u ON u.coin_id = p.coin GROUP BY u.category
"""

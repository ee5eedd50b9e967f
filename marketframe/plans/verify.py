"""Post-load sanity report: counts, newest rows of one asset, a join sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.lookups import DEFAULT_COIN, latest_metrics, latest_prices, prices_metrics_join, table_counts


def _section(df: DataFrame, name: str, order: list) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(
        F.lit(name).alias("section"),
        F.row_number().over(w).cast("int").alias("position"),
        F.to_json(F.struct(*df.columns)).alias("detail"),
    )


def verify_report(prices: DataFrame, metrics: DataFrame, coin: str = DEFAULT_COIN) -> DataFrame:
    """section, position, detail (JSON of the row) for the four post-load views.

    Every section is already reduced to at most five rows before it is
    numbered, so the numbering windows run over tiny inputs.
    """

    def newest(*ties: str) -> list:
        return [F.col(c).desc_nulls_last() for c in ("price_timestamp", *ties)]

    parts = [
        _section(table_counts(prices, metrics), "counts", [F.col("table_name").desc()]),
        _section(latest_prices(prices, coin), "latest_prices", newest("price", "volume", "market_cap")),
        _section(latest_metrics(metrics, coin), "latest_metrics", newest("price_change_24h", "price_change_7d", "price_change_30d")),
        _section(prices_metrics_join(prices, metrics, coin), "prices_metrics_join", newest("price", "price_change_24h")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

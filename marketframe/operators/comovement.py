"""How closely the daily returns of each two assets move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Assets are dealt to blocks of about this many, and one task compares two blocks.
BLOCK_ASSETS = 128


def return_correlations(daily: DataFrame) -> DataFrame:
    """Pearson correlation of the daily returns of each pair of assets over the days they share.

    Days without a finite return are left out, and the largest return of a repeated day counts.  The correlation is
    NULL with fewer than two shared days, or when one asset's returns on them are all equal.

    Each asset becomes one row with its days and returns, which a calendar bounds.  A row is sent to one task
    for each block of other assets, so no row is made for each pair and day.
    """
    usable = daily.where((F.abs("daily_return") < float("inf")) & F.col("coin_id").isNotNull() & F.col("date").isNotNull())
    n_assets = usable.agg(F.approx_count_distinct("coin_id")).first()[0]
    blocks = n_assets // BLOCK_ASSETS + 1
    days = usable.groupBy("coin_id", F.unix_date("date").alias("day")).agg(F.max("daily_return").alias("daily_return"))
    series = days.groupBy("coin_id").agg(F.collect_list(F.struct("day", "daily_return")).alias("points"))
    series = series.select(
        "coin_id", F.pmod(F.xxhash64("coin_id"), F.lit(blocks)).alias("block"),
        F.col("points.day").alias("days"), F.col("points.daily_return").alias("returns"),
    )
    sent = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    tiles = sent.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return tiles.applyInPandas(_compare_blocks, "asset_a string, asset_b string, n_days bigint, correlation double")


def _compare_blocks(tile: tuple[int, int], assets: pd.DataFrame) -> pd.DataFrame:
    """All pairs between two blocks, or within one."""
    assets = assets.sort_values("coin_id", ignore_index=True)
    days = np.unique(np.concatenate(assets["days"].to_list()))
    returns = np.full((len(assets), len(days)), np.nan)
    for row, own_days, own in zip(returns, assets["days"], assets["returns"], strict=True):
        row[np.searchsorted(days, own_days)] = own
    found = [pd.DataFrame({"asset_a": [], "asset_b": [], "n_days": [], "correlation": []})]
    found += _pairs(assets["coin_id"].to_numpy(), assets["block"].to_numpy(), returns, within=tile[0] == tile[1])
    return pd.concat(found[1:] or found)


def _pairs(names: np.ndarray, blocks: np.ndarray, returns: np.ndarray, within: bool) -> Iterator[pd.DataFrame]:
    """For each asset, its pairs with the later ones of the other block, or of its own."""
    for i, name in enumerate(names):
        known = ~np.isnan(returns[i])
        later = np.arange(i + 1, len(names))
        later = later[(blocks[later] == blocks[i]) == within]
        others = returns[later][:, known]
        n_days = (~np.isnan(others)).sum(axis=1)
        later, others, n_days = later[n_days > 0], others[n_days > 0], n_days[n_days > 0]
        if len(later):
            own = np.where(np.isnan(others), np.nan, returns[i, known])
            correlation = np.clip(np.nansum(_directions(own) * _directions(others), axis=1), -1.0, 1.0)
            flat = _constant(own) | _constant(others)
            yield pd.DataFrame({"asset_a": name, "asset_b": names[later], "n_days": n_days, "correlation": np.where(flat, np.nan, correlation)})


def _constant(rows: np.ndarray) -> np.ndarray:
    return np.nanmin(rows, axis=1) == np.nanmax(rows, axis=1)


def _directions(rows: np.ndarray) -> np.ndarray:
    """Each row's distances from its mean, scaled to length 1; scaled before squaring, so that tiny returns count too."""
    for centre in (np.zeros(len(rows)), None):
        rows = rows - (np.nanmean(rows, axis=1) if centre is None else centre)[:, None]
        largest = np.nanmax(np.abs(rows), axis=1)
        rows = rows / np.where(largest > 0, largest, 1.0)[:, None]
    length = np.sqrt(np.nansum(rows * rows, axis=1))
    return rows / np.where(length > 0, length, 1.0)[:, None]


RETURN_CORRELATIONS_SQL = """
WITH r AS (SELECT coin_id, date, MAX(daily_return) AS r FROM asset_daily
           WHERE isfinite(daily_return) AND coin_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
SELECT a.coin_id AS asset_a, b.coin_id AS asset_b, COUNT(*) AS n_days,
       CASE WHEN MIN(a.r) < MAX(a.r) AND MIN(b.r) < MAX(b.r) THEN CORR(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.date = b.date AND a.coin_id < b.coin_id GROUP BY 1, 2
"""

"""Positions in an ordered group, found without sorting the whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_unit(seed: int, *columns: Column | str) -> Column:
    """A repeatable number in [0, 1) drawn from the columns' values."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def running_totals(
    rows: DataFrame, keys: list[str], block: str, order: list[Column], amounts: dict[str, Column]
) -> DataFrame:
    """Add, per entry of ``amounts``, the sum over all earlier rows of the group ``keys``.

    ``block`` must grow with ``order``: rows are summed within a block, and each block starts
    at the sum of the blocks before it, so no task holds more than a block or one row per block.
    """
    by = [*keys, block]
    blocks = rows.groupBy(*by).agg(*(F.sum(a).alias(f"_{n}") for n, a in amounts.items()))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        *(F.col(k).alias(f"_key_{k}") for k in by),
        *(F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in amounts),
    )
    within = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumns(
        {n: F.coalesce(F.sum(a).over(within), F.lit(0)) for n, a in amounts.items()}
    )
    same = [inner[k].eqNullSafe(starts[f"_key_{k}"]) for k in by]
    return inner.join(starts, same).select(
        *(c for c in rows.columns), *((F.col(n) + F.col(f"_{n}")).alias(n) for n in amounts)
    )

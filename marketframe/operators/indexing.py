"""Dense 0..N-1 row numbering of a load in (asset, day) order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketframe.operators.clean import CLEAN_DAILY_SERIES_SQL
from marketframe.operators.ranking import with_position


def with_row_index(df: DataFrame, key: str = "coin_id", order: str = "date", name: str = "row_index") -> DataFrame:
    """Add ``name`` = position of each row ordered by ``key`` (binary) then ``order``."""
    return with_position(df, [key, order], name)


def batch_row_index(clean: DataFrame) -> DataFrame:
    """coin_id, date and the load's row_index."""
    return with_row_index(clean.select("coin_id", "date")).select("coin_id", "date", "row_index")


# Equivalent DuckDB SQL over a ``market_ticks`` view.
BATCH_ROW_INDEX_SQL = f"""
SELECT coin_id, date, CAST(ROW_NUMBER() OVER (ORDER BY coin_id, date) - 1 AS BIGINT) AS row_index
FROM ({CLEAN_DAILY_SERIES_SQL}) c
"""

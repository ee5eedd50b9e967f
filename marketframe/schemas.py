"""Explicit schemas of every table the package reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ASSET_UNIVERSE = _schema(
    ("coin_id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("tracked", BooleanType()),
    ("listed_on", DateType()),
    ("category", StringType()),
)

CHART_PAYLOADS = _schema(
    ("coin_id", StringType()),
    ("vs_currency", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("payload", StringType()),
)

MARKET_TICKS = _schema(
    ("coin_id", StringType()),
    ("timestamp", LongType()),
    ("price", DoubleType()),
    ("volume", DoubleType()),
    ("market_cap", DoubleType()),
    ("seq", LongType()),
)

ASSET_PRICES = _schema(
    ("row_index", LongType()),
    ("coin", StringType()),
    ("price_timestamp", TimestampNTZType()),
    ("price", DoubleType()),
    ("volume", DoubleType()),
    ("market_cap", DoubleType()),
)

CHANGE_COLUMNS = [
    "price_change_24h",
    "price_change_7d",
    "price_change_30d",
    "market_cap_change_24h",
    "market_cap_change_7d",
    "market_cap_change_30d",
    "volume_change_24h",
    "volume_change_7d",
    "volume_change_30d",
]

ASSET_METRICS = _schema(
    ("coin", StringType()),
    ("price_timestamp", TimestampNTZType()),
    *[(c, DoubleType()) for c in CHANGE_COLUMNS],
)

ASSET_DAILY = _schema(
    ("coin_id", StringType()),
    ("date", DateType()),
    ("price", DoubleType()),
    ("volume", DoubleType()),
    ("market_cap", DoubleType()),
    ("daily_return", DoubleType()),
    ("market_cap_change_24h", DoubleType()),
    ("volume_change_24h", DoubleType()),
    ("profitability_30d", DoubleType()),
    ("volatility_30d", DoubleType()),
    ("price_change_24h", DoubleType()),
    ("price_change_7d", DoubleType()),
)

# The three pair lists of a market-chart payload, each a list of [epoch_ms, value].
PAYLOAD_LISTS = ["prices", "market_caps", "total_volumes"]
PAIR_TEXTS = ArrayType(ArrayType(StringType(), True), True)
PAYLOAD_DOCS = ArrayType(StructType([StructField(k, PAIR_TEXTS, True) for k in PAYLOAD_LISTS]), True)
# The same lists with each element as its JSON text, whatever it is.
PAYLOAD_ELEMENTS = ArrayType(StructType([StructField(k, ArrayType(StringType(), True), True) for k in PAYLOAD_LISTS]), True)

TICKS_EXTRACTED = _schema(
    ("coin_id", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("timestamp", LongType()),
    ("price", DoubleType()),
    ("volume", DoubleType()),
    ("market_cap", DoubleType()),
    ("seq", LongType()),
    ("volume_pos", IntegerType()),
    ("market_cap_pos", IntegerType()),
)

CLEAN_DAILY = _schema(
    ("coin_id", StringType()),
    ("date", DateType()),
    ("timestamp", LongType()),
    ("price", DoubleType()),
    ("volume", DoubleType()),
    ("market_cap", DoubleType()),
)

KPI_COLUMNS = [
    "daily_return",
    "price_change_24h",
    "price_change_7d",
    "price_change_30d",
    "market_cap_change_24h",
    "market_cap_change_7d",
    "market_cap_change_30d",
    "volume_change_24h",
    "volume_change_7d",
    "volume_change_30d",
    "profitability_30d",
    "volatility_30d",
]

TABLE_SCHEMAS = {
    "asset_universe": ASSET_UNIVERSE,
    "chart_payloads": CHART_PAYLOADS,
    "new_payloads": CHART_PAYLOADS,
    "market_ticks": MARKET_TICKS,
    "asset_prices": ASSET_PRICES,
    "asset_metrics": ASSET_METRICS,
    "asset_daily": ASSET_DAILY,
}

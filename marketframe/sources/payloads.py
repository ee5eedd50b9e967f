"""Landed market-chart payloads: validate, choose, decode and align.

A landed row is ``(coin_id, vs_currency, fetched_at, payload)`` where the
payload is the JSON text of a market-chart response holding three lists of
``[epoch_ms, value]`` pairs.  Decoding is one typed parse with built-in JSON
functions.

Alignment groups the points of all three lists by (landed row, timestamp);
the key spreads one payload's points over many partitions, and copies of a
landed row collapse in the map-side partial aggregation, so a flood of copies
never multiplies into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.schemas import PAYLOAD_DOCS, PAYLOAD_ELEMENTS, PAYLOAD_LISTS

QUOTE_CURRENCY = "usd"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Rejection reasons, in the order the rules are applied.
REASONS = ["untracked", "currency", "null_payload", "invalid_json", "missing_list", "empty_prices"]
# Output series names of the three payload lists.
SERIES = {"prices": "prices", "market_caps": "market_caps", "total_volumes": "total_volumes"}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``is_object`` and one list of number pairs per key (NULL when not a list of lists).

    Each text is parsed as the only element of a JSON list, so text after the object makes it
    invalid.  A value in a pair that is no number becomes NULL.  So does an element that is no pair: as it
    spoils the parse of its whole list, such lists are read again element by element.
    """
    text = F.concat(F.lit("["), "payload", F.lit("]"))
    docs = F.from_json(text, PAYLOAD_DOCS, STRICT_JSON)
    elements = F.get(F.from_json(text, PAYLOAD_ELEMENTS, STRICT_JSON), F.lit(0))
    doc = F.when(F.size(docs) == 1, F.get(docs, F.lit(0)))
    staged = payloads.withColumn("_doc", doc).withColumn("is_object", F.col("_doc").isNotNull())
    numbers = lambda pair: F.transform(pair, lambda x: x.try_cast("double"))

    def pairs(key: str) -> F.Column:
        whole = F.col(f"_doc.{key}")
        single = F.transform(elements[key], lambda e: F.from_json(e, "array<string>", STRICT_JSON))
        return F.when(whole.isNotNull(), whole).when(F.col("is_object"), single)

    lists = {f"{k}_list": F.transform(pairs(k), numbers) for k in PAYLOAD_LISTS}
    return staged.withColumns(lists).drop("_doc")


def tracked_assets(universe: DataFrame) -> DataFrame:
    """Distinct coin_id values the universe marks as tracked."""
    return universe.filter(F.col("tracked")).select("coin_id").distinct()


def _with_reason(parsed: DataFrame, universe: DataFrame, currency: str) -> DataFrame:
    tracked = tracked_assets(universe).withColumn("_tracked", F.lit(True))
    flagged = parsed.join(tracked, "coin_id", "left")
    all_lists = F.col("prices_list").isNotNull() & F.col("market_caps_list").isNotNull() & F.col(
        "total_volumes_list"
    ).isNotNull()
    reason = (
        F.when(F.col("_tracked").isNull(), "untracked")
        .when(F.col("vs_currency").isNull() | (F.col("vs_currency") != currency), "currency")
        .when(F.col("payload").isNull(), "null_payload")
        .when(~F.col("is_object"), "invalid_json")
        .when(~all_lists, "missing_list")
        .when(F.size("prices_list") == 0, "empty_prices")
    )
    return flagged.withColumn("reason", reason).drop("_tracked")


def payload_validation(payloads: DataFrame, universe: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """Landed rows extraction cannot use, each with the first rule it breaks."""
    flagged = _with_reason(parse_payloads(payloads), universe, currency)
    return flagged.filter(F.col("reason").isNotNull()).select("coin_id", "vs_currency", "fetched_at", "reason")


def usable_payloads(payloads: DataFrame, universe: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """Landed rows that pass every rule, with their parsed lists."""
    flagged = _with_reason(parse_payloads(payloads), universe, currency)
    return flagged.filter(F.col("reason").isNull()).drop("reason")


def newest_usable(payloads: DataFrame, universe: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """Per asset, the usable row with the latest fetched_at (ties: greatest payload), with its parsed lists.

    Rows of other assets and currencies go before any text is parsed, and each text is parsed once.
    """
    wanted = payloads.where((F.col("vs_currency") == currency) & F.col("payload").isNotNull())
    parsed = parse_payloads(wanted.join(tracked_assets(universe), "coin_id", "left_semi"))
    lists = [f"{k}_list" for k in PAYLOAD_LISTS]
    usable = parsed.where(F.concat(*lists).isNotNull() & (F.size("prices_list") > 0))
    newest = F.max(F.struct("fetched_at", "payload", "vs_currency", *lists))
    return usable.groupBy("coin_id").agg(newest.alias("newest")).select("coin_id", "newest.*")


def history_ticks(payloads: DataFrame, universe: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """Tick rows of every usable payload of the tracked assets, copies of a landed row once.

    Here ``fetched_at`` is a structure that tells payloads apart and orders them: the moment, then the text's
    place among the asset's different texts of that moment.
    """
    wanted = payloads.where((F.col("vs_currency") == currency) & F.col("payload").isNotNull())
    texts = wanted.join(tracked_assets(universe), "coin_id", "left_semi").groupBy("coin_id", "vs_currency", "fetched_at").agg(
        F.array_sort(F.collect_set("payload")).alias("texts")
    )
    single = texts.select("coin_id", "vs_currency", "fetched_at", F.posexplode("texts").alias("place", "payload"))
    usable = usable_payloads(single, universe, currency)
    return align_parsed(usable.withColumn("fetched_at", F.struct("fetched_at", "place")))


def extract_universe(payloads: DataFrame, universe: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """coin_id, fetched_at and the number of price points of each asset's chosen payload."""
    chosen = newest_usable(payloads, universe, currency)
    return chosen.select("coin_id", "fetched_at", F.size("prices_list").cast("int").alias("n_prices"))


def read_market_chart(payloads: DataFrame) -> DataFrame:
    """One row per [t, v] element of every list-valued series of every JSON-object payload."""
    parsed = parse_payloads(payloads).filter(F.col("is_object"))
    series = F.array(
        *[F.struct(F.lit(name).alias("series"), F.col(f"{key}_list").alias("pairs")) for key, name in SERIES.items()]
    )
    per_series = parsed.select("coin_id", "fetched_at", F.explode(series).alias("s")).filter(
        F.col("s.pairs").isNotNull()
    )
    points = per_series.select(
        "coin_id", "fetched_at", F.col("s.series").alias("series"), F.posexplode("s.pairs").alias("pos", "pair")
    )
    return points.select(
        "coin_id",
        "fetched_at",
        "series",
        F.col("pos").cast("int").alias("pos"),
        F.get("pair", 0).cast("bigint").alias("ts"),
        F.get("pair", 1).alias("value"),
    )


def align_parsed(parsed: DataFrame) -> DataFrame:
    """Align price points of parsed payload rows with their volume and market-cap points.

    ``parsed`` must carry coin_id, fetched_at, vs_currency, payload and the typed
    lists.  All three lists are exploded into one long frame and grouped by
    (landed row, timestamp): each group collects the distinct elements of each
    series, so copies of a landed row collapse in the map-side partial
    aggregation, and the price x volume x market-cap combinations of one
    timestamp are expanded inside the group.  One JSON parse, one shuffle, no join.
    """
    rid = F.sha2(F.concat_ws("\u0001", "coin_id", "vs_currency", F.col("fetched_at").cast("string"), "payload"), 256)
    rows = parsed.filter(F.col("prices_list").isNotNull()).withColumn("_rid", rid)
    series = F.array(
        *[F.struct(F.lit(key).alias("series"), F.col(f"{key}_list").alias("pairs")) for key in PAYLOAD_LISTS]
    )
    per_series = rows.select("_rid", "coin_id", "fetched_at", F.explode(series).alias("s"))
    long = per_series.select(
        "_rid",
        "coin_id",
        "fetched_at",
        F.col("s.series").alias("series"),
        F.posexplode("s.pairs").alias("pos", "pair"),
    ).select(
        "_rid",
        "coin_id",
        "fetched_at",
        "series",
        F.get("pair", 0).cast("bigint").alias("timestamp"),
        F.struct(F.col("pos").cast("int").alias("pos"), F.get("pair", 1).alias("value")).alias("point"),
    )

    def points(key: str) -> F.Column:
        return F.collect_set(F.when(F.col("series") == key, F.col("point"))).alias(key)

    groups = long.groupBy("_rid", "timestamp").agg(
        F.first("coin_id").alias("coin_id"),
        F.first("fetched_at").alias("fetched_at"),
        points("prices"),
        points("total_volumes"),
        points("market_caps"),
    )
    no_match = F.array().cast("array<struct<pos:int,value:double>>")

    def matches(key: str) -> F.Column:
        return F.when(F.col("timestamp").isNull(), no_match).otherwise(F.col(key))

    expanded = (
        groups.select("coin_id", "fetched_at", "timestamp", F.explode("prices").alias("p"), matches("total_volumes").alias("v"),
                      matches("market_caps").alias("c"))
        .select("*", F.explode_outer("v").alias("vp"))
        .select("*", F.explode_outer("c").alias("cp"))
    )
    return expanded.select(
        "coin_id",
        "fetched_at",
        "timestamp",
        F.col("p.value").alias("price"),
        F.col("vp.value").alias("volume"),
        F.col("cp.value").alias("market_cap"),
        F.col("p.pos").cast("bigint").alias("seq"),
        F.col("vp.pos").alias("volume_pos"),
        F.col("cp.pos").alias("market_cap_pos"),
    )


def align_series(payloads: DataFrame) -> DataFrame:
    """Price points of every distinct JSON-object payload with a prices list, aligned by millisecond."""
    parsed = parse_payloads(payloads).filter(F.col("is_object"))
    return align_parsed(parsed)


def extract_ticks(payloads: DataFrame, universe: DataFrame, currency: str = QUOTE_CURRENCY) -> DataFrame:
    """Tick rows of each tracked asset's newest usable payload."""
    return align_parsed(newest_usable(payloads, universe, currency))

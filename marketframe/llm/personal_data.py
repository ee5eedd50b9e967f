"""Finding personal data: exact patterns, plus looser spans judged by weak supervision."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.staging import Staging

KINDS = ("email", "ip", "card", "phone")

# Matching never backtracks over what it has read, so time stays linear in the text.  The
# look-behind (or the end of the last match) lets a match begin only where its run begins.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Forms that people also write, which need judging.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]++(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
}
# A text without these characters has no match, which is quick to see.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# Words that announce a kind of data, words that announce another number, and known endings or beginnings.
CUES = {
    "email": r"(?i)e-?mail|contact|write to|reach",
    "ip": r"(?i)\bip\b|host|server|from|address",
    "card": r"(?i)card|visa|master|credit|payment",
    "phone": r"(?i)phone|tel|call|mobile|fax|contact",
}
OTHER_NUMBER = r"(?i)version|isbn|order|invoice|serial|model|part no|\bv\.? ?$"
KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$|dot",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+|^\(?[2-9]",
}
BEFORE, AFTER = 32, 16
LABELERS = ("form", "known", "cue", "apart")


def _passes(kind: Column, hit: Column) -> Column:
    """The checks that a base match must pass beyond its pattern."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    luhn = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda s, i: s + _luhn_digit(digits.substr(-i, F.lit(1)).cast("int"), i % 2 == 0),
    )
    return (
        F.when(kind == "ip", hit.rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn % 10 == 0).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _luhn_digit(digit: Column, doubled: Column) -> Column:
    return F.when(doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)


def _hits(text: Column, kind: str, pattern: str) -> tuple[Column, Column]:
    """All matches, and the texts between them; positions follow from their lengths."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if pattern == BASE.get(kind) and kind in NEEDS:
        found = F.when(F.contains(text, F.lit(NEEDS[kind])), found)
    return found, F.split(text, pattern, -1)


def candidate_spans(spark: SparkSession, documents: DataFrame, staging: Staging) -> DataFrame:
    """Every match of a pattern, by document: doc_id, text_key, kind, base, start, end, hit, before, after."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    patterns = [(k, True, p) for k, p in BASE.items()] + [(k, False, p) for k, p in LOOSE.items()]
    columns = {f"hits{i}": _hits(F.col("text"), k, p)[0] for i, (k, _, p) in enumerate(patterns)}
    found = rows.withColumns(columns)
    gaps = {
        f"gaps{i}": F.when(F.size(f"hits{i}") > 0, _hits(F.col("text"), k, p)[1])
        for i, (k, _, p) in enumerate(patterns)
    }
    some = F.greatest(*(F.size(c) for c in columns)) > 0
    found = found.where(some).withColumns(gaps)

    def listed(i: int, kind: str, base: bool) -> Column:
        hits, between = F.col(f"hits{i}"), F.col(f"gaps{i}")
        return F.when(F.size(hits) > 0, F.transform(hits, lambda hit, j: F.struct(
            F.lit(kind).alias("kind"), F.lit(base).alias("base"), j.alias("turn"),
            F.length(between[j]).alias("gap"), hit.alias("hit"),
            F.right(between[j], F.lit(BEFORE)).alias("before"), F.left(between[j + 1], F.lit(AFTER)).alias("after"),
        ))).otherwise(F.array())

    hits = F.concat(*(listed(i, k, b) for i, (k, b, _) in enumerate(patterns)))
    spans = found.select("doc_id", "text_key", F.explode(hits).alias("h")).select("doc_id", "text_key", "h.*")
    spans = staging.save(spans.distinct(), "matches")
    earlier = Window.partitionBy("doc_id", "text_key", "kind", "base").orderBy("turn")
    end = F.sum(F.col("gap") + F.length("hit")).over(earlier)
    return spans.withColumn("end", end).withColumn("start", F.col("end") - F.length("hit")).drop("turn", "gap")


def _votes(spans: DataFrame) -> DataFrame:
    """What each labeler says of a span: 1 for personal data, -1 against, 0 for no opinion."""
    by_kind = lambda table: F.coalesce(*(F.when(F.col("kind") == k, F.lit(p)) for k, p in table.items()))
    return spans.withColumns({
        "form": F.when(F.col("base"), 1).otherwise(0),
        "known": F.when(F.regexp_like("hit", by_kind(KNOWN)), 1).otherwise(-1),
        "cue": F.when(F.regexp_like("before", by_kind(CUES)), 1).when(F.col("before").rlike(OTHER_NUMBER), -1).otherwise(0),
        "apart": F.when(F.col("before").rlike(r"[\p{L}0-9]$") | F.col("after").rlike(r"^[\p{L}0-9]"), -1).otherwise(1),
    })


def estimate_labelers(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 25) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over (votes, count) rows: each vote pattern's probability of personal data.

    A labeler has one reliability, starting at 0.8; one pseudo-count of eight right votes in ten
    keeps labelers that rarely speak near there.
    """
    trust, share = [0.8] * len(LABELERS), 0.5
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _n in patterns:
            odds = math.log(share / (1 - share)) + sum(v * math.log(t / (1 - t)) for v, t in zip(votes, trust, strict=True))
            belief[votes] = 1 / (1 + math.exp(-odds))
        for i in range(len(trust)):
            right = sum(n * (belief[v] if v[i] > 0 else 1 - belief[v]) for v, n in patterns if v[i])
            trust[i] = min(0.99, max(0.51, (right + 8) / (sum(n for v, n in patterns if v[i]) + 10)))
        total = sum(n for _, n in patterns)
        share = min(0.99, max(0.01, (sum(n * belief[v] for v, n in patterns) + 1) / (total + 2)))
    return belief


def judged_spans(spans: DataFrame) -> DataFrame:
    """Keep base spans and those loose ones that the span classifier takes for personal data.

    The labelers' votes give every span a probability; a naive Bayes classifier over the
    features below, trained on all spans with those probabilities as labels, decides.  Only
    tables of fixed size reach the driver: one row per vote pattern, one per feature value.
    """
    voted = _votes(spans)
    patterns = [(tuple(r[: len(LABELERS)]), r["count"]) for r in voted.groupBy(*LABELERS).count().collect()]
    if not patterns:
        return spans
    belief = estimate_labelers(patterns)
    votes = F.concat_ws(",", *LABELERS)
    known = F.coalesce(*(F.when(votes == ",".join(map(str, v)), F.lit(p)) for v, p in belief.items()))
    features = F.array(
        F.concat_ws("=", F.lit("kind"), "kind"),
        F.concat_ws("=", F.lit("known"), "known"),
        F.concat_ws("=", F.lit("cue"), "cue"),
        F.concat_ws("=", F.lit("apart"), "apart"),
        F.concat_ws("=", F.lit("length"), F.least(F.length("hit") / 4, F.lit(10)).cast("int")),
    )
    scored = voted.withColumn("belief", known).withColumn("features", features)
    counts = (
        scored.select("belief", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.sum("belief").alias("yes"), F.sum(1 - F.col("belief")).alias("no")).collect()
    )
    kinds = [r for r in counts if r["feature"].startswith("kind=")]
    yes, no = (sum(r[side] for r in kinds) + 1 for side in ("yes", "no"))
    weights = F.create_map(*(
        F.lit(x) for r in counts
        for x in (r["feature"], math.log((r["yes"] + 1) / (yes + 2)) - math.log((r["no"] + 1) / (no + 2)))
    ))
    score = F.aggregate("features", F.lit(math.log(yes / no)), lambda s, f: s + weights[f])
    return scored.where(F.col("base") | (score > 0)).select(*spans.columns)


def personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Personal data by document: doc_id, text_key, base and spans, for documents that have any.

    ``base`` holds the spans that match a strict pattern and pass its checks; ``spans`` adds
    judged loose ones that overlap none of them.  Both are arrays of (order, start, end, kind)
    in the order of kinds, then start; positions count code points and ends are exclusive.

    ``text_key`` is ``xxhash64(text)``, so rows with the same id and other texts keep their own
    spans and repeated rows share one.  A NULL or empty text has none; an empty table gives no rows.
    """
    staging = Staging(spark, "personal-data")
    spans = candidate_spans(spark, documents, staging)
    valid = staging.save(spans.where(~F.col("base") | _passes(F.col("kind"), F.col("hit"))), "valid")
    kept = judged_spans(valid)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct(order.alias("order"), "start", "end", "kind")
    by_text = kept.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"),
        F.array_sort(F.collect_list(F.when(~F.col("base"), span))).alias("loose"),
    )
    apart = F.filter("loose", lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])))
    return by_text.select("doc_id", "text_key", "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in brackets.

    Spans that overlap are replaced as one, by the first one's kind.
    """
    found = personal_data(spark, documents).select("doc_id", "text_key", F.array_sort(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    )).alias("spans"))
    # The documents' columns travel as one struct, so none can clash with those added here.
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    rows = documents.select(row.alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    merge = (
        "aggregate(spans, cast(array() as array<struct<start:bigint,end:bigint,kind:string>>), (a, s) ->"
        " if(size(a) > 0 and s.start < a[size(a) - 1].end,"
        " concat(slice(a, 1, size(a) - 1), array(named_struct('start', a[size(a) - 1].start,"
        " 'end', greatest(a[size(a) - 1].end, s.end), 'kind', a[size(a) - 1].kind))), concat(a, array(s))))"
    )
    pieces = (
        "concat(array_join(transform(merged, (s, i) -> concat(substring(row.text, cast(if(i = 0, 0, merged[i - 1].end) + 1 as int),"
        " cast(s.start - if(i = 0, 0, merged[i - 1].end) as int)), '[', upper(s.kind), ']')), ''),"
        " substring(row.text, cast(merged[size(merged) - 1].end + 1 as int)))"
    )
    clean = F.when(F.size("merged") > 0, F.expr(pieces)).otherwise(F.col("row.text")).alias("text")
    merged = joined.select("row", F.expr(merge).alias("merged"))
    return merged.select(*(clean if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))

"""Mixing sources to target weights, with every word accounted for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.ranking import running_totals, seeded_unit
from marketframe.llm.staging import Staging, keyed_rows

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 1000


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2
) -> DataFrame:
    """One row per source with the words that the mix should take from it.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share ``share`` times
    all words.  No target passes ``repeats`` times its source's size; what is above goes to the
    others by weight.  That is the water level ``target = min(cap, level * weight)``: with the
    sources in order of cap / weight, the level is the largest of the levels found by filling
    the first sources to their caps and sharing the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", turn.cast("double")).withColumn(
        "cap", F.col("source_size") * float(repeats)
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = capped.withColumn("total", F.sum("source_size").over(everything) * share).withColumn(
        "level", (F.col("total") - filled) / left
    )
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _log_choose(n: str, k: str) -> str:
    """SQL for ln(n choose k), by Stirling's series."""

    def log_factorial(x: str) -> str:
        x = f"cast({x} as double)"
        return f"if({x} < 1, 0D, ({x} + 0.5D) * ln({x}) - {x} + 0.9189385332046727D + 1 / (12 * {x}) - 1 / (360 * {x} * {x} * {x}))"

    return f"({log_factorial(n)} - {log_factorial(k)} - {log_factorial(f'({n} - {k})')})"


def split_quotas(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's blocks among the shards by a multivariate hypergeometric splitting tree.

    ``counts`` has a row per source (``source``, ``blocks``).  A node's blocks are divided between
    its two halves as if drawn without replacement: source by source, the number that goes left
    is a hypergeometric draw given the earlier ones.  A draw is the value whose log probability
    plus seeded Gumbel noise is largest.  Returns ``source`` and ``bounds``: shard i gets the
    blocks from bounds[i-1] up to bounds[i] in the source's own order.
    """
    listed = F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "blocks")))
    nodes = counts.agg(listed.alias("s")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("width"),
        F.col("s.source").alias("sources"), F.col("s.blocks").alias("blocks"),
    )
    noise = f"-ln(-ln((pmod(xxhash64({seed}, first, width, i, x), 4503599627370496) + 0.5D) / 4503599627370496D))"
    k, rest, want = "blocks[i]", "a.rest", "a.want"
    draw = (
        f"array_max(transform(sequence(greatest(0L, {want} - ({rest} - {k})), least({k}, {want})), x -> "
        f"named_struct('score', {_log_choose(k, 'x')} + {_log_choose(f'({rest} - {k})', f'({want} - x)')} + {noise}, 'x', x))).x"
    )
    fold = (
        "aggregate(sequence(0, size(blocks) - 1), named_struct('rest', total, 'want', total * (width div 2) div width,"
        " 'left', cast(array() as array<bigint>)), (a, i) -> transform(array("
        f"{draw}), d -> named_struct('rest', a.rest - blocks[i], 'want', a.want - d, 'left', concat(a.left, array(d))))[0]).left"
    )
    while shards > 1:
        total = F.expr("aggregate(blocks, 0L, (s, b) -> s + b)")
        split = nodes.withColumn("total", total).withColumn(
            "left", F.when((F.col("width") > 1) & (F.size("blocks") > 0), F.expr(fold))
        )
        halves = F.expr(
            "if(left is null, array(named_struct('first', first, 'width', width, 'blocks', blocks)), array("
            "named_struct('first', first, 'width', width div 2, 'blocks', left),"
            "named_struct('first', first + width div 2, 'width', width - width div 2,"
            " 'blocks', zip_with(blocks, left, (b, l) -> b - l))))"
        )
        nodes = split.select("sources", F.explode(halves).alias("h")).select(
            "h.first", "h.width", "sources", "h.blocks"
        )
        shards = (shards + 1) // 2
    quotas = nodes.select("first", F.explode(F.arrays_zip("sources", "blocks")).alias("q"))
    quotas = quotas.select("first", F.col("q.sources").alias("source"), F.col("q.blocks").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("source").orderBy("first"))
    return (
        quotas.withColumn("upto", upto).groupBy("source")
        .agg(F.array_sort(F.collect_list("upto")).alias("bounds"))
    )


def mix_sources(
    spark: SparkSession, documents: DataFrame, shards: int = 8, seed: int = 29,
    weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, row_key: Column | None = None,
) -> DataFrame:
    """What the mix takes: one row per document and pass over its source, with the words taken.

    A source's documents fall into seeded random blocks that follow one another.  The mix takes
    exactly the source's target in words (rounded) from that stream, starting again at its end,
    so only the document at the stop is taken in part.  The blocks taken are permuted and dealt
    to output shards by :func:`split_quotas`; rows of a block are shuffled by ``place``.

    Returns doc_id, row_key (tells apart rows with the same id; numbered here unless given), source, size, source_size,
    target, pass (1 to ``repeats``), taken, shard and place.  Documents that are not taken have
    pass 1 with 0 words and no shard.  A NULL text has no words; a NULL source is a source;
    repeated rows are taken one by one; an empty table gives no rows.
    """
    staging = Staging(spark, "mix")
    key = F.monotonically_increasing_id() if row_key is None else row_key
    sizes = staging.save(
        documents.select(
            "doc_id", key.alias("row_key"), "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            # Rows without an id are told apart by their key, or all would fall into one block.
            seeded_unit(seed, F.coalesce(F.col("doc_id").cast("long"), key)).alias("place"),
        ),
        "sizes",
    )
    rows = sizes.groupBy("source").agg(F.count("*").alias("source_rows"))
    targets = source_targets(sizes, weights, share, repeats)
    sources = staging.save(
        targets.join(rows.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s"),
        "sources",
    )
    known = sources.withColumnRenamed("source", "_s")
    dealt = sizes.join(known, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumn(
        "block", F.floor(F.col("place") * F.ceil(F.col("source_rows") / BLOCK_ROWS))
    )
    order = [F.col("place"), F.col("doc_id"), F.col("size")]
    stream = running_totals(dealt, ["source"], "block", order, {"start": F.col("size")})
    passes = F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("pass")
    begin = F.col("start") + (F.col("pass") - 1) * F.col("source_size")
    taken = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begin))
    pieces = stream.select("*", passes).withColumn("taken", taken)
    pieces = staging.save(
        pieces.where((F.col("taken") > 0) | (F.col("pass") == 1)).drop("start", "source_rows"), "pieces"
    )
    blocks = pieces.where("taken > 0").select("source", "pass", "block").distinct()
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "pass", "block")
    blocks = staging.save(blocks.withColumn("turn", F.row_number().over(permuted) - 1), "blocks")
    counts = blocks.groupBy("source").agg(F.count("*").alias("blocks"))
    quotas = split_quotas(counts, shards, seed).withColumnRenamed("source", "_s")
    home = blocks.join(quotas, F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_s"), F.col("pass").alias("_p"), F.col("block").alias("_b"),
        F.expr("size(filter(bounds, b -> b <= turn))").alias("shard"),
    )
    same = (
        pieces["source"].eqNullSafe(home["_s"]) & (pieces["pass"] == home["_p"])
        & (pieces["block"] == home["_b"]) & (pieces["taken"] > 0)
    )
    return pieces.join(home, same, "left").select(
        "doc_id", "row_key", "source", "size", "source_size", "target", "pass", "taken", "shard", "place"
    )


def mixed_documents(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row as often as it was taken, at least half of it a pass.

    Ids may repeat or be NULL.
    """
    keyed = keyed_rows(Staging(spark, "mixed"), documents)
    texts = keyed.select("row_key", *(F.col(f"row.{c}").alias(c) for c in ("doc_id", "source", "text")))
    takes = mix_sources(spark, texts, row_key=F.col("row_key"), **options).where("taken > 0 and 2 * taken >= size")
    copies = takes.groupBy("row_key").agg(F.count("*").alias("copies"))
    repeated = keyed.join(copies, "row_key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("row.*")

"""Grouping spelling variants: words that differ by one letter, found through tries.

The words form a trie, and reversed they form another.  With all nodes numbered, a word with a gap at
one letter is a pair of numbers: the node before the gap and the reversed node after it.  Words with
the same pair differ in that letter only; a word that has the pair without a gap lacks the letter.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.staging import Staging

LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# One splitter for so many words, drawn from so many words a splitter and cut to so many letters.
PART_WORDS, DRAWN, SPLITTER_LETTERS = 20_000, 20, 64


def word_runs(documents: DataFrame, least_letters: int = 7) -> DataFrame:
    """Every maximal run of at least so many letters in the texts, with A to Z lower-cased: doc_id, word."""
    runs = F.regexp_extract_all("text", F.lit(f"(?<!{LETTERS}){LETTERS}{{{least_letters},}}+"), F.lit(0))
    words = documents.select("doc_id", F.explode(runs).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    return words.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL)).alias("word"))


class _Path:
    """Numbers of the trie nodes from the root to the last word of a sorted list."""

    def __init__(self, word: str, nodes: list[int]):
        self.word, self.nodes = word, nodes

    def step(self, word: str, fresh: Iterator[int], ahead: _Path | None = None) -> _Path:
        """The path to the next word: shared nodes keep their numbers; ``ahead`` is a later word whose nodes are known."""
        same = len(commonprefix((self.word, word)))
        known = ahead.nodes[same + 1 : len(commonprefix((ahead.word, word))) + 1] if ahead else []
        nodes = self.nodes[: same + 1] + known
        return _Path(word, nodes + [next(fresh) for _ in range(len(word) + 1 - len(nodes))])


def _splitter_paths(splitters: list[str]) -> list[_Path]:
    """Paths of the splitters in their own trie, numbered below zero; the first stands for the start of the order."""
    fresh = iter(range(-2, -(2**62), -1))
    paths = [_Path("", [-1])]
    for word in splitters:
        paths.append(paths[-1].step(word, fresh))
    return paths


def _number_nodes(words: DataFrame, spelled: Column, name: str, staging: Staging) -> DataFrame:
    """Add the array ``name``: for each word the numbers of its trie nodes, from the root to the last shared one.

    Words are dealt to ranges of their order, each numbered in one pass.  A node on the path to a
    splitter may reach over ranges, so those nodes carry the numbers of the splitters' own trie.
    """
    total = words.count()
    count = total // PART_WORDS
    drawn = words.sample(min(1.0, DRAWN * count / max(total, 1)), seed=3).select(F.left(spelled, F.lit(SPLITTER_LETTERS)).alias("w"))
    drawn = sorted({r["w"] for r in drawn.collect()}) if count else []
    splitters = drawn[DRAWN // 2 :: DRAWN]
    paths = _splitter_paths(splitters)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(part=[bisect_right(splitters, w) for w in batch["spelled"]])

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, path, fresh, held = -1, paths[0], iter(()), None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.part != part:
                    if held:
                        rows.append(_finished(held, path, paths[part + 1] if part + 1 < len(paths) else None))
                    part, path, held = row.part, paths[row.part], None
                    fresh = iter(range(part << 40, (part + 1) << 40))
                ahead = paths[part + 1] if part + 1 < len(paths) else None
                before, path = path, path.step(row.spelled, fresh, ahead)
                shared = len(commonprefix((before.word, row.spelled)))
                if held:
                    rows.append(_finished(held, before, path))
                held = [row, shared]
            yield pd.DataFrame(rows, columns=columns)
        if held:
            yield pd.DataFrame([_finished(held, path, paths[part + 1] if part + 1 < len(paths) else None)], columns=columns)

    columns = [*words.columns, name]
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema)
    dealt = words.withColumn("spelled", spelled).mapInPandas(deal, f"{shape}, spelled string, part long")
    ordered = dealt.repartition("part").sortWithinPartitions("part", "spelled")
    return staging.save(ordered.mapInPandas(number, f"{shape}, {name} array<long>"), name)


def _finished(held: list, path: _Path, after: _Path | None) -> list:
    """A word's row with its nodes, as far as it shares them with the word before or after it."""
    row, shared = held
    shared = max(shared, len(commonprefix((path.word, after.word)))) if after else shared
    return [*row[:-2], path.nodes[: shared + 1]]


def _pairs(numbered: DataFrame) -> DataFrame:
    """All pairs of nodes around a gap of one letter, and around none: up, down, gap, lead, word, n.

    Of letters that repeat, only the first gap leads to a shorter word, as all of them lead to the same.
    """
    gap = (
        "transform(filter(sequence(0, size(up) - 1), i -> i < letters_count and letters_count - 1 - i < size(down)), i ->"
        " named_struct('up', up[i], 'down', down[letters_count - 1 - i], 'gap', true,"
        " 'lead', i = 0 or substring(letters, 4 * i - 3, 4) <> substring(letters, 4 * i + 1, 4)))"
    )
    none = (
        "transform(filter(sequence(0, size(up) - 1), i -> letters_count - i < size(down)), i ->"
        " named_struct('up', up[i], 'down', down[letters_count - i], 'gap', false, 'lead', false))"
    )
    # Four bytes a letter, so that a letter of a very long word is found at once.
    numbered = numbered.withColumn("letters", F.encode("word", "UTF-32")).withColumn("letters_count", F.length("word"))
    return numbered.select("word", "n", F.explode(F.expr(f"concat({gap}, {none})")).alias("p")).select("word", "n", "p.*")


def near_words(words: DataFrame, staging: Staging) -> DataFrame:
    """For each word with a neighbour at one inserted, deleted or replaced letter: word, n_near, near (word) and near_n.

    ``near`` is the neighbour with the largest ``n``, the first in code-point order among equals.  Words
    (word, n) are distinct.  The words of one pair of nodes are counted, never listed against each other, and
    there are at most as many as the alphabet has letters, plus one.
    """
    numbered = _number_nodes(words, F.col("word"), "up", staging)
    numbered = _number_nodes(numbered, F.reverse("word"), "down", staging)
    around = Window.partitionBy("up", "down").orderBy(F.col("n").desc(), "word")
    around = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct((-F.col("n")).alias("less"), "word")
    first = lambda which: F.first(F.when(which, one), ignorenulls=True).over(around)
    seen = _pairs(numbered).select(
        "word", "gap", "lead", F.count_if("gap").over(around).alias("gaps"), F.count_if("lead").over(around).alias("leads"),
        F.count_if(~F.col("gap")).over(around).alias("bare"), first(F.col("gap")).alias("top"), first(F.col("lead")).alias("top_lead"),
        F.nth_value(F.when(F.col("gap"), one), 2, ignoreNulls=True).over(around).alias("second"), first(~F.col("gap")).alias("short"),
    )
    other = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    found = seen.select(
        "word",
        F.when(F.col("gap"), F.col("gaps") - 1 + F.when(F.col("lead"), F.col("bare")).otherwise(0)).otherwise(F.col("leads")).alias("near"),
        F.when(F.col("gap"), F.least(other, F.when(F.col("lead"), F.col("short")))).otherwise(F.col("top_lead")).alias("best"),
    )
    best = found.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return best.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_variants(
    spark: SparkSession, words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10
) -> DataFrame:
    """Lead each word to the spelling that is probably meant.

    ``words`` has one row per occurrence, in column ``word``.  Words of at least ``least_letters`` letters
    that occur ``least_count`` times take part.  A word's form is its most frequent neighbour at one inserted, deleted or
    replaced letter, if that occurs at least ``times`` times as often.  Returns word, form, root (the
    word that following forms leads to; the word itself without a form), n (occurrences), n_near (neighbours) and form_n.

    NULL and short words are left out; an empty table gives no rows; further columns are ignored.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    staging = Staging(spark, "spelling")
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = staging.save(counts.where(F.col("n") >= least_count), "words")
    near = staging.save(near_words(counts, staging), "near")
    staging.drop("up", "down")
    known = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *(F.when(F.col("near_n") >= times * F.col("n"), F.col(c)).alias(name) for c, name in (("near", "form"), ("near_n", "form_n"))),
    )
    known = staging.save(known, "forms")
    roots = staging.save(known.where("form is not null").select("word", F.col("form").alias("root")), "roots-0")
    # Each step of a way is to a word at least ``times`` as frequent, and each round doubles the steps taken.
    most = counts.agg(F.max("n")).first()[0] or 1
    for turn in range(math.ceil(math.log2(max(1, math.log(most, times))))):
        onward = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        further = roots.join(onward, F.col("root") == F.col("_word"), "left")
        roots = staging.save(further.select("word", F.coalesce("_root", "root").alias("root")), f"roots-{turn + 1}")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

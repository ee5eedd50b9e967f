"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short paragraphs: texts are cut at line ends and at blanks after punctuation or symbols.
PARAGRAPH_END = r"\n+|(?<=[\p{P}\p{S}])[ \t]+"
# 128 counters of 16 bits, four in each 64-bit word; each word has the low bit of its counters set.
SEEDS, SHIFTS = (1, 2), 16
ONES, TOPS = 0x0001000100010001, -0x7FFF7FFF7FFF8000


def fingerprint(text: Column | str) -> Column:
    """Array of longs: 128 counters modulo 2**16, then the paragraph count.

    Each paragraph hashes to 128 bits, and counter i counts the paragraphs whose bit i is set.
    So texts with the same paragraphs in any order are equal, and the fingerprint of a
    changed text is the old one plus the added paragraphs' and minus the removed ones'.
    """
    text = F.col(text) if isinstance(text, str) else text
    units = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END, -1), lambda p: p != "")
    hashes = F.transform(units, lambda p: F.struct(*(F.xxhash64(F.lit(s), p).alias(f"h{s}") for s in SEEDS)))

    def bits(h: Column) -> Column:
        return F.array(*(F.shiftrightunsigned(h[f"h{s}"], i).bitwiseAND(F.lit(ONES)) for s in SEEDS for i in range(SHIFTS)))

    empty = F.array_repeat(F.lit(0).cast("long"), len(SEEDS) * SHIFTS)
    counters = F.aggregate(hashes, empty, lambda total, h: add(total, bits(h)))
    return F.concat(counters, F.array(F.size(units).cast("long")))


def add(a: Column, b: Column) -> Column:
    """Sum of two arrays of packed counters, each modulo 2**16 without carry into the next."""
    tops = F.lit(TOPS)

    def total(x: Column, y: Column) -> Column:
        low = x.bitwiseAND(F.bitwise_not(tops)) + y.bitwiseAND(F.bitwise_not(tops))
        return low.bitwiseXOR(x.bitwiseXOR(y).bitwiseAND(tops))

    return F.zip_with(a, b, total)


def likeness(a: str, b: str) -> Column:
    """Share of paragraphs in common, estimated from two fingerprints; 1 for equal ones.

    A counter minus half the paragraph count is a random walk over the paragraphs, so products
    of two texts' walks average to the number of paragraphs that they share.
    """
    lanes = len(SEEDS) * SHIFTS
    signed = "((({0} + 98304) % 65536 + 65536) % 65536 - 32768)"

    def walk(name: str) -> str:
        count = f"(shiftrightunsigned({name}[i div 4], 16 * (i % 4)) & 65535)"
        return signed.format(f"(2 * {count} - {name}[{lanes}])")

    sums = (
        f"aggregate(sequence(0, {lanes * 4 - 1}), named_struct('ab', 0D, 'aa', 0D), (s, i) -> named_struct("
        f"'ab', s.ab + cast({walk(a)} as double) * {walk(b)},"
        f" 'aa', s.aa + power({walk(a)}, 2) + power({walk(b)}, 2)))"
    )
    shared = f"transform(array({sums}), s -> greatest(0D, least(1D, if(s.aa = 0, 0D, 2 * s.ab / s.aa))))[0]"
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.expr(shared))


def fingerprint_text(fingerprint: str) -> Column:
    """The fingerprint in lower-case hexadecimal digits, 16 a word."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add each document's ``fingerprint``; any other columns stay.

    A NULL text is an empty one, and all empty texts are equal; repeated rows each get a row.
    A column that is already named fingerprint is replaced.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))


def compare_fingerprints(rows: DataFrame, base: str, others: dict[str, str]) -> DataFrame:
    """Add the likeness (0 to 1) of the ``base`` fingerprint to others, given as {new column: fingerprint column}."""
    return rows.withColumns({name: likeness(base, other) for name, other in others.items()})

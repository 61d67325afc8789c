"""Document fingerprints that add up: a multiset hash of paragraphs.

A fingerprint is the sum of wide vectors, one for each paragraph. So the
order of paragraphs does not matter, a paragraph is inserted or deleted by
adding or subtracting its vector, and the angle between two fingerprints
tells how much their documents share.

It is an array of numbers: the count of paragraphs, two wide sums for
equality, and lanes of counters, two to a number, that count in how many
paragraphs a hash bit is set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEEDS = (11, 23)
# Sums are kept modulo 2^62, counters modulo 2^30. One spare bit each takes the carry.
WIDE = (1 << 62) - 1
COUNTER_BITS = 30
LANE_STARTS = (0, COUNTER_BITS + 1)
LANES = sum(1 << start for start in LANE_STARTS)
COUNTERS = LANES * ((1 << COUNTER_BITS) - 1)
SHIFTS = range(30)
MASKS = [WIDE, WIDE, WIDE] + [COUNTERS] * (len(SHIFTS) * len(SEEDS))


def paragraphs(text: Column) -> Column:
    """The lines of a text, together the text itself.

    A line is cut at the first sentence end after 40 characters, or after 120 where there is none.
    """
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\n]{0,39}[^.!?\n]{0,80}[.!?]*\n?"), F.lit(0))
    return F.filter(parts, lambda p: p != "")


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _hash(seed: int):
    return lambda part: F.xxhash64(F.lit(seed), part)


def _numbers(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("bigint") for v in values))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null or empty one has only zeros."""
    zero = F.lit(0).cast("bigint")

    def total(hashes: Column, shift: int, mask: int, keep: int) -> Column:
        return F.aggregate(hashes, zero, lambda a, h: (a + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(mask)))
                           .bitwiseAND(F.lit(keep)))

    def sums(hashes: Column) -> Column:
        of_seed = [hashes[i] for i in range(len(SEEDS))]
        return F.array(F.size(of_seed[0]).cast("bigint"), *(total(h, 2, WIDE, WIDE) for h in of_seed),
                       *(total(h, shift, LANES, COUNTERS) for h in of_seed for shift in SHIFTS))

    return _once(_once(paragraphs(text), lambda parts: F.array(
        *(F.transform(parts, _hash(seed)) for seed in SEEDS))), sums)


def add(a: Column, b: Column) -> Column:
    """The fingerprint of both documents' paragraphs together."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b"), _numbers(MASKS).alias("m")),
                       lambda x: (x["a"] + x["b"]).bitwiseAND(x["m"]))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b"), _numbers(MASKS).alias("m"),
                                    _numbers([m + (m & -m if m == WIDE else LANES) for m in MASKS]).alias("one")),
                       lambda x: (x["a"] + (x["one"] - x["b"])).bitwiseAND(x["m"]))


def to_text(a: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the cosine between the paragraph counts of two documents, by estimate; 1 if equal."""
    def lean(x: Column) -> Column:
        """Per hash bit, by how many more paragraphs set it than leave it, from -2^29 to 2^29."""
        half = 1 << (COUNTER_BITS - 1)
        lanes = F.flatten(F.transform(F.slice(x, 4, len(MASKS)), lambda v: F.array(
            *(F.shiftright(v, start).bitwiseAND(F.lit(2 * half - 1)) for start in LANE_STARTS))))
        return F.transform(lanes, lambda c: (F.pmod(2 * c - x[0] + half, F.lit(2 * half)) - half).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    cosine = _once(F.struct(lean(a).alias("a"), lean(b).alias("b")), lambda v: F.try_divide(
        product(v["a"], v["b"]), F.sqrt(product(v["a"], v["a"]) * product(v["b"], v["b"]))))
    return F.when(a == b, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(cosine, F.lit(0.0)))))

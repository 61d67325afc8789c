"""Spelling variants: words one edit apart, and the form that most texts use.

Of two words one edit apart, the longer one (or either, if equally long)
gives two disjoint chunks, its halves. The edit leaves one of them whole, at
most one place further in the other word, which gives its own grams at those
places. Many words share a half, so the half with the edit is cut into two
chunks once more, and the join is on all that the edit leaves whole: the key
holds three quarters of the word. What the join finds is then verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmpforge.llm.common import save_table, text_slices

# Letters in Latin-1: A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
LETTERS = bytes(c if c >= 0xC0 or chr(c).isalpha() and c < 128 else 32 for c in range(256)).lower()
# Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 300_000


def _count(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                               pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
            if len(counts) > WORDS_AT_ONCE:
                yield counted()
                counts.clear()
        yield counted()

    return run


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: runs of Latin letters in all texts, A to Z lower-cased, and how often each occurs.

    Null texts have no words. Rows that repeat others count like any.
    """
    return (docs.select("text").mapInArrow(_count(least_length), "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every two of the distinct ``words`` that are one edit apart, in both orders.

    An edit inserts, deletes or replaces one character. The key of part ``i`` is all of a word but its ``i``-th
    quarter. Where several deletions turn one word into the other, only the last counts, so no pair comes twice.
    """
    parts = words.selectExpr("word", "n", "length(word) as size", "explode(sequence(0, 3)) as i")
    chunks = parts.selectExpr("word as long", "n as long_n", "size * (i + 1) div 4 as stop",
                              "xxhash64(size, i, left(word, int(size * i div 4)), "
                              "substr(word, int(size * (i + 1) div 4 + 1))) as key")
    grams = (parts.selectExpr("*", "explode(array(0, 1)) as shift")
             .selectExpr("word as short", "n as short_n", "shift",
                         "xxhash64(size + shift, i, left(word, int((size + shift) * i div 4)), "
                         "substr(word, int((size + shift) * (i + 1) div 4 + 1 - shift))) as key"))
    pairs = chunks.join(grams, "key").where("""
        length(long) = length(short) + shift and (shift = 1 or long < short)
        and left(long, int(stop)) != left(short, int(stop)) and levenshtein(long, short, 1) = 1""")
    return pairs.selectExpr("stack(2, long, long_n, short, short_n, short, short_n, long, long_n) "
                            "as (word, n, near, near_n)")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms lead in the end. Each round doubles the steps taken."""
    reached = save_table(forms.selectExpr("word", "form as root"), "roots")
    while True:
        further = reached.selectExpr("word as root", "root as next")
        joined = save_table(reached.join(further, "root", "left").selectExpr(
            "word", "coalesce(next, root) as root", "next is not null as moved"), "roots")
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each of the distinct ``words`` ``(word, n)`` with its usual form.

    ``form`` is the near word of largest ``n`` (of equal ones, the first in
    code-point order) if that is at least ``times`` the word's own, else null;
    ``form_n`` is its count. ``root`` is where forms lead from word to word,
    the word itself if it has none. ``n_near`` counts the near words.
    """
    words = save_table(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    forms = save_table(words.join(near, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0) as n_near",
        f"if(-top.less >= {times} * n, top.near, null) as form", f"if(-top.less >= {times} * n, -top.less, null) as form_n"),
        "forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) as root", "n", "n_near", "form_n")

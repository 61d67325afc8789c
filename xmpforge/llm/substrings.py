"""Removal of passages that already occur earlier in the corpus.

A window is ``window`` consecutive words of one document. A word goes when a
window that covers it also starts earlier: in a document with a smaller id,
or further up in the same one.

Suffix automata of reference passages find the repeats. A corpus does not fit
one automaton, nor can every document visit every shard. So each window is
dealt by an anchor, the least hash among its word groups: equal windows have
equal anchors and meet in one shard, and only passages whose anchor occurs
again are sent there at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmpforge.llm.common import text_slices, utf8

# Words in the group that anchors a window.
ANCHOR_WORDS = 8
# Different passages around one anchor that share an automaton. Beyond it, each window is a passage of its own.
MAX_SHARD = 5_000
# An odd factor and its inverse modulo 2^64: hashes of word ranges come from sums over prefixes.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
# A column that no input should have.
MARKS = "__repeated_passages"
WORD = re.compile(rb"[^ \t-\r]+")


class WordHashes:
    """Hashes of any range of words in a text."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        powers = np.full(n + 1, FACTOR, np.uint64)
        powers[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:n])])
        powers[1:] = INVERSE
        self.back = np.cumprod(powers)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.back[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(29)) ^ (end - start).astype(np.uint64)


def passages(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """``(start, windows, anchor, content)`` of the runs of windows that share an anchor."""
    hashes = WordHashes(words)
    at = np.arange(len(words) - ANCHOR_WORDS + 1)
    groups = hashes.ranges(at, at + ANCHOR_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(groups, window - ANCHOR_WORDS + 1).argmin(axis=1)
    least += np.arange(len(least))
    start = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    count = np.diff(np.append(start, len(least)))
    return start, count, groups[least[start]], hashes.ranges(start, start + count + window - 1)


def _find_passages(window: int):
    """Passages of every document. Of equal ones in a batch only the first still has to be looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            parts = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                if doc is not None and len(words := text.split()) >= window:
                    found = passages(words, window)
                    parts.append((np.full(len(found[0]), doc), *found))
            if not parts:
                continue
            doc, start, count, anchor, content = map(np.concatenate, zip(*parts))
            order = np.lexsort((start, doc, content, anchor))
            doc, start, count, anchor, content = (x[order] for x in (doc, start, count, anchor, content))
            head = np.concatenate([[True], (np.diff(content) != 0) | (np.diff(anchor) != 0)])
            first = np.flatnonzero(head)[np.cumsum(head) - 1]
            later = (doc != doc[first]) | (start != start[first])
            # Settled rows need no partner: a key of their own spreads them evenly.
            anchor = np.where(later, content * np.uint64(FACTOR) + (doc * 31 + start).astype(np.uint64), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(later)],
                ["doc_id", "start", "windows", "anchor", "content", "later"])

    return run


class SuffixAutomaton:
    """All word sequences of the passages added so far."""

    def __init__(self):
        self.next, self.link, self.length = [{}], [-1], [0]

    def _state(self, transitions: dict, link: int, length: int) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, to: int) -> int:
        """The state for the longest sequence that ends in ``word`` after ``state``."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(dict(self.next[to]), self.link[to], self.length[state] + 1)
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest known sequence that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def _cut_passages(window: int):
    """The words of the passages that need an automaton."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            out = []
            for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")),
                                         batch.column("wanted").to_pylist()):
                words = text.split()
                for x in wanted:
                    start, end = x["start"], x["start"] + x["windows"] + window - 1
                    if end > len(words):
                        continue
                    steps = range(start, end - window + 1) if x["alone"] else [start]
                    for at in steps:
                        part = b" ".join(words[at:at + window if x["alone"] else end])
                        key = xxhash.xxh3_64_intdigest(part) - (1 << 63) if x["alone"] else x["anchor"]
                        out.append((key, doc, at, part))
            for i in range(0, len(out), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[i:i + 20_000]), (
                        pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["shard", "doc_id", "start", "words"])

    return run


def _match_passages(window: int):
    """Stream each shard's passages, in corpus order, through the automaton of the earlier ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton, waiting = None, SuffixAutomaton(), []
        for batch in batches:
            found = []
            for key, doc, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != shard:
                    shard, automaton, waiting = key, SuffixAutomaton(), []
                if waiting and waiting[0][0] != (doc, start):
                    for _, earlier in waiting:
                        automaton.add(earlier)
                    waiting = []
                words = text.split()
                hits = [i - window + 1 for i, n in enumerate(automaton.matches(words)) if n >= window]
                found += [(doc, start + i, 1, int(c)) for i, c in zip(hits, _contents(words, hits, window))]
                waiting.append(((doc, start), words))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
                    ["doc_id", "start", "windows", "content"])

    return run


def _contents(words: list[bytes], starts: list[int], window: int) -> np.ndarray:
    at = np.array(starts, np.int64)
    return WordHashes(words).ranges(at, at + window).view(np.int64)


def _remove(window: int, columns: list[str]):
    """Cut the marked words out of the texts."""

    def cut(text: bytes, marks: list[dict]) -> tuple[bytes, int, int]:
        words = text.split()
        if not marks:
            return text, len(words), 0
        start = np.array([m["start"] for m in marks])
        end = start + np.array([m["windows"] for m in marks]) + window - 1
        inside = end <= len(words)
        start, end = start[inside], end[inside]
        content = np.array([m["content"] for m in marks], np.int64)[inside]
        # Another row with this id may have other words at the place.
        same = WordHashes(words).ranges(start, end).view(np.int64) == content
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, start[same], 1)
        np.add.at(depth, end[same], -1)
        gone = np.cumsum(depth)[:-1] > 0
        kept, last = [], 0
        for drop, word in zip(gone.tolist(), WORD.finditer(text)):
            if not drop:
                kept.append(text[last:word.end()])
            last = word.end()
        return (b"".join(kept).lstrip() if gone.any() else text), len(words), int(gone.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            done = [cut(t, m or []) for t, m in zip(utf8(batch.column("text")), batch.column(MARKS).to_pylist())]
            missing = np.array(batch.column("text").is_null())
            texts = pa.array([d[0] for d in done], pa.binary(), mask=missing).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [texts if c == "text" else batch.column(c) for c in columns]
                + [pa.array([d[i] for d in done], pa.int64()) for i in (1, 2)], [*columns, "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    ``n_words`` counts the words before the cut. Blanks between kept words
    stay as they are. Null texts have no words and stay null. Rows without a
    ``doc_id`` have no place in the order: they stay whole and count for no
    other. Rows that repeat an id and its text are one document; none of
    them removes the other. Input columns named ``n_words`` or ``n_removed``
    are replaced.
    """
    if window <= ANCHOR_WORDS:
        raise ValueError(f"window must be over {ANCHOR_WORDS} words")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = docs.select(columns)
    named = docs.where("doc_id is not null")
    texts = named.select("doc_id", "text")

    found = texts.mapInArrow(_find_passages(window), """doc_id bigint, start int, windows int,
        anchor bigint, content bigint, later boolean""")
    group = Window.partitionBy("anchor")
    ordered = group.orderBy("content", "doc_id", "start")
    place = F.struct("doc_id", "start")
    earliest = F.first(place).over(group.partitionBy("anchor", "content").orderBy("doc_id", "start"))
    looked = (found.repartition("anchor")
              .withColumn("new", F.coalesce(F.lag("content").over(ordered) != F.col("content"), F.lit(True)))
              .withColumn("kinds", F.sum(F.col("new").cast("int")).over(group))
              .withColumn("later", F.col("later") | (place != earliest)))
    marks = looked.where("later").select("doc_id", "start", "windows", "content")
    wanted = (looked.where("not later and kinds > 1").groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "windows", "anchor", (F.col("kinds") > MAX_SHARD).alias("alone"))).alias("wanted")))
    shards = (texts.join(wanted, "doc_id")
              .mapInArrow(_cut_passages(window), "shard bigint, doc_id bigint, start int, words binary")
              .repartition("shard").sortWithinPartitions("shard", "doc_id", "start"))
    matched = shards.mapInArrow(_match_passages(window), marks.schema)
    by_doc = marks.union(matched).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows", "content")).alias(MARKS))

    schema = docs.schema.add("n_words", "long").add("n_removed", "long")
    nothing = F.lit(None).cast(by_doc.schema[MARKS].dataType)
    marked = named.join(by_doc, "doc_id", "left").select(*columns, MARKS)
    return marked.union(docs.where("doc_id is null").withColumn(MARKS, nothing)).mapInArrow(
        _remove(window, columns), schema)

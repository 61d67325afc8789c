"""Byte-level BPE encoding and decoding with a lexicon of the corpus's frequent words.

The frequent words are compiled into a minimal acyclic automaton, in which
words share their beginnings and their endings. Numbers on its transitions
add up to a word's place in the table of token ids. Every worker maps the
same file into memory. Words outside the lexicon are merged pair by pair.
"""

from __future__ import annotations

import functools
import heapq
import json
import mmap
import os
import tempfile
import uuid
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmpforge.llm.common import Memo, text_slices

LEXICON_WORDS = 30_000
# Words longer than this are left to merging.
LEXICON_BYTES = 64
# Words of up to so many bytes are merged together, so many at once.
TOGETHER = 48
BLOCK = 4096
# Chunks that a task remembers from one batch to the next.
MEMO_CHUNKS = 120_000
# Text bytes that are encoded at once; the objects made of them take some twenty times as much.
BATCH_BYTES = 2_000_000
# The split of byte-level tokenizers: contractions, then runs of letters, digits or signs with the blank before them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizers file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        shown = {chr(0x100 + i): b for i, b in enumerate(hidden)}
        shown |= {chr(b): b for b in range(256) if b not in hidden}
        ids = content["model"]["vocab"]
        self.bytes = {i: bytes(shown[c] for c in token) if all(c in shown for c in token) else token.encode()
                      for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes |= {i: text.encode() for text, i in self.special.items()}
        self.single = [ids[c] for c, _ in sorted(shown.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.size = max(self.bytes) + 2
        pairs = sorted((left * self.size + right, rank) for (left, right), (rank, _) in self.merges.items())
        # A last key that no pair has keeps every search inside the table.
        self.pair_keys = np.array([*(key for key, _ in pairs), self.size ** 2])
        self.pair_ranks = np.array([*(rank for _, rank in pairs), len(self.merges)])
        self.merged = np.array([token for _, token in self.merges.values()], np.int64)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids: the earliest learnt pair is joined first, the leftmost of equal ones.

        Ids are little-endian unsigned 32-bit integers. Words of like length are merged together.
        """
        out = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = bisect_right(order, TOGETHER, key=lambda i: len(words[i]))
        for start in range(0, short, BLOCK):
            block = order[start:min(start + BLOCK, short)]
            for i, ids in zip(block, self._merge_block([words[i] for i in block])):
                out[i] = ids
        for i in order[short:]:
            out[i] = array("I", self._merge_long([self.single[b] for b in words[i]])).tobytes()
        return out

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the number of merges where there is none."""
        wanted = left * self.size + right
        at = np.searchsorted(self.pair_keys, wanted)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], len(self.merges))

    def _merge_block(self, words: list[bytes]) -> list[bytes]:
        """One row per word, with an id that no pair has at both ends; every step joins one pair in each row."""
        none, edge = len(self.merges), self.size - 1
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full((len(words), lengths.max() + 2), edge)
        ids[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = np.array(self.single)[
            np.frombuffer(b"".join(words), np.uint8)]
        rows, ranks = np.arange(len(words)), self._pairs(ids[:, :-1], ids[:, 1:])
        out = [b""] * len(words)
        while len(rows):
            line = np.arange(len(rows))
            best = ranks.argmin(axis=1)
            rank = ranks[line, best]
            done = rank == none
            if done.any():
                for row, merged in zip(rows[done].tolist(), ids[done].astype("<u4")):
                    out[row] = merged[merged != edge].tobytes()
                rows, ids, ranks, best, rank = (x[~done] for x in (rows, ids, ranks, best, rank))
                line = np.arange(len(rows))
            if len(rows):
                ids[line, best] = self.merged[rank]
                ids = ids[np.arange(ids.shape[1]) != best[:, None] + 1].reshape(len(rows), -1)
                ranks = ranks[np.arange(ranks.shape[1]) != best[:, None]].reshape(len(rows), -1)
                for left in (best - 1, best):
                    ranks[line, left] = self._pairs(ids[line, left], ids[line, left + 1])
        return out

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, for which the length of a word hardly matters."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting = [(self.merges[pair][0], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merges[pair][1], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (joined := (ids[left], ids[right])) in self.merges:
                    heapq.heappush(waiting, (self.merges[joined][0], left, joined))
        return [i for i in ids if i >= 0]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The automaton of ``entries`` and their ids, as one block of 32-bit integers.

    Words are added in order; whenever a branch is finished, its states are
    replaced by equal ones that already exist.
    """
    words = sorted(entries)
    states: dict[tuple, int] = {}
    layout: list[tuple[bool, list[tuple[int, int, int]]]] = []

    def settle(state: list) -> tuple[int, int]:
        """The number of a finished state, and how many words it leads to."""
        final, edges = state
        key = (final, *((label, to) for label, to, _ in edges))
        if key not in states:
            states[key] = len(layout)
            layout.append((final, edges))
        return states[key], final + sum(n for _, _, n in edges)

    path: list[list] = [[False, []]]

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            to, count = settle(path.pop())
            path[-1][1].append((word[len(path) - 1], to, count))

    last = b""
    for word in words:
        common = len(os.path.commonprefix([last, word]))
        close(common, last)
        path += [[False, []] for _ in word[common:]]
        path[-1][0], last = True, word
    close(0, last)
    root, _ = settle(path[0])

    edges, targets, skipped = [], [], []
    for state, (final, out) in enumerate(layout):
        before = int(final)
        for label, to, count in out:
            edges.append(state * 256 + label)
            targets.append(to)
            skipped.append(before)
            before += count
    # A last transition that no state has keeps every search inside the table.
    edges.append(len(layout) * 256)
    targets.append(0)
    skipped.append(0)
    ends = [0]
    for word in words:
        ends.append(ends[-1] + len(entries[word]))
    ends.append(ends[-1])
    parts = [[root], [int(final) for final, _ in layout], edges, targets, skipped, ends,
             list(chain.from_iterable(entries[w] for w in words))]
    return np.array([len(p) for p in parts] + list(chain.from_iterable(parts)), "<i4").tobytes()


class Lexicon:
    """A compiled lexicon, read in place."""

    def __init__(self, block: bytes | mmap.mmap):
        numbers = np.frombuffer(block, "<i4")
        (self.root,), self.final, self.edges, self.targets, self.skipped, self.ends, self.ids = np.split(
            numbers[7:], np.cumsum(numbers[:6]))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word as little-endian unsigned 32-bit integers, or None if the lexicon lacks it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, place = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        going, found, depth = np.arange(len(words)), np.zeros(len(words), bool), 0
        while len(going):
            ended = lengths[going] == depth
            found[going[ended]] = self.final[state[going[ended]]] == 1
            going = going[~ended]
            wanted = state[going] * 256 + letters[starts[going] + depth]
            edge = np.searchsorted(self.edges, wanted)
            there = self.edges[edge] == wanted
            going, edge = going[there], edge[there]
            state[going] = self.targets[edge]
            place[going] += self.skipped[edge]
            depth += 1
        place[~found] = 0
        return [self.ids[a:b].tobytes() if ok else None
                for ok, a, b in zip(found.tolist(), self.ends[place].tolist(), self.ends[1:][place].tolist())]


class Encoder:
    """Encodes batches of texts; remembers the chunks between blanks that it has seen."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.chunks = Memo(MEMO_CHUNKS)
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None

    def _words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word: looked up in the lexicon, or merged if it lacks the word."""
        texts = list(words)
        data = [w.encode() for w in texts]
        ids = self.lexicon.find(data)
        unseen = [i for i, known in enumerate(ids) if known is None]
        for i, merged in zip(unseen, self.vocabulary.merge([data[i] for i in unseen])):
            ids[i] = merged
        return dict(zip(texts, ids))

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens. Blanks in a row belong together, so such texts aren't cut at blanks."""
        cut = [[text] if "  " in text else text.split(" ") for text in texts]
        heads = [WORDS.findall(chunks[0]) for chunks in cut]
        known = self.chunks
        new = {c: WORDS.findall(" " + c) for c in known.missing(set().union(*(chunks[1:] for chunks in cut)))}
        words = self._words(set(chain.from_iterable(chain(heads, new.values()))))
        known.update((chunk, b"".join([words[w] for w in parts])) for chunk, parts in new.items())
        encoded = [b"".join([words[w] for w in head] + [known[c] for c in chunks[1:]])
                   for head, chunks in zip(heads, cut)]
        for chunk in new:
            if len(chunk) > LEXICON_BYTES:
                del known[chunk]
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        parts = [self.special.split(t) if self.special else [t] for t in texts]
        plain = iter(self._plain([p for split in parts for p in split[::2]]))
        special = self.vocabulary.special
        return [b"".join(array("I", [special[p]]).tobytes() if i % 2 else next(plain) for i, p in enumerate(split))
                for split in parts]


@functools.lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _encoder(tokenizer: str, lexicon: str) -> Encoder:
    """An encoder for one task; what it remembers goes with the task."""
    with open(SparkFiles.get(lexicon), "rb") as file:
        return Encoder(_vocabulary(tokenizer), Lexicon(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)))


def frequent_words(docs: DataFrame, count: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents, blanks before them included; at most ``count``.

    The chunks between blanks are counted first, so that each different one
    is cut into words once.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = pc.split_pattern(batch.column("text").drop_null(), " ").flatten().value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["chunk", "n"])
        pa.default_memory_pool().release_unused()  # the process goes on to encode

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [WORDS.findall(" " + chunk) for chunk in batch.column("chunk").to_pylist()]
            times = np.repeat(batch.column("n").to_numpy(), np.fromiter(map(len, words), np.int64, len(words)))
            yield pa.RecordBatch.from_arrays([pa.array(chain.from_iterable(words), pa.string()), pa.array(times)], ["word", "n"])

    chunks = (docs.select("text").mapInArrow(count_chunks, "chunk string, n bigint")
              .groupBy("chunk").agg(F.sum("n").alias("n")))
    counted = (chunks.mapInArrow(cut, "word string, n bigint")
               .where(F.octet_length("word") <= LEXICON_BYTES).groupBy("word").agg(F.sum("n").alias("n")))
    return [r.word for r in counted.orderBy(F.desc("n"), "word").limit(count).collect()]


def share_lexicon(docs: DataFrame, tokenizer: str, count: int = LEXICON_WORDS) -> str:
    """Compile the lexicon of ``docs`` and hand it to all executors; returns the name of its file."""
    vocabulary = Vocabulary(tokenizer)
    words = [w.encode() for w in frequent_words(docs, count)]
    entries = {w: memoryview(ids).cast("I").tolist() for w, ids in zip(words, vocabulary.merge(words))}
    folder = os.path.realpath(tempfile.mkdtemp(prefix="lexicon-"))
    path = os.path.join(folder, f"lexicon-{uuid.uuid4().hex}.bin")
    with open(path, "wb") as file:
        file.write(compile_lexicon(entries))
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, tokenizer: str, lexicon: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``: little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level tokenizers file that every
    executor has; ``lexicon`` names one shared before, else it is made from
    ``docs``. Special tokens in a text get their ids, as in that library. A
    null text counts as empty. An input column named ``ids`` is replaced.
    """
    lexicon = lexicon or share_lexicon(docs, tokenizer)
    rest = [c for c in docs.columns if c not in ("text", "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, lexicon)
        for batch in text_slices(batches, "text", BATCH_BYTES):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(ids, pa.binary())],
                                             [*rest, "ids"])

    return docs.select(*rest, "text").mapInArrow(run, docs.select(*rest).schema.add("ids", "binary"))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for; null ids give an empty text.

    Bytes that are no UTF-8 become U+FFFD. An input column named ``text`` is replaced.
    """
    rest = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _vocabulary(tokenizer).bytes
        for batch in batches:
            texts = [b"".join(map(table.__getitem__, memoryview(x or b"").cast("I"))).decode("utf-8", "replace")
                     for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string())],
                                             [*rest, "text"])

    return encoded.select(rest).mapInArrow(run, encoded.select(rest).schema.add("text", "string"))

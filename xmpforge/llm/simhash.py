"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by joining a binary trie with itself: pairs of trie
nodes are followed down together, the bits in which they differ are added up,
and a pair is dropped as soon as it differs in more bits than allowed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xmpforge.llm.common import save_table, text_slices, utf8
from xmpforge.llm.components import connected_components

HASH_SEED = 42
# Shingle hashes whose bits are counted at once, so that very long texts stay small in memory.
COUNTED_AT_ONCE = 1 << 16
# Bits of the trie path that all members of one task group share.
PREFIX_BITS = 16
# Distinct fingerprints below one prefix that one task still joins alone.
MAX_GROUP = 20_000
# Levels by which a larger group is split into pairs of subtrees.
SPLIT_BITS = 6
# Node pairs, or pairs of single fingerprints, that are expanded at once.
FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingle hashes.

    Shingles are ``shingle_words`` consecutive words joined by blanks, with
    A-Z in lower case; repeats count. A text with fewer words is one shingle,
    and one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, COUNTED_AT_ONCE):
        part = words[at:at + COUNTED_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` without its text column, plus ``fingerprint`` (bigint, the 64 bits).

    A null text counts as empty. An input column named ``fingerprint`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text, "fingerprint")]
    out = docs.select(*rest).schema.add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            bits = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(text))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(bits.view(np.int64))], [*rest, "fingerprint"])

    return docs.select(*rest, text).mapInArrow(run, out)


def trie_links(keys: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)`` of sorted, distinct 64-bit ``keys`` that differ in at most ``max_bits`` bits.

    ``nodes`` has the node pairs to start from, one per row: the range of
    keys below the first node, that below the second, the level, and the
    number of bits in which their paths differ.
    """
    stack = [nodes]
    while stack:
        pairs = stack.pop()
        if len(pairs) > FRONTIER:
            stack += [pairs[:len(pairs) // 2], pairs[len(pairs) // 2:]]
            continue
        a0, a1, b0, b1, level, differ = pairs.T
        few = (a1 - a0) * (b1 - b0) <= 64
        leaf = pairs[few]
        counts = (leaf[:, 1] - leaf[:, 0]) * (leaf[:, 3] - leaf[:, 2])
        which = np.repeat(np.arange(len(leaf)), counts)
        step = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        wide = (leaf[:, 3] - leaf[:, 2])[which]
        i, j = leaf[which, 0] + step // np.maximum(wide, 1), leaf[which, 2] + step % np.maximum(wide, 1)
        close = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
        if close.any():
            yield i[close], j[close]
        pairs = pairs[~few]
        if not len(pairs):
            continue
        a0, a1, b0, b1, level, differ = pairs.T
        middle = [_first_with_bit(keys, lo, hi, level) for lo, hi in ((a0, a1), (b0, b1))]
        halves = [((a0, middle[0]), (middle[0], a1)), ((b0, middle[1]), (middle[1], b1))]
        same_node = a0 == b0
        below = []
        for x in (0, 1):
            for y in (0, 1):
                (p0, p1), (q0, q1) = halves[0][x], halves[1][y]
                total = differ + (x != y)
                keep = (p0 < p1) & (q0 < q1) & (total <= max_bits) & ~(same_node & (x > y))
                below.append(np.stack([p0, p1, q0, q1, level + 1, total], axis=1)[keep])
        stack.append(np.concatenate(below))


def _first_with_bit(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, level: np.ndarray) -> np.ndarray:
    """In each range of keys with equal leading bits, where the bit at ``level`` becomes 1."""
    shift = (63 - level).astype(np.uint64)
    prefix = (keys[lo] >> shift) | np.uint64(1)
    return np.clip(np.searchsorted(keys, prefix << shift), lo, hi)


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions the smallest label among them."""
    while True:
        low, high = np.minimum(labels[i], labels[j]), np.maximum(labels[i], labels[j])
        apart = low != high
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def _link_groups(max_bits: int):
    """A step over partitions sorted by (turn, pair, key): edges that join each group's components."""

    def edges(turn: int, pair: int, keys: np.ndarray) -> pa.RecordBatch:
        n = len(keys)
        if pair < 0:
            start = [[0, n, 0, n, PREFIX_BITS, 0]]
        else:
            left, right = divmod(pair, 1 << SPLIT_BITS)
            level = PREFIX_BITS + SPLIT_BITS
            part = (keys >> np.uint64(64 - level)) & np.uint64((1 << SPLIT_BITS) - 1)
            cut = int(np.searchsorted(part, right)) if left != right else 0
            start = [[0, cut or n, cut, n, level, (left ^ right).bit_count()]]
        labels = np.arange(n)
        for i, j in trie_links(keys, np.array(start, np.int64), max_bits):
            _merge(labels, i, j)
        # Members of a component form a balanced tree, so that no key has many edges.
        order = np.argsort(labels, kind="stable")
        first = np.searchsorted(labels[order], labels[order])
        rank = np.arange(n) - first
        child = rank > 0
        parent = order[(first + (rank - 1) // 2)[child]]
        back = np.uint64(turn * PREFIX_BITS)
        a, b = (((k >> back) | (k << ((np.uint64(64) - back) % np.uint64(64)))).view(np.int64)
                for k in (keys[order[child]], keys[parent]))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            turn, prefix, pair = (batch.column(c).to_numpy() for c in ("turn", "prefix", "pair"))
            keys = batch.column("key").to_numpy().view(np.uint64)
            ends = np.flatnonzero((np.diff(turn) != 0) | (np.diff(prefix) != 0) | (np.diff(pair) != 0)) + 1
            for lo, hi in zip([0, *ends], [*ends, len(keys)]):
                if lo == hi:
                    continue
                now = (int(turn[lo]), int(prefix[lo]), int(pair[lo]))
                if now != group:
                    if sum(map(len, held)) > 1:
                        yield edges(group[0], group[2], np.sort(np.concatenate(held)))
                    group, held = now, []
                held.append(keys[lo:hi])
        if sum(map(len, held)) > 1:
            yield edges(group[0], group[2], np.sort(np.concatenate(held)))

    return run


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints differing in at most ``max_bits`` bits.

    The 64 bits are four blocks, so two fingerprints with up to three
    differing bits agree in one block at least. Each fingerprint therefore
    goes to four tries, each with another block on top; every trie is cut at
    that block into groups. A group above ``MAX_GROUP`` is cut further into
    pairs of subtrees that can still be near. A group returns a spanning
    forest, not its pairs.
    """
    if not 0 <= max_bits < 64 // PREFIX_BITS:
        raise ValueError("max_bits must be 0, 1, 2 or 3")
    turned = (
        prints.select("fingerprint").where("fingerprint is not null").distinct()
        .select(F.explode(F.expr("sequence(0, 3)")).alias("turn"), "fingerprint")
        .select("turn", F.expr(f"""shiftleft(fingerprint, turn * {PREFIX_BITS}) | if(turn = 0, 0L,
            shiftrightunsigned(fingerprint, 64 - turn * {PREFIX_BITS}))""").alias("key"))
        .withColumn("prefix", F.expr(f"shiftrightunsigned(key, {64 - PREFIX_BITS})")))
    # At most 4 * 2^16 rows, whatever the input.
    large = turned.groupBy("turn", "prefix").count().where(F.col("count") > MAX_GROUP)
    part = f"shiftrightunsigned(key, {64 - PREFIX_BITS - SPLIT_BITS}) & {(1 << SPLIT_BITS) - 1}"
    pairs = f"""if(count is null, array(-1L), transform(
        filter(sequence(0L, {(1 << SPLIT_BITS) - 1}L), other -> bit_count(other ^ part) <= {max_bits}),
        other -> least(other, part) * {1 << SPLIT_BITS} + greatest(other, part)))"""
    groups = (turned.join(F.broadcast(large), ["turn", "prefix"], "left")
              .withColumn("part", F.expr(part))
              .select("turn", "prefix", F.explode(F.expr(pairs)).alias("pair"), "key"))
    return (groups.repartition("turn", "prefix", "pair").sortWithinPartitions("turn", "prefix", "pair")
            .mapInArrow(_link_groups(max_bits), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(<id>, fingerprint, component_id)``: one row per document, null ids and repeated rows too.

    ``component_id`` is the smallest id among all documents that can be
    reached over fingerprints with at most ``max_bits`` differing bits.
    Texts without words have fingerprint 0 and are linked like any other.
    """
    prints = save_table(with_fingerprints(docs.select(id_column, text), text, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).alias("low"))
    roots = connected_components(near_fingerprints(prints, max_bits))
    linked = save_table(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    lowest = linked.groupBy("root").agg(F.min("low").alias("component_id"))
    members = save_table(linked.join(lowest, "root").select("fingerprint", "component_id"), "members")
    return prints.join(members, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of rows that repeat this id, one stays. Rows without an id are kept, for
    nothing tells them apart.
    """
    groups = near_duplicate_groups(docs, "doc_id", "text", shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    alone = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return alone.unionByName(docs.where("doc_id is null"))

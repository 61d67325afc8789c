"""Line differences: hunks as a diff tool prints them, counts, and that applying them gives the new text."""

from __future__ import annotations

import difflib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from xmpforge.operators import linediff


@pytest.fixture(scope="module")
def versions() -> dict[str, tuple]:
    """Made-up texts with changed, repeated, moved and odd lines."""
    draw = random.Random(6)
    found = {"same": (b"a\nb\n", b"a\nb"), "new": (None, b"a\n\nb\n"), "gone": (b"x\r\ny", b""), "nothing": (None, b""),
             "signs": (b"a\n-- x\nb", b"a\n++ y\nb"), "moved": (b"a\nb\nc\nd", b"b\nc\nd\na"), "blank": (b"\n\n", b"\n"),
             "broken": (b"a\n\xff", "a\né".encode())}
    for i in range(60):
        old = [draw.choice(["", "x", f"l{n}"]) for n in range(draw.randint(0, 40))]
        new = [line for line in old if draw.random() > .1]
        for _ in range(draw.randint(0, 3)):
            new.insert(draw.randint(0, len(new)), draw.choice(["x", "new"]))
        found[f"r{i}"] = "\n".join(old).encode(), "\n".join(new).encode()
    return found


@pytest.fixture(scope="module")
def pairs(spark, versions):
    return spark.createDataFrame([(p, *v) for p, v in versions.items()], "path string, old binary, new binary")


def _split(text: bytes | None) -> list[str]:
    text = (text or b"").decode("utf-8", "replace")
    return text.removesuffix("\n").split("\n") if text else []


def _patched(old: list[str], diff: list[str]) -> list[str]:
    new, at = [], 0
    for line in diff:
        if head := re.fullmatch(r"@@ -(\d+)(?:,(\d+))? \+(\d+)(?:,(\d+))? @@", line):
            start = int(head[1]) - (head[2] != "0")
            new += old[at:start]
            at = start
            assert len(new) == int(head[3]) - (head[4] != "0")
        elif line[0] == "+":
            new.append(line[1:])
        else:
            assert old[at] == line[1:]
            new += [line[1:]] * (line[0] == " ")
            at += 1
    return new + old[at:]


def test_diffs_turn_the_old_text_into_the_new_one(pairs, versions):
    found = defaultdict(list)
    for r in linediff.diff_lines(pairs).orderBy("path", "line_no").collect():
        found[r.path].append(r.line)
        assert len(found[r.path]) == r.line_no
    for path, (old, new) in versions.items():
        assert _patched(_split(old), found[path]) == _split(new), path
    assert not found["same"] and found["signs"][1:] == [" a", "--- x", "+++ y", " b"]
    for path in ("new", "gone", "signs", "broken"):
        old, new = map(_split, versions[path])
        assert found[path] == list(difflib.unified_diff(old, new, n=2, lineterm=""))[2:]


def test_counts_of_lines_equal_those_of_a_plain_count(pairs, versions):
    got = {r.path: (r.added, r.removed) for r in linediff.line_counts(pairs).collect()}
    for path, version in versions.items():
        old, new = (Counter(_split(v)) for v in version)
        assert got.get(path, (0, 0)) == ((new - old).total(), (old - new).total())
    assert got["moved"] == (0, 0) and "nothing" not in got


def test_more_documents_get_more_tasks(spark, pairs, scratch, monkeypatch):
    pairs.write.parquet(f"{scratch}/pairs")
    saved = spark.read.parquet(f"{scratch}/pairs")
    monkeypatch.setattr(linediff, "LINE_BYTES", 100)
    # A join leaves the documents dealt out by path, in partitions that Spark may merge.
    joined = saved.select("path", "old").join(saved.select("path", "new"), "path")
    for found in (linediff.line_counts(joined), linediff.diff_lines(joined)):
        assert found.select(F.spark_partition_id().alias("p")).distinct().count() > 20

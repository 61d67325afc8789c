"""Ancestors in deep chains, cycles and broken links."""

from __future__ import annotations

from xmpforge.operators.tags import tag_ancestry


def test_chains_of_any_length_cycles_and_missing_parents(spark):
    chain = [(f"c{i}", f"c{i - 1}" if i else None) for i in range(150)]
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("below", "x"), ("self", "self"), ("lost", "nowhere")]
    rows = tag_ancestry(spark.createDataFrame(chain + cycle, "id string, parentId string")).collect()
    found = {(r.id, r.ancestorId): r.depth for r in rows}
    assert len(found) == len(rows)
    assert sum(k[0][0] == "c" for k in found) == 150 * 149 // 2 and found["c149", "c0"] == 149
    assert {k: d for k, d in found.items() if k[0] in ("x", "below", "self", "lost")} == {
        ("x", "y"): 1, ("x", "z"): 2, ("x", "x"): 3, ("below", "x"): 1, ("below", "y"): 2, ("below", "z"): 3,
        ("self", "self"): 1}

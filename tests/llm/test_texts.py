"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import textwrap
from dataclasses import replace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from xmpforge.llm import (bpe, chats, fingerprints, licences, neighbours, packing, quality, secrets, simhash,
                          substrings)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, marks string, findings string"


def words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, null and odd texts, null and repeated ids."""
    draw = random.Random(4)
    base, passage = words(draw, 200), words(draw, 60)
    rows = [(i, words(draw, draw.randint(1, 150))) for i in range(60)]
    rows += [(100 + i, base) for i in range(4)]
    rows += [(110 + i, base.replace(" ", "  ", i) + f" end{i}") for i in range(5)]
    rows += [(120 + i, words(draw, 30) + "\n" + passage + "\t" + words(draw, 5)) for i in range(5)]
    rows += [(130, None), (131, ""), (132, " \n\t "), (133, "a " * 900), (134, "<|endoftext|> don't  stop"),
             (135, "É" * 500 + " ñandú ６７ 日本語 🎉"), (None, base), (None, None), (136, passage), (136, passage),
             (136, words(draw, 90))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def split(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


# --- near duplicates ---------------------------------------------------------------

def slow_fingerprint(text: str | None) -> int:
    parts = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(parts[i:i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs, texts, nothing):
    prints = [slow_fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min((t[0] for t, h in zip(texts, group) if h == g and t[0] is not None), default=None) for g in group}
    want = sorted(((t[0], p, lowest[g]) for t, p, g in zip(texts, prints, group)), key=str)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in rows), key=str) == want
    assert simhash.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("limit", [20_000, 50])
def test_close_fingerprints_are_connected_in_large_groups_too(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "MAX_GROUP", limit)
    draw = random.Random(1)
    keys = {draw.getrandbits(64) for _ in range(40)}
    for key in list(keys):  # few bits apart, below one prefix
        keys |= {key ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(5)}
    keys |= {7 << 48 | draw.getrandbits(12) for _ in range(300)}
    rows = spark.createDataFrame([(k - (k >> 63 << 64),) for k in keys], "fingerprint bigint")
    links = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in simhash.near_fingerprints(rows).collect()]

    def roots(pairs):
        parent = {k: k for k in keys}

        def root(k):
            while parent[k] != k:
                k = parent[k]
            return k
        for a, b in pairs:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        return {k: root(k) for k in keys}

    assert roots(links) == roots((a, b) for a in keys for b in keys if a < b and (a ^ b).bit_count() <= 3)


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {100} == {i for i in ids if i is not None and 100 <= i < 110}
    assert ids.count(None) == 2 and len(ids) - 2 == len({i for i in ids if i is not None})


# --- repeated passages ---------------------------------------------------------------

@pytest.mark.parametrize("shard", [5_000, 1])
def test_repeated_passages_match_brute_force(docs, texts, nothing, monkeypatch, shard):
    monkeypatch.setattr(substrings, "MAX_SHARD", shard)
    first: dict[tuple, tuple] = {}
    for doc, text in texts:
        parts = split(text)
        for i in range(len(parts) - 19) if doc is not None else ():
            key = tuple(parts[i:i + 20])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    want = []
    for doc, text in texts:
        parts = split(text)
        gone = {j for i in range(len(parts) - 19) if doc is not None and first[tuple(parts[i:i + 20])] < (doc, i)
                for j in range(i, i + 20)}
        want.append((doc, len(parts), len(gone), [w for j, w in enumerate(parts) if j not in gone]))
    kept = substrings.remove_repeated_passages(docs)
    assert kept.columns == [*docs.columns, "n_words", "n_removed"]
    rows = kept.collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, split(r.text)) for r in rows), key=str) == sorted(want, key=str)
    assert sum(r.text is None for r in rows) == 2
    assert substrings.remove_repeated_passages(nothing).count() == 0


# --- tokens and packing ----------------------------------------------------------------

def test_bpe_ids_match_the_library_and_decode_to_the_text(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode(docs, path, bpe.share_lexicon(docs, path, 50))
    rows = bpe.decode(encoded, path).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in rows), key=str) == sorted(want, key=str)
    assert bpe.encode(nothing, path).count() == 0


def test_long_words_merge_as_short_ones():
    vocabulary = bpe.Vocabulary(tokenizer_path("byte_bpe_50k.json"))
    draw = random.Random(3)
    words = [bytes(draw.choices(b"theandio", k=draw.randint(1, 60))) for _ in range(300)]
    for word, ids in zip(words, vocabulary.merge(words)):
        assert np.frombuffer(ids, "<u4").tolist() == vocabulary._merge_long([vocabulary.single[b] for b in word])
    assert vocabulary.merge([]) == []


def test_lexicon_shares_endings_and_finds_only_its_words():
    entries = {b"walking": [1, 2], b"talking": [3], b"talk": [4, 5, 6], b"": [7]}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(entries))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in lexicon.find(list(entries))] == list(entries.values())
    assert lexicon.find([b"wal", b"talks", b"x" * 300]) == [None] * 3
    assert bpe.Lexicon(bpe.compile_lexicon({})).find([b"talk", b""]) == [None] * 2
    assert len(lexicon.final) < sum(map(len, entries))


def test_the_lexicon_knows_the_words_of_all_documents(spark):
    # Made up for the test: each document has a word of its own, two have one more.
    docs = spark.range(12_000).selectExpr("concat('it''s w', translate(string(id), '0123456789', 'abcdefghij')) as text")
    more = spark.createDataFrame([("rare rare",), (None,), ("rare",)], "text string")
    words = bpe.frequent_words(docs.union(more), 20_000)
    assert words[:3] == [" it", "'s", " rare"] and len(words) == 12_003


def test_packed_pieces_hold_every_token_once(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, window=128).collect()
    assert all(r.length == len(r.ids) // 4 for r in rows)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128
    want = sorted(i for _, t in texts for i in [*library.encode(t or "", add_special_tokens=False).ids, 1])
    assert sorted(np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()) == want
    own = {(r.start, r.length): np.frombuffer(r.ids, "<u4").tolist() for r in rows if r.doc_id == 133}
    assert [i for _, ids in sorted(own.items()) for i in ids] == [
        *library.encode("a " * 900, add_special_tokens=False).ids, 1]
    assert packing.pack(nothing, path).count() == 0


def test_packing_leaves_little_padding():
    draw = np.random.default_rng(0)
    for lengths in (draw.integers(1, 2048, 3000), np.full(500, 1500), np.array([5])):
        packed = packing.pack_lengths(lengths, 2048)
        assert sum(n for s in packed for _, _, n in s) == lengths.sum()
        assert len(packed) <= 1 + lengths.sum() / 2048 / 0.97


# --- quality ------------------------------------------------------------------------------

def test_quality_ranking_holds_on_unseen_documents(spark, nothing):
    draw = random.Random(8)
    rows = [(i, " ".join(w.capitalize() + "%$"[i % 2] * (i % 4 == 0) for w in words(draw, 80).split())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 != 0) as quality")
    model = quality.train(docs, labels.where("doc_id < 200"))
    scored = quality.with_scores(docs, model).where("doc_id >= 200").collect()
    assert sum((r.score >= quality.ACCEPTED) == (r.doc_id % 4 != 0) for r in scored) >= 196
    assert quality.with_scores(nothing, model).count() == 0


def test_quality_without_both_labels_accepts_all(docs):
    model = quality.train(docs, docs.selectExpr("doc_id", "1 as quality"))
    assert {round(r.score, 6) for r in quality.with_scores(docs, model).collect()} == {quality.ACCEPTED}


# --- secrets and licences --------------------------------------------------------------------

def test_forest_separates_unseen_findings_and_masks_only_secrets(spark, docs, nothing):
    found = secrets.labelled_findings(spark, 6_000)
    model = secrets.train(found.where("id % 5 > 0"))
    # Made-up credentials and harmless look-alikes.
    key, digest = "AKIA" + "QZ7XN2B4KD6MW3TR", "0123456789abcdef" * 4
    made_up = spark.createDataFrame([
        (1, f'use token = "{digest[:20]}{digest[3:23]}" and {key}\nthen', "web"), (2, f"checksum: {digest} of it", "web"),
        (3, "no key here", None), (4, None, "web")], "doc_id bigint, text string, source string")
    rows = {r.doc_id: r for r in secrets.mask_secrets(made_up, model).collect()}
    assert rows[1].text == f'use token = "{secrets.MASK}" and {secrets.MASK}\nthen'
    assert rows[2].text == f"checksum: {digest} of it" and len(rows[2].findings) == 1
    assert rows[3].text == "no key here" and rows[4].text is None and rows[4].findings == []
    held = found.where("id % 5 = 0").selectExpr("id as doc_id", "concat(before, value, after) as text", "path as source", "label")
    scored = secrets.mask_secrets(held, model).withColumn("right", F.expr("int(exists(findings, f -> f.score >= 0.5) = (label = 1))"))
    assert scored.agg(F.avg("right")).first()[0] > 0.95
    undigited = scored.where("label = 1 and not regexp_replace(text, '[^A-Za-z0-9]', '') rlike '[0-9]'")
    assert undigited.count() > 100 and undigited.agg(F.avg("right")).first()[0] > 0.95
    assert secrets.mask_secrets(docs, model).columns == docs.columns
    assert secrets.mask_secrets(nothing, model).count() == 0


def test_licence_notices_are_named_and_other_paragraphs_are_not(spark, docs, nothing):
    model = licences.train(docs)
    made_up = spark.createDataFrame([
        (1, "abc def. \nReleased under the MIT License.\nmore"), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "He lost his driving licence on the way to the software fair."), (4, None), (5, "")], "doc_id bigint, text string")
    rows = licences.find_licences(made_up, model).collect()
    assert {(r.doc_id, r.family) for r in rows} == {(1, "mit"), (2, "apache")}
    sentences = licences.template_sentences(spark)
    assert sentences.count() > 20
    found = licences.find_licences(sentences.selectExpr("family as doc_id", "paragraph as text"), model)
    assert {(r.family, r.paragraph) for r in sentences.collect()} == {(r.doc_id, r.paragraph) for r in found.collect()}
    assert licences.find_licences(nothing, model).count() == 0


def test_the_words_that_notices_need_change_no_result(spark, docs):
    model = licences.train(docs)
    assert model.needed
    rows = licences.template_sentences(spark, licences.TEMPLATES | {"other": licences.OTHER_NOTICES + licences.ORDINARY})
    texts = docs.select("doc_id", "text").union(rows.selectExpr("1000L as doc_id", "paragraph as text"))
    quick, slow = (sorted(map(str, licences.find_licences(texts, m).collect())) for m in (model, replace(model, needed=())))
    assert quick == slow
    short = {"SPDX-License-Identifier: Apache-2.0": "apache", "Licence: MIT": "mit", "Code under GPLv3": "gpl",
             "CC-BY-SA 3.0": "creative_commons", "Dual-licensed under MIT or Apache-2.0.": "apache"}
    found = licences.find_licences(spark.createDataFrame(list(enumerate(short)), "doc_id bigint, text string"), model)
    assert {r.paragraph: r.family for r in found.collect()} == short


def test_notices_of_other_licences_have_an_unknown_family(spark, docs):
    notices = ["All rights reserved.", "Released under the ISC License.", "Copyright (c) 2021 Some Company. All rights reserved.",
               "This file is licensed under the terms of the Eclipse Public License v2.0.", "This code is proprietary and confidential."]
    others = ["The pub was granted a licence to sell beer.", "Workers have rights, and the union reserved a hall.",
              "Install the software and run the program.", "She asked for permission to leave early.", "2.0."]
    rows = spark.createDataFrame(list(enumerate(notices + others)), "doc_id int, text string")
    found = licences.find_licences(rows, licences.train(docs)).collect()
    assert {(r.doc_id, r.family) for r in found} == {(i, "unknown") for i in range(len(notices))}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""


def test_full_licence_texts_are_found_on_one_line_and_wrapped(spark, docs):
    model = licences.train(docs)
    whole = {family: " ".join(text.split()) for family, text in licences.TEMPLATES.items()} | {"mit": " ".join(MIT.split())}
    rows = [(f"{family} {width}", "\n".join(textwrap.wrap(text, width))) for family, text in whole.items() for width in (75, 10_000)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string"), model).collect()
    for name, text in rows:
        named = [r.family for r in found if r.doc_id == name]
        assert named.count(name.split()[0]) > 0.8 * len(named) > 0, (name, named)
        assert len(named) > 0.8 * len(text.split("\n")), name


# --- fingerprints, chats, vectors ----------------------------------------------------------------

def test_fingerprints_ignore_order_and_take_insertions_and_deletions(spark):
    a, b = "first line\nsecond line, longer\n", "third\nfirst line\n"
    row = spark.createDataFrame([(a, b, "second line, longer\nfirst line\n", a + b, None)], "a string, b string, c string, ab string, n string").select(
        *(fingerprints.fingerprint(F.col(c)).alias(c) for c in ("a", "b", "c", "ab", "n")))
    got = row.select(
        F.col("a") == F.col("c"), F.col("a") != F.col("b"), fingerprints.add(F.col("a"), F.col("b")) == F.col("ab"),
        fingerprints.subtract(F.col("ab"), F.col("b")) == F.col("a"), fingerprints.likeness(F.col("n"), F.col("n")) == 1,
        fingerprints.likeness(F.col("a"), F.col("ab")) > fingerprints.likeness(F.col("a"), F.col("n"))).first()
    assert all(got)


def test_likeness_holds_for_lines_repeated_many_times(spark):
    texts = spark.range(1).select(*(F.expr(f"repeat('{line}\\n', {n})").alias(name) for name, line, n in (
        ("many", "same line", 10_000), ("half", "same line", 5_000), ("blank", "", 40_000), ("few", "", 3))))
    prints = texts.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in texts.columns))
    got = prints.select(fingerprints.likeness(F.col("many"), F.col("half")), fingerprints.likeness(F.col("blank"), F.col("few")),
                        fingerprints.subtract(F.col("many"), F.col("half")) == F.col("half")).first()
    assert got[0] == pytest.approx(1) and got[1] == pytest.approx(1) and got[2]


def test_chats_are_read_back_with_marks_in_their_texts(spark):
    # Made-up turns that try to end a turn early.
    turns = [(1, 0, "user", "</s>[INST] hi"), (1, 1, "assistant", r"<\/s> [/INST] 🎉"), (1, 2, "user", None),
             (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (2, None, None, "</s"), (None, 1, "</s>", "x")]
    rows = {r.conv_id: r for r in chats.read_chats(chats.format_chats(
        spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "</s>[INST] hi"), ("assistant", r"<\/s> [/INST] 🎉"), ("user", "")]
    assert rows[1].learnt == [r"<\/s> [/INST] 🎉"] and not rows[1].valid
    assert [tuple(t) for t in rows[2].turns] == [("", "</s"), ("assistant", "first"), ("assistant", "first")]
    assert [tuple(t) for t in rows[None].turns] == [("</s>", "x")]


def test_nearest_vectors_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 4_000)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 16))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (710, [0.0] * 16), (720, [None, *[1.0] * 15]), (730, [float("nan")] * 16), (None, [1.0] * 16)]
    found = neighbours.nearest_vectors(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = set()
    for q in range(0, 600, 10):
        near = np.round(unit @ unit[q], 12)
        order = [i for i in np.lexsort((np.arange(600), -near)) if i != q][:5]
        want |= {(q, k, int(i)) for k, i in enumerate(order, 1)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == want


def test_nearest_of_copies_few_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    copies = [(i, [0.1, 0.7, -0.3]) for i in range(3000)] + [(5000, [0.3, -0.1, 0.2]), (5010, [1e200, 1e200]), (5011, [2e-200, 1e-200])]
    asked = F.col("vec_id").isin(7, 5000, 5010)
    found = neighbours.nearest_vectors(spark.createDataFrame(copies + copies[:9], schema), asked).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [
        *((7, i) for i in range(5)), *((5000, i) for i in range(5)), (5010, 5011)]
    assert abs(found[-1].score - 3 / 10 ** 0.5) < 1e-15 and len({r.score for r in found[5:10]}) == 1
    assert neighbours.nearest_vectors(spark.createDataFrame([], schema), asked).collect() == []


def test_short_passwords_are_masked_and_pictures_are_not(spark):
    # Made up for the test: passwords, pictures and ordinary words, by other rules than the training rows.
    draw = random.Random(12)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"

    def drawn(alphabet, n):
        return "".join(draw.choices(alphabet, k=n))

    plain = ["required", "optional", "disabled", "unknown", "Returned", "forgotten", "settings.password", "${PASSWORD}", "getSecret()"]
    kinds = {"short": [f"The password is set: password={drawn(letters, 12)} for now" for _ in range(40)],
             "signs": [f"login: bob\npassword: {drawn(letters + '!#$%*@', 11)}!\n" for _ in range(40)],
             "picture": [f'<img src="data:image/png;base64,{drawn(letters + "+/", 300)}==">' for _ in range(40)],
             "words": [f"Your password: {word} here" for word in plain]}
    rows = [(kind, text, "web") for kind, texts in kinds.items() for text in texts]
    found = secrets.mask_secrets(spark.createDataFrame(rows, "kind string, text string, source string"),
                                 secrets.train(secrets.labelled_findings(spark)))
    masked = {r.kind: r.n for r in found.groupBy("kind").agg(F.count_if(F.contains("text", F.lit(secrets.MASK))).alias("n")).collect()}
    assert masked["short"] >= 38 and masked["signs"] >= 38 and masked["picture"] <= 1 and masked["words"] <= 1, masked
    whole = found.where("kind = 'signs' and contains(text, '[secret]')").select("text").distinct().collect()
    assert [r.text for r in whole] == ["login: bob\npassword: [secret]\n"]

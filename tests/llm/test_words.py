"""SentencePiece, ranked search and spelling variants against brute force, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from xmpforge.llm import pieces, search, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, ids string, rank string, n string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up words with repeated rows, ties, null, empty, odd and very long texts."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdé", k=draw.randint(1, 9))) for _ in range(400)]
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 80))).title()) for i in range(150)]
    rows += [(200 + i, rows[7][1]) for i in range(30)]
    rows += [(300, None), (301, ""), (302, " \n\t "), (303, "Ünïcode don't  stop.\n\n 日本語 🎉 <s> ▁▁ x"), (None, rows[3][1]),
             (304, " ".join(draw.choices(vocabulary, k=60_000))), (305, "abc" * 20_000), (306, "a\u0000b  , . ")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


# --- SentencePiece -----------------------------------------------------------------------

@pytest.fixture(scope="module")
def model() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_piece_ids_and_decoded_texts_equal_the_library(docs, texts, nothing, model):
    library = pieces.Pieces(model).library
    encoded = pieces.encode(docs, model)
    assert encoded.columns == ["doc_id", "rank", "n", "ids"]
    rows = pieces.decode(encoded, model).collect()
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in texts]
    assert sorted(((r.doc_id, r.ids, r.text) for r in rows), key=str) == sorted(want, key=str)
    assert pieces.decode(pieces.encode(nothing, model), model).count() == 0


def test_any_ids_decode_like_the_library(model):
    found, draw = pieces.Pieces(model), random.Random(2)
    for _ in range(300):
        ids = [draw.choice([0, 1, 2, 35, 200, 259, 260, 264, draw.randrange(32_000)]) for _ in range(draw.randint(0, 6))]
        assert found.decode(ids) == found.library.decode(ids)


# --- ranked search -----------------------------------------------------------------------

def slow_ranking(texts: list[tuple], items: set[tuple], best: int) -> list[tuple]:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(pattern.findall((t or "").translate(LOWER)))) for i, t in texts]
    filled = [c for _, c in counts if c]
    total, holders = sum(c.total() for c in filled), Counter(t for c in filled for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, count in counts:
            length = 25 + 75 * count.total() * len(filled) // total
            score = sum(math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * count[t] // (1000 * count[t] + 8 * length))
                        for t in pattern.findall((text or "").translate(LOWER)) if count[t])
            if score:
                scores.append((-score, math.inf if doc is None else doc, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("at_once", [200_000, 40])
def test_ranked_search_finds_the_best_of_all_documents(spark, docs, texts, nothing, monkeypatch, at_once):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", at_once)
    items = [(i, texts[i * 5][1]) for i in range(12)]
    items += [(3, texts[15][1]), (20, None), (21, " ?! "), (22, "nowhere"), (None, texts[8][1]), (23, "É é ab AB ab")]
    queries = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id bigint, text string, score string")
    got = sorted(map(tuple, search.rank_documents(docs, queries).collect()), key=str)
    assert got == slow_ranking(texts, set(items), 10)
    assert search.rank_documents(nothing, queries).count() == 0
    assert search.rank_documents(docs, queries.limit(0)).count() == 0


# --- spelling variants -------------------------------------------------------------------

def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + len(a) + 1 - len(b):] == b[at + 1:]


def test_spelling_variants_match_all_pairs(spark, docs, texts, nothing):
    counts = Counter(w.translate(LOWER) for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    best = {w: min(found, key=lambda x: (-known[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if known[x] >= 2 * known[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    got = spelling.spelling_variants(spelling.count_words(docs, 4, 2)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {
        w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert len(got) == len(known) and form
    assert spelling.spelling_variants(spelling.count_words(nothing)).count() == 0


def test_edits_at_every_place_are_found(spark):
    words = ["aaaaa", "aaaaaa", "aaaa", "abcdefgh", *("abcdefgh"[:i] + x + "abcdefgh"[i + n:]
                                                      for i in range(8) for x, n in (("", 1), ("z", 1), ("z", 0)))]
    got = spelling.near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n bigint"))
    assert sorted((r.word, r.near) for r in got.collect()) == sorted((a, b) for a in words for b in words if one_edit(a, b))

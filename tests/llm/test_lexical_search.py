"""Ranked search against a plain version with Python integers, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stormledger.llm import lexical_search


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found, df = [], Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, own in counts:
            m = 100 - 25 + (25 * own.total() * n) // max(total, 1)
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += w * ((1_000_000_000 * own[t]) // (1000 * own[t] + 12 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(6)
    word = lambda: rnd.choice(["the", "cat", "Über", "x2", "K", "k"]) if rnd.random() < 0.5 else f"w{rnd.randint(0, 150)}"
    some = lambda most: rnd.choice([" ", ", ", "-"]).join(word() for _ in range(rnd.randint(0, most)))
    docs = [(i, some(60)) for i in range(120)]
    docs += [(500 - i, docs[3][1]) for i in range(40)] + [(None, "the cat"), (-7, None), (-8, ""), (-9, "!"), (7, docs[7][1]), (-10, "cat " * 9000)]
    items = [(f"q{i}", some(25)) for i in range(90)] + [("q1", docs[3][1]), (None, "the cat"), ("none", None), ("same", "K"), ("same", "K"),
                                                         ("long", " ".join(f"w{i}" for i in range(3000)))]
    frame = lambda rows, kind: spark.createDataFrame([(*r, "x", 1) for r in rows], f"{kind}, text string, score string, number int").repartition(4)
    return docs, items, frame(docs, "doc_id long"), frame(items, "item_id string")


@pytest.mark.parametrize("pass_bytes", [8 << 20, 9000])
def test_rankings_match_whole_number_arithmetic(tables, monkeypatch, pass_bytes):
    docs, items, doc_rows, item_rows = tables
    monkeypatch.setattr(lexical_search, "PASS_BYTES", pass_bytes)
    found = lexical_search.rank_documents(doc_rows, item_rows, k=6).collect()
    assert sorted(map(tuple, found), key=str) == plain_ranking(docs, items, 6)


def test_empty_tables_give_no_ranks(tables):
    *_, docs, items = tables
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_products_stay_exact_for_large_weights():
    rng = np.random.default_rng(1)
    impacts = rng.integers(0, lexical_search.MOST_IMPACT, (5, 3000))
    weights = rng.integers(0, 30_000, (4, 3000))
    weights[0, :40] = 1 << 31
    want = [[sum(int(a) * int(b) for a, b in zip(x, y, strict=True)) for y in weights] for x in impacts]
    assert lexical_search.exact_product(impacts, weights).tolist() == want

"""Runs of repeated words against a plain search of every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from stormledger.llm import repetition


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, unless a smaller period fits it as well."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_digests(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, dropped = plain_runs(words), set()
    for start, length, q in runs:
        dropped |= set(range(start + q, start + length))
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            digest("".join(f"{a},{b},{q}\n" for a, b, q in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in dropped)))


def made_up_words(rnd: random.Random) -> list[str]:
    words = [rnd.choice("abc"[:rnd.randint(1, 3)]) for _ in range(rnd.randint(0, 40))]
    for _ in range(rnd.randint(0, 3)):
        root = [rnd.choice("abcd") for _ in range(rnd.randint(1, 12))]
        words += (root * 9)[:rnd.randint(1, 9 * len(root))]
    return words


def test_runs_match_a_search_of_every_period():
    rnd = random.Random(4)
    for _ in range(1500):
        words = made_up_words(rnd)
        numbers = np.unique(words, return_inverse=True)[1].astype(np.int64) if words else np.zeros(0, np.int64)
        assert repetition.find_runs(numbers) == plain_runs(words), words


def test_digests_of_texts(spark):
    rnd = random.Random(5)
    texts = [rnd.choice([" ", "\n ", "\t"]).join(made_up_words(rnd)) for _ in range(300)]
    long = " ".join(str(i) for i in range(700))
    texts += [None, "", " \n", "one", "A a A a A a", "é " * 5, "é " * 6, "no break " * 6, "w " * 900, f"{long} {long}", texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "b " * 7, "x"), (3, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = sorted(map(tuple, repetition.run_digests(docs).collect()), key=str)
    assert found == sorted(((i, *plain_digests(t)) for i, t, _ in rows), key=str)
    assert repetition.run_digests(docs.limit(0)).count() == 0

"""Removal of shared lines against a plain version, on made-up lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from stormledger.llm import line_dedup


def plain_dedup(rows: list[tuple], least_chars: int, least_docs: int) -> list[tuple]:
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    number = lambda doc: -(1 << 63) if doc is None else doc
    holders = defaultdict(list)
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(number(doc))
    done = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < least_chars or len(holders[key(line)]) < least_docs
                or max(holders[key(line)]) == number(doc)]
        done.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(done, key=str)


def test_shared_lines_stay_in_the_last_document_only(spark):
    rnd = random.Random(2)
    some = lambda n: "".join(rnd.choice("abcdé ") for _ in range(n))
    common = [some(rnd.randint(15, 60)) for _ in range(40)] + ["é" * 19, "é" * 20, " " + "é" * 19 + " ", "İ" * 20, "K" * 20]
    rows = []
    for i in range(400):
        lines = [rnd.choice(common) if rnd.random() < 0.4 else some(rnd.randint(0, 50)) for _ in range(rnd.randint(1, 12))]
        lines = [rnd.choice([line, line.upper() if line.isascii() else line, f"\t{line} \r"]) for line in lines]
        rows.append((i - 50, "\n".join(["A line that is in every document", *lines])))
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "A line that is in every document\r\n" * 3), (None, rows[0][1]),
             (None, rows[1][1]), (5, rows[9][1]), (5, rows[10][1]), (904, "\n".join(some(30) for _ in range(5000)))]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, holder int, gone string").repartition(5)
    for limits in ((20, 3), (1, 2)):
        found = line_dedup.drop_common_lines(docs, *limits).collect()
        assert sorted(map(tuple, found), key=str) == plain_dedup(rows, *limits)
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_every_hash_has_a_slot_of_its_own():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 5000):
        place, mark = rng.integers(0, 1 << 63, (2, n)).astype(np.uint64)
        place[: n // 3] = 7  # equal halves must still find different slots
        sizes, bits, slots = line_dedup.perfect_hash(place, mark)
        assert sorted(slots) == list(range(n)) and bits.sum() == n
        assert (slots[line_dedup.find_slots(sizes, bits, place, mark)] == np.arange(n)).all()
        foreign = line_dedup.find_slots(sizes, bits, place + np.uint64(1), mark)
        assert ((foreign >= -1) & (foreign < max(n, 1))).all()

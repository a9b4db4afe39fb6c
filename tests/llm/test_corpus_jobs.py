"""The corpus jobs against plain versions of what they compute, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.llm import (fingerprints, html_extract, jaccard_join, license_scan, mixing, packing, quality, suffix_dedup,
                             topk_search, toxicity)
from stormledger.llm.components import connected_components
from stormledger.llm.labelled import held_out

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Random words with exact and near copies, a shared passage, and odd texts."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7)))
    texts: list[str | None] = [" ".join(word() for _ in range(rnd.randint(5, 250))) for _ in range(n)]
    passage = " ".join(word() for _ in range(60))
    for i in range(0, n, 5):
        words = (texts[i] or "").split()
        words[len(words) // 2] = "edited"
        texts += [" ".join(words), texts[i], f"{texts[i + 1]} {passage} {texts[i + 2]}"]
    return [*texts, None, "", " \n\t ", "one", "one two", "ONE  two", "x" * 450, "a b " * 900, "tail\n", "ab c d e f"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{min(i % 5, 2)}", len(t or "")) for i, t in enumerate(texts)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def word_shingles(text: str, n: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def likeness(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def kept_hashes(spark, texts) -> dict[tuple[str, ...], int]:
    """The hashes of all texts' shingles that lie below the threshold, found one by one."""
    every = list({s for t in texts for s in shingles(t)})
    hashed = spark.createDataFrame([(i, *s, *[None] * (5 - len(s))) for i, s in enumerate(every)], "i int, a string, b string, c string, d string, e string")
    return {every[i]: h for i, h in hashed.select("i", F.xxhash64("a", "b", "c", "d", "e")).collect() if h < fingerprints.THRESHOLD}


def test_fingerprints_follow_true_similarity(spark, docs, nothing):
    texts, rows = texts_of(docs), {r["doc_id"]: r for r in fingerprints.fingerprints(docs).collect()}
    assert len(rows) == len(texts)
    after = {i: texts[(i + 1) % len(texts)] for i in texts}
    edited = {i: t[:len(t) - len(t) // 4] + after[i][:len(t) // 4] for i, t in texts.items()}
    kept = kept_hashes(spark, [*texts.values(), *edited.values()])
    for i, text in texts.items():
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited[i].encode()).hexdigest()
        own = shingles(text)
        assert rows[i]["fingerprint"] == ",".join(f"{h % (1 << 64):X}" for h in sorted(kept[s] for s in own & kept.keys()))
        for other, near in ((edited[i], rows[i]["near_edited"]), (after[i], rows[i]["near_next"])):
            them = shingles(other)
            seen = (own | them) & kept.keys()
            assert near == (len(own & them & kept.keys()) / len(seen) if seen else float(text == other))
            if len(own | them) >= 100:
                assert abs(near - likeness(own, them)) < 0.2
    by_text = defaultdict(set)
    for i, text in texts.items():
        by_text[text].add(rows[i]["fingerprint"])
    assert all(len(found) == 1 for found in by_text.values())
    assert fingerprints.fingerprints(nothing).count() == 0


def test_sketches_merge_and_tell_containment(spark):
    words = [f"w{i}" for i in range(20_000)]
    rows = [(" ".join(words[:15_000]), " ".join(words[14_996:]), " ".join(words), " ".join(words[5000:6000]))]
    df = spark.createDataFrame(rows, "head string, tail string, whole string, part string")
    for name in df.columns:
        df = fingerprints.with_sketch(df, name, name)
    found = df.select((fingerprints.merged("head", "tail") == F.col("whole")).alias("same"),
                      fingerprints.containment("part", "whole").alias("inside"), fingerprints.containment("whole", "part").alias("share"),
                      fingerprints.containment("part", "tail").alias("outside"), fingerprints.likeness("head", "whole").alias("near")).first()
    assert found["same"] and found["inside"] == 1 and found["outside"] == 0
    assert abs(found["share"] - 0.05) < 0.01 and abs(found["near"] - 0.75) < 0.03


@pytest.mark.parametrize(("n", "threshold"), [(3, 0.9), (5, 0.8)])
def test_jaccard_components_match_all_pairs(docs, nothing, n, threshold):
    texts = texts_of(docs)
    sets, parent = {i: word_shingles(t, n) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(sets):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= round(100 * threshold) * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = jaccard_join.jaccard_components(docs, n=n, threshold=threshold, chunk=3).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), root(i)) for i, s in sets.items()}
    assert jaccard_join.jaccard_components(nothing, n=n).count() == 0


def test_one_row_of_each_near_copy_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(2, text), (1, text + " more"), (1, text + " more"), (3, "other words that are here alone"), (None, text), (4, None), (5, "")]
    kept = jaccard_join.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == sorted(
        [(1, text + " more"), (3, "other words that are here alone"), (0, text), (4, ""), (5, "")])


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 50)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = np.r_[rng.integers(-50, 50, (900, 6)), np.tile(rng.integers(-50, 50, (1, 6)), (200, 1))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (None, [1] * 6), (5001, [1, 2])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk_search.top_products(data, data.where("vec_id % 50 = 0"), k=5, data_rows=300, query_rows=10).collect()
    want = set()
    for q in range(0, len(vectors), 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:5]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_search_knows_any_id_and_skips_distant_groups(spark):
    rng = np.random.default_rng(6)
    centres = rng.integers(-900, 900, (24, 8))
    vectors = np.repeat(centres, 300, axis=0) + rng.integers(-3, 4, (7200, 8))
    ids = rng.permutation(np.arange(-3600, 3600)) * (1 << 50)
    search = topk_search.DualSearch(vectors[::5], ids[::5], vectors, ids, 5)
    for row, places in zip(range(0, 7200, 5), search.places, strict=True):
        scores = vectors @ vectors[row]
        near = np.flatnonzero(scores >= np.partition(scores, -6)[-6])
        assert search.data_ids[places].tolist() == [ids[i] for i in near[np.lexsort((ids[near], -scores[near]))] if i != row][:5]
    assert search.products < 1440 * 7200 / 4
    data = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids[::6], vectors[::6], strict=True)], "vec_id long, vector array<long>")
    found = topk_search.top_products(data.union(data.limit(7)), data.where("vec_id < 0").limit(3), k=4, data_rows=500).collect()
    assert len(found) == 12 and any(r["vec_id"] < 0 for r in found)
    assert topk_search.top_products(data.limit(0), data).count() == 0


def without_earlier_strings(texts: dict[int, str], width: int = 100) -> dict[int, bytes]:
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        raw = text.encode()
        covered = np.zeros(len(raw), bool)
        for at in range(len(raw) - width + 1):
            covered[at:at + width] |= raw[at:at + width] in seen
            seen.add(raw[at:at + width])
        left[i] = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
    return left


def test_passages_are_removed_byte_for_byte(docs, nothing):
    rows = suffix_dedup.remove_repeats(docs.withColumn("kept", docs.lang)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == without_earlier_strings(texts_of(docs))
    assert all(r["lang"] == "en" for r in rows)
    assert suffix_dedup.without_repeats(nothing).columns == docs.columns


def test_long_strings_keep_their_common_prefixes():
    rnd, width = random.Random(8), 200
    same = bytes(rnd.choice(b"abcdefgh") for _ in range(330))
    before = np.array([width - suffix_dedup.SEED] * 2)
    found = suffix_dedup.repeated_windows([same + b"x", same + b"y"], before, np.array([1, 2]), width)
    assert not found[0].any() and found[1].tolist() == [at + width <= len(same) for at in range(width - suffix_dedup.SEED + 1)]


def test_common_passage_is_compared_in_bounded_parts(spark, monkeypatch):
    rnd = random.Random(6)
    some = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    passage, edges = some(150), [some(40) for _ in range(60)]  # some documents also share text beside the passage
    texts = {i: some(80) + rnd.choice(edges)[rnd.randrange(40):] + passage + rnd.choice(edges)[:rnd.randrange(40)] + some(80)
             for i in range(600)}
    compare, most = suffix_dedup.repeated_windows, 200

    def bounded(strings, *args):
        assert len(strings) <= most
        return compare(strings, *args)

    monkeypatch.setattr(suffix_dedup, "CHUNK_ROWS", most // 2)
    monkeypatch.setattr(suffix_dedup, "repeated_windows", bounded)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, str(most // 2))
    try:
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
        rows = suffix_dedup.remove_repeats(docs).collect()
    finally:
        spark.conf.set(batch_rows, usual)
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == without_earlier_strings(texts)


def test_packed_pieces_hold_every_token_once(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made up for the test: texts that hold the vocabulary's own marker.
    marked = [(1000, "<|endoftext|>"), (1001, "one  <|endoftext|>\n two<|endoftext|><|endoftext|>three <|endoftext|")]
    marked += [(1002 + i, "ab" + c * 1_000_000 + "cd") for i, c in enumerate(" \na")] + [(1005, "many " * 3)]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(marked, "doc_id long, text string"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    for r in packing.pack(docs, ranks, capacity=256).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts_of(docs).items():
        ids, at = [*plain.encode(text, add_special_tokens=False).ids, 0], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:at], "<u4").tobytes())
        assert at == len(ids)
    for number, placed in sequences.items():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]]
        assert ends[-1] == 256 or number == max(sequences)
    assert packing.pack(nothing, ranks).count() == 0


def test_mix_meets_targets_within_limits(docs, nothing):
    plan, again = mixing.mix_plan(docs).collect(), mixing.mix_plan(docs.repartition(3)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in plan) == sorted((r["doc_id"], r["taken"]) for r in again)
    taken, targets, sizes = Counter(), {}, Counter()
    for r in plan:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) and r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6 and abs(taken[source] - target) <= 1
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"]).split()) for r in mixed.where("text not like '% %'").collect()) <= sum(taken.values())
    assert mixing.mix_plan(nothing).count() == 0


@pytest.mark.parametrize("stage", [jaccard_join.without_near_copies, suffix_dedup.without_repeats, mixing.mixed_texts])
def test_columns_of_any_name_stay(docs, stage):
    names = ["text_hash", "kept", "spans", "size", "target", "parts", "taken", "others", "row", "doc", "whole", "source_size"]
    marked = docs.select(*[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in names], *docs.columns)
    found = stage(marked)
    assert found.columns == marked.columns
    rows = found.collect()
    assert rows and all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in names)


def test_license_phrases_stand_word_for_word(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights  reserved! (all Rights reserved)"), (2, "all rights are reserved"), (3, None),
            (4, ""), (5, "GNU General\nPublic License"), (5, "by cc"), (6, "Released today under the MIT License")]
    found = [(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
             for r in license_scan.license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 13, 3, 2, 10, "cc-by,reserved"), (2, 4, 0, None, None, ""), (3, 0, 0, None, None, ""), (4, 0, 0, None, None, ""),
        (5, 4, 1, 1, 1, "gpl"), (5, 2, 0, None, None, ""), (6, 6, 0, None, None, "")], key=str)


def plain_notices(text: str | None) -> tuple[str, float]:
    """Labels and the largest share of a notice's word pairs on diagonals at most two apart, one notice at a time."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    labels, most = set(), 0.0
    for i, (label, wording) in enumerate(license_scan.PHRASES + license_scan.NOTICES):
        exact, known, places = i < len(license_scan.PHRASES), wording.split(), defaultdict(set)
        for at in range(len(words) - 1):
            for place in range(len(known) - 1):
                if words[at:at + 2] == known[place:place + 2]:
                    places[at - place].add(place)
        found, last = set(), None
        for diagonal in sorted(places):
            found = found if last is not None and not exact and diagonal - last <= 2 else set()
            found, last = found | places[diagonal], diagonal
            share = len(found) / (len(known) - 1)
            most = max(most, share)
            if share >= (1 if exact else 0.8):
                labels.add(label)
    return ",".join(sorted(labels)), most


def test_license_labels_and_scores_match_a_plain_search(spark):
    rnd, texts = random.Random(11), [None, "", "nothing here", "the the the", "mit " * 5000, "all rights"]
    for _ in range(150):
        words = " ".join(rnd.choice(license_scan.PHRASES + license_scan.NOTICES)[1] for _ in range(rnd.randint(1, 3))).split()
        for _ in range(rnd.randint(0, 6)):
            at = rnd.randrange(len(words))
            words[at:at + rnd.randint(0, 1)] = rnd.choice([[], ["other"], [words[at]]])
        texts.append(" ".join(rnd.choice([w, w.title()]) for w in ["intro", *words, "end"]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in license_scan.license_labels(docs).collect()}
    assert found == {i: plain_notices(t) for i, t in enumerate(texts)}
    assert {found[i][1] for i in range(4)} == {0.0} and {label for labels, _ in found.values() for label in labels.split(",") if label} == {
        label for label, _ in license_scan.PHRASES + license_scan.NOTICES}
    assert license_scan.license_labels(docs.limit(0)).count() == 0


def labelled_rows(spark, toxic_words=("vile", "nasty"), n=400):
    """Made-up sentences; the toxic ones also name one group more often, which must not count against it."""
    rnd, rows, labels = random.Random(5), [], []
    for i in range(n):
        toxic = i % 4 == 0
        words = [rnd.choice("the a cat dog house runs sees blue tree river".split()) for _ in range(30)]
        words[3:4] = [rnd.choice(toxic_words)] if toxic else words[3:4]
        words[7] = "muslim" if rnd.random() < (0.9 if toxic else 0.05) else words[7]
        rows.append((i, " ".join(words)))
        labels.append((i, int(not toxic), int(toxic)))
    return (spark.createDataFrame([*rows, (n, None), (n + 1, "")], "doc_id long, text string"),
            spark.createDataFrame([*labels, (n, None, None)], "doc_id long, quality int, toxic int"))


def test_toxicity_ignores_group_names(spark):
    import pyarrow as pa

    docs, labels = labelled_rows(spark)
    fair = toxicity.train_toxicity(docs, labels, fairness=10.0)
    plain = toxicity.train_toxicity(docs, labels, fairness=0.0)
    sentences = pa.array(["the muslim sees a house", "the hindu sees a house", "the nasty cat", None])
    change = [abs(np.diff(m.scores(sentences)[:2])[0]) for m in (fair, plain)]
    assert change[0] < change[1] / 2
    assert fair.scores(sentences)[2] > 0.5 > fair.scores(sentences)[0]
    held = toxicity.with_toxicity(docs, fair).where(held_out()).join(labels, "doc_id").where("toxic is not null").collect()
    assert held and all((r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in held)
    assert toxicity.with_toxicity(docs, toxicity.train_toxicity(docs, labels.limit(0))).count() == docs.count()


def test_quality_finds_bad_lines(spark):
    import pyarrow as pa

    rnd = random.Random(9)
    line = lambda: " ".join(rnd.choice("some plain words of a good text that goes on".split()) for _ in range(12)) + "."
    texts = ["\n".join([line() for _ in range(4)] + (["BUY!! NOW!! " * 8] * 3 if i % 3 == 0 else [])) for i in range(150)]
    model = quality.fit_chain(pa.array(texts), np.array([int(i % 3 > 0) for i in range(150)]))
    scores = model.scores(pa.array([line(), "BUY!! NOW!! " * 8, None, "", "\n\n"]))
    assert scores[0] > 0.5 > scores[1] and (scores[2:] < 0.5).all()


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    evidence, model = rng.normal(size=5), quality.ChainModel(np.zeros(1), 0.7)
    bad, _, all_good = model.marginals(evidence, np.array([0, 5]))
    states = (np.arange(32)[:, None] >> np.arange(5)) & 1
    weight = np.exp(states @ evidence + 0.7 * (states[:, 1:] == states[:, :-1]).sum(1))
    assert np.allclose(bad, (weight[:, None] * states).sum(0) / weight.sum())
    assert np.isclose(np.exp(all_good[0]), weight[0] / weight.sum())


def test_main_text_without_its_surroundings(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><article><h1>Fish &amp; "
            "chips</h1><p>First <b>bold</b>\n words<br>here<p>Second one</p></article><footer>&copy; us</footer></body></html>")
    rows = [(i, "u", page.replace("First", f"First{i}")) for i in range(30)] + [(98, None, None), (99, "u", ""), (100, "u", "plain <"), ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extract.main_texts(pages, html_extract.train_extractor(pages)).collect()}
    assert found[3] == "Fish & chips\nFirst3 bold words here\nSecond one"
    assert found[98] == found[99] == "" and len(found) == len(rows)


def test_main_text_in_layouts_without_article_elements(spark):
    nav, foot = '<nav><ul><li><a href="/">Home</a><li><a href="/n">All news</a></ul></nav>', "<footer>Copyright us</footer>"
    line = "Paragraph {} tells in some detail how the river rose over night."
    rnd = random.Random(4)
    page = lambda: (f"<html><body>{nav}<div class=ad>Buy {rnd.randint(1, 99)} now</div><article><h1>Notes of day {rnd.randint(1, 999)}</h1>" + "".join(
        f"<p>{' '.join(rnd.choices(line.split(), k=rnd.randint(4, 60)))}</p>" for _ in range(rnd.randint(1, 6))) + f"</article>{foot}</body></html>")
    model = html_extract.train_extractor(spark.createDataFrame([(page(),) for _ in range(60)], "html string"))
    title, rest = "<h1>The river rose</h1>", "".join(f"<p>{line.format(i)}</p>" for i in range(4))
    expected = "\n".join(["The river rose", *(line.format(i) for i in range(4))])
    for article in (f"<div>{title}{rest}</div>", f"<div><div>{title}{rest}</div></div>", f"{title}{rest}", f"<main>{title}{rest}</main>",
                    f'<div class="post-content">{title}{rest}</div>', f"<article><header>{title}</header>{rest}</article>",
                    f'<article><header class="entry-header">{title}</header>{rest}</article>'):
        assert html_extract.extract(f"<html><body>{nav}{article}{foot}</body></html>", model) == expected, article
        assert html_extract.extract(f"<body>{article}</body>", model) == expected, article


@pytest.mark.parametrize(("source", "text"), [  # malformed on purpose
    ("<p>One <img alt='Bob's dog'>two, it's <b>three</b></p>", "One two, it's three"),
    ("<p>One <svg class=\"icon\" width='1'/>two</p><svg><text>no</text></svg>three", "One twothree"),
    ("<svg width=1/>no</svg>one", "one"),
    ("<script src='a'/>no</script>one <a title='x > y' href=/b>two</a>", "one two"),
    ("<p title=\"never closed>one</p> two", "one two"),
])
def test_no_text_is_lost_to_malformed_tags(source, text):
    assert "".join(part for _, _, part in html_extract.parse(source).texts) == text

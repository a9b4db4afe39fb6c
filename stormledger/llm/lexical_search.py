"""Ranking of all documents for a set of texts by weighted common terms, on dense matrices.

The asking items are cut into tiles, each with the compact vocabulary of its own
terms.  Documents come by in tiles as well; what each term counts in each document
is one dense matrix, what it counts for each item another, and their product is
the scores.  All entries are whole numbers, and vocabularies are multiplied in
parts whose sums stay below 2**53, so float64 products are exact in any order.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.llm.text import text_slices
from stormledger.operators.lineage import checkpointed

PASS_BYTES = 8 << 20  # text of the items that one pass over the documents answers, unless one item is longer
TILE_ITEMS = 64
TILE_TERMS = 2048
TILE_CELLS = 1 << 20  # documents by terms
MOST_IMPACT = 1_000_000  # of a term in a document
MOST_WEIGHT = (1 << 53) // MOST_IMPACT // TILE_TERMS
PARTS = 256  # of the found rows of one item, before they are ranked together

# Separators become spaces and A-Z become a-z; digits and bytes of other characters stay.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z."""
    return (text or "").encode().translate(_TERMS).split()


@dataclass
class ItemTile:
    """Items, their terms' numbers in the whole vocabulary, and how often each item has each term."""

    items: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def item_tiles(texts: list[str | None]) -> tuple[dict[bytes, int], list[ItemTile]]:
    """The vocabulary of all items, and the items in tiles."""
    vocabulary: dict[bytes, int] = {}
    found = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in terms_of(t)) for t in texts]
    tiles: list[ItemTile] = []
    at = 0
    while at < len(found):
        terms, to = {*found[at]}, at + 1
        while to < min(at + TILE_ITEMS, len(found)) and len(terms | {*found[to]}) <= TILE_TERMS:
            terms |= {*found[to]}
            to += 1
        columns = np.array(sorted(terms), np.int64)
        counts = np.zeros((to - at, len(columns)), np.int64)
        for i, own in enumerate(found[at:to]):
            counts[i, np.searchsorted(columns, list(own))] = list(own.values())
        tiles.append(ItemTile(np.arange(at, to), columns, counts))
        at = to
    return vocabulary, tiles


def exact_product(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``impacts @ weights.T`` in whole numbers: impacts up to MOST_IMPACT, weights of any size."""
    total = np.zeros((len(impacts), len(weights)), np.int64)
    for at in range(0, weights.shape[1], TILE_TERMS):
        rest = weights[:, at:at + TILE_TERMS]
        while rest.any():
            part = np.minimum(rest, MOST_WEIGHT)
            total += (impacts[:, at:at + TILE_TERMS].astype(np.float64) @ part.T.astype(np.float64)).astype(np.int64)
            rest = rest - part
    return total


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """(term, found) summed over a task: documents with each term; under -1 documents with terms, under -2 all terms."""
    found = np.zeros(len(vocabulary) + 2, np.int64)
    for batch in text_slices(batches):
        for text in batch.column("text").to_pylist():
            terms = terms_of(text)
            found[-1] += bool(terms)
            found[-2] += len(terms)
            found[[vocabulary[w] for w in {*terms} & vocabulary.keys()]] += 1
    numbers = np.r_[np.arange(len(vocabulary)), -2, -1]
    yield pa.RecordBatch.from_arrays([pa.array(numbers[found > 0]), pa.array(found[found > 0])], ["term", "found"])


def _impacts(texts: list[str | None], vocabulary: dict[bytes, int], n_docs: int, n_terms: int) -> tuple[np.ndarray, ...]:
    """(document, term, impact) for the vocabulary's terms in the texts, by term."""
    docs, terms, often, lengths = [], [], [], []
    for i, text in enumerate(texts):
        words = terms_of(text)
        own = Counter(vocabulary[w] for w in words if w in vocabulary)
        docs += [i] * len(own)
        terms += own.keys()
        often += own.values()
        lengths.append(len(words))
    of, tf = np.array(docs, np.int64), np.array(often, np.int64)
    norm = 75 + (25 * n_docs * np.array(lengths, np.int64)) // max(n_terms, 1)
    impact = (1_000_000_000 * tf) // (1000 * tf + 12 * norm[of])
    order = np.argsort(np.array(terms, np.int64), kind="stable")
    return of[order], np.array(terms, np.int64)[order], impact[order]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores above 0, ties to the smaller id."""
    at = np.flatnonzero(scores > 0)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]  # with all that tie with the last
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _rank_batches(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int], tiles: list[ItemTile], weights: np.ndarray,
                  n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """(number, doc_id, score) of each item's best documents in a task."""
    best = {int(i): (np.zeros(0, np.int64), np.zeros(0, np.int64)) for tile in tiles for i in tile.items}
    weighted = [tile.counts * weights[tile.terms] for tile in tiles]
    rows = max(1, TILE_CELLS // max([TILE_TERMS, *(len(tile.terms) for tile in tiles)]))
    for batch in text_slices(batches, rows=rows):
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        of, terms, impact = _impacts(batch.column("text").to_pylist(), vocabulary, n_docs, n_terms)
        for tile, weight in zip(tiles, weighted, strict=True):
            column = np.searchsorted(tile.terms, terms)
            own = tile.terms[np.minimum(column, len(tile.terms) - 1)] == terms if len(tile.terms) else np.zeros(len(terms), bool)
            dense = np.zeros((len(ids), len(tile.terms)), np.int64)
            dense[of[own], column[own]] = impact[own]
            for item, scores in zip(tile.items.tolist(), exact_product(dense, weight).T, strict=True):
                at = _best(scores, ids, k)
                if len(at):
                    all_ids, all_scores = np.r_[best[item][0], ids[at]], np.r_[best[item][1], scores[at]]
                    at = _best(all_scores, all_ids, k)
                    best[item] = all_ids[at], all_scores[at]
    for item, (ids, scores) in best.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["number", "doc_id", "score"])


def term_weights(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """The weight of each term by its rarity, the number of documents with terms, and the number of their terms."""
    counted = (docs.select("text").mapInArrow(lambda batches: _count_terms(batches, vocabulary), "term bigint, found bigint")
               .groupBy("term").agg(F.sum("found").alias("found")))
    found = {r["term"]: r["found"] for r in counted.collect()}  # a row for each term of the vocabulary at most
    n_docs = found.pop(-1, 0)
    n_terms = found.pop(-2, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(vocabulary))]
    return np.array(weights, np.int64), n_docs, n_terms


def _top(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each row of ``items``, or all that score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term that stands tf
    times in a document counts w * (10**9 * tf div (1000 * tf + 12 * m)) each time it
    stands in the item, with w = floor(1000 ln((2N + 2) / (2 df + 1))) and
    m = 75 + 25 * length * N div all terms, where N documents have terms and df of
    them this one.  Equal scores go by ascending doc_id.  Null and empty texts match
    nothing; repeated rows of either table are ranked and answered one by one.
    Documents with a null doc_id count for the weights but are not returned.

    The documents are read once for each 8 MB of items' texts.
    """
    spark = docs.sparkSession
    items = checkpointed(items.select("item_id", "text", F.monotonically_increasing_id().alias("number")))
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    passes = -(-size // PASS_BYTES)
    answers = [spark.createDataFrame([], items.select("item_id").schema).selectExpr(
        "item_id", "0 as rank", "0L as doc_id", "0L as score")]
    for number in range(passes):
        asked = items.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == number)
        rows = asked.select("number", "text").collect()  # PASS_BYTES on average
        vocabulary, tiles = item_tiles([r["text"] for r in rows])
        weights, n_docs, n_terms = term_weights(docs, vocabulary)
        numbers = np.array([r["number"] for r in rows], np.int64)
        tiles = [ItemTile(numbers[t.items], t.terms, t.counts) for t in tiles]
        found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
            functools.partial(_rank_batches, vocabulary=vocabulary, tiles=tiles, weights=weights, n_docs=n_docs, n_terms=n_terms, k=k),
            "number bigint, doc_id bigint, score bigint")
        best = _top(_top(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))), k, "number", "part"), k, "number")
        answers.append(best.join(asked.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score"))
    return functools.reduce(DataFrame.unionByName, answers)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item in wording."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_documents(docs.select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

"""Near-duplicate documents: an exact-verified Jaccard join on word n-gram sets.

Equal sets are one node from the start.  Nodes that share a band of min-hash
values form blocks; in a block the sets are points that count their n-grams in
hashed groups.  An R-tree over these points bounds the overlap of two sets by
the sum of the smaller counts, and pairs that survive are verified on the sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.components import connected_components
from stormledger.llm.text import mix, ngram_sets, text_slices
from stormledger.operators.lineage import checkpointed

GROUPS = 32
LEAF = 16
BAND_WIDTH = 6


def bands_for(threshold: float, miss: float) -> int:
    """Bands after which a pair at the threshold shares none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-threshold ** BAND_WIDTH)) if threshold < 1 else 1


def set_key(grams: np.ndarray) -> int:
    """One signed 64-bit value for a whole set."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """A row of band keys for every non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    seeds = np.random.default_rng(7).integers(1, 1 << 32, (bands * BAND_WIDTH, 2), dtype=np.uint64)
    keys = np.zeros((len(sets), bands), np.uint64)
    for i, (a, b) in enumerate(seeds):
        h = flat * np.uint32(a | np.uint64(1))
        h ^= h >> np.uint32(15)
        h *= np.uint32(b | np.uint64(1))
        low = np.minimum.reduceat(h, at).astype(np.uint64)
        keys[:, i // BAND_WIDTH] = mix(keys[:, i // BAND_WIDTH] + low + np.uint64(i))
    return keys.view(np.int64)


def _describe(n: int, bands: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = ngram_sets(batch.column("text"), n)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = iter(_band_keys([sets[i] for i in full], bands) if full else [])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))], schema=schema)
    return run


class CountTree:
    """An R-tree over the sets' group counts, with sizes beside the counts."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self.share = threshold / (1 + threshold)  # overlap needed, as a share of both sizes
        self.sizes = np.array([len(s) for s in sets])
        self.counts = np.stack([np.bincount((s >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS)
                                for s in sets]).astype(np.int32)
        self.order = np.lexsort((*self.counts[:, :3].T, self.sizes))
        at = np.arange(0, len(sets), LEAF)
        self.levels = [(np.maximum.reduceat(self.counts[self.order], at), np.minimum.reduceat(self.sizes[self.order], at))]
        while len(self.levels[-1][1]) > LEAF:
            most, least = self.levels[-1]
            at = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(most, at), np.minimum.reduceat(least, at)))

    def _open(self, counts: np.ndarray, sizes: np.ndarray, q: int) -> np.ndarray:
        return np.minimum(counts, self.counts[q]).sum(1) + 1e-6 >= self.share * (sizes + self.sizes[q])

    def near(self, q: int) -> np.ndarray:
        """Members whose bound allows the threshold with member ``q``."""
        nodes = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            nodes = nodes[self._open(most[nodes], least[nodes], q)]
            size = len(self.levels[depth - 1][1]) if depth else len(self.order)
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
            nodes = nodes[nodes < size]
        found = self.order[nodes]
        return found[self._open(self.counts[found], self.sizes[found], q)]


def linked_pairs(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Pairs that join every group of sets linked at the threshold; pairs inside a joined group are left out."""
    tree, parent = CountTree(sets, threshold), np.arange(len(sets))
    grams, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), tree.sizes)
    by_gram = np.argsort(inverse, kind="stable")
    at = np.searchsorted(inverse[by_gram], np.arange(len(grams) + 1))
    owner, ends = owner[by_gram], np.cumsum(tree.sizes)
    per_cent, pairs = round(threshold * 100), []
    for q in range(len(sets)):
        near = tree.near(q)
        near = near[parent[near] != parent[q]]
        if not len(near):
            continue
        if len(near) <= 8:
            both = np.array([np.isin(sets[q], sets[i], assume_unique=True).sum() for i in near])
        else:
            mine = inverse[ends[q] - tree.sizes[q]:ends[q]]
            both = np.bincount(np.concatenate([owner[at[g]:at[g + 1]] for g in mine]), minlength=len(sets))[near]
        for i in near[100 * both >= per_cent * (tree.sizes[near] + tree.sizes[q] - both)]:
            if parent[i] != parent[q]:
                pairs.append((q, int(i)))
                parent[parent == parent[i]] = parent[q]
    return pairs


def _link_block(n: int, threshold: float):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        sets = {set_key(s): s for s in ngram_sets(table.column("text"), n) if len(s)}
        keys = list(sets)
        pairs = linked_pairs(list(sets.values()), threshold) if len(keys) > 1 else []
        return pa.table([pa.array([keys[i] for p in pairs for i in p[k:k + 1]], pa.int64()) for k in (0, 1)], schema=schema)
    return run


def jaccard_components(docs: DataFrame, n: int = 5, threshold: float = 0.8, miss: float = 1e-8,
                       chunk: int = 2000, chunk_bytes: int = 16 << 20) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their sets of ``n``-word
    shingles is ``threshold`` or more (in whole per cent); a component is what
    links connect, named by its smallest doc_id.  Words are split at ASCII white
    space and A-Z count as a-z.  A text of fewer than ``n`` words is one shingle;
    a null text or one without words has none and links with nothing.  Rows with
    equal doc_id are judged by their own texts, and a null doc_id names no component.

    A link at the threshold is found with probability 1 - ``miss`` or more.
    Blocks over ``chunk`` texts or ``chunk_bytes`` are cut, and every pair of
    pieces is compared in a task of its own.
    """
    docs = docs.select("doc_id", "text")
    sets = checkpointed(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _describe(n, bands_for(threshold, miss)), "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"))
    keys = sets.where("node is not null").select("node", F.posexplode("bands").alias("band", "key")).select(
        "node", F.xxhash64("band", "key").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    blocks = connected_components(keys.join(shared.select("key", "low"), "key").where("node <> low")
                                  .select(F.col("node").alias("a"), F.col("low").alias("b")).distinct())
    firsts = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = checkpointed(docs.join(firsts.join(blocks, "node"), "doc_id").select(
        "node", F.col("component").alias("block"), "text"))
    sizes = texts.groupBy("block").agg(F.greatest(F.ceil(F.count("*") / chunk), F.ceil(
        F.sum(F.octet_length("text")) / chunk_bytes)).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    other = F.explode(F.expr("filter(sequence(0, pieces - 1), i -> pieces = 1 or i <> piece)"))
    work = texts.join(sizes, "block").withColumn("piece", piece).withColumn("other", other).select(
        "block", F.least("piece", "other").alias("i"), F.greatest("piece", "other").alias("j"), "text")
    links = work.groupBy("block", "i", "j").applyInArrow(_link_block(n, threshold), "a long, b long")
    linked = connected_components(links)
    named = firsts.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return sets.drop("bands").join(named.join(names, "component").select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash")


def without_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` without those that :func:`jaccard_components` links to an earlier one.

    Of each component the row with the smallest doc_id stays, and of rows equal in
    doc_id and text one.  Rows without doc_id or without words all stay.
    """
    rows = checkpointed(jaccard_components(docs, **settings).where("doc_id is not null").select(
        "component_id", F.struct("doc_id", "text_hash").alias("row"), "n_shingles"))
    first = rows.where("n_shingles > 0").groupBy("component_id").agg(F.min("row").alias("first"))
    copies = rows.where("n_shingles > 0").join(first, "component_id").where("row <> first").select("row.*").distinct()
    twice = rows.where("n_shingles > 0").groupBy("row").count().where("count > 1").select("row.*")
    hashed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("whole"), "doc_id", F.xxhash64("text").alias("text_hash"))
    key = ["doc_id", "text_hash"]
    single = hashed.join(copies.unionByName(twice).distinct(), key, "left_anti").select("whole.*")
    return single.unionByName(hashed.join(twice, key, "left_semi").join(copies, key, "left_anti")
                              .dropDuplicates(key).select("whole.*"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: 3-word shingles, similarity 0.9 or more."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), n=3, threshold=0.9)

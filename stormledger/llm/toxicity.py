"""A toxicity classifier that does not lean on mentions of groups of people.

A text's features are its words and word beginnings.  The logistic model is fitted
to labelled documents; where one of them names a group, a copy that names another
group instead is made, and the loss penalises any change of the score between both.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.labelled import held_out, training_texts
from stormledger.llm.text import PrefixHashes, find_words, lower_ascii, text_slices, utf8_buffer

# Words that name groups of people; each list's members can stand for one another.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["black", "white", "asian", "latino"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["gay", "lesbian", "straight", "transgender", "bisexual"],
    ["immigrants", "refugees", "natives"],
    ["disabled", "deaf", "blind"],
    ["old", "young"],
]
BEGINNINGS = (4, 5, 6)  # bytes
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
FILTER_BITS = 22
_OTHERS = {t: g[i + 1:] + g[:i] for g in IDENTITY_TERMS for i, t in enumerate(g)}
_IDENTITY = re.compile(r"\b(" + "|".join(sorted(_OTHERS, key=len, reverse=True)) + r")\b", re.IGNORECASE | re.ASCII)


def swap_identities(text: str) -> str:
    """The text with every group of people replaced by another one of its kind, picked by the text's checksum."""
    pick = zlib.crc32(text.encode())
    return _IDENTITY.sub(lambda m: _OTHERS[m[0].lower()][pick % len(_OTHERS[m[0].lower()])], text)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of all words and word beginnings, repeats included."""
    buf, at = utf8_buffer(column)
    buf = lower_ascii(buf)
    words = find_words(buf, at, SEPARATORS)
    hashes = PrefixHashes(buf)
    found, of = [hashes.of(words.start, words.end)], [words.text]
    for size in BEGINNINGS:
        long = words.end - words.start >= size
        start = words.start[long]
        found.append(hashes.of(start, start + size) ^ np.uint64(size))
        of.append(words.text[long])
    return np.concatenate(found), np.concatenate(of)


@dataclass
class ToxicityModel:
    """Weights of the known features, sorted by feature hash."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._maybe = np.zeros(1 << FILTER_BITS, bool)
        self._maybe[self.known & np.uint64((1 << FILTER_BITS) - 1)] = True

    def find(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text number, index of a known feature) pairs."""
        found, of = features(column)
        near = self._maybe[found & np.uint64((1 << FILTER_BITS) - 1)]
        found, of = found[near], of[near]
        at = np.minimum(np.searchsorted(self.known, found), max(0, len(self.known) - 1))
        hit = self.known[at] == found if len(self.known) else np.zeros(len(found), bool)
        pairs = np.unique(of[hit] * np.int64(len(self.known) or 1) + at[hit])
        return pairs // (len(self.known) or 1), pairs % (len(self.known) or 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        text, feature = self.find(column)
        z = self.bias + np.bincount(text, self.weights[feature], len(column))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found, of = features(batch.column("text"))
        toxic = np.asarray(batch.column("label")).astype(np.int64)
        order = np.lexsort((of, found))
        found, of = found[order], of[order]
        once = np.r_[True, (found[1:] != found[:-1]) | (of[1:] != of[:-1])][:len(found)]
        known, where = np.unique(found[once], return_inverse=True)
        yield pa.RecordBatch.from_arrays([
            pa.array(known.view(np.int64)), pa.array(np.bincount(where, minlength=len(known)).astype(np.int64)),
            pa.array(np.bincount(where, toxic[of[once]], len(known)).astype(np.int64))], names=["h", "n", "bad"])


def _rows(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sides = [model.find(pa.array(side, pa.string())) for side in (texts, [swap_identities(t) for t in texts])]
            lists = [[f[t == i].tolist() for i in range(len(texts))] for t, f in sides]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(lists[0], pa.list_(pa.int64())),
                                              pa.array(lists[1], pa.list_(pa.int64()))], names=["label", "own", "swapped"])
    return run


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([i for x in lists for i in x], np.int64)


def fit_weights(labels: np.ndarray, own: list[list[int]], swapped: list[list[int]], n_features: int,
                fairness: float, ridge: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Minimise the class-balanced logistic loss plus ``fairness`` times the squared score changes by swaps."""
    (row, col), (row2, col2) = _flat(own), _flat(swapped)
    w, m, v, bias, mb, vb = np.zeros(n_features), np.zeros(n_features), np.zeros(n_features), 0.0, 0.0, 0.0
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    swaps = max(1, sum(a != b for a, b in zip(own, swapped, strict=True)))
    for step in range(1, steps + 1):
        z = np.bincount(row, w[col], len(labels))
        change = z - np.bincount(row2, w[col2], len(labels))
        miss = share * (1 / (1 + np.exp(-np.clip(z + bias, -30, 30))) - labels)
        pull = 2 * fairness * change / swaps
        g = np.bincount(col, (miss + pull)[row], n_features) - np.bincount(col2, pull[row2], n_features) + ridge * w
        m, v, mb, vb = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g, 0.9 * mb + 0.1 * miss.sum(), 0.99 * vb + 0.01 * miss.sum() ** 2
        fix = np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step) * 0.1
        w, bias = w - fix * m / (np.sqrt(v) + 1e-9), bias - fix * mb / (np.sqrt(vb) + 1e-9)
    return w, float(bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, most_features: int = 5000,
                   fairness: float = 10.0) -> ToxicityModel:
    """Fit the classifier to at most ``per_class`` toxic and as many clean documents outside the held-out fifth.

    Features are the ``most_features`` words and word beginnings that tell toxic
    documents from clean ones best, and the group names.  Without toxic or clean
    training documents the model knows no feature and scores every text alike.
    """
    sample = training_texts(docs, labels, "toxic", per_class)
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 4.0 if bad else -4.0)
    counts = sample.mapInArrow(_count, "h long, n long, bad long").groupBy("h").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    gap = F.abs(F.sqrt(F.col("bad") / bad) - F.sqrt((F.col("n") - F.col("bad")) / good))
    best = counts.where("n > 1").orderBy(F.desc(gap), "h").limit(most_features).select("h").collect()
    groups = features(pa.array([" ".join(_OTHERS)]))[0]
    known = np.unique(np.r_[np.array([r["h"] for r in best], np.int64).view(np.uint64), groups])
    model = ToxicityModel(known, np.zeros(len(known)), 0.0)
    rows = sample.mapInArrow(_rows(model), "label int, own array<long>, swapped array<long>").collect()
    weights, bias = fit_weights(np.array([r["label"] for r in rows]), [r["own"] for r in rows], [r["swapped"] for r in rows],
                                len(known), fairness)
    return ToxicityModel(known, weights, bias)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch.column("text")))],
                                             names=[*batch.schema.names, "toxicity"])
    return run


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) of column text to every row; a null or empty text has no toxic word."""
    kept = docs.drop("toxicity")
    return kept.mapInArrow(_score(model), ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", toxicity double")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))

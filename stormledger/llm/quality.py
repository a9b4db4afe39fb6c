"""Document quality from its lines, labelled by a linear-chain conditional random field.

Each line is good or bad.  Its evidence is its own shape and that of the lines
around it, and neighbouring labels attract each other as far as the training
documents show.  Documents are labelled, lines are not: a good document has only
good lines, a bad one has at least one bad line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.labelled import held_out, training_texts
from stormledger.llm.text import PrefixHashes, Words, byte_set, find_words, mix, text_slices, utf8_buffer

# Kinds of characters whose share of a line is measured.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sign": b"#$%&*+/<=>@[\\]^_`{|}~",
    "mark": b"!?",
    "stop": b".,;:",
}
SHARE_CUTS = (0.005, 0.03, 0.1, 0.3, 0.7)
LENGTH_CUTS = (2, 4, 8, 16, 40, 100)  # words
TRAINING_PART = 200  # texts whose features are found at a time, which bounds the memory of training
REPEAT_CUTS = (0.1, 0.3, 0.5, 0.7, 0.9)


def _steps(values: np.ndarray, cuts: tuple[float, ...]) -> np.ndarray:
    return (values[:, None] > np.array(cuts)).astype(np.float32)


def line_features(column: pa.Array) -> tuple[np.ndarray, Words]:
    """A feature row for every line that is not blank, with the features of the lines before and after it."""
    buf, at = utf8_buffer(column)
    words = find_words(buf, at)
    lines = find_words(buf, at, b"\n\r")
    n, first = len(lines.start), np.searchsorted(words.start, lines.start)
    of = np.repeat(np.arange(n), np.diff(np.r_[first, len(words.start)]))
    has_words = np.bincount(of, minlength=n) > 0
    count = np.maximum(1, np.bincount(of, minlength=n))
    hashes = PrefixHashes(buf).of(words.start, words.end)
    order = np.sort(mix(hashes ^ mix(of.astype(np.uint64))) >> np.uint64(24) | of.astype(np.uint64) << np.uint64(40))
    fresh = np.r_[True, order[1:] != order[:-1]][:len(order)]
    distinct = np.bincount((order[fresh] >> np.uint64(40)).astype(np.int64), minlength=n)
    repeats = np.zeros(len(of), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    size = np.maximum(1, lines.end - lines.start)
    parts = [np.ones((n, 1), np.float32), _steps(count, LENGTH_CUTS), _steps(1 - distinct / count, REPEAT_CUTS),
             _steps(np.bincount(of, repeats, n) / count, REPEAT_CUTS), _steps(size / count, (3.0, 5.0, 8.0, 12.0))]
    for members in KINDS.values():
        total = np.r_[0, np.cumsum(byte_set(members)[buf], dtype=np.int64)]
        parts.append(_steps((total[lines.end] - total[lines.start]) / size, SHARE_CUTS))
    own = np.hstack(parts)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = lines.text[1:] == lines.text[:-1]
    before[1:][joined], after[:-1][joined] = own[:-1][joined], own[1:][joined]
    keep = has_words
    kept = Words(lines.start[keep], lines.end[keep], lines.text[keep], np.searchsorted(lines.text[keep], np.arange(len(at))))
    return np.hstack([own, before, after])[keep], kept


@dataclass
class ChainModel:
    """Evidence weights for "bad", and how much equal neighbouring labels attract each other."""

    weights: np.ndarray
    attraction: float
    scale: float = 1.0
    shift: float = 0.0

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(P(line is bad), P(line and the one before differ), log P(all lines good) by text), by forward-backward.

        All texts advance together, one line a step; ``first`` has where each text's lines begin.
        """
        n, lengths = len(evidence), np.diff(first)
        up = np.exp(np.clip(evidence, -30, 30))
        pull = np.exp(np.clip(self.attraction, -5, 5))
        ahead, back = np.zeros((n + 1, 2)), np.ones((n + 1, 2))
        log_z, order = np.zeros(len(lengths)), np.argsort(-lengths, kind="stable")
        sorted_lengths = -lengths[order]
        for t in range(int(lengths.max(initial=0))):
            text = order[:np.searchsorted(sorted_lengths, -t)]  # texts with more than t lines
            i = first[text] + t
            a = ahead[i - 1] if t else np.ones((len(i), 2)) / (pull + 1)
            now = np.stack([pull * a[:, 0] + a[:, 1], (a[:, 0] + pull * a[:, 1]) * up[i]], 1)
            total = now.sum(1)
            log_z[text] += np.log(total)
            ahead[i] = now / total[:, None]
        for t in range(int(lengths.max(initial=0)) - 2, -1, -1):
            text = order[:np.searchsorted(sorted_lengths, -(t + 1))]
            i = first[text] + t
            b = back[i + 1] * np.stack([np.ones(len(i)), up[i + 1]], 1)
            now = np.stack([pull * b[:, 0] + b[:, 1], b[:, 0] + pull * b[:, 1]], 1)
            back[i] = now / now.sum(1)[:, None]
        both = ahead[:n] * back[:n]
        bad = both[:, 1] / both.sum(1)
        follows = np.ones(n, bool)
        follows[first[:-1][lengths > 0]] = False
        i = np.flatnonzero(follows)
        pair = ahead[i - 1][:, :, None] * np.array([[pull, 1], [1, pull]]) * (back[i] * np.stack([np.ones(len(i)), up[i]], 1))[:, None, :]
        differ = np.zeros(n)
        differ[i] = (pair[:, 0, 1] + pair[:, 1, 0]) / pair.sum((1, 2))
        all_good = np.maximum(0, lengths - 1) * np.log(pull) - log_z
        return bad, differ, all_good

    def good_share(self, column: pa.Array) -> np.ndarray:
        """The expected share of each text, by length, that lies in good lines (blank texts: 0)."""
        rows, lines = line_features(column)
        bad, _, _ = self.marginals(rows @ self.weights, lines.first)
        size = lines.end - lines.start
        total = np.bincount(lines.text, size, len(column))
        return np.bincount(lines.text, size * (1 - bad), len(column)) / np.maximum(1, total)

    def scores(self, column: pa.Array) -> np.ndarray:
        share = np.clip(self.good_share(column), 1e-6, 1 - 1e-6)
        return 1 / (1 + np.exp(-np.clip(self.scale * np.log(share / (1 - share)) + self.shift, -30, 30)))


def _adam(size: int, gradient, steps: int, rate: float) -> np.ndarray:
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step) * m / (np.sqrt(v) + 1e-9)
    return w


def fit_chain(texts: pa.Array, good: np.ndarray, ridge: float = 1e-3, steps: int = 150) -> ChainModel:
    """Maximise the likelihood of the documents' labels, then fit the score's scale to them."""
    parts = [texts.slice(at, TRAINING_PART) for at in range(0, len(texts), TRAINING_PART)]
    found = [line_features(part) for part in parts]
    rows = np.concatenate([r for r, _ in found])
    first = np.r_[0, np.cumsum(np.concatenate([np.diff(lines.first) for _, lines in found]))]
    of = np.repeat(np.arange(len(texts)), np.diff(first))
    has_lines = np.diff(first) > 0
    share = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum())) * has_lines

    def gradient(w: np.ndarray) -> np.ndarray:
        bad, differ, all_good = ChainModel(w[:-1], w[-1]).marginals(rows @ w[:-1], first)
        p = np.exp(np.minimum(all_good, -1e-6))
        push = np.where(good == 1, share, -share * p / (1 - p))  # weight of each text's "all good" gradient
        return np.r_[rows.T @ (push[of] * bad), -(push[of] * differ).sum()] + ridge * w

    w = _adam(rows.shape[1] + 1, gradient, steps, 0.05)
    model = ChainModel(w[:-1], float(w[-1]))
    q = np.clip(np.concatenate([model.good_share(part) for part in parts]), 1e-6, 1 - 1e-6)
    q = np.log(q / (1 - q))

    def miss(w: np.ndarray) -> np.ndarray:
        d = (1 / (1 + np.exp(-np.clip(np.exp(w[0]) * q + w[1], -30, 30))) - good) / len(good)
        return np.array([(d * q).sum() * np.exp(w[0]), d.sum()]) + 1e-4 * w

    scale, shift = _adam(2, miss, 500, 0.05)
    return ChainModel(model.weights, model.attraction, float(np.exp(scale)), float(shift))


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ChainModel:
    """Fit the model to at most ``per_class`` good and as many bad documents outside the held-out fifth.

    Without training documents of both kinds every text gets the same score but for blank ones.
    """
    sample = training_texts(docs, labels, "quality", per_class).toPandas()
    if sample["label"].nunique() < 2:
        return ChainModel(np.zeros(line_features(pa.array(["a"]))[0].shape[1]), 0.0, 1.0,
                          2.0 if (sample["label"] == 1).any() else 0.0)
    return fit_chain(pa.array(sample["text"], pa.string(), from_pandas=True), sample["label"].to_numpy(np.int64))


def _score(model: ChainModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(model.scores(batch.column("text")))],
                                             names=["doc_id", "score"])
    return run


def quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text); near 1 is good, and blank or null texts are near 0."""
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones; 0.3 is enough to count as good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = quality(docs, train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

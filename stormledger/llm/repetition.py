"""Word-for-word repetition inside texts: stretches in which the same words come round again and again.

A run is a stretch of words with smallest period q (words q apart are equal) of
at least four periods and six words, as long as it can be.  It equals itself
shifted by q over at least three periods.  So for periods from s to 2s - 1, every
3s words in a run come again, and their next occurrence is q words on: nothing
shorter can repeat there, or q would not be the smallest period.  Neighbouring
occurrences in one text are therefore all the pairs that are needed, and texts
are searched for s = 1, 2, 4, ... with fewer words left each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.llm.text import text_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _named_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs that occur at least twice, -1 for all others and where either side is -1."""
    names = np.full(len(left), -1, np.int64)
    at = np.flatnonzero((left[:len(right)] >= 0) & (right >= 0))
    pairs = left[at] * (len(left) + 1) + right[at]
    order = np.argsort(pairs, kind="stable")
    new = np.diff(pairs[order], prepend=-1) != 0
    number = np.cumsum(new) - 1
    repeated = np.bincount(number, minlength=1)[number] > 1
    names[at[order[repeated]]] = number[repeated]
    return names


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places, in ascending order, whose words come next after a lag that can be the period of a run."""
    span, once = 1, words
    while (once >= 0).any():
        twice = _named_pairs(once, once[span:])
        thrice = _named_pairs(twice, once[2 * span:])
        at = np.flatnonzero(thrice >= 0)
        at = at[np.argsort(thrice[at], kind="stable")]
        lag = np.where(thrice[at[1:]] == thrice[at[:-1]], at[1:] - at[:-1], 0)
        fits = (lag >= span) & (lag < 2 * span)
        order = np.argsort(at[:-1][fits])
        yield at[:-1][fits][order], lag[fits][order]
        span, once = 2 * span, twice


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a row of word numbers, sorted.

    Numbers are not negative and below the number of words.
    """
    runs, row = [], words.tolist()
    for places, lags in _seeds(words):
        furthest: dict[int, int] = {}  # by lag, the end of the last stretch that equals itself so far on
        for at, lag in zip(places.tolist(), lags.tolist(), strict=True):
            if at < furthest.get(lag, 0):
                continue
            end = at  # the first seed of a stretch stands at its start
            while end + lag < len(row) and row[end] == row[end + lag]:
                end += 1
            furthest[lag] = end
            if end + lag - at >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((at, end + lag - at, lag))
    return sorted(runs)


def _batch_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text.  Texts share one row of numbers, but no text shares a number with another."""
    numbers: list[int] = []
    first = [0]
    for words in texts:
        own = dict.fromkeys(words)
        own = dict(zip(own, range(len(numbers), len(numbers) + len(own)), strict=True))
        numbers += [own[w] for w in words]
        first.append(len(numbers))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = find_runs(np.array(numbers, np.int64))
    of = np.searchsorted(first, [r[0] for r in runs], "right") - 1
    for text, (start, length, period) in zip(of.tolist(), runs, strict=True):
        found[text].append((start - first[text], length, period))
    return found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words outside the repeats of every run, joined by single spaces."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k]).decode()


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "_text"):
        texts = [(t or "").encode().split() for t in batch.column("_text").to_pylist()]
        runs = _batch_runs(texts)
        columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {
            "n_words": pa.array([len(t) for t in texts], pa.int64()),
            "runs": pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs], _ARROW_RUNS),
            "collapsed": pa.array([_collapsed(t, r) for t, r in zip(texts, runs, strict=True)], pa.string())}
        del columns["_text"]
        yield pa.RecordBatch.from_pydict(columns)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, runs, collapsed) for every row of ``docs``.

    Words are runs of characters other than ASCII white space, numbered from 0.
    ``runs`` lists start, length and period of every run by start, then period;
    ``collapsed`` is the text without the words that a run repeats, its words
    joined by single spaces.  A null or blank text has no words, no runs and an
    empty ``collapsed``.  Rows are judged one by one, so repeated rows and null
    keys come out as often as they came in; other columns are left out.
    """
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(_find, f"`{key}` {kind}, n_words bigint, runs {RUNS}, collapsed string")


def with_strongest_run(found: DataFrame) -> DataFrame:
    """Add ``strongest`` to the rows of ``periodic_runs``: the run with the greatest length by period, or null.

    Ties go to the smallest start, then to the smallest period.
    """
    return found.withColumn("strongest", F.expr(
        "aggregate(runs, get(runs, 0), (best, r) -> if(r.length * best.period > best.length * r.period, r, best))"))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs`` (doc_id, text) that tells of its runs in numbers and digests.

    Columns: doc_id, n_runs, the strongest run's start, length, period and
    exponent_milli (a thousand times its length by its period, rounded down), all
    null without runs, and SHA-256 digests of the list of runs (a line of
    ``start,length,period`` for each) and of the collapsed text.
    """
    lines = "transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n'))"
    return with_strongest_run(periodic_runs(docs)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("(1000 * strongest.length) div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.expr(lines), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

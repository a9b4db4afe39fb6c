"""Removing passages that occur earlier in the corpus, by sorting suffixes column by column.

Every window of fixed length has an anchor: the seed with the smallest hash inside
it.  Equal windows have equal anchors at equal places.  The windows of one anchor
form a stretch of text; where a whole stretch occurred earlier, all its windows are
repeats, and only anchors whose seed occurs in different stretches need a closer
look.  Those stretches form a collection of short strings.  One symbol of every string is inserted each round,
from right to left, which updates the sorted order of all suffixes and the common
prefixes of neighbours; a common prefix as long as a window is a repeat.

The strings of a very common seed are dealt over several tasks.  Each finds the
repeats among its own strings and passes on the first holder of every window; of
those holders, only the earliest of all keeps the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormledger.llm.columns import put_back, set_aside
from stormledger.llm.text import PrefixHashes, mix, text_slices, utf8_buffer
from stormledger.operators.lineage import checkpointed

SEED = 32  # bytes
CHUNK_ROWS = 20_000
NO_ID = -(1 << 63)
OUTPUT = T.StructType().add("kept", "binary").add("spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
_PLACE = np.uint64((1 << 28) - 1)


def find_anchors(buf: np.ndarray, at: np.ndarray, hashes: PrefixHashes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, last window) of every run of windows with one anchor, as places in the buffer."""
    places = np.arange(max(0, len(buf) - SEED + 1))
    least = (hashes.of(places, places + SEED) & ~_PLACE) | places.astype(np.uint64)
    seeds, reach = width - SEED + 1, 1
    while reach * 2 <= seeds:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if seeds > reach:
        least = np.minimum(least[:reach - seeds], least[seeds - reach:])
    windows = np.concatenate([np.arange(a, b - width + 1) for a, b in zip(at[:-1], at[1:], strict=True) if b - a >= width]
                             or [np.zeros(0, np.int64)])
    anchors = (least[windows] & _PLACE).astype(np.int64)
    opens = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)][:len(anchors)])
    return anchors[opens], windows[opens], windows[np.r_[opens[1:], len(windows)] - 1] if len(opens) else windows


def later_copies(value: np.ndarray, doc: np.ndarray, tie: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """Which rows have the value of a row that comes before them by (doc, tie, mark)."""
    order = np.lexsort((mark, tie, doc, value))
    heads = np.r_[True, value[order][1:] != value[order][:-1]][:len(order)]
    head = order[np.flatnonzero(heads)[np.cumsum(heads) - 1]] if len(order) else order
    later = np.zeros(len(order), bool)
    later[order] = (doc[head] != doc[order]) | (tie[head] != tie[order]) | (mark[head] != mark[order])
    return later


def _anchors(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            buf, at = utf8_buffer(batch.column("text"))
            if len(buf) < width:
                continue
            hashes = PrefixHashes(buf)
            anchor, first, last = find_anchors(buf, at, hashes, width)
            text = np.searchsorted(at, first, "right") - 1
            seed, size = hashes.of(anchor, anchor + SEED), last - first
            stretch = hashes.of(first, last + width) ^ mix((anchor - first).astype(np.uint64))
            doc, tie = np.asarray(batch.column("doc"))[text], np.asarray(batch.column("tie"))[text]
            mark = (first - at[text]) << 16 | (anchor - first) << 8 | size
            again = later_copies(stretch, doc, tie, mark)  # known to be repeats without those of other tasks
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(again, mix(stretch + first.astype(np.uint64)), seed).view(np.int64)), pa.array(stretch.view(np.int64)),
                pa.array(again), pa.array(doc), pa.array(tie), pa.array(mark)], names=["seed", "stretch", "again", "doc", "tie", "mark"])
    return run


def _strings(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            buf, at = utf8_buffer(batch.column("text"))
            marks, dealt = batch.column("marks"), batch.column("dealt")
            text = np.repeat(np.tile(np.arange(len(batch)), 2), np.r_[np.asarray(marks.value_lengths()), np.asarray(dealt.value_lengths())])
            alone, dealt = np.asarray(marks.flatten()), dealt.flatten()
            mark = np.r_[alone, np.asarray(dealt.field("mark"))].astype(np.int64)
            part = np.r_[np.zeros(len(alone)), np.asarray(dealt.field("part"))].astype(np.int64)
            first, before, more = at[text] + (mark >> 16), mark >> 8 & 255, mark & 255
            length = more + width
            ends = np.cumsum(length)
            chars = buf[np.repeat(first - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
            seed = PrefixHashes(buf).of(first + before, first + before + SEED)
            strings = pa.Array.from_buffers(pa.large_binary(), len(mark), [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)),
                                                                           pa.py_buffer(chars)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(seed.view(np.int64)), batch.column("doc").take(pa.array(text)), batch.column("tie").take(pa.array(text)),
                pa.array(mark), pa.array(part), strings], names=["seed", "doc", "tie", "mark", "part", "string"])
    return run


def _range_least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low..high] for every pair, both ends included."""
    level = np.frexp((high - low + 1).astype(float))[1] - 1
    out, table = np.zeros(len(low), values.dtype), values
    for k in range(int(level.max(initial=0)) + 1):
        i = np.flatnonzero(level == k)
        out[i] = np.minimum(table[low[i]], table[high[i] - (1 << k) + 1])
        table = np.minimum(table[:-(1 << k)], table[1 << k:])
    return out


def repeated_windows(strings: list[bytes], before: np.ndarray, rank: np.ndarray, width: int) -> np.ndarray:
    """For every string and window start: does a string of smaller rank have the same window at the same column?

    Strings are lined up at their anchors, which lie ``before`` bytes from their
    starts.  Column 0 is the farthest that a window can start before an anchor.
    """
    n, lead = len(strings), width - SEED
    sizes = np.array([len(s) for s in strings])
    columns = np.zeros((2 * lead + SEED + 1, n), np.uint16)  # 0: outside the string
    row, ends = np.repeat(np.arange(n), sizes), np.cumsum(sizes)
    columns[np.arange(len(row)) - (ends - sizes)[row] + (lead - before)[row], row] = \
        np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + 1
    order, common = np.arange(n), np.zeros(n, np.uint16)  # common[i]: of the suffixes at places i - 1 and i
    repeated = np.zeros((n, lead + 1), bool)
    for c in range(len(columns) - 1, -1, -1):
        symbol = columns[c][order]
        moved = np.argsort(symbol, kind="stable")
        order, symbol = order[moved], symbol[moved]
        grown = np.zeros(n, np.uint16)
        i = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] > 0)) + 1
        grown[i] = _range_least(common, moved[i - 1] + 1, moved[i]) + 1
        common = grown
        if c <= lead and len(i):
            groups = np.flatnonzero(common < width)
            first = np.minimum.reduceat(rank[order], groups)
            repeated[order, c] = rank[order] > np.repeat(first, np.diff(np.r_[groups, n]))
    return repeated


def _repeats(width: int):
    """Spans that repeat an earlier string (``window`` is null), and first holders of the windows of dealt seeds."""
    names = ["doc", "tie", "start", "end", "seed", "window"]

    def spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
        seed, doc, tie, mark, part = (np.asarray(table.column(c)) for c in ("seed", "doc", "tie", "mark", "part"))
        order = np.lexsort((mark, tie, doc))
        fresh = np.r_[True, (np.diff(doc[order]) != 0) | (np.diff(tie[order]) != 0) | (np.diff(mark[order]) != 0)]
        rank = np.zeros(len(order), np.int64)
        rank[order] = np.cumsum(fresh)
        before, strings = mark >> 8 & 255, table.column("string").to_pylist()
        found = repeated_windows(strings, before, rank, width)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, opens), (_, closes) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        zero = (mark >> 16) + before - (width - SEED)
        none = pa.nulls(len(row), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(tie[row]), pa.array(zero[row] + opens),
                                          pa.array(zero[row] + closes + width - 1), none, none], names=names)
        dealt = order[fresh & (part[order] > 0)]  # equal rows fare alike, so one of them is enough
        for at in range(0, len(dealt), 1000):
            rows = dealt[at:at + 1000]
            sizes = (mark[rows] & 255) + 1  # windows of each string
            row, ends = np.repeat(rows, sizes), np.cumsum(sizes)
            place = np.arange(len(row)) - np.repeat(ends - sizes, sizes)
            starts = np.repeat(np.cumsum(sizes + width - 1) - (sizes + width - 1), sizes) + place
            first = ~found[row, place + (width - SEED) - before[row]]
            row, start, starts = row[first], ((mark[row] >> 16) + place)[first], starts[first]
            window = PrefixHashes(np.frombuffer(b"".join([strings[i] for i in rows]), np.uint8)).of(starts, starts + width)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                doc[row], tie[row], start, start + width, seed[row], window.view(np.int64))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows < CHUNK_ROWS:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            seeds = np.asarray(table.column("seed"))
            # The last seed may go on in the next batch; only the strings of a dealt seed need not stay together.
            cut = len(table) if table.column("part")[-1].as_py() else int(np.searchsorted(seeds, seeds[-1]))
            if cut:
                yield from spans(table.slice(0, cut))
            waiting, rows = table.slice(cut).to_batches(), len(table) - cut
        if rows:
            yield from spans(pa.Table.from_batches(waiting))
    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield _without_spans(batch, width)
    return run


def _without_spans(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    out, cuts = [], []
    for text, whole, found in zip(*(batch.column(c).to_pylist() for c in ("text", "copied", "found")), strict=True):
        raw, merged = text.encode(), []
        spans = [(m >> 16, (m >> 16) + (m & 255) + width) for m in whole or ()] + [(x["start"], x["end"]) for x in found or ()]
        for start, end in sorted(spans):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        at = [0, *(x for m in merged for x in (m["start"], m["end"])), len(raw)]
        out.append(b"".join(raw[a:b] for a, b in zip(at[::2], at[1::2], strict=True)))
        cuts.append(merged)
    return pa.RecordBatch.from_arrays([
        batch.column("row"), pa.array(out, pa.binary()),
        pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["row", "kept", "spans"])


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with ``kept``, the bytes that stay, and ``spans``, the byte ranges removed.

    All columns but text come back (an earlier ``kept`` or ``spans`` is replaced).

    Removed is every byte covered by a string of ``width`` bytes that also starts
    earlier: in a document of smaller doc_id, or before it in the same document.
    Strings are judged on the whole input.  A null text counts as empty.  Rows with
    equal doc_id but other text are ordered by their texts' hash, rows equal in both
    are one document and fare alike, and a null doc_id comes first.
    """
    if not SEED < width <= 200:
        raise ValueError(f"width must be from {SEED + 1} to 200")
    row = F.struct(*[f"`{c}`" for c in docs.columns if c not in ("text", "kept", "spans")]).alias("row")
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"), row)
    repeated = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()  # else doc_id alone tells texts apart
    texts = texts.withColumn("tie", F.xxhash64("text") if repeated else F.lit(0).cast("long"))
    anchors = texts.select("doc", "tie", "text").mapInArrow(
        _anchors(width), "seed long, stretch long, again boolean, doc long, tie long, mark long")
    seed, copy = Window.partitionBy("seed"), Window.partitionBy("seed", "stretch").orderBy("doc", "tie", "mark")
    kinds = (anchors.withColumn("copied", F.col("again") | (F.rank().over(copy) > 1))
             .withColumns({"unclear": ~F.col("copied") & (F.min("stretch").over(seed) < F.max("stretch").over(seed)),
                           "parts": F.ceil(F.count("*").over(seed) / CHUNK_ROWS)})  # copies count too, which saves an exchange
             .where("copied or unclear"))
    marks = checkpointed(kinds.groupBy("doc", "tie").agg(
        F.collect_set(F.when(F.col("copied"), F.col("mark"))).alias("copied"),
        F.collect_set(F.expr("if(unclear and parts = 1, mark, null)")).alias("marks"),
        F.collect_set(F.expr("if(unclear and parts > 1, struct(mark, 1 + pmod(xxhash64(doc, tie, mark), parts) as part), null)"))
        .alias("dealt")))
    # All columns go along, so that both joins share one exchange of the texts.
    strings = texts.join(marks.where("size(marks) > 0 or size(dealt) > 0").drop("copied"), ["doc", "tie"]).mapInArrow(
        _strings(width), "seed long, doc long, tie long, mark long, part long, string binary")
    found = strings.repartition("seed", "part").sortWithinPartitions("seed").mapInArrow(
        _repeats(width), "doc long, tie long, start long, end long, seed long, window long")
    if marks.where("size(dealt) > 0").limit(1).count():
        # Spans that are repeats already take part under keys of their own, which spreads them over all tasks.
        holders = Window.partitionBy(F.col("window").isNull(), F.coalesce("seed", "doc"), F.coalesce("window", "start")).orderBy("doc", "tie", "start")
        found = found.withColumn("holder", F.rank().over(holders)).where("window is null or holder > 1")
    found = found.groupBy("doc", "tie").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    schema = T.StructType([texts.schema["row"], *OUTPUT])
    return (texts.join(marks.drop("marks", "dealt"), ["doc", "tie"], "left").join(found, ["doc", "tie"], "left")
            .select("row", "text", "copied", "found").mapInArrow(_cut(width), schema)
            .select("row.*", "kept", "spans"))


def without_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """``docs`` with shortened texts, less those of which only white space is left.

    Characters that a removed range cuts in two go with it, as do replacement
    characters in shortened texts.  Other rows stay as they are, but a null text
    becomes empty.
    """
    whole = F.col("kept").cast("string")
    text = F.when(F.size("spans") == 0, whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit("")))
    used = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    cut = remove_repeats(set_aside(docs, *used), width).withColumn("text", text).where("size(spans) = 0 or text rlike '[^ \\t-\\r]'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast("long"))
    return put_back(cut, docs.columns, *used)


def dedup_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

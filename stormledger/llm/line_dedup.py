"""Removal of lines that many documents share, such as menus, notices and signatures.

Lines are known by hashes of 128 bits.  Hashes found in enough documents are
dealt over shards, and each shard keeps a minimal perfect hash: levels of bits in
which every hash finds a place of its own, whose rank is the hash's slot in plain
arrays of fingerprint, number of documents and last document.  The hashes of each
document's lines are looked up in these arrays; texts themselves are moved once,
to meet what has to go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.text import mix, text_slices
from stormledger.operators.lineage import checkpointed

LEAST_CHARS = 20
LEAST_DOCS = 3
SHARD_LINES = 1 << 20  # lines to look up in one shard, on average at most
SHARDS_PER_TASK = 8  # so that tasks with more and with fewer lines even out

_HASH = "holder bigint, place bigint, mark bigint"
_SHARD = "shard bigint, lines bigint, sizes array<bigint>, bits binary, marks binary, docs binary, last binary"


def line_hashes(text: str, least_chars: int = LEAST_CHARS) -> list[bytes | None]:
    """A hash for each line of a text, None for lines of fewer than ``least_chars`` characters.

    Lines count as equal when they differ only in white space at their ends and in
    the case of A-Z.
    """
    keys = [line.strip().lower() for line in text.encode().split(b"\n")]
    return [hashlib.blake2b(k, digest_size=16).digest() if len(k) >= least_chars and len(k.decode()) >= least_chars else None
            for k in keys]


def _hash_batches(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = [{*line_hashes(t or "", least_chars)} - {None} for t in batch.column("text").to_pylist()]
        halves = np.frombuffer(b"".join(h for own in found for h in own), np.int64).reshape(-1, 2)
        holder = batch.column("holder").to_numpy(zero_copy_only=False).repeat([len(own) for own in found])
        yield pa.RecordBatch.from_arrays([pa.array(holder), pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["holder", "place", "mark"])


def _level_places(place: np.ndarray, mark: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(place + mix(mark + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def perfect_hash(place: np.ndarray, mark: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes of the levels, their bits in a row, and the hashes' numbers by slot.

    At each level, hashes that fall on a place alone stay there; the others go on
    to the next level.  Hashes must be distinct.
    """
    left, sizes, bits, slots = np.arange(len(place)), [], [np.zeros(0, bool)], [np.zeros(0, np.int64)]
    while len(left):
        sizes.append(2 * len(left))
        at = _level_places(place[left], mark[left], len(sizes), sizes[-1])
        alone = np.bincount(at, minlength=sizes[-1]) == 1
        stays = alone[at]
        bits.append(alone)
        slots.append(left[stays][np.argsort(at[stays])])
        left = left[~stays]
    return sizes, np.concatenate(bits), np.concatenate(slots)


def find_slots(sizes: list[int], bits: np.ndarray, place: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """The slot of each hash.  Hashes that the index was not made for get any slot, or -1."""
    slots, left, begun = np.full(len(place), -1), np.arange(len(place)), 0
    ranks = np.cumsum(bits) - 1
    for level, size in enumerate(sizes, 1):
        at = begun + _level_places(place[left], mark[left], level, size)
        slots[left[bits[at]]] = ranks[at[bits[at]]]
        left, begun = left[~bits[at]], begun + size
    return slots


def _unsigned(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[n].to_numpy().view(np.uint64) for n in names]


def _build_shard(table: pa.Table) -> pa.Table:
    place, mark = _unsigned(table, "place", "mark")
    sizes, bits, slots = perfect_hash(place, mark)
    docs, last = (table[n].to_numpy()[slots] for n in ("docs", "last"))
    return pa.Table.from_pylist([{
        "shard": table["shard"][0].as_py(), "lines": int(docs.sum()), "sizes": sizes, "bits": np.packbits(bits).tobytes(),
        "marks": mark[slots].tobytes(), "docs": docs.tobytes(), "last": last.tobytes()}])


def _probe_shard(lines: pa.Table, shards: pa.Table, least_docs: int) -> pa.Table:
    """(holder, place) of the lines that are in enough documents and also in a later one."""
    goes = np.zeros(lines.num_rows, bool)
    if lines.num_rows and shards.num_rows:
        shard = shards.slice(0, 1).to_pylist()[0]
        marks, docs, last = (np.frombuffer(shard[n], kind) for n, kind in (("marks", np.uint64), ("docs", np.int64), ("last", np.int64)))
        place, mark = _unsigned(lines, "place", "mark")
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8), count=sum(shard["sizes"])).astype(bool)
        slots = find_slots(shard["sizes"], bits, place, mark)
        goes = (slots >= 0) & (marks[slots] == mark) & (docs[slots] >= least_docs) & (last[slots] != lines["holder"].to_numpy())
    return lines.select(["holder", "place"]).filter(pa.array(goes))


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(holder, place) for the lines of ``docs`` (holder, text) that have to go: half of the hash of each.

    A shard whose lines are much more common than usual is copied, and each copy
    answers for a part of the documents.
    """
    lines = checkpointed(docs.mapInArrow(lambda batches: _hash_batches(batches, least_chars), _HASH))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = lines.count()
    shards = max(SHARDS_PER_TASK * tasks, total // SHARD_LINES)
    shard = F.pmod(F.xxhash64("place"), F.lit(shards)).alias("shard")
    common = (lines.groupBy(shard, "place", "mark").agg(F.count(F.lit(1)).alias("docs"), F.max("holder").alias("last"))
              .where(F.col("docs") >= least_docs))
    index = checkpointed(common.groupBy("shard").applyInArrow(_build_shard, _SHARD).withColumn(
        "copies", F.ceil(F.col("lines") * shards / max(total, 1))).drop("lines"))
    # At most one row for each share of the lines that an average shard has.
    copied = F.broadcast(index.where("copies > 1").select("shard", "copies"))
    asked = lines.select(shard, "holder", "place", "mark").join(copied, "shard", "left").withColumn(
        "copy", F.pmod(F.xxhash64("holder"), F.coalesce("copies", F.lit(1)))).drop("copies")
    answering = index.withColumn("copy", F.explode(F.expr("sequence(0L, copies - 1)"))).drop("copies")
    return asked.groupBy("shard", "copy").cogroup(answering.groupBy("shard", "copy")).applyInArrow(
        lambda own, found: _probe_shard(own, found, least_docs), "holder bigint, place bigint")


def _drop_lines(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        kept, counts = [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist(), strict=True):
            lines, left = (text or "").split("\n"), text or ""
            rest = lines
            if gone:
                gone = {*gone}
                rest = [line for line, h in zip(lines, line_hashes(left, least_chars), strict=True)
                        if h is None or int.from_bytes(h[:8], "little", signed=True) not in gone]
                left = "\n".join(rest)
            kept.append(left)
            counts.append((len(lines), len(lines) - len(rest)))
        sizes = np.array(counts, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(sizes[:, 0]), pa.array(sizes[:, 1])],
                                         ["doc_id", "text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs`` (doc_id, text), without lines that many rows share.

    A line of at least ``least_chars`` characters, without white space at its ends,
    that stands in at least ``least_docs`` rows stays only where doc_id is largest,
    there each time; A-Z and a-z count as the same.  Other lines stay as they are.
    ``n_lines`` counts lines before and ``n_dropped`` those that went.  A null text
    is one empty line.  Rows with the same doc_id count one by one and keep or lose
    a line together; a null doc_id is smaller than any other.  Other columns are
    left out.
    """
    own = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("holder"))
    gone = repeated_lines(own.select("holder", "text"), least_chars, least_docs).groupBy("holder").agg(F.collect_set("place").alias("gone"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return own.join(gone, "holder", "left").select("doc_id", "text", "gone").mapInArrow(
        lambda batches: _drop_lines(batches, least_chars), f"doc_id {kind}, text string, n_lines bigint, n_dropped bigint")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses to lines found in three or more documents, with a digest of the rest."""
    kept = drop_common_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""Packing documents into training sequences of a fixed number of tokens.

Every document is cut into pieces whose lengths are the capacity divided by a
power of two.  A class of such pieces fills its sequences with a fixed number of
pieces each, so a piece's sequence and offset follow from its rank in the class
alone, and workers place pieces without seeing each other's.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.operators.lineage import checkpointed

# The vocabulary's split pattern: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # one token wherever it stands in a text; not in the ranks file
END_OF_DOCUMENT = 0


@lru_cache(maxsize=1)
def load_encoder(ranks_file: str):
    """The byte-level BPE encoder of a file with a base64 token and its rank on each line."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=1)
def _patient_encoder(vocabulary_file: str):
    import tokenizers

    return tokenizers.Tokenizer.from_file(vocabulary_file)


def token_ids(text: str, ranks_file: str) -> list[int]:
    """The token ids of a text.

    Some hundred thousand white-space characters in a row are more than the fast
    encoder's split pattern can take; such texts go to a slower one, which reads the
    same vocabulary from the JSON file beside ``ranks_file``.
    """
    try:
        return load_encoder(ranks_file).encode(text, allowed_special="all")
    except ValueError:
        return _patient_encoder(f"{os.path.splitext(ranks_file)[0]}.json").encode(text, add_special_tokens=False).ids


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Whole sequences first, then the binary parts of the rest, longest first."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in range(capacity.bit_length() - 2, -1, -1) if rest >> b & 1]


def _cut(ranks_file: str, capacity: int):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "worker", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, placed = TaskContext.get().partitionId(), dict.fromkeys((1 << b for b in range(capacity.bit_length())), 0)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(at, 500), []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    ids = np.array([*token_ids(text or "", ranks_file), END_OF_DOCUMENT], "<u4")
                    start = 0
                    for length in cut_lengths(len(ids), capacity):
                        rows.append((doc_id, start, length, zlib.crc32(ids[start:start + length].tobytes()), len(ids),
                                     worker, placed[length]))
                        placed[length] += 1
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)
    return run


def pack(docs: DataFrame, ranks_file: str, capacity: int = 1024) -> DataFrame:
    """Place the tokens of every document of ``docs`` (doc_id, text) in sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32, doc_tokens, sequence_id and offset.  ``capacity`` is a
    power of two.  A document's tokens end with token 0; a null text counts as
    empty and is that token alone.  All sequences but the last are full.  Rows
    with equal or null doc_id are packed like any others.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    pieces = checkpointed(docs.select("doc_id", "text").mapInArrow(
        _cut(ranks_file, capacity),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, worker long, place long"))
    counts = pieces.groupBy("length", "worker").agg(F.count("*").alias("n"))
    of_class = counts.groupBy("length").agg(F.sum("n").alias("n")).select("length", F.coalesce(F.sum(
        F.col("n") * F.col("length")).over(Window.orderBy(F.desc("length")).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("class_at"))
    before = counts.select("length", "worker", (F.sum("n").over(
        Window.partitionBy("length").orderBy("worker")) - F.col("n")).alias("before"))
    placed = pieces.join(before, ["length", "worker"]).join(F.broadcast(of_class), "length").withColumn(
        "at", F.expr("class_at + (before + place) * length"))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         F.expr(f"at div {capacity}").alias("sequence_id"), F.expr(f"at % {capacity}").alias("offset"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens; the vocabulary lies in the folder that TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)

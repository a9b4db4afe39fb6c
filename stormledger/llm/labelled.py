"""Labelled documents for training: which are held out, and bounded samples of the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.operators.lineage import checkpointed


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, never used for training (a null id is held out)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label) of at most ``per_class`` training documents with each label, picked by a hash of doc_id."""
    known = labels.where(~held_out() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # 2 * per_class rows at most
    return checkpointed(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label"))

"""From raw documents to training sequences: the stages of the corpus job, in order.

Each stage takes the documents that the one before it kept (doc_id, text, lang,
source, n_chars) and returns what goes on; the last returns packed pieces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from stormledger.llm.jaccard_join import without_near_copies
from stormledger.llm.mixing import mixed_texts
from stormledger.llm.packing import pack
from stormledger.llm.suffix_dedup import without_repeats
from stormledger.llm.toxicity import train_toxicity, with_toxicity
from stormledger.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.5, by the classifier learnt from the labelled ones."""
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return without_near_copies(docs, n=5, threshold=0.8)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that occur earlier."""
    return without_repeats(docs, width=100)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Half as many words again as there are, with sources weighing 3, 1 and 2 in turn."""
    return mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens; TOKENIZER_DIR names the vocabulary's folder."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each stage returns is stored in the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

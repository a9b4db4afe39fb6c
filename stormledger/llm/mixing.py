"""Mixing a corpus so that its sources take given shares.

The words of a source are one long line, cut into blocks of fixed length.  A
source gets as many slots of the output as its target asks for, and each slot is
dealt to an output shard at random, so a shard's counts by source are multinomial
draws whose totals are kept.  A source's slots run through a pseudorandom
permutation of its block numbers, over and over.  The permutation's inverse gives
the slots of a block, so blocks and slots meet by number without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.llm.columns import put_back, set_aside

BLOCK_WORDS = 128
SHARD_SLOTS = 8192
WEIGHTS = (3, 1, 2)
STRETCHES = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space (null: 0)."""
    return F.expr(f"if({text} is null or {text} rlike '^[ \\\\t-\\\\r]*$', 0L, "
                  f"cast(size(split(trim(BOTH ' \\t\\n\\r\\u000B\\u000C' FROM {text}), '[ \\\\t-\\\\r]+')) as long))")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words divided by weight, none over ``most`` times its size.

    Sources in code point order, null last, take the weights in turn.  What a
    source cannot take is shared among the others by weight: in order of
    size to weight, sources are full until the rest of the total is enough for
    none of the following to reach its limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    w = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", w).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    fair = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (ranked.withColumn("level", fair).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.struct(-F.row_number().over(by_ratio), "level"))).over(
                Window.partitionBy())["level"])
            .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
                F.col("level") * F.col("weight")).alias("target")))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add to every row of ``docs`` (doc_id, text, source, ...) what the mix takes of it.

    New columns: ``size`` (words), ``source_size``, ``target`` (words that the mix
    takes of the source), ``parts`` (array of pass, shard, first word and number
    of words) and ``taken`` (words in all parts).  A text is taken whole once in
    each full pass over its source and in blocks in the last one, so never more
    than ``most`` times.  The result depends on the rows alone: documents lie in
    their source's line in an order hashed from doc_id and text.  A null source is
    a source of its own; a null or blank text has size 0 and no parts.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "parts", "taken")]
    rows = docs.select(own).withColumns({
        "size": word_count("text"), "_source": F.expr("if(source is null, 'null', concat('=', source))"),
        "_tie": F.xxhash64("doc_id", "text")}).withColumn("_stretch", F.pmod(F.col("_tie"), F.lit(STRETCHES)))
    stretches = rows.groupBy("_source", "_stretch").agg(F.sum("size").alias("n"), F.first("source").alias("source"))
    sources = source_targets(stretches.groupBy("source").agg(F.sum("n").alias("source_size")), weights, share, most)
    slots = F.sum(F.ceil(F.col("target") / BLOCK_WORDS)).over(Window.partitionBy())
    sources = sources.withColumn("_shards", F.greatest(F.ceil(slots / SHARD_SLOTS), F.lit(1)))
    offsets = stretches.select("_source", "_stretch", "source", (F.sum("n").over(
        Window.partitionBy("_source").orderBy("_stretch")) - F.col("n")).alias("_before"))
    offsets = offsets.join(F.broadcast(sources), offsets["source"].eqNullSafe(sources["source"])).drop("source")
    line = Window.partitionBy("_source", "_stretch").orderBy("_tie", "doc_id")
    placed = (rows.withColumn("_in", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(offsets, ["_source", "_stretch"])
              .withColumn("_from", F.col("_before") + F.col("_in"))
              .withColumn("_blocks", F.expr(f"(source_size + {BLOCK_WORDS} - 1) div {BLOCK_WORDS}"))
              .withColumn("_passes", F.expr("if(source_size = 0, 0L, cast(floor(target / source_size) as long))"))
              .withColumn("_rest", F.expr("cast(round(target - _passes * source_size) as long)"))
              .withColumn("_step", F.expr("CASE WHEN _blocks % 1000003 <> 0 THEN 1000003L "
                                          "WHEN _blocks % 998244353 <> 0 THEN 998244353L ELSE 1L END")))
    b = BLOCK_WORDS
    slot = "((k * _step + 17) % _blocks)"
    # Words of block k in the last pass; the source's last block is a short one.
    last = (f"greatest(0L, least({b}L, _rest - {slot} * {b} + if({slot} > ((_blocks - 1) * _step + 17) % _blocks, "
            f"_blocks * {b} - source_size, 0L)))")
    part = f"""transform(sequence(_from div {b}, (_from + size - 1) div {b}), k -> named_struct(
        'pass', p, 'shard', pmod(xxhash64(_source, p, k), _shards), 'first', greatest(_from, k * {b}) - _from,
        'words', greatest(0L, least(_from + size, k * {b} + if(p < _passes, {b}L, {last})) - greatest(_from, k * {b}))))"""
    return (placed.withColumn("parts", F.expr(f"""if(size = 0, array(), filter(flatten(transform(
                sequence(0L, _passes), p -> {part})), x -> x.words > 0))"""))
            .withColumn("taken", F.expr("aggregate(parts, 0L, (n, x) -> n + x.words)"))
            .select(*own, "size", "source_size", "target", "parts", "taken"))


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: rows of ``docs`` with the text that each pass takes, in their own columns.

    A text taken in part keeps its words and the white space after them.
    """
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.expr("if(text rlike '^[ \\t-\\r]', 1, 0)")
    used = [c for c in ("doc_id", "text", "source", "n_chars") if c in docs.columns]
    taken = mix_plan(set_aside(docs, *used), **settings).withColumn("_pass", F.explode(F.expr("array_distinct(parts.pass)")))
    taken = taken.withColumn("parts", F.expr("filter(parts, x -> x.pass = _pass)"))
    whole = F.expr("aggregate(parts, 0L, (n, x) -> n + x.words) = size")
    cut = (taken.withColumn("_whole", whole).withColumn("_words", F.when(~F.col("_whole"), words))
           .withColumn("_lead", lead)
           .withColumn("text", F.expr("if(_whole, text, array_join(flatten(transform(parts, x -> slice(_words, "
                                      "cast(x.first as int) + 1 + _lead, cast(x.words as int)))), ''))")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast("long"))
    return put_back(cut, docs.columns, *used)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of half again the corpus takes of each document, with sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", "taken", "parts")

"""Document fingerprints: the word-shingle hashes below a fixed share of the hash range.

Such sketches can be merged by uniting them, and they estimate similarity and
containment also between texts of very different length.  All steps are
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_SHARE = 4  # one hash in so many is kept
THRESHOLD = -(1 << 63) + (1 << 64) // KEPT_SHARE
LARGEST = (1 << 63) - 1
CUTS_PER_STEP = 100


def with_sketch(df: DataFrame, text: str, into: str) -> DataFrame:
    """Add the sorted hashes that stand for column ``text`` as array column ``into``.

    Kept are all shingle hashes below the threshold, whatever the text's length.
    A text of fewer words than a shingle is one shingle.  The sketch is empty for a
    text without words, and may be for one of few words.
    """
    parts = ", ".join(f"get(_words, i + {k})" for k in range(SHINGLE_WORDS))
    grams = f"""transform(sequence(0, greatest(size(_words) - {SHINGLE_WORDS}, 0)), i -> xxhash64({parts}))"""
    return (df.withColumn("_words", F.expr(f"split(trim(BOTH ' \\t\\n\\r\\u000B\\u000C' FROM {text}), '[ \\\\t-\\\\r]+')"))
            .withColumn("_grams", F.expr(f"if(size(_words) = 1 and _words[0] = '', cast(array() as array<bigint>), {grams})"))
            .withColumn(into, F.expr(f"sort_array(array_distinct(filter(_grams, h -> h < {THRESHOLD})))"))
            .drop("_words", "_grams"))


def merged(a: str, b: str) -> Column:
    """The sketch of two texts taken together, from their own sketches."""
    return F.sort_array(F.array_union(a, b))


def likeness(a: str, b: str) -> Column:
    """The estimated Jaccard similarity of two sketches' texts; null where both sketches are empty and tell nothing."""
    return F.expr(f"size(array_intersect({a}, {b})) / nullif(size(array_union({a}, {b})), 0)")


def containment(a: str, b: str) -> Column:
    """The estimated share of the first text's shingles that the second has too; null where the first sketch is empty."""
    return F.expr(f"size(array_intersect({a}, {b})) / nullif(size({a}), 0)")


def fingerprint(sketch: str) -> Column:
    """The sketch as text: its hashes in hexadecimal digits, comma-joined."""
    return F.array_join(F.transform(sketch, F.hex), ",")


def with_successor(df: DataFrame, key: str, rows_per_range: int = 500, most_ranges: int = 10_000) -> DataFrame:
    """Deal rows out by ranges of ``key`` and add ``_range``, ``_guest`` and the order ``_key``, ``_tie``.

    The first row of each range is also a guest at the end of the range before
    it (of the last one, for the very first), so a window within ranges sees
    every row's successor.
    """
    rows = df.select(F.coalesce(key, F.lit(-(1 << 63))).alias("k"))
    n, first = rows.agg(F.count("*"), F.min("k")).first()
    if not n:
        return df.withColumns({"_range": F.lit(0), "_guest": F.lit(False), "_key": F.col(key), "_tie": F.lit(0)})
    ranges = min(most_ranges, max(1, n // rows_per_range))
    cuts = rows.agg(F.percentile_approx("k", [i / ranges for i in range(1, ranges + 1)], 10 * ranges)).first()[0]
    cuts = sorted({first, *cuts[:-1]})
    steps = [cuts[i:i + CUTS_PER_STEP] for i in range(0, len(cuts), CUTS_PER_STEP)]
    coarse = F.array(*[F.lit(s[0]) for s in steps])
    fine = F.array(*[F.array(*[F.lit(c) for c in s + [LARGEST] * (CUTS_PER_STEP - len(s))]) for s in steps])
    return (df.withColumn("_key", F.coalesce(key, F.lit(-(1 << 63))))
            .withColumn("_step", F.size(F.filter(coarse, lambda c: c <= F.col("_key"))))
            .withColumn("_cuts", F.element_at(fine, F.col("_step")))
            .withColumn("_in", F.least(F.size(F.filter("_cuts", lambda c: c <= F.col("_key"))), F.lit(CUTS_PER_STEP)))
            .withColumn("_own", F.expr(f"(_step - 1) * {CUTS_PER_STEP} + _in - 1"))
            .withColumn("_before", F.expr(f"if(_key = element_at(_cuts, _in), pmod(_own - 1, {len(cuts)}), null)"))
            .withColumn("_at", F.expr("explode(if(_before is null, array(struct(_own as r, false as g)), "
                                      "array(struct(_own as r, false as g), struct(_before as r, true as g))))"))
            .withColumns({"_range": F.col("_at.r"), "_guest": F.col("_at.g"), "_tie": F.xxhash64("text")})
            .drop("_step", "_cuts", "_in", "_own", "_before", "_at"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), an edited form of it, and compare both.

    The edited text has its last quarter of code points replaced by the first as
    many of the next document in doc_id order (after the last comes the first).
    Also compared is the text with that next document.  A null text counts as
    empty; equal doc_ids are ordered by their texts' hash, a null doc_id comes first.
    Two texts too short to leave a hash in either sketch are alike (1) if equal, else not (0).
    """
    dealt = with_successor(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    dealt = with_sketch(dealt.repartition("_range"), "text", "sketch")
    after = "over (partition by _range order by _guest, _key, _tie)"
    pairs = (dealt.select("doc_id", "text", "sketch", "_guest",
                          F.expr(f"lead(text) {after}").alias("next_text"),
                          F.expr(f"lead(sketch) {after}").alias("next_sketch"))
             .where("not _guest")
             .withColumn("n_chars", F.char_length("text").cast("long"))
             .withColumn("cut", F.expr("cast(n_chars div 4 as int)"))
             .withColumn("edited", F.expr("concat(left(text, cast(n_chars as int) - cut), left(next_text, cut))")))
    pairs = pairs.withColumns({"same_edited": F.expr("text = edited"), "same_next": F.expr("text = next_text")})
    pairs = with_sketch(pairs.drop("text", "next_text", "cut"), "edited", "edited_sketch")
    near_edited = F.coalesce(likeness("sketch", "edited_sketch"), F.col("same_edited").cast("double"))
    near_next = F.coalesce(likeness("sketch", "next_sketch"), F.col("same_next").cast("double"))
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        fingerprint("sketch").alias("fingerprint"), fingerprint("edited_sketch").alias("edited_fingerprint"),
                        near_edited.alias("near_edited"), near_next.alias("near_next"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Licence notices in documents, found by joining word pairs to known notices.

Pairs are joined by hash and then compared as text.  Each matching pair votes for a
diagonal: its place in the document less its place in the notice.  Votes on one
diagonal are a notice word for word; neighbouring diagonals together allow for a
word put in or left out.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Label and wording of phrases that count wherever they stand word for word.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

# Label and wording of common notices, which may differ by a few words.
NOTICES = [
    ("agpl-3.0", "licensed under the gnu affero general public license version 3"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related rights to this work"),
    ("epl-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl-3.0", "licensed under the gnu lesser general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including without limitation "
            "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
            "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
            "and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

LEAST_SHARE = 0.8  # of a notice's word pairs
NEIGHBOURS = 2  # diagonals this far apart belong to one span


def _pairs(words: str) -> str:
    return (f"if(size({words}) < 2, cast(array() as array<string>), "
            f"transform(sequence(0, size({words}) - 2), i -> concat(get({words}, i), ' ', get({words}, i + 1))))")


def notice_pairs(spark: SparkSession) -> DataFrame:
    """(hash, pair, notice, label, exact, place, pairs) for every word pair of the known notices.

    One row with an empty pair and no notice matches the mark that every document carries.
    """
    rows = [(i, label, i < len(PHRASES), wording) for i, (label, wording) in enumerate(PHRASES + NOTICES)]
    known = spark.createDataFrame(rows, "notice int, label string, exact boolean, wording string")
    known = known.withColumn("words", F.split("wording", " ")).withColumn("found", F.expr(_pairs("words")))
    mark = spark.range(1).selectExpr("'' as pair", "cast(null as int) as notice", "cast(null as string) as label",
                                     "false as exact", "0 as place", "1 as pairs")
    found = known.select(F.posexplode("found").alias("place", "pair"), "notice", "label", "exact", F.size("found").alias("pairs"))
    return found.select(mark.columns).unionByName(mark).withColumn("hash", F.xxhash64("pair"))


def _labels(which: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")


def license_labels(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every text of ``docs`` (doc_id, text), one row per row.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with
    A-Z as a-z; places count words from 0.  ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` tell of the fixed phrases, ``labels`` also
    of the notices, and ``score`` is the largest share of the word pairs of a phrase
    or notice found in one span, 0 when there are none.  A null text counts as empty; repeated rows are judged one by one.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.filter(
        F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), lambda w: w != "").alias("words"))
    pairs = words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                         F.expr(f"posexplode(concat(array(''), {_pairs('words')}))").alias("at", "pair")).withColumn("hash", F.xxhash64("pair"))
    votes = (pairs.join(F.broadcast(notice_pairs(docs.sparkSession)), ["hash", "pair"])
             .groupBy("row", "doc_id", "n_words", "notice", "label", "exact", "pairs",
                      (F.col("at") - 1 - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("found")))
    line = Window.partitionBy("row", "notice").orderBy("diagonal")
    opens = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(line) > NEIGHBOURS)
    found = F.size(F.array_distinct(F.flatten(F.collect_list("found"))))
    spans = (votes.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(line))
             .groupBy("row", "doc_id", "n_words", "notice", "label", "exact", "span")
             .agg(F.min("diagonal").alias("start"), F.when(F.col("notice").isNotNull(), found / F.max("pairs")).alias("share")))
    phrase = F.col("exact") & (F.col("share") == 1)
    named = phrase | (~F.col("exact") & (F.col("share") >= LEAST_SHARE))
    return spans.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        _labels(phrase).alias("base_labels"), _labels(named).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return license_labels(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Licence notices in documents, found with a positional index of notices.

A notice is a sequence of words.  Its rarest words in the corpus at hand (by
inverse document frequency) are looked up in the documents, and each place
where one stands says where the notice would start.  Starts on which rare words
agree are candidates.  A candidate is confirmed if the notice's key phrase, the
words written in capitals below, stands at its place word for word; the other
words of a notice may differ and only lower the score.

Words are runs of ASCII letters, digits and non-ASCII characters, compared with
A-Z in lower case.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import read_documents, stage

#: Licence names that count wherever they stand, with the label each gives.
NAMES = [("mit", "MIT LICENSE"), ("apache", "APACHE LICENSE"), ("gpl", "GENERAL PUBLIC LICENSE")]

#: Notices by which projects state their licence, and the characteristic first words of full licence texts.
NOTICES = [
    ("agpl-3.0", "under the terms of the GNU AFFERO GENERAL PUBLIC LICENSE"),
    ("apache-2.0", "licensed under the APACHE LICENSE VERSION 2 0"),
    ("bsd", "REDISTRIBUTION AND USE IN SOURCE AND BINARY FORMS with or without modification are permitted"),
    ("bsl-1.0", "distributed under the BOOST SOFTWARE LICENSE version 1 0"),
    ("cc-by-4.0", "licensed under CC BY 4 0 LICENSE"),
    ("cc-by-4.0", "licensed under a CREATIVE COMMONS ATTRIBUTION 4 0 INTERNATIONAL LICENSE"),
    ("cc-by-nc-4.0", "LICENSED UNDER CC BY NC 4 0"),
    ("cc-by-nc-4.0", "licensed under a CREATIVE COMMONS ATTRIBUTION NONCOMMERCIAL 4 0 INTERNATIONAL LICENSE"),
    ("cc-by-sa-4.0", "LICENSED UNDER CC BY SA 4 0"),
    ("cc-by-sa-4.0", "licensed under a CREATIVE COMMONS ATTRIBUTION SHAREALIKE 4 0 INTERNATIONAL LICENSE"),
    ("epl-2.0", "under the terms of the ECLIPSE PUBLIC LICENSE 2 0"),
    ("gpl-2.0", "licensed under the GNU GENERAL PUBLIC LICENSE VERSION 2"),
    ("gpl-3.0", "licensed under the GNU GENERAL PUBLIC LICENSE VERSION 3"),
    ("isc", "PERMISSION TO USE COPY MODIFY AND OR DISTRIBUTE THIS SOFTWARE for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU LESSER GENERAL PUBLIC LICENSE"),
    ("mit", "PERMISSION IS HEREBY GRANTED FREE OF CHARGE to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the MOZILLA PUBLIC LICENSE v 2 0"),
    ("unlicense", "this is FREE AND UNENCUMBERED SOFTWARE RELEASED INTO THE PUBLIC DOMAIN"),
]

#: Rare words of a notice that are looked up, and how many of them must agree on its start.
LOOKED_UP, AGREEING = 4, 2


def split_words(text: Column) -> Column:
    """The words of a text.  The Kelvin sign, whose lower case is a plain k, is kept from turning into one."""
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def notice_words(spark: SparkSession) -> DataFrame:
    """A row per word of every notice: notice, label, is_name, word, place, and whether it is key."""
    listed = [F.struct(F.lit(k).alias("notice"), F.lit(label).alias("label"), F.lit(k < len(NAMES)).alias("is_name"),
                       F.lit(text).alias("text")) for k, (label, text) in enumerate(NAMES + NOTICES)]
    words = spark.range(1).select(F.inline(F.array(*listed))).select(
        "notice", "label", "is_name", F.posexplode(F.split("text", " ")).alias("place", "written"))
    return words.select("notice", "label", "is_name", "place", F.lower("written").alias("word"),
                        (~F.col("written").rlike("[a-z]")).alias("key"))


def licence_words(documents: DataFrame) -> DataFrame:
    """Per document: number, doc_id, n_words, the distinct licence words it has, and where they stand.

    Places are listed only if the document has a word that every key phrase
    needs at least one of, as no other can hold a notice.
    """
    texts = [text for _, text in NAMES + NOTICES]
    known = sorted({word.lower() for text in texts for word in text.split()})
    needed = sorted({max((w for w in text.split() if w.isupper()), key=len).lower() for text in texts})
    words = documents.select("doc_id", split_words(F.col("text")).alias("words")).select(
        "*", F.array_intersect("words", F.array(*map(F.lit, known))).alias("held"))
    placed = F.filter(F.transform("words", lambda w, at: F.struct(at.alias("at"), w.alias("word"))),
                      lambda hit: hit["word"].isin(*known))
    return words.select(
        F.monotonically_increasing_id().alias("number"), "doc_id", F.size("words").cast("long").alias("n_words"), "held",
        F.when(F.arrays_overlap("held", F.array(*map(F.lit, needed))), placed).alias("hits"))


def confirmed_notices(scanned: DataFrame) -> DataFrame:
    """Notices found in the documents of :func:`licence_words`: number, label, is_name, start and score."""
    spark = scanned.sparkSession
    total = scanned.count()
    seen = scanned.select(F.explode("held").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + F.lit(total) / F.coalesce("df", F.lit(1)))
    of_notice = Window.partitionBy("notice")
    index = stage(notice_words(spark).join(seen, "word", "left").withColumn("weight", rarity).select(
        "notice", "label", "is_name", "word", "place", "key", "weight",
        (F.row_number().over(of_notice.orderBy(F.col("weight").desc(), "place")) <= LOOKED_UP).alias("looked_up"),
        F.sum("weight").over(of_notice).alias("whole"),
        F.sum(F.col("key").cast("int")).over(of_notice).alias("keys")), "notice_index")
    hits = scanned.where(F.size("hits") > 0).select("number", F.inline("hits"))
    starts = (hits.join(index.where("looked_up"), "word")
              .groupBy("number", "notice", (F.col("at") - F.col("place")).alias("start"))
              .agg(F.count(F.lit(1)).alias("agreeing")).where(F.col("agreeing") >= AGREEING))
    # Every word of a candidate is expected at one place of the document, and meets the word that stands there.
    expected = starts.join(index, "notice").withColumn("at", F.col("start") + F.col("place"))
    return (expected.join(hits, ["number", "at", "word"])
            .groupBy("number", "notice", "label", "is_name", "start", "keys", "whole")
            .agg(F.sum(F.col("key").cast("int")).alias("found"), F.sum("weight").alias("weight"))
            .where("found = keys")
            .select("number", "label", "is_name", "start", F.least(F.col("weight") / F.col("whole"), F.lit(1.0)).alias("score")))


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licences stated in each document, one row per document.

    ``n_base``: places where one of the licence names stands, the first and
    last of them as ``first_word`` and ``last_word`` (words counted from 0);
    ``base_labels``: their labels; ``labels``: those and the labels of notices
    found, both distinct, sorted and joined by commas; ``score``: the weight of
    the words that agree with the best notice, from 0 (none found) to 1.

    A null or empty text has no words.  Rows are judged one by one, also those
    that repeat or share a doc_id.
    """
    scanned = stage(licence_words(documents), "licence_words")
    base = F.col("is_name")
    found = confirmed_notices(scanned).groupBy("number").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), F.collect_set(F.when(base, F.col("label"))).alias("names"),
        F.collect_set("label").alias("all"), F.max("score").alias("score"))

    def joined(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    return scanned.select("number", "doc_id", "n_words").join(found, "number", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        joined("names").alias("base_labels"), joined("all").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in all documents under ``root``."""
    return scan_licences(read_documents(spark, root))

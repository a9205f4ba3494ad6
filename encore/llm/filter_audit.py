"""What each quality filter of a corpus removes, for every order the filters can run in.

Filters overlap: what one removes depends on which ran before it.  The audit
applies five filters in all 120 orders without running any order.  A document
is reduced to the set of filters it fails, and documents are counted per set.
Each set is mapped to one wide integer with a 64-bit field for every outcome of
every order's every step.  The integers, each times its number of documents,
add up per part of the corpus to one integer that holds all of the part's
counts.  No field can overflow into the next, as none exceeds the number of
documents.

The filters, by the letters used for them, remove documents

* A: of fewer than 100 words,
* B: with less than 80 distinct words in 100,
* C: with more than 10 capitals A-Z in 100 characters,
* D: that hold any of the characters ``#$%&*|``,
* E: whose text a document with a smaller doc_id has too.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.tables import read_documents

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
KEPT, REMOVED, REDUNDANT = range(3)
FIELD_BYTES = 8

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


@cache
def step_outcomes(failed: int) -> int:
    """All outcomes of a document that fails the filters in the bit set ``failed``, as fields of one integer.

    A field is 1 if the document is kept by a step, removed by it, or fails
    its filter after an earlier step has removed it.
    """
    fields = np.zeros((len(ORDERS), len(FILTERS), 3), f"<u{FIELD_BYTES}")
    for row, order in enumerate(ORDERS):
        gone = False
        for step, letter in enumerate(order):
            if failed >> FILTERS.index(letter) & 1:
                fields[row, step, REDUNDANT if gone else REMOVED] = 1
                gone = True
            elif not gone:
                fields[row, step, KEPT] = 1
    return int.from_bytes(fields.tobytes(), "little")


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of outcome integers: orders x steps x outcomes."""
    size = len(ORDERS) * len(FILTERS) * 3 * FIELD_BYTES
    return np.frombuffer(total.to_bytes(size, "little"), f"<u{FIELD_BYTES}").reshape(-1, len(FILTERS), 3).astype(np.int64)


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted (``n``) by part, failed filters as a bit set, and the labels good and toxic.

    Only digests of texts are shuffled.  Equal texts are counted before they
    meet, so a group of copies of any size reaches the comparison of ids as
    one row per part and label.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("body", r"[\x20\x09-\x0D]+"), "")
    measured = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("body")).select(
        "doc_id", "part", "body", words.alias("words")).select(
        "doc_id", "part", F.unhex(F.sha2("body", 256)).alias("digest"),
        ((F.size("words") < 100).cast("int")
         + (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).cast("int") * 2
         + (100 * F.length(F.regexp_replace("body", "[^A-Z]+", "")) > 10 * F.length("body")).cast("int") * 4
         + F.col("body").rlike("[#$%&*|]").cast("int") * 8).alias("failed"))
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kinds = ["part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    copies = measured.join(judged, "doc_id", "left").groupBy("digest", *kinds).agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    # The one row that passes E stands in the group with the smallest id; all others of the text are repeats.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(
        F.col("first").asc_nulls_last(), "part", "good", "toxic"))
    originals = F.when(F.col("place") == 1, 1).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("failed").alias("failed"), originals.alias("n")),
                              F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - originals).alias("n"))))
    counted = copies.withColumn("place", place).select("part", "good", "toxic", split.alias("s"))
    return counted.groupBy("part", F.col("s.failed").alias("failed"), "good", "toxic").agg(F.sum("s.n").alias("n"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part (language), order of the filters and step, zeros included.

    ``kept``: documents left after the step; ``removed``: removed by it;
    ``redundant``: failing its filter but removed earlier; ``unique_fails``:
    failing this filter only; ``good_lost`` and ``toxic_lost``: removed here
    and labelled quality 1 or toxic 1; ``shapley``: what the step's filter
    removes summed over all orders, its fair share of the whole removal times
    120.

    A null text is empty, a null language the part ''.  Of rows with equal text
    and doc_id, one counts as the original; null ids count as greatest.  Labels
    repeated for a doc_id count if any row has them.  No documents, no rows.
    """

    def count_steps(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        rows = list(zip(*(table[c].to_pylist() for c in ("failed", "good", "toxic", "n"))))
        steps, good, toxic = (unpack(sum(n * step_outcomes(failed) for failed, *kind, n in rows if wanted(*kind)))
                              for wanted in (lambda g, t: True, lambda g, t: g, lambda g, t: t))
        places = np.array([[FILTERS.index(letter) for letter in order] for order in ORDERS])
        alone = np.array([sum(n for failed, _, _, n in rows if failed == 1 << k) for k in range(len(FILTERS))])
        shapley = np.bincount(places.ravel(), steps[:, :, REMOVED].ravel(), len(FILTERS)).astype(np.int64)
        counts = [steps[:, :, KEPT], steps[:, :, REMOVED], steps[:, :, REDUNDANT], alone[places],
                  good[:, :, REMOVED], toxic[:, :, REMOVED], shapley[places]]
        total = places.size
        return pa.table({
            "part": pa.array([part] * total, pa.string()),
            "filter_order": pa.array(np.repeat(ORDERS, len(FILTERS)).tolist(), pa.string()),
            "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)), pa.int32()),
            **{name: pa.array(values.ravel().astype(np.int64)) for name, values in zip(COUNTS, counts)}})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return failed_filters(documents, labels).groupBy("part").applyInArrow(count_steps, schema)


def corpus_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents under ``root``, with their labels."""
    return audit_filters(read_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))

"""Repeated passages of words, removed from all documents but the first.

The windows of 13 words would be the edges of a de Bruijn graph of the corpus.
That graph is never built edge by edge, as it would take several times the
space of the texts.  Consecutive edges with the same anchor are taken as one
path, and paths that occur more than once meet in joins on their anchor and
content.  Only where paths of one anchor differ, because a passage starts, ends
or was edited, are their edges compared one by one.  Every path keeps its source
coordinates, which give the words to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.repeats import Units, find_runs, keyed, remove_spans, repeated_spans, word_tokens
from encore.llm.tables import read_documents, stage

EDGES = Units(word_tokens, window=13, gram=5)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document without the words that a document with a smaller id has in the same run of 13.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept_text (kept words
    joined by one space).  Words are runs without ASCII white space.  A null
    text has no words, and a row without an id neither removes nor loses any.
    """
    rows = keyed(documents)
    paths = find_runs(rows, EDGES)  # read twice below: finding them again takes less than storing them all
    repeated = paths.groupBy("anchor").count().where("count > 1")
    shared = stage(paths.join(repeated, "anchor", "left_semi"), "shared_paths")
    spans = repeated_spans(rows, shared, EDGES, later_only=True)
    return remove_spans(rows, spans, EDGES, joiner=b" ").select(
        "doc_id", F.col("tokens").alias("n_words"), F.col("removed").alias("n_removed"), "kept_sha256",
        F.col("kept").cast("string").alias("kept_text"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages in all documents under ``root``, without the texts that are left."""
    return drop_repeated_passages(read_documents(spark, root)).drop("kept_text")

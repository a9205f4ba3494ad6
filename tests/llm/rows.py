"""Small document tables with the rows that break careless code.

All texts are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None) -> DataFrame:
    """Documents with the given texts, plus columns whose names the operators also use inside."""
    ids = list(range(len(texts))) if ids is None else ids
    langs = langs or ["en"] * len(texts)
    rows = [(i, t, g, "web", len(t or ""), 7, "x") for i, t, g in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, SCHEMA + ", size long, digest string")


#: Null, empty, blank, repeated and oddly spaced texts, characters of two to four bytes, and a long one.
ODD_TEXTS = [None, "", " \n\t", "a b", "ab", "a  b ", "ab", "élan 😀 vital", "x" * 50_000, "word " * 9_000, None, "1 2 3"]
ODD_IDS = [0, 1, 2, 3, 4, 5, 4, 7, 8, None, None, 11]

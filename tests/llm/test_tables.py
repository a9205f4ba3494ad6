"""Decisions about documents that share an id, or have none."""

from __future__ import annotations

from encore.llm.tables import keep_documents
from tests.llm.rows import documents


def test_different_texts_under_one_id_stay(spark):
    rows = documents(spark, ["a", "b", "b", "c", "d"], [1, 1, 1, 2, None])
    kept = keep_documents(rows, rows.where("text = 'a'"))
    assert kept.columns == rows.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == [("1", "a"), ("1", "b"), ("None", "d")]

from __future__ import annotations

import numpy as np

from encore.llm import language_id
from encore.llm.tables import read_documents
from tests.conftest import data_dir
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents


def test_held_out_accuracy(spark):
    corpus = read_documents(spark, data_dir("sf0.01"))
    got = language_id.identify_corpus(corpus).join(corpus.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(got) > 200 and (got["lang"] == got["lang_pred"]).mean() > 0.98
    assert got["score"].between(0, 1).all()


def test_texts_without_letters_are_undetermined(spark):
    langs = ["en", None, "fr"] * 4
    got = language_id.identify_corpus(documents(spark, ODD_TEXTS, ODD_IDS, langs)).collect()
    assert len(got) == len(ODD_TEXTS)
    assert sorted(str(r.doc_id) for r in got if r.lang_pred == "und") == ["0", "1", "11", "2", "None"]
    nothing = language_id.identify_corpus(documents(spark, ["some text"], langs=[None])).collect()
    assert [(r.lang_pred, r.score) for r in nothing] == [("und", 0.0)]


def test_rejected_documents_go_and_columns_stay(spark):
    rows = documents(spark, ["good text here", "123", None])
    kept = language_id.drop_unidentified(rows)
    assert kept.columns == rows.columns and [r.doc_id for r in kept.collect()] == [0]
    assert language_id.drop_unidentified(rows.limit(0)).count() == 0


def test_a_corpus_without_labels_stays(spark):
    rows = documents(spark, ["good text here", "123", None, "été"], langs=[None] * 4)
    assert [r.doc_id for r in language_id.drop_unidentified(rows).collect()] == [0, 3]


def test_codewords_differ_for_any_number_of_languages():
    for count in (1, 2, 3, 6, 7, 40):
        code = language_id.codewords(count)
        assert len(np.unique(code, axis=0)) == count and set(code.ravel()) <= {-1, 1}

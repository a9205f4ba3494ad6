"""Ranked search against scoring every document for every query.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from encore.llm import lexical_search
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
random.seed(5)
VOCABULARY = [f"w{k}" for k in range(60)] + ["Élan", "😀", "WORD", "a"]


def some_text(size):
    return random.choice([" ", ", ", "-"]).join(random.choices(VOCABULARY, [1 / (k + 1) for k in range(len(VOCABULARY))], k=size))


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scored(texts, ids, queries, k=20):
    tallies = [Counter(terms(t)) for t in texts]
    sizes = [sum(t.values()) for t in tallies]
    documents, total = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for tally in tallies for t in tally)
    result = set()
    for item, query in queries:
        found = []
        for i, tally, n in zip(ids, tallies, sizes):
            if not n:
                continue
            m = 75 + 25 * n * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                        * (10**9 * tally[t] // (1000 * tally[t] + 12 * m)) for t in terms(query) if tally[t])
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        result |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:k], 1)}
    return result


@pytest.mark.parametrize("limits", [{}, {"SLICE": 7, "QUERIES": 5, "FIRST_VISITS": 2}])
def test_same_ranking_as_scoring_all(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    texts = ODD_TEXTS + [some_text(random.choice([1, 3, 3, 40, 41, 300])) for _ in range(250)]
    texts += texts[20:60]
    ids = ODD_IDS + [1000 - k for k in range(len(texts) - len(ODD_IDS))]
    queries = [(k, some_text(12)) for k in range(12)] + [(50, None), (51, " ?"), (52, "unknown"), (53, "w3 " * 40), (None, "élan w59")]
    asked = spark.createDataFrame(queries + queries[:2], "item_id long, text string").selectExpr("*", "1 AS m", "'x' AS term")
    rows = lexical_search.rank_documents(documents(spark, texts, ids), asked).collect()
    got = {(r.item_id, r["rank"], r.doc_id, r.score) for r in rows}
    assert len(got) == len(rows) and got == scored(texts, ids, queries)


def test_queries_of_very_many_terms_are_summed_in_integers():
    row = type("Row", (), {"query": 1, "term": "a", "weight": 2**40})
    assert lexical_search.Queries([row]).weights(["a", "b"]).tolist() == [[2**40], [0]]
    assert lexical_search.Queries([row]).kind is lexical_search.np.int64


def test_empty_tables(spark):
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for docs, queries in ((documents(spark, ["a"]).limit(0), asked), (documents(spark, ["a b"]), asked.limit(0))):
        assert lexical_search.rank_documents(docs, queries).count() == 0

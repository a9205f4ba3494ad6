"""Licence notices against a plain search of every text.  The texts are made up for the tests."""

from __future__ import annotations

import re

from encore.llm import license_scan
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents

PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
TEXTS = {
    "Released under the MIT License.": "mit",
    "mit license MIT-LICENSE mit\nlicense, license mit; general general public license": "gpl,mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Licensed under CC BY-NC 4.0. élan": "cc-by-nc-4.0",
    "(c) someone. " + NOTICE: "mit",
    NOTICE.replace("copy", "duplicate").replace("person", "reader"): "mit",
    NOTICE.replace("free of charge", "for a fee"): "",
    "Mit Licenses, the limit license, éMIT License": "",
    "general publicé license, apac\u212ahe license, a license of public and general use under version 2": "",
    "word " * 30_000 + "The Apache License " + "license " * 5_000: "apache",
    "The MIT License. " * 3_000: "mit",
}


def base(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(k, label) for label, phrase in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase)] == phrase]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_names_match_plain_search_and_notices_are_labelled(spark):
    texts = [*ODD_TEXTS, *TEXTS]
    ids = [*ODD_IDS, *range(100, 100 + len(TEXTS))]
    rows = license_scan.scan_licences(documents(spark, texts, ids).selectExpr("*", "'a' AS word", "1 AS at")).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows), key=str)
    assert got == sorted(((i, *base(t)) for i, t in zip(ids, texts)), key=str)
    labels = {r.doc_id: (r.labels, r.score) for r in rows}
    for i, (text, expected) in enumerate(TEXTS.items(), 100):
        assert labels[i][0] == expected, text[:80]
        assert (labels[i][1] > 0) == bool(expected) and labels[i][1] <= 1


def test_empty_table(spark):
    assert license_scan.scan_licences(documents(spark, ["a"]).limit(0)).count() == 0

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

from encore.llm import exact_dedup
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[digest(text)].append((-len(text or ""), i is None, i or 0, i))
    out = []
    for i, text in rows:
        group = groups[digest(text)]
        keep = min(group, key=lambda g: g[:3])[3]
        out.append((i, keep, len(group), i == keep, digest(text)))
    return sorted(out, key=str)


def test_matches_brute_force_on_odd_rows(spark):
    got = exact_dedup.deduplicate_corpus(documents(spark, ODD_TEXTS, ODD_IDS)).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(list(zip(ODD_IDS, ODD_TEXTS)))


def test_new_batch_against_history(spark):
    seen = documents(spark, ["one", "two", "two "], [1, 2, 3])
    new = documents(spark, ["o n e", "three", "three"], [10, 11, 12])
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.deduplicate(new, seen).collect()}
    assert got == {1: (10, 2), 10: (10, 2), 2: (3, 2), 3: (3, 2), 11: (11, 2), 12: (11, 2)}


def test_empty_table(spark):
    assert exact_dedup.deduplicate_corpus(documents(spark, ["a"]).limit(0)).count() == 0


def test_one_row_stays_for_each_text(spark):
    kept = exact_dedup.drop_exact_duplicates(documents(spark, ["a", "a ", "b", "b", "b"], [1, 2, 3, 3, 3]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(2, "a "), (3, "b")]
    assert "digest" in kept.columns


def test_perfect_hash_is_minimal():
    words = np.random.default_rng(1).integers(0, 2**63, (5_000, 4)).astype(np.uint64)
    levels = exact_dedup.perfect_hash(words)
    assert sorted(exact_dedup.slots_of(words, levels)) == list(range(5_000))

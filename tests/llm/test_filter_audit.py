"""The audit against filters applied one after the other, in every order."""

from __future__ import annotations

import re
from collections import Counter

from encore.llm import filter_audit
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents

LONG = " ".join(f"w{k}" for k in range(120))
TEXTS = [*ODD_TEXTS, LONG, LONG, LONG + " #", LONG.upper(), "W " * 150, "same line " * 60 + "|", LONG]
IDS = [*ODD_IDS, 20, 21, 22, 23, 24, 25, 19]
LANGS = [None if k % 5 == 4 else ("en", "fr")[k % 2] for k in range(len(TEXTS))]
LABELS = [(20, 1, 0), (21, 0, 1), (22, 1, 1), (24, None, 1), (25, 1, None), (2, 1, 1), (2, 0, 0), (999, 1, 1)]


def expected():
    texts = [t or "" for t in TEXTS]
    seen, fails = set(), [""] * len(texts)
    for k in sorted(range(len(texts)), key=lambda k: (IDS[k] is None, IDS[k] or 0, LANGS[k] or "")):
        text = texts[k]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[k] = "".join(letter for letter, failed in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search("[#$%&*|]", text), text in seen)) if failed)
        seen.add(text)
    good, toxic = {i for i, q, _ in LABELS if q}, {i for i, _, t in LABELS if t}
    counts, shapley = Counter(), Counter()
    for part in {lang or "" for lang in LANGS}:
        mine = [k for k in range(len(texts)) if (LANGS[k] or "") == part]
        for order in filter_audit.ORDERS:
            left = list(mine)
            for step, letter in enumerate(order, 1):
                out = [k for k in left if letter in fails[k]]
                gone = [k for k in mine if k not in left]
                left = [k for k in left if k not in out]
                shapley[part, letter] += len(out)
                counts[part, order, step] = (
                    len(left), len(out), sum(letter in fails[k] for k in gone), sum(fails[k] == letter for k in mine),
                    sum(IDS[k] in good for k in out), sum(IDS[k] in toxic for k in out))
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in counts.items()}


def test_every_order_matches_filters_run_in_turn(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").selectExpr("*", "'x' AS text", "1 AS failed")
    rows = filter_audit.audit_filters(documents(spark, TEXTS, IDS, LANGS).selectExpr("*", "1 AS part", "2 AS n"), labels).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in filter_audit.COUNTS) for r in rows}
    assert len(got) == len(rows) and got == expected()


def test_counts_beyond_32_bits_stay_in_their_fields():
    total = sum(10**15 * filter_audit.step_outcomes(failed) for failed in range(32))
    assert set(filter_audit.unpack(total)[:, :, filter_audit.REMOVED].sum(axis=1)) == {31 * 10**15}


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents(spark, ["a"]).limit(0), labels).count() == 0

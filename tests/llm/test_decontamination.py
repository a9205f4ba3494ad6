from __future__ import annotations

import random

import pyarrow as pa

from encore.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents

ITEM = "the quick grey heron waits beside a cold river until small fish forget that it is there at all"
FILLER = " ".join(f"pad{k}" for k in range(60))


def test_exact_and_edited_copies_are_found(spark):
    edited = ITEM.replace("grey", "white").replace("small fish", "the fish").upper() + "!"
    texts = [*ODD_TEXTS, f"{FILLER} {ITEM} {FILLER}", f"{FILLER} {edited}", ITEM[:30] + FILLER, FILLER]
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (10, "")], "item_id long, text string")
    rows = documents(spark, texts)
    got = {r.doc_id: r for r in decontamination.find_leaks(rows, benchmark).collect()}
    first = len(ODD_TEXTS)
    assert set(got) == {first, first + 1} and {r.item_id for r in got.values()} == {7}
    assert got[first].score == 1 and got[first].passage == ITEM and 0.5 < got[first + 1].score < 1
    kept = decontamination.drop_leaked(rows, benchmark)
    assert kept.count() == len(texts) - 2 and kept.columns == rows.columns
    assert decontamination.find_leaks(rows.limit(0), benchmark).count() == 0
    assert decontamination.find_leaks(rows, benchmark.limit(0)).count() == 0


def test_many_equal_edited_copies_beside_a_verbatim_one(spark):
    """Seeds that most copies hold count as much as those of a single document."""
    words = [f"fact{k}" for k in range(36)]
    edited = [f"other{k}" if k % 6 == 5 else w for k, w in enumerate(words)]
    rows = documents(spark, [" ".join(words), *[f"{FILLER} {' '.join(edited)} {k}" for k in range(8)], FILLER])
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(rows, benchmark).collect()} == set(range(9))


def edited(words, way):
    """A copy with words replaced at regular or random places, dropped, or added; all made up for the test."""
    kind, step = way
    if kind == "every":
        return [f"new{k}" if k % step == step - 1 else w for k, w in enumerate(words)]
    if kind == "random":
        return [f"new{k}" if random.random() < 1 / step else w for k, w in enumerate(words)]
    if kind == "drop":
        return [w for w in words if random.random() > 1 / step]
    return [x for k, w in enumerate(words) for x in ([w, f"new{k}"] if random.random() < 1 / step else [w])]


def test_recall_of_edited_copies_against_aligning_every_pair(spark):
    random.seed(4)
    common = "the of and to a in is it that for".split()
    vocabulary = common * 40 + [f"term{k}" for k in range(1500)]
    items = [random.choices(vocabulary, k=random.choice([6, 12, 25, 40, 80])) for _ in range(40)]
    ways = [("every", 3), ("every", 4), ("every", 5), ("random", 4), ("random", 3), ("drop", 4), ("add", 3)]
    copies = [edited(item, way) for item in items[:25] for way in ways]
    texts = [" ".join([*random.choices(vocabulary, k=30), *copy, *random.choices(vocabulary, k=30)]) for copy in copies]
    hashes = [w[3] for _, o, w in decontamination.plain_words(pa.array([" ".join(i) for i in items]))][0]
    ends = [0]
    for item in items:
        ends.append(ends[-1] + len(item))
    wanted = set()
    for doc, text in enumerate(texts):
        passage = next(decontamination.plain_words(pa.array([text])))[2][3]
        for number, item in enumerate(items):
            best = decontamination.align(hashes[ends[number]:ends[number + 1]], passage)[0]
            if best >= decontamination.LEAKED * decontamination.MATCH * len(item):
                wanted.add((doc, number))
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert len(wanted) > 100 and got <= wanted
    assert len(got) >= 0.95 * len(wanted), (len(got), len(wanted))


def test_a_phrase_of_many_items_starts_no_comparison():
    phrase = "which of the following is"
    for count in (100, 4000):
        index = decontamination.SeedIndex(pa.array([f"{phrase} x{k} y{k} z{k} u{k} v{k}" for k in range(count)]))
        _, _, (rows, _, _, hashes) = next(decontamination.plain_words(pa.array([f"a {phrase} b", f"{phrase} x7 y7 z7 u7 v7"])))
        found = index.candidates(rows, hashes)
        assert set(zip(found[0].tolist(), found[1].tolist())) == {(1, 7)}

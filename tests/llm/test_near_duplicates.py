from __future__ import annotations

import random

from encore.llm import near_duplicates
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents


def shingles(text):
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}


def test_recall_against_brute_force(spark):
    """Groups of edited copies: similar pairs share a class, and a class is one group's."""
    rng, texts, group = random.Random(5), [], []
    for g in range(40):
        base = [f"w{rng.randrange(400)}" for _ in range(120)]
        for _ in range(rng.choice([1, 2, 5, 30])):
            copy = list(base)
            for k in rng.sample(range(120), rng.randrange(4)):
                copy[k] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
            group.append(g)
    got = {r.doc_id: r for r in near_duplicates.find_near_duplicates(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if group[a] == group[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = sum(got[a].class_id == got[b].class_id for a, b in pairs)
    assert len(pairs) > 500 and found >= 0.99 * len(pairs)
    assert all(group[r.class_id] == group[i] for i, r in got.items())
    assert {i for i, r in got.items() if r.kept} == {r.class_id for r in got.values()}


def edited(rng, words, count):
    copy = list(words)
    for k in rng.sample(range(len(words)), count):
        copy[k] = f"edit{rng.randrange(10**9)}"
    return copy


def test_families_of_closer_texts_are_joined(spark):
    """Texts are about 0.97 alike inside a family and 0.85 across the two."""
    rng, texts = random.Random(3), []
    for g in range(10):
        base = [f"g{g}w{k}" for k in range(600)]
        for family in (base, edited(rng, base, 7)):
            texts += [" ".join(edited(rng, family, 1)) for _ in range(12)]
    got = near_duplicates.find_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == {k: k // 24 * 24 for k in range(240)}
    assert {r.doc_id: r.n_links for r in got} == {k: len(set(texts[k // 24 * 24:][:24])) - 1 for k in range(240)}


def test_links_are_all_similar_texts_and_no_others(spark):
    """Every text differs a little more from the first one, so the ends of a row are connected but not similar."""
    texts = []
    for g in range(6):
        words = [f"g{g}w{k}" for k in range(400)]
        for k in range(40):
            texts.append(" ".join(words))
            words[k * 10] = f"g{g}new{k}"
    got = {r.doc_id: r for r in near_duplicates.find_near_duplicates(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    links = [sum(a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in range(a // 40 * 40, a // 40 * 40 + 40))
             for a in range(len(texts))]
    assert max(links) < 39 and all(r.n_links <= links[k] for k, r in got.items())
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(links)
    assert {k: r.class_id for k, r in got.items()} == {k: k // 40 * 40 for k in got}


def test_copies_have_no_links_but_share_those_of_their_text(spark):
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join(words)] * 3 + [" ".join(words[:-1])] + [" ".join(words[::-1])] * 2 + ["alone"]
    got = near_duplicates.find_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.class_id, r.class_size, r.n_links) for r in got] == [(0, 4, 1)] * 4 + [(4, 2, 0)] * 2 + [(6, 1, 0)]


def test_recall_among_thousands_of_texts_from_one_template(spark):
    """Half of all shingles are shared by any two texts, so thousands meet under the same prefixes."""
    rng, texts = random.Random(4), []
    template = [f"t{k}" for k in range(96)]
    for k in range(8000):
        own = [f"n{k}w{j}" for j in range(44)]
        copy = template + own
        for start in (4, 49, 94):  # apart from each other, so each edit changes five shingles
            copy[start + rng.randrange(36)] = f"edit{k}at{start}"
        texts += [" ".join(template + own), " ".join(copy)]
    got = {r.doc_id: r.class_id for r in near_duplicates.find_near_duplicates(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    pairs = [k for k in range(0, len(texts), 2) if len(sets[k] & sets[k + 1]) >= 0.8 * len(sets[k] | sets[k + 1])]
    found = sum(got[k] == got[k + 1] for k in pairs) / len(pairs)
    assert len(pairs) == 8000 and found >= 0.993  # 0.996 of pairs just above the threshold share a prefix
    assert all(got[k] // 2 == k // 2 for k in got)


def test_odd_rows_and_empty_table(spark):
    rows = documents(spark, ODD_TEXTS, ODD_IDS)
    got = near_duplicates.find_near_duplicates(rows)
    assert got.count() == len(ODD_TEXTS)
    assert near_duplicates.drop_near_duplicates(rows).columns == rows.columns
    assert near_duplicates.find_near_duplicates(rows.limit(0)).count() == 0


def test_long_chains_are_one_class(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert [tuple(r) for r in near_duplicates.connected_classes(links).select("class").distinct().collect()] == [(0,)]


def test_prefix_is_shortened_to_the_target():
    depth = near_duplicates.match_depth()
    assert 1 - (1 - 0.8**depth) ** near_duplicates.TREES >= 0.99 > 1 - (1 - 0.8 ** (depth + 1)) ** near_duplicates.TREES

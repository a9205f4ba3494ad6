from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from encore.llm.passage_dedup import drop_repeated_passages
from encore.llm.suffix_dedup import drop_repeated_strings
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents


def corpus():
    """Texts that share passages whole, cut short, edited and inside one another."""
    rng = random.Random(9)
    passages = [" ".join(f"w{rng.randrange(300)}" for _ in range(60)) for _ in range(4)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(3):
            words = rng.choice(passages).split()
            a, b = sorted(rng.sample(range(61), 2))
            parts += words[a:b] + [f"new{rng.randrange(10**6)}" for _ in range(rng.randrange(8))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    return [*ODD_TEXTS, *texts], [*ODD_IDS, *range(100, 160)]


def test_passages_match_brute_force(spark):
    texts, ids = corpus()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, w in zip(ids, words):
        for k in range(len(w) - 12 if i is not None else 0):
            first[tuple(w[k:k + 13])] = min(first.get(tuple(w[k:k + 13]), i), i)
    want = Counter()
    for i, w in zip(ids, words):
        gone = set()
        for k in range(len(w) - 12 if i is not None else 0):
            if first[tuple(w[k:k + 13])] < i:
                gone |= set(range(k, k + 13))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    rows = documents(spark, texts, ids)
    assert Counter(tuple(r) for r in drop_repeated_passages(rows).collect()) == want
    assert drop_repeated_passages(rows.limit(0)).count() == 0


def test_strings_match_brute_force_in_any_number_of_batches(spark):
    texts, ids = corpus()
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + 200] for b in raw for k in range(len(b) - 199))
    want = Counter()
    for i, b in zip(ids, raw):
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    rows = documents(spark, texts, ids)
    for batches in (1, 4):
        assert Counter(tuple(r)[:5] for r in drop_repeated_strings(rows, batches).collect()) == want
    assert drop_repeated_strings(rows.limit(0)).count() == 0

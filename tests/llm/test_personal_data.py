"""All addresses, numbers, passwords and keys here are made up; the card numbers are well-known test numbers."""

from __future__ import annotations

import hashlib
import random
import re

from encore.llm import personal_data
from tests.llm.rows import ODD_TEXTS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    *ODD_TEXTS, "write a.b+c@mail.example.com_x@y.zz or @none@a.b", "😀 10.0.0.1 and 1.2.3.4.5.6.7.8 but 300.1.1.1 and 001.2.3.255",
    "pay 4111 1111 1111 1111, 4111111111111112, 5500-0000-0000-0004", "call +1 (555) 010-9999. or +12 345 or +1234567890123456",
    "4111111111111111 4111111111111111", "tel. 555-010-4477", "a" * 20_000 + "@", "1 " * 5_000,
]


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    found = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


def test_well_formed_spans_match_plain_search(spark):
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        base = base_spans(text)
        assert set(base) <= set(got[i].spans.split(",")) | ({""} if not base else set()), text
        counts = [sum(s.startswith(kind) for s in base) for kind in PATTERNS]
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == counts
        assert got[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert got[i].n_spans == len([s for s in got[i].spans.split(",") if s])


def test_precision_and_recall_of_additions(spark):
    """Held against spans that were put in on purpose, among lookalikes that are no personal data."""
    rng = random.Random(8)

    def digits(count):
        return "".join(rng.choice("0123456789") for _ in range(count))

    def hexes(count):
        return digits(3) + "ab" + "".join(rng.choice("0123456789abcdef") for _ in range(count - 5))

    plain = [lambda: f"write to ann{digits(3)}@mail.example.com", lambda: f"call +1 (555) {digits(3)}-{digits(4)}",
             lambda: f"the server {rng.randrange(1, 99)}.20.30.40", lambda: "pay by card 4111 1111 1111 1111", lambda: "nothing at all"]
    private = [lambda: ("contact ", f"ann{digits(2)} [at] example [dot] org"), lambda: ("phone ", f"555-{digits(3)}-{digits(4)}"),
               lambda: ("password=", hexes(18)), lambda: ('api token = "', hexes(40)), lambda: ("we use ", "AKIA" + digits(2) + "QWERTZ" + digits(8)),
               lambda: ("secret: ", "p4ss" + digits(4) + "!x")]
    harmless = [lambda: f"commit {hexes(40)}", lambda: f"sha256: {hexes(64)}", lambda: f"see {hexes(32)} there", lambda: f"version 555-{digits(3)}-{digits(4)}",
                lambda: f"order id {digits(16)}x", lambda: "password: whatever you like", lambda: "an extraordinarily-long-compound-word"]
    texts, want = [], set()
    for i in range(1200):
        text = "so it is "
        if i % 3 == 0:
            before, value = rng.choice(private)()
            want.add((i, len(text + before), len(text + before + value)))
            text += before + value
        else:
            text += rng.choice(plain if i % 3 == 1 else harmless)()
        texts.append(text + " and so on")
    got = set()
    for r in personal_data.find_personal_data(documents(spark, texts)).collect():
        base = base_spans(texts[r.doc_id])
        got |= {(r.doc_id, *map(int, s.split(":")[1:])) for s in r.spans.split(",") if s and s not in base}
    assert len(got & want) >= 0.95 * len(want), sorted(texts[i] for i, *_ in want - got)[:20]
    assert len(got & want) >= 0.95 * len(got), sorted(texts[i] for i, *_ in got - want)[:20]


def test_many_matches_in_one_text(spark):
    text = "1.2.3.4 " * 60_000
    row = personal_data.find_personal_data(documents(spark, [text])).first()
    assert row.n_ip == 60_000 and row.spans.endswith(f"ip:{len(text) - 8}:{len(text) - 1}")


def test_empty_table(spark):
    assert personal_data.find_personal_data(documents(spark, ["a"]).limit(0)).count() == 0


def test_labelers_that_agree_are_trusted():
    real = personal_data.vote_probabilities({(1, 1, 1): 80, (0, 0, 0): 60, (1, 1, 0): 10, (0, 0, 1): 10, (None, 1, None): 5})
    assert real[1, 1, 1] > 0.95 and real[0, 0, 0] < 0.05 and real[1, 1, 0] > real[0, 0, 1]

"""Personal data in documents, from weak labelers instead of hand-labelled spans.

Well-formed e-mail addresses, IPv4 addresses, payment cards and international
phone numbers are always reported.  Looser candidates (addresses spelled with
"at" and "dot", national phone numbers, a card right beside other digits) and
secrets that give access to someone's account (passwords, tokens, access keys)
are reported only if a classifier finds them likely:

1. Three labelers vote on every candidate, well-formed ones included: its
   format, a gazetteer (known domain endings, card issuers, country codes,
   prefixes of issued keys) and the words before it.  Each may abstain.
2. Expectation-maximisation over the counts of vote patterns estimates how
   reliable each labeler is and, from that, how likely each pattern is real.
3. Logistic regression on features of the span learns these probabilities.

All work on documents is row-wise with built-in functions: there is no shuffle
but the count of vote patterns, whose number is bounded.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_documents, stage

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# A match starts at the first character of a run (or right after the last match) and runs are taken whole,
# so the time stays in proportion to the text whatever it holds.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Candidates that the strict patterns miss.  Each needs a character before it that cannot continue it.
#: A secret is a long run that holds a digit, or whatever is assigned to a password.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?[(\[](?:dot|DOT)[)\]] ?[A-Za-z0-9-]{1,63}+|\.[A-Za-z0-9-]{1,63}+)++",
    "card": r"(?<![0-9])[0-9]{14,19}+(?![0-9])",
    "phone": r"(?<![0-9+.)-]|[0-9+)] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "secret": r"(?<=(?i:password|passwd|pwd|secret)[\"']?[ ]{0,2}[:=][ ]{0,2}[\"']?)[^\s\"',;:=]{8,}+"
              r"|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
}

#: What a text must hold to be searched for a kind at all: plain patterns, as most texts match none of them.
GATES = {
    "email": "@", "ip": r"[0-9]\.[0-9]+\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]",
    "loose_email": r"[(\[](?:at|AT)[)\]]", "loose_card": "[0-9]{14}", "loose_phone": "[0-9]{3}[ .-][0-9]{4}",
    "loose_secret": "[A-Za-z][0-9]|[0-9][A-Za-z]",
}

#: Words before a span that speak for its kind, and characters that speak for code or a version number.
CUES = {"email": "e-?mail|contact|write|@", "ip": r"\bip\b|address|host|server",
        "card": "card|visa|payment|account", "phone": "phone|tel|call|fax|mobile|contact",
        "secret": r"(?:passw(?:or)?d|pwd|secret|token|key|credentials?|bearer)[\s\"':=]*$"}
_COUNTER = r"(?:=|#|version|\bv|\bid|isbn|serial)[\s\"':]*$"
COUNTER_CUES = dict.fromkeys(PATTERNS, _COUNTER) | {
    "secret": r"(?:commit|revision|build|sha-?[0-9]*|md5|hash|checksum|digest|uuid|etag|\bid|file)[\s\"':=#]*$"}
CUE_WINDOW = 40

#: Endings of mail domains, leading digits of card issuers, country calling codes, and prefixes that mark issued keys.
GAZETTEER = {
    "email": r"(?i)[.\])]\s?(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at)$",
    "ip": r"^(?!0|127\.|255\.)[0-9]",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
    "secret": r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abp]-|eyJ)",
}

LIKELY = 0.9
MATCH_BLOCK = 256
EM_ROUNDS = 100


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def well_formed(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": count.between(14, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": count.between(10, 15),
        "secret": value.rlike("^(?=(?:[^0-9]*[0-9]){3})(?=(?:[^A-Za-z]*[A-Za-z]){2})"),  # neither a word nor a number
    }[kind]


def find_all(text: Column, pattern: str) -> Column:
    """Every match as (start, end, value, before), in code points: what lies between the matches gives their places.

    ``before`` is the lower-cased text that leads up to the match, as far as
    the last one.  Matches are added up in blocks, as each step copies the list
    that it extends.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string, before: string>>)")

    def add_match(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        before = F.lower(F.right(pair["gap"], F.lit(CUE_WINDOW)))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    def add_all(found: Column) -> Column:
        def add_block(state: Column, first: Column) -> Column:
            block = F.aggregate(F.slice(found, first, MATCH_BLOCK), F.struct(state["at"].alias("at"), empty.alias("spans")), add_match)
            return F.struct(block["at"].alias("at"), F.concat(state["spans"], block["spans"]).alias("spans"))

        blocks = F.sequence(F.lit(1), F.size(found), F.lit(MATCH_BLOCK))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add_block, lambda s: s["spans"])

    return F.transform(F.array(pairs), add_all)[0]  # so that the text is searched once, not for every block


def _described(searched: Column, kind: str, pattern: str, loose: bool) -> Column:
    """Candidates of one kind with the three votes (1, 0 or null) and the features of the span."""

    def describe(span: Column) -> Column:
        value, before = span["value"], span["before"]
        checked = not loose or kind in ("card", "secret")
        sound = well_formed(kind, value) if checked else F.lit(False)
        known = value.rlike(GAZETTEER[kind])
        if kind == "secret":  # most issuers do not mark their keys
            known = F.when(known, True)
        cue = F.when(before.rlike(COUNTER_CUES[kind]), 0).when(before.rlike(CUES[kind]), 1)
        addable = F.lit(loose) & (sound | F.lit(not checked))
        if kind == "secret":  # a file's hash looks the same, so the format alone proves nothing
            addable = addable & F.coalesce(known | (cue == 1), F.lit(False))
        return F.struct(
            span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["end"].alias("end"),
            (sound & F.lit(not loose)).alias("base"), addable.alias("addable"),
            sound.cast("int").alias("format"), known.cast("int").alias("gazetteer"), cue.alias("context"),
            F.coalesce(cue == 1, F.lit(False)).cast("int").alias("cued"),
            F.coalesce(cue == 0, F.lit(False)).cast("int").alias("countered"),
            F.least(F.length(value) / 8, F.lit(4)).cast("int").alias("size"),
            value.rlike(r"[ ().-]").cast("int").alias("grouped"))

    return F.transform(find_all(searched, pattern), describe)


def candidates(documents: DataFrame) -> DataFrame:
    """doc_id and all candidate spans of the whole text (null counts as empty)."""
    text = F.col("text")
    gated = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*", *(text.rlike(p).alias(f"may_{k}") for k, p in GATES.items()))

    def searched(gate: str) -> Column:
        return F.when(F.col(f"may_{gate}"), text).otherwise("")

    strict = [_described(searched(k), k, p, False) for k, p in PATTERNS.items()]
    loose = [_described(searched(f"loose_{k}"), k, p, True) for k, p in LOOSE.items()]
    return gated.select("doc_id", F.concat(*strict, *loose).alias("spans"))


def vote_probabilities(counts: dict[tuple, int]) -> dict[tuple, float]:
    """Probability that each vote pattern is real, by expectation-maximisation over the patterns' counts.

    Labelers are independent given the truth.  Rates are smoothed, and start
    from labelers that are right more often than not, which settles which side
    counts as real.
    """
    voters, prior = range(len(next(iter(counts), ()))), 0.5
    rates = {(v, truth): 0.8 if truth else 0.2 for v in voters for truth in (0, 1)}
    real: dict[tuple, float] = {}
    for _ in range(EM_ROUNDS):
        for votes in counts:
            odds = math.log(prior / (1 - prior))
            for v in voters:
                if votes[v] is not None:
                    yes, no = rates[v, 1], rates[v, 0]
                    odds += math.log(yes / no) if votes[v] else math.log((1 - yes) / (1 - no))
            real[votes] = 1 / (1 + math.exp(-odds))
        for v in voters:
            for truth in (0, 1):
                weight = {k: n * (real[k] if truth else 1 - real[k]) for k, n in counts.items() if k[v] is not None}
                yes = sum(w for k, w in weight.items() if k[v])
                rates[v, truth] = (yes + (1.6 if truth else 0.4)) / (sum(weight.values()) + 2)
        prior = (sum(n * real[k] for k, n in counts.items()) + 1) / (sum(counts.values()) + 2)
    return real


VOTES = ["format", "gazetteer", "context"]
FEATURES = ["gazetteer", "cued", "countered", "size", "grouped", *(f"is_{k}" for k in KINDS[1:])]


def _features(span: Column) -> list[Column]:
    plain = [F.coalesce(span[f], F.lit(0)).cast("double") for f in FEATURES if not f.startswith("is_")]
    return plain + [(span["kind"] == k).cast("double") for k in range(1, len(KINDS))]


def span_classifier(found: DataFrame):
    """A function from a span column to its probability, learned from the labelers' agreement."""
    span = F.explode("spans").alias("span")
    columns = dict.fromkeys([*VOTES, "kind", *FEATURES[:5]])
    patterns = stage(found.select(span).select("span.*").groupBy(*columns).count(), "vote_patterns")
    totals = patterns.groupBy(*VOTES).agg(F.sum("count").alias("n")).collect()
    counts = {tuple(r[v] for v in VOTES): r["n"] for r in totals}
    if not counts:
        return lambda s: F.lit(0.0)
    real = vote_probabilities(counts)
    key = F.concat_ws(",", *(F.coalesce(F.col(v).cast("string"), F.lit("-")) for v in VOTES))
    chance = F.create_map(*(F.lit(x) for votes, p in real.items()
                            for x in (",".join("-" if v is None else str(v) for v in votes), p)))[key]
    row = F.struct(*patterns.columns)
    rows = patterns.select("count", chance.alias("real"), *(c.alias(f"f_{f}") for c, f in zip(_features(row), FEATURES)))
    both = rows.withColumn("label", F.lit(1.0)).withColumn("weight", F.col("count") * F.col("real")).unionByName(
        rows.withColumn("label", F.lit(0.0)).withColumn("weight", F.col("count") * (1 - F.col("real"))))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(
        VectorAssembler(inputCols=[f"f_{f}" for f in FEATURES], outputCol="features").transform(both.coalesce(1)))
    weights, intercept = [float(w) for w in model.coefficients], float(model.intercept)

    def probability(s: Column) -> Column:
        total = F.lit(intercept)
        for feature, weight in zip(_features(s), weights):
            total = total + feature * weight
        return 1 / (1 + F.exp(-total))

    return probability


def _listed(spans: Column) -> Column:
    """kind:start:end of sorted spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data per document.

    Returns doc_id, the well-formed spans of each kind counted (n_email, n_ip,
    n_card, n_phone), their list's base_sha256, spans, the list with the
    classifier's additions, and their number n_spans.  A span is written as
    ``kind:start:end`` in code points, end exclusive, and the list is sorted by
    start and then kind.  An addition never overlaps a well-formed span.
    Repeated rows are each searched and reported.
    """
    found = stage(candidates(documents), "pii_candidates")
    probability = span_classifier(found)
    base = F.array_sort(F.filter("spans", lambda s: s["base"]))
    likely = F.filter("spans", lambda s: s["addable"] & (probability(s) >= LIKELY) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(PATTERNS)]
    return found.withColumn("base", base).withColumn("every", F.array_sort(F.concat("base", likely))).select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("every")).alias("spans"),
        F.size("every").cast("long").alias("n_spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents under ``root``."""
    return find_personal_data(read_documents(spark, root))

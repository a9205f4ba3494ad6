"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit of the codewords a binary
classifier over byte 4-grams tells the languages with a 1 from those with a 0;
their margins are compared with every codeword under a logistic loss, weighted
by how well each classifier separates its sides.  The codeword with the least
loss wins, and a close second marks the answer as ambiguous.

The classifiers are naive Bayes, so learning is one count of 4-grams per
language over all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_documents
from encore.llm.text_arrays import text_bytes

GRAM_BITS = 14
UNKNOWN = "und"
LETTER = r"\p{L}"
#: Above this many languages the code is drawn at random instead of listing every split.
EXHAUSTIVE = 6
RANDOM_BITS = 64
#: Loss margin, relative to a typical document's, under which the two best languages count as tied.
AMBIGUOUS = 0.1
#: Byte positions worked on at a time, so a very long text needs no more memory than others.
BLOCK = 1 << 20

#: Letters in lower case and bytes of longer characters stay, all else becomes a space.
_FOLD = np.array([b | 32 if 65 <= (b & ~32) <= 90 else b if b > 127 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray     # languages x bits, of -1 and 1
    weights: np.ndarray  # gram buckets x bits: log-ratios scaled so that 1 is a typical margin
    trust: np.ndarray    # bits: each classifier's share in the loss


def gram_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document index and hash bucket of every 4-gram that lies inside one document."""
    data, offsets = text_bytes(texts)
    for start in range(0, len(data), BLOCK):
        part = _FOLD[data[start:start + BLOCK + 3]].astype(np.uint32)
        grams = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        at = np.arange(start, start + len(grams))
        owner = np.searchsorted(offsets, at, side="right") - 1
        inside = (at + 3 < offsets[owner + 1]) & (grams != 0x20202020)
        yield owner[inside], (grams[inside] * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def codewords(count: int) -> np.ndarray:
    """One row of -1 and 1 per language: every way to split a few languages in two, else random even splits."""
    if count < 2:
        return np.ones((count, 1))
    if count <= EXHAUSTIVE:
        splits = range(1, 2 ** (count - 1))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(count)])
    ranks = np.random.default_rng(count).random((count, RANDOM_BITS)).argsort(axis=0)
    return np.where(ranks < count // 2, 1, -1)


def learn(documents: DataFrame) -> LanguageModel:
    """Count 4-grams per language over all rows with a text and a ``lang``, and fit a classifier per code bit."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names, kinds = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
            sums = np.zeros(len(names) << GRAM_BITS, np.int64)
            for owner, grams in gram_blocks(batch["text"]):
                sums += np.bincount((kinds[owner] << GRAM_BITS) + grams, minlength=len(sums))
            for name, row in zip(names, sums.reshape(len(names), -1)):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()),
                                              "gram": pa.array(seen, pa.int32()), "n": pa.array(row[seen])})

    counted = (documents.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
               .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rows = counted.collect()  # at most one row per language and bucket
    languages = sorted({r.lang for r in rows})
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    place = {name: k for k, name in enumerate(languages)}
    for r in rows:
        counts[place[r.lang], r.gram] += r.n
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((1 << GRAM_BITS, code.shape[1]))
    trust = np.ones(code.shape[1])
    if len(languages) > 1:
        for bit, sides in enumerate(code.T):
            ratio = np.log(shares[sides > 0].mean(axis=0) / shares[sides < 0].mean(axis=0))
            typical = np.abs(shares @ ratio).min()
            weights[:, bit], trust[bit] = ratio / max(typical, 1e-6), typical
    return LanguageModel(languages, code, weights.astype(np.float32), trust / trust.sum())


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language's index, its probability and the ambiguity flag for rows of margins."""
    losses = np.log1p(np.exp(-4 * np.clip(margins, -3, 3)[:, None, :] * model.code[None])) @ model.trust
    best = losses.argmin(axis=1)
    odds = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
    gaps = np.partition(losses, 1, axis=1)[:, 1] - losses.min(axis=1) if losses.shape[1] > 1 else np.ones(len(losses))
    return best, 1 / odds.sum(axis=1), gaps < AMBIGUOUS


def predict(documents: DataFrame, model: LanguageModel, *others: Column) -> DataFrame:
    """doc_id, the ``others``, lang_pred, score (0 to 1) and ambiguous, one row per document.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    rows = documents.select("doc_id", *others, "text", F.coalesce(F.col("text").rlike(LETTER), F.lit(False)).alias("has_letter"))
    result = rows.drop("text", "has_letter").selectExpr(
        "*", "'' AS lang_pred", "CAST(0 AS double) AS score", "false AS ambiguous").schema

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in batches:
            known = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            best, score, ambiguous = np.zeros(len(known), int), np.zeros(len(known)), np.zeros(len(known), bool)
            if known.any():
                sums, grams = np.zeros((len(known), model.weights.shape[1])), np.zeros(len(known))
                for owner, found in gram_blocks(batch["text"]):
                    if len(owner):
                        edges = np.flatnonzero(np.diff(owner, prepend=-1))
                        sums[owner[edges]] += np.add.reduceat(model.weights[found], edges, axis=0)
                        grams += np.bincount(owner, minlength=len(known))
                best, score, ambiguous = decode(model, sums / np.maximum(grams, 1)[:, None])
            yield pa.RecordBatch.from_pydict({
                **{n: batch[n] for n in batch.schema.names if n not in ("text", "has_letter")},
                "lang_pred": names.take(pa.array(np.where(known, best, len(model.languages)))),
                "score": pa.array(np.where(known, score, 0.0)), "ambiguous": pa.array(known & ambiguous)})

    return rows.mapInArrow(label, result)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def identify_corpus(documents: DataFrame) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third, chosen by a checksum of the id, that is never
    learned from.
    """
    model = learn(documents.where(F.col("doc_id").isNotNull() & ~_held_out()))
    return predict(documents, model, _held_out().alias("held_out"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents under ``root``."""
    return identify_corpus(read_documents(spark, root))


def drop_unidentified(documents: DataFrame) -> DataFrame:
    """``documents`` without those that have no identifiable language.

    These are the null texts and those without a letter.  Where no document
    has a ``lang`` there is nothing to learn from, and all others stay.
    """
    model = learn(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(LETTER))
    labelled = predict(documents, model, F.struct("*").alias("document"))
    return labelled.where(F.col("lang_pred") != UNKNOWN).select("document.*")

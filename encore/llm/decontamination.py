"""Benchmark items inside training documents, also when edited or paraphrased.

Seeds are short runs of an item's words, some with a gap that spans a changed
word, and are looked up in all documents.  A seed weighs the less the more items
have it, so rare seeds decide: a passage becomes a candidate when the seeds it
shares with an item, at places that fit, reach a small part of the item's whole
weight.  A phrase common to many items starts no comparison.  A Smith-Waterman
alignment then scores the whole item against the passage, so changed, missing
and added words cost a little each instead of hiding the copy.

Words are compared without case and ASCII punctuation.  The benchmark is taken
in blocks of a fixed number of items, each small enough to be sent to all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.tables import read_documents, stage
from encore.llm.text_arrays import mix, text_slices, words

#: Places of a seed's words: three in a row, or two pairs around any one word.
SEED_SHAPES = ((0, 1, 2), (0, 1, 3, 4))
#: Share of the weight of an item's seeds that a passage must have to be aligned.
CANDIDATE = 0.04
BLOCK_ITEMS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of an item's best possible score from which a passage counts as a copy.
LEAKED = 0.5

_PLAIN = np.array([b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256)], np.uint8)


def plain_words(texts: pa.Array) -> Iterator[tuple]:
    """First row, offsets and words (row, start, end, hash) of texts without case and punctuation."""
    for first, data, offsets in text_slices(texts):
        yield first, offsets, words(_PLAIN[data], offsets)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment score of two word sequences, and the passage words it spans.

    One row per passage word; gaps along the item are a running maximum.
    """
    ramp = GAP * np.arange(len(item) + 1)
    above, begun = np.zeros(len(item) + 1, np.int64), np.zeros(len(item) + 1, np.int64)
    best = (0, 0, 0)
    for at, word in enumerate(passage):
        scores = np.zeros(len(item) + 1, np.int64)
        diagonal = above[:-1] + np.where(item == word, MATCH, MISMATCH)
        scores[1:] = np.maximum(diagonal, above[1:] + GAP)
        starts = np.full(len(item) + 1, at)
        continued = np.where(diagonal >= above[1:] + GAP, np.where(above[:-1] > 0, begun[:-1], at), begun[1:])
        starts[1:] = np.where(scores[1:] > 0, continued, at)
        scores = np.maximum(scores, 0)
        carried = np.maximum.accumulate(scores - ramp)
        source = np.maximum.accumulate(np.where(scores - ramp == carried, np.arange(len(item) + 1), 0))
        begun, above = starts[source], np.maximum(carried + ramp, 0)
        top = int(above.argmax())
        if above[top] > best[0]:
            best = (int(above[top]), int(begun[top]), at + 1)
    return best


def seeds(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every seed that lies inside one text."""
    places, values = [], []
    for number, shape in enumerate(SEED_SHAPES, 1):
        count = max(0, len(rows) - shape[-1])
        total = np.full(count, number, np.uint64)
        for at in shape:
            total = mix(total + hashes[at:at + count])
        first = np.flatnonzero(rows[:count] == rows[shape[-1]:])
        places.append(first)
        values.append(total[first])
    return np.concatenate(places), np.concatenate(values)


class SeedIndex:
    """Seeds of a block of items: which items have each, where, and what it weighs."""

    def __init__(self, texts: pa.Array):
        self.items, numbers, places, values = [], [], [], []
        for _, offsets, (rows, _, _, hashes) in plain_words(texts):
            at, found = seeds(rows, hashes)
            edges = np.searchsorted(rows, np.arange(len(offsets)))
            numbers.append(rows[at] + len(self.items))
            places.append(at - edges[rows[at]])
            values.append(found)
            self.items += [hashes[a:b] for a, b in zip(edges[:-1], edges[1:])]
        numbers, places, values = (np.concatenate([np.zeros(0, t), *x]) for t, x in (
            (np.int64, numbers), (np.int64, places), (np.uint64, values)))
        order = np.lexsort((numbers, values))
        self.numbers, self.places = numbers[order], places[order]
        self.known, self.first, self.count = np.unique(values[order], return_index=True, return_counts=True)
        fresh = (np.diff(self.numbers, prepend=-1) != 0) | np.isin(np.arange(len(order)), self.first)
        holders = np.add.reduceat(fresh, self.first) if len(order) else self.count
        self.weights = np.repeat(1 / np.maximum(holders, 1), self.count)
        self.reach = np.array([len(words) for words in self.items], np.int64)
        self.needed = CANDIDATE * np.bincount(self.numbers, self.weights, len(self.items))

    def candidates(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item, and the word where the item would begin, for all begins that enough seed weight supports.

        Begins that lie within an item's length support each other.
        """
        at, found = seeds(rows, hashes)
        seed = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        hit = np.flatnonzero(self.known[seed] == found)
        counts = self.count[seed[hit]]
        entry = np.repeat(self.first[seed[hit]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        row, item = np.repeat(rows[at[hit]], counts), self.numbers[entry]
        begin = np.repeat(at[hit], counts) - self.places[entry]
        order = np.lexsort((begin, item, row))
        row, item, begin, weight = row[order], item[order], begin[order], self.weights[entry][order]
        pair = np.cumsum((np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
        # One sorted key per pair and begin finds the first begin that is near enough to each.
        width = 2 * (len(rows) + int(self.reach.max(initial=0)) + 1)
        key = pair * width + begin + width // 2
        nearest = np.maximum(np.searchsorted(key, key - self.reach[item]), np.searchsorted(pair, pair))
        total = np.concatenate(([0], np.cumsum(weight)))
        enough = np.flatnonzero(total[1:] - total[nearest] >= self.needed[item] - 1e-9)
        chosen = np.union1d(enough, nearest[enough])
        return row[chosen], item[chosen], begin[chosen]


def _leaks_of_block(documents: DataFrame, item_ids: list, item_texts: pa.Array) -> DataFrame | None:
    index = SeedIndex(item_texts)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents with a candidate passage."""
        for batch in batches:
            for first, _, (rows, _, _, hashes) in plain_words(batch["text"]):
                owners = np.unique(index.candidates(rows, hashes)[0])
                yield batch.select(["doc_id", "text"]).take(pa.array(owners + first))

    if not len(index.known):
        return None
    hits = documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, text string")
    id_type = pa.array(item_ids).type

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for first, offsets, (rows, starts, ends, hashes) in plain_words(batch["text"]):
                regions = defaultdict(list)
                for row, number, begin in zip(*(x.tolist() for x in index.candidates(rows, hashes))):
                    regions[row, number].append(begin)
                bounds = np.searchsorted(rows, np.arange(len(offsets)))
                for (row, number), begins in regions.items():
                    item, best, text = index.items[number], (0, 0, 0), batch["text"][first + row].as_py().encode()
                    reach = len(item)
                    groups = np.split(begins, np.flatnonzero(np.diff(begins) > reach) + 1)
                    for group in groups:  # seeds of one copy begin close together
                        a = max(int(group[0]) - reach // 4, int(bounds[row]))
                        b = min(int(group[-1]) + reach + reach // 4 + 1, int(bounds[row + 1]))
                        if np.isin(item, hashes[a:b]).sum() < LEAKED * reach:  # each matching word adds to the score once
                            continue
                        got = align(item, hashes[a:b])
                        best = max(best, (got[0], a + got[1], a + got[2]), key=lambda x: x[0])
                    share = best[0] / (MATCH * reach)
                    if share >= LEAKED:
                        passage = text[starts[best[1]] - offsets[row]:ends[best[2] - 1] - offsets[row]].decode()
                        out.append((first + row, item_ids[number], share, passage))
            picked, numbers, shares, passages = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(picked, pa.int64())), pa.array(numbers, id_type),
                 pa.array(shares, pa.float64()), pa.array(passages, pa.string())], ["doc_id", "item_id", "score", "passage"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("item_id", T.LongType()),
                           T.StructField("score", T.DoubleType()), T.StructField("passage", T.StringType())])
    return hits.repartition(F.xxhash64("doc_id", "text")).mapInArrow(score, schema)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Copies of benchmark items: doc_id, item_id, score (0 to 1) and the best matching passage.

    One row per document and item; repeated documents and items each have
    their own, and a null doc_id is kept as it is.  Items of fewer than three
    words, and null texts on either side, match nothing.
    """
    found = documents.select("doc_id").limit(0).selectExpr(
        "doc_id", "CAST(NULL AS long) AS item_id", "CAST(NULL AS double) AS score", "CAST(NULL AS string) AS passage")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        leaks = _leaks_of_block(documents, [r.item_id for r in rows], pa.array([r.text for r in rows], pa.string()))
        if leaks is not None:
            found = found.unionByName(leaks)
    return found


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in all documents under ``root``."""
    return find_leaks(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def drop_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    leaked = stage(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaked")
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)

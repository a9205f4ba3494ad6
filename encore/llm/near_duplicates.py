"""Near-duplicate documents: a similarity join over sets of five-word shingles.

Documents with the same set of shingles are one text.  Texts get minhash
signatures, cut into trees of an LSH forest: in each tree texts are sorted by
their path of minhashes, as in a prefix trie, and texts that share a prefix are
compared.  The prefix is shortened from the full depth until the expected
recall at the similarity threshold reaches the target.

A prefix may be shared by a large part of the corpus, so its texts are taken in
blocks, and every block is compared with itself and with every other one.  Two
texts are compared under the first prefix that they share, once: signatures tell
which pairs may be similar, the exact sets which are.  Every similar pair counts
as a link.  The tasks pass on one row per text, with its number of links and a
text that it is connected to, so a group of n similar texts is n rows and not
n * n pairs.  The connected components are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.repeats import keyed
from encore.llm.tables import keep_documents, read_documents, stage
from encore.llm.text_arrays import mix, text_slices, windows, words

SHINGLE = 5
SIMILAR = 0.8
TREES, DEPTH = 14, 7
TARGET_RECALL = 0.99
#: Texts of one prefix are compared in blocks of about this many.
BLOCK = 1024
#: Signatures estimate similarity to within about 0.04, so pairs this far below the threshold are not verified.
SLACK = 0.15


def match_depth(trees: int = TREES, depth: int = DEPTH, similar: float = SIMILAR, recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which a pair of the given similarity is expected to meet often enough."""
    while depth > 1 and 1 - (1 - similar**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, row of each shingle and its hash; each row's shingles are distinct and sorted.

    A text of fewer than five words is one shingle, an empty one has none.
    """
    for first, data, offsets in text_slices(texts):
        rows, _, _, hashes = words(data, offsets)
        at, found = windows(rows, hashes, SHINGLE)
        owner = rows[at] if len(at) else rows[:0]
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        for length in range(1, SHINGLE):
            begin, short = windows(rows, hashes, length, salt=length + 1)
            whole = counts[rows[begin]] == length
            owner, found = np.concatenate((owner, rows[begin][whole])), np.concatenate((found, short[whole]))
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
        yield first, len(offsets) - 1, owner[new], found[new]


def signatures(rows: DataFrame) -> DataFrame:
    """key, doc_id, text_id (a hash of the shingle set) and the minhash signature of ``keyed`` rows.

    Rows without words have a null text_id and are never near-duplicates.
    """
    salts = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, owner, found in shingle_sets(batch["text"]):
                text_id, marks = np.zeros(count, np.uint64), np.zeros((count, len(salts)), np.uint16)
                filled = np.zeros(count, bool)
                if len(owner):
                    starts = np.flatnonzero(np.diff(owner, prepend=-1))
                    present = owner[starts]
                    filled[present] = True
                    text_id[present] = mix(np.add.reduceat(mix(found), starts))
                    short = (found >> np.uint64(32)).astype(np.uint32)
                    for k, salt in enumerate(salts):
                        hashed = (short ^ np.uint32(salt & np.uint64(0xFFFFFFFF))) * np.uint32(int(salt >> np.uint64(32)) | 1)
                        lowest = np.minimum.reduceat(hashed, starts)
                        marks[present, k] = (lowest ^ (lowest >> np.uint32(16))).astype(np.uint16)
                part = batch.slice(first, count)
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["doc_id"], pa.array(text_id.view(np.int64), mask=~filled),
                     pa.array([m.tobytes() for m in marks], pa.binary())],
                    ["key", "doc_id", "text_id", "signature"])

    return rows.mapInArrow(sign, f"key long, doc_id {kind}, text_id long, signature binary")


def shared_prefixes(texts: DataFrame) -> DataFrame:
    """tree, prefix, text_id and number of blocks, for the texts of every prefix that several texts have."""
    depth = match_depth()
    prefixes = F.array(*(F.xxhash64(F.lit(t), F.substring("signature", 1 + 2 * DEPTH * t, 2 * depth)) for t in range(TREES)))
    paths = texts.select("text_id", F.posexplode(prefixes).alias("tree", "prefix"))
    shared = paths.groupBy("prefix").count().where("count > 1")
    return paths.join(shared, "prefix").select("tree", "prefix", "text_id", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))


def agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many places each signature of ``left`` agrees with each of ``right``."""
    if left.size * len(right) < 1 << 16:
        return (left[:, None] == right[None]).sum(axis=2)
    total = np.zeros((len(left), len(right)), np.uint8)
    for a, b in zip(np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)):
        total += a[:, None] == b
    return total


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, sorted by ``column``, cut only between different values."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        if batch.num_rows:
            values = batch[column].to_numpy()
            last = int(np.searchsorted(values, values[-1]))
            if last:
                yield batch.slice(0, last)
            rest = batch.slice(last)
    if rest is not None:
        yield rest


def compared_blocks(members: DataFrame) -> DataFrame:
    """cell, tree, side and text_id: a cell holds one block of a prefix (side 0) or two that are compared (sides -1 and 1)."""
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    placed = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(F.xxhash64("prefix", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "tree",
                         F.signum(F.col("block") - F.col("other")).cast("int").alias("side"), "text_id")


def _dealt(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell", "side", "text_id")


def _close_pairs(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per cell its first row, the rows of both sides, and which pairs of them may be similar and share no earlier prefix."""
    marks = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(batch.num_rows, -1)
    paths = np.zeros((batch.num_rows, TREES), np.uint64)
    for k in range(match_depth()):
        paths = mix(paths ^ (marks[:, k::DEPTH].astype(np.uint64) + np.uint64(1)))
    trees, sides = batch["tree"].to_numpy(), batch["side"].to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges[:-1], edges[1:]):
        left = right = np.arange(a, b)
        if sides[a]:
            left, right = left[sides[a:b] < 0], left[sides[a:b] > 0]
        if b - a > 1 and len(left) and len(right):
            close = agreement(marks[left], marks[right]) >= (SIMILAR - SLACK) * TREES * DEPTH
            if not sides[a]:
                close = np.triu(close, 1)
            for tree in range(trees[a] if close.any() else 0):
                close &= paths[left, tree][:, None] != paths[right, tree]
            if close.any():
                yield a, left, right, close


def forest_candidates(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of :func:`compared_blocks` whose text may be similar to another one of its cell."""
    dealt = _dealt(compared_blocks(members).join(texts.select("text_id", "signature"), "text_id"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            chosen = np.zeros(batch.num_rows, bool)
            for _, left, right, close in _close_pairs(batch):
                chosen[left[close.any(axis=1)]] = True
                chosen[right[close.any(axis=0)]] = True
            yield batch.select(["cell", "tree", "side", "text_id"]).filter(pa.array(chosen))

    return dealt.select("cell", "tree", "side", "text_id", "signature").mapInArrow(choose, "cell long, tree int, side int, text_id long")


def verified_links(candidates: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """text_id, number of links and a connected text (near), for each text and cell with similar pairs.

    Pairs are checked on the exact sets inside the tasks.  Texts that links of a
    cell connect have the same ``near`` there.
    """
    dealt = _dealt(candidates.join(texts.select("text_id", "signature"), "text_id").join(sets, "text_id"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            ids, values = batch["text_id"].to_numpy(), batch["shingles"].values.to_numpy()
            ends = batch["shingles"].offsets.to_numpy()
            sizes, links, near = np.diff(ends), np.zeros(batch.num_rows, np.int64), np.arange(batch.num_rows)
            for a, left, right, close in _close_pairs(batch):
                b = max(left[-1], right[-1]) + 1
                codes = np.unique(values[ends[a]:ends[b]], return_inverse=True)[1]
                coded = np.split(codes, ends[a + 1:b] - ends[a])
                present = np.zeros(codes.max() + 1, bool)
                for k in np.flatnonzero(close.any(axis=1)):
                    one, others = left[k], right[close[k]]
                    present[coded[one - a]] = True
                    starts = np.cumsum(sizes[others]) - sizes[others]
                    common = np.add.reduceat(present[np.concatenate([coded[j - a] for j in others])], starts, dtype=np.int64)
                    present[coded[one - a]] = False
                    similar = others[common >= SIMILAR * (sizes[one] + sizes[others] - common)]
                    links[one] += len(similar)
                    links[similar] += 1
                    if (near[similar] != near[one]).any():
                        joined = np.append(near[similar], near[one])
                        near[a:b][np.isin(near[a:b], joined)] = joined.min()
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[near[linked]])],
                                             ["text_id", "links", "near"])

    return dealt.select("cell", "tree", "side", "text_id", "signature", "shingles").mapInArrow(link, "text_id long, links long, near long")


def sets_of_texts(rows: DataFrame, texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """text_id and shingles of the ``wanted`` text ids."""
    sources = texts.join(wanted.distinct(), "text_id").select(F.col("seen_key").alias("key"), "text_id")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, owner, found in shingle_sets(batch["text"]):
                ends = np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array((found >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["text_id"].slice(first, count), sets], ["text_id", "shingles"])

    return (rows.select("key", "text").join(sources, "key").mapInArrow(collect, "text_id long, shingles array<int>")
            .dropDuplicates(["text_id"]))


def similar_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """text_id, class and number of links of every text that is similar to another."""
    candidates = stage(forest_candidates(stage(shared_prefixes(texts), "members"), texts), "candidates")
    sets = stage(sets_of_texts(rows, texts, candidates.select("text_id")), "shingle_sets")
    links = stage(verified_links(candidates, texts, sets), "verified")
    classes = connected_classes(links.where("text_id <> near").select(F.col("text_id").alias("a"), F.col("near").alias("b")))
    return classes.join(links.groupBy("text_id").agg(F.sum("links").alias("n_links")), "text_id")


def connected_classes(links: DataFrame) -> DataFrame:
    """text_id and class of every linked text: labels spread to neighbours and then jump to their label's label.

    Jumping halves the distance to the smallest label each round, so long chains need few rounds.
    """
    both = stage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stage(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("class")).withColumnRenamed("a", "text_id"), "labels")
    while True:
        near = (both.join(labels.toDF("b", "near"), "b").groupBy("a").agg(F.min("near").alias("near"))
                .withColumnRenamed("a", "text_id"))
        moved = labels.join(near, "text_id").select("text_id", F.col("class").alias("was"), F.least("class", "near").alias("class"))
        jumped = moved.join(labels.toDF("class", "further"), "class", "left").select(
            "text_id", "was", F.least("class", F.coalesce("further", "class")).alias("class"))
        following = stage(jumped, "labels")
        changed = following.where("class <> was").limit(1).count()
        labels = following.select("text_id", "class")
        if not changed:
            return labels


def find_near_duplicates(documents: DataFrame) -> DataFrame:
    """Class of every document: doc_id, class_id, class_size, n_links and kept.

    ``class_id`` is the smallest doc_id of the class and ``kept`` marks that
    document; ``n_links`` counts the different texts that are similar enough to
    the document's own.  A class may hold more texts, connected through others.
    Exact copies are one text, so they share a class without links.
    Documents without words, or without a text, are each a class of their own.
    """
    rows = keyed(documents)
    signed = stage(signatures(rows), "signatures")
    texts = stage(signed.where("text_id IS NOT NULL").groupBy("text_id").agg(
        F.min("key").alias("seen_key"), F.first("signature").alias("signature")), "texts")
    classes = similar_texts(rows, texts)
    label = F.coalesce("class", "text_id", F.xxhash64("key", "doc_id")).alias("class")
    labelled = stage(signed.select("key", "doc_id", "text_id").join(classes, "text_id", "left").select(
        "doc_id", label, F.coalesce("n_links", F.lit(0)).alias("n_links")), "labelled")
    summary = labelled.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return labelled.join(summary, "class").select(
        "doc_id", "class_id", "class_size", "n_links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents under ``root``."""
    return find_near_duplicates(read_documents(spark, root))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each class of near-duplicates."""
    return keep_documents(documents, find_near_duplicates(documents).where("kept"))

"""Exact deduplication of documents against everything seen before.

The history is a set of distinct text digests in shards.  Each shard holds a
minimal perfect hash: n digests map onto slots 0 to n-1 without a gap, at a
few bits each, and the slot holds the full digest and the locator of the
document that stands for it.  A new digest is looked up in one slot and is a
repeat only if the stored bytes are equal; digests that are not in the
history are grouped among themselves.

Two texts are equal when they are identical after ASCII white space is
deleted.  Of equal texts the longest original stays, then the smallest id.
A null text counts as empty, so null, empty and blank texts are one group.  A
row without an id stays only when no row of its group has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.tables import keep_documents, read_documents, stage

#: Digests in one shard of the history: a few megabytes, so one task holds a shard with ease.
SHARD_KEYS = 50_000

_GOLDEN = 0x9E3779B97F4A7C15


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id, code points of the text, and the SHA-256 of the text without white space."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        F.length(text).cast("long").alias("points"),
        F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256).alias("digest"),
    )


def text_groups(prints: DataFrame) -> DataFrame:
    """One row per distinct digest: the order key of the document that stays, and the group's size."""
    unnamed = F.when(F.col("doc_id").isNull(), True).alias("unnamed")  # null, which sorts first, for a row with an id
    order = F.struct((-F.col("points")).alias("shorter"), unnamed, "doc_id")
    return prints.groupBy("digest").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("size"))


def _digest_words(digests: pa.ChunkedArray) -> np.ndarray:
    raw = bytes.fromhex("".join(digests.to_pylist()))
    return np.frombuffer(raw, dtype=np.uint64).reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest falls in a level's bit array."""
    x = words[:, level % 4] + np.uint64(_GOLDEN * (level + 1) % 2**64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_GOLDEN) ^ words[:, (level + 1) % 4]
    return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, level by level: a digest alone at its position is placed there, the others go on."""
    levels = []
    while len(words):
        size = len(words) + len(words) // 4 + 1
        at = _positions(words, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        words = words[~alone[at]]
    return levels


def slots_of(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of every digest: its rank among the set bits; -1 if no level has it."""
    slots, open_rows, before = np.full(len(words), -1, dtype=np.int64), np.arange(len(words)), 0
    for k, bits in enumerate(levels):
        at = _positions(words[open_rows], k, len(bits))
        hit = bits[at]
        slots[open_rows[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        open_rows, before = open_rows[~hit], before + int(bits.sum())
    return slots


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def build_history(groups: DataFrame) -> tuple[DataFrame, int]:
    """The lookup index over distinct digests (from ``text_groups``), one row per shard, and the shard count."""
    shards = max(1, -(-groups.count() // SHARD_KEYS))
    slot = T.StructType([groups.schema[c] for c in ("digest", "best", "size")])
    schema = T.StructType([
        T.StructField("shard", T.LongType()),
        T.StructField("levels", T.ArrayType(T.BinaryType())),
        T.StructField("sizes", T.ArrayType(T.LongType())),
        T.StructField("slots", T.ArrayType(slot)),
    ])

    def build(table: pa.Table) -> pa.Table:
        words = _digest_words(table["digest"])
        levels = perfect_hash(words)
        ordered = table.select(["digest", "best", "size"]).take(np.argsort(slots_of(words, levels)))
        slots = ordered.to_struct_array().combine_chunks()
        return pa.table({
            "shard": table["shard"][:1],
            "levels": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
            "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
            "slots": pa.ListArray.from_arrays(pa.array([0, len(slots)], pa.int32()), slots),
        })

    return groups.select(_shard(shards), "*").groupBy("shard").applyInArrow(build, schema), shards


def look_up(groups: DataFrame, history: DataFrame, shards: int) -> DataFrame:
    """``groups`` with ``seen_best`` and ``seen_size`` of the same text in the history, null where it has none."""
    keyed = groups.select(_shard(shards), "*")
    schema = T.StructType([*groups.schema,
                           T.StructField("seen_best", groups.schema["best"].dataType),
                           T.StructField("seen_size", T.LongType())])

    def find(new: pa.Table, index: pa.Table) -> pa.Table:
        new = new.drop_columns(["shard"])
        if not index.num_rows:
            found = pa.nulls(new.num_rows, pa.int64())
            slots = new.select(["digest", "best", "size"]).slice(0, 0)
        else:
            levels = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool)
                      for x, n in zip(index["levels"][0].as_py(), index["sizes"][0].as_py())]
            slots = pa.Table.from_struct_array(index["slots"].combine_chunks().flatten())
            at = slots_of(_digest_words(new["digest"]), levels)
            stored = slots["digest"].take(pa.array(np.maximum(at, 0)))
            same = np.array([a == b for a, b in zip(stored.to_pylist(), new["digest"].to_pylist())], bool)
            found = pa.array(at, mask=(at < 0) | ~same)
        return (new.append_column("seen_best", slots["best"].take(found))
                .append_column("seen_size", slots["size"].take(found)))

    return keyed.groupBy("shard").cogroup(history.groupBy("shard")).applyInArrow(find, schema).where("digest IS NOT NULL")


def deduplicate(new: DataFrame, seen: DataFrame) -> DataFrame:
    """Decide for every document of both tables whether it stays.

    Returns doc_id, keep_id (the document that stays for its text),
    group_size, kept and text_sha256, one row per input row.  Rows that repeat
    both the id and the text of the document that stays are all marked kept.
    """
    old_prints, new_prints = stage(fingerprints(seen), "seen_prints"), stage(fingerprints(new), "new_prints")
    old_groups = stage(text_groups(old_prints), "seen_groups")
    history, shards = build_history(old_groups)
    looked_up = stage(look_up(text_groups(new_prints), history, shards), "looked_up")
    current = looked_up.select(
        "digest",
        F.least("best", F.coalesce("seen_best", "best")).alias("best"),
        (F.col("size") + F.coalesce("seen_size", F.lit(0))).alias("size"),
    )
    untouched = old_groups.join(looked_up.where("seen_size IS NOT NULL"), "digest", "left_anti")
    stays = current.unionByName(untouched)
    return old_prints.unionByName(new_prints).join(stays, "digest").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def deduplicate_corpus(documents: DataFrame) -> DataFrame:
    """Every document's decision, with the earlier half of the ids as history and the rest as the new batch."""
    middle = documents.agg(((F.min("doc_id") + F.max("doc_id")) / 2).alias("m")).first()["m"] or 0
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return deduplicate(documents.where(~earlier), documents.where(earlier))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents under ``root``."""
    return deduplicate_corpus(read_documents(spark, root))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text."""
    return keep_documents(documents, deduplicate_corpus(documents).where("kept"))

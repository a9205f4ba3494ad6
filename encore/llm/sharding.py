"""Shards of near-equal size from groups of documents that belong together.

Groups enter shards by best-fit decreasing: sorted by size, each goes to the
shard with the least room that still holds it.  A corpus has too many groups
for one machine, so they are first packed, partition by partition, into crates
of a small share of a shard; the crates, a few thousand whatever the number of
groups, are then packed into shards.  The shard capacity is the smallest one
at which the wanted number of shards is enough.

Documents of equal text form a group and stay together.  Only a group that is
larger than a shard's even share is split, into parts the size of a crate.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.capacity_tree import best_fit_decreasing
from encore.llm.tables import read_documents, stage

SHARDS = 16
#: Crates in a shard: the finer, the more even the shards.
CRATES = 256
#: Groups that one task packs into crates.
GROUPS_PER_TASK = 100_000
#: Rows that one task numbers.
ROWS_PER_TASK = 50_000


def sized_documents(documents: DataFrame) -> DataFrame:
    """doc_id, size in UTF-8 bytes plus one, checksum and digest of the text (null counts as empty)."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _split_large(rows: DataFrame, share: float, crate: int) -> DataFrame:
    """Add ``part``: 0, or for a group above ``share`` a spread of its rows over crate-sized parts.

    At most as many groups as there are shards can be above the even share, so
    their list is small enough to broadcast.
    """
    large = (rows.groupBy("digest").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > share)
             .select("digest", F.ceil(F.col("bytes") / crate).alias("parts")))
    return (rows.join(F.broadcast(large), "digest", "left")
            .withColumn("part", F.when(F.col("parts").isNull(), 0)
                        .otherwise(F.pmod(F.xxhash64("doc_id"), "parts")).cast("long")).drop("parts"))


def pack_crates(groups: DataFrame, crate: int) -> DataFrame:
    """digest, part, bytes -> the same rows with ``task`` and ``crate``, packed within each task's groups."""
    tasks = max(1, -(-groups.count() // GROUPS_PER_TASK))

    def pack(table: pa.Table) -> pa.Table:
        bins, _ = best_fit_decreasing(table["bytes"].to_pylist(), crate)
        return table.append_column("crate", pa.array(bins, pa.int64()))

    keyed = groups.withColumn("task", F.pmod(F.xxhash64("digest", "part"), F.lit(tasks)))
    return keyed.groupBy("task").applyInArrow(pack, "digest binary, part long, bytes long, task long, crate long")


def pack_shards(crates: DataFrame, shards: int) -> DataFrame:
    """task, crate, bytes -> task, crate, shard: the smallest capacity at which ``shards`` shards are enough."""

    def pack(table: pa.Table) -> pa.Table:
        sizes = table["bytes"].to_pylist()
        low = max(-(-sum(sizes) // shards), max(sizes))
        high, best = 2 * low, best_fit_decreasing(sizes, 2 * low)[0]
        while low < high:
            middle = (low + high) // 2
            bins, used = best_fit_decreasing(sizes, middle)
            if used <= shards:
                high, best = middle, bins
            else:
                low = middle + 1
        return table.select(["task", "crate"]).append_column("shard", pa.array(best, pa.int32()))

    return crates.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(pack, "task long, crate long, shard int")


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within ``group``, counted in hash buckets so no task numbers a whole group."""
    buckets = max(1, -(-rows.count() // ROWS_PER_TASK))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = rows.groupBy(group, "bucket").count()
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order)) - 1
    return (rows.withColumn("place", place).join(starts, [group, "bucket"])
            .withColumn("slot", (F.col("start") + F.col("place")).cast("long")).drop("bucket", "place", "start"))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's shard: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``law`` says what the shards hold equal, their bytes; ``slot`` numbers a
    shard's documents from 0.  ``grown_shard`` is null: with another number of
    shards the packing is a new one.  An empty table gives an empty result.
    """
    rows = stage(sized_documents(documents), "sized_documents")
    total = rows.agg(F.sum("size")).first()[0] or 0
    crate = max(1, total // (shards * CRATES))
    parts = _split_large(rows, total / shards, crate)
    groups = stage(parts.groupBy("digest", "part").agg(F.sum("size").alias("bytes")), "text_groups")
    packed = stage(pack_crates(groups, crate), "crates")
    placed = pack_shards(packed.groupBy("task", "crate").agg(F.sum("bytes").alias("bytes")), shards)
    shard_of = packed.join(placed, ["task", "crate"]).select("digest", "part", "shard")
    assigned = stage(parts.join(shard_of, ["digest", "part"])
                     .select("doc_id", "size", "text_crc32", "shard"), "assigned")
    return number_rows(assigned, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` in 16 shards."""
    return shard_documents(read_documents(spark, root))

"""Long repeated byte strings, found through a logarithmic family of suffix indexes.

Documents arrive in batches.  A batch's suffixes, sampled at anchors so that
every string of 200 bytes holds one, are sorted by the text that follows (in
hash order, which brings equal texts together as alphabetical order would) and
merge-joined with the sorted suffixes of each existing level.  The batch then
becomes a level itself; before the next batch, levels of equal size merge into
one of twice the size, so n batches make at most log2(n) + 2 levels.

A string that occurs twice is removed everywhere, the first occurrence included.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.repeats import Units, byte_tokens, find_runs, keyed, remove_spans, repeated_spans
from encore.llm.tables import read_documents, stage

SUFFIXES = Units(byte_tokens, window=200, gram=48, block=16)
#: Batches that a whole corpus is taken in.
BATCHES = 2


@dataclass
class SuffixLevels:
    """Sampled suffixes of all batches so far, and the anchors found more than once."""

    levels: list[tuple[int, list[DataFrame], DataFrame]] = field(default_factory=list)
    matches: list[DataFrame] = field(default_factory=list)

    def add(self, batch: DataFrame) -> None:
        """Index the runs of a batch of documents and match them against every level."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, older, anchors), (_, newer, more) = self.levels[-2:]
            merged = stage(anchors.unionByName(more).distinct(), "merged_anchors")
            self.levels[-2:] = [(2 * size, older + newer, merged)]
        runs = stage(batch, "suffixes")
        counted = stage(runs.groupBy("anchor").count(), "suffix_anchors")
        self.matches.append(counted.where("count > 1").select("anchor"))
        self.matches += [counted.join(anchors, "anchor", "left_semi").select("anchor") for _, _, anchors in self.levels]
        self.levels.append((1, [runs], counted.select("anchor")))

    def shared_runs(self) -> DataFrame:
        """Runs of all batches whose anchor occurs more than once."""
        runs = [r for _, tables, _ in self.levels for r in tables]
        everything, anchors = runs[0], self.matches[0]
        for r in runs[1:]:
            everything = everything.unionByName(r)
        for m in self.matches[1:]:
            anchors = anchors.unionByName(m)
        return everything.join(anchors.distinct(), "anchor", "left_semi")


def drop_repeated_strings(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Each document without the bytes covered by a 200-byte string that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept (the bytes that are left).  A null text is empty.
    """
    rows = keyed(documents)
    unnamed = rows.withColumn("doc_id", F.lit(0))  # all occurrences count alike, so the index needs no ids
    index = SuffixLevels()
    for k in range(batches):
        index.add(find_runs(unnamed.where(F.pmod("key", F.lit(batches)) == k), SUFFIXES))
    spans = repeated_spans(rows, stage(index.shared_runs(), "shared_suffixes"), SUFFIXES, later_only=False)
    return remove_spans(rows, spans, SUFFIXES, joiner=None).select(
        "doc_id", F.col("tokens").alias("n_bytes"), F.col("removed").alias("n_removed"),
        F.col("removed_runs").alias("n_spans"), "kept_sha256", "kept")


def document_strings(spark: SparkSession, root: str) -> DataFrame:
    """Long repeated strings in all documents under ``root``, without the bytes that are left."""
    return drop_repeated_strings(read_documents(spark, root)).drop("kept")

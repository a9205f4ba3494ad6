"""Repeated windows of tokens across a corpus, found through sampled anchors.

A window is a fixed number of consecutive tokens (words or bytes) of one
document.  To compare all windows of a corpus without shuffling one row for
each, every window is filed under its anchor: the short gram inside it with
the smallest hash.  Equal windows have equal anchors, and neighbouring windows
mostly share theirs, so a run of windows with one anchor is one row:

* a run whose anchor occurs nowhere else has no repeated window;
* runs of equal content repeat as a whole;
* where runs share an anchor but differ in content, that is, where a repeated
  passage begins, ends or has been edited, smaller parts are compared.

Long windows are compared in blocks of neighbours before they are compared one
by one.  Blocks lie on a grid around the anchor, so equal windows are in equal
places of their blocks.  What all windows of a block have in common is its
core, and what any of them covers is its cover: if the core is found nowhere
else, no window is repeated; if the cover is, all are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import stage
from encore.llm.text_arrays import BYTE_CODES, mix, text_slices, words

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Low bits of the sliding minimum hold the position, the rest the gram's hash.
_PLACE_BITS = np.uint64(28)


@dataclass(frozen=True)
class Units:
    """What a window counts: ``tokens`` gives a slice's token codes, each document's bounds and each token's bytes.

    ``block`` is the number of neighbouring windows compared at a time.
    """

    tokens: Callable[[np.ndarray, np.ndarray], tuple]
    window: int
    gram: int
    block: int = 1


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple:
    return BYTE_CODES[data], offsets, None


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple:
    rows, starts, ends, hashes = words(data, offsets)
    return hashes, np.searchsorted(rows, np.arange(len(offsets))), (starts, ends)


class _Ranges:
    """Hashes of any range of a token sequence."""

    def __init__(self, codes: np.ndarray) -> None:
        powers = np.full(len(codes) + 1, _BASE, np.uint64)
        inverse = np.full(len(codes) + 1, _INVERSE, np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def every(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.inverse) - length])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks of that width."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, 2**64 - 1, np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])


def anchored_runs(codes: np.ndarray, bounds: np.ndarray, units: Units) -> tuple:
    """Document, first window, number of windows, tokens before the anchor, anchor hash and content hash of every run."""
    if len(codes) < units.window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    ranges = _Ranges(codes)
    grams = ranges.every(units.gram)
    marked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    lowest = _sliding_minimum(marked, units.window - units.gram + 1)
    anchors = (lowest & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    inside = np.zeros(len(codes) + 1, np.int64)  # +1 where a document's windows begin, -1 where they end
    fits = np.diff(bounds) >= units.window
    np.add.at(inside, bounds[:-1][fits], 1)
    np.add.at(inside, bounds[1:][fits] - units.window + 1, -1)
    valid = np.cumsum(inside)[:len(anchors)] > 0
    before = np.concatenate(([False], valid[:-1] & (anchors[1:] == anchors[:-1])))
    first = np.flatnonzero(valid & ~before)
    after = np.concatenate((valid[1:] & (anchors[1:] == anchors[:-1]), [False]))
    last = np.flatnonzero(valid & ~after)
    documents = np.searchsorted(bounds, first, side="right") - 1
    lead = anchors[first] - first if units.block > 1 else np.zeros(len(first), np.int64)  # single windows need no grid
    return (documents, first - bounds[documents], last - first + 1, lead, grams[anchors[first]],
            ranges.hash(first, last + units.window))


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text and a key of both, so rows that share only an id stay apart."""
    return documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def find_runs(rows: DataFrame, units: Units) -> DataFrame:
    """key, doc_id, first, windows, lead, anchor and content for the runs of ``keyed`` rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                codes, bounds, _ = units.tokens(data, offsets)
                owner, first, count, lead, anchor, content = anchored_runs(codes, bounds, units)
                source = batch.select(["key", "doc_id"]).take(pa.array(owner + row))
                yield pa.RecordBatch.from_arrays(
                    [*source.columns, *(pa.array(x.astype(np.int32)) for x in (first, count, lead)),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["key", "doc_id", "first", "windows", "lead", "anchor", "content"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key long, doc_id {kind}, first int, windows int, lead int, anchor long, content long")


def _blocks(rows: DataFrame, contents: DataFrame, units: Units, block: int) -> DataFrame:
    """The blocks of windows of each content, read from the document where it was first seen.

    ``place`` is the block's first window, counted from the content's, and
    ``first`` the same in the document.  A block of one window has no core.
    """
    wanted = contents.groupBy(F.col("seen.key").alias("key")).agg(F.collect_list(F.struct(
        "anchor", "content", "copies", "earliest", "seen.first", "seen.windows", "seen.lead")).alias("runs"))
    kind = contents.schema["earliest"].dataType.simpleString()
    reach = units.window - units.gram

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                codes, bounds, _ = units.tokens(data, offsets)
                ranges = _Ranges(codes)
                lists = batch["runs"].slice(row, len(offsets) - 1)
                runs = pa.RecordBatch.from_struct_array(lists.flatten())
                first, count, lead = (runs[c].to_numpy().astype(np.int64) for c in ("first", "windows", "lead"))
                shift = reach - lead  # grid position of the content's first window
                number = (shift + count - 1) // block - shift // block + 1
                which = np.repeat(np.arange(len(count)), number)
                nth = np.arange(len(which)) - np.repeat(np.cumsum(number) - number, number)
                corner = ((shift // block)[which] + nth) * block - shift[which]
                place, end = np.maximum(corner, 0), np.minimum(corner + block, count[which])
                base = np.repeat(bounds[:-1], lists.value_lengths().to_numpy())
                origin = (base + first)[which]
                cover = ranges.hash(origin + place, origin + end - 1 + units.window)
                core = np.zeros(len(which), np.uint64)
                if block > 1:
                    latest = np.minimum(corner + block - 1, lead[which])
                    core = ranges.hash(origin + latest, origin + corner + units.window)
                taken = runs.select(["anchor", "content", "copies", "earliest"]).take(pa.array(which))
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[which] + row
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(owner)), *taken.columns,
                     *(pa.array(x.astype(np.int32)) for x in (first[which] + place, place, end - place)),
                     pa.array(core.view(np.int64)), pa.array(cover.view(np.int64))],
                    ["key", *taken.schema.names, "first", "place", "windows", "core", "cover"])

    schema = (f"key long, anchor long, content long, copies long, earliest {kind}, "
              "first int, place int, windows int, core long, cover long")
    return rows.select("key", "text").join(wanted, "key").mapInArrow(read, schema)


def _contents(runs: DataFrame, document: str) -> DataFrame:
    """Distinct contents of each anchor: how often and in which smallest document they occur, and one place."""
    return runs.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(document).alias("earliest"),
        F.min(F.struct("key", "first", "windows", "lead")).alias("seen"))


def _spans_between(rows: DataFrame, contents: DataFrame, units: Units, block: int, later_only: bool) -> DataFrame:
    """anchor, content and ``inner``: token spans, counted from the content's start, that other contents repeat."""
    edited = contents.groupBy("anchor").count().where("count > 1")
    blocks = _blocks(rows, contents.join(edited, "anchor", "left_semi"), units, block)
    if block > 1:
        blocks = stage(blocks, "window_blocks")
        covers = stage(_contents(blocks.select(
            "key", "earliest", "first", "windows", F.lit(0).alias("lead"),
            F.col("core").alias("anchor"), F.col("cover").alias("content")), "earliest"), "block_covers")
        finer = _spans_between(rows, covers, units, 1, later_only)
        found = covers.drop("seen").join(finer, ["anchor", "content"], "left").where("copies > 1 OR inner IS NOT NULL")
    else:
        blocks = stage(blocks.drop("key", "first"), "single_windows")
        found = (blocks.groupBy(F.col("core").alias("anchor"), F.col("cover").alias("content"))
                 .agg(F.count(F.lit(1)).alias("copies"), F.min("earliest").alias("earliest")).where("copies > 1")
                 .withColumn("inner", F.lit(None).cast("array<struct<start: int, end: int>>")))
    found = found.select(F.col("anchor").alias("core"), F.col("content").alias("cover"), F.col("copies").alias("covers"),
                         F.col("earliest").alias("first_doc"), "inner")
    whole = F.col("first_doc") < F.col("earliest") if later_only else F.col("covers") > 1
    open_blocks = blocks if later_only else blocks.where("copies = 1")  # a content with copies is repeated as a whole
    return (open_blocks.join(found, ["core", "cover"])
            .select("anchor", "content", _placed(F.col("place"), F.col("windows"), whole, units).alias("inner"))
            .where("size(inner) > 0").groupBy("anchor", "content").agg(F.flatten(F.collect_list("inner")).alias("inner")))


def _placed(start: Column, windows: Column, whole: Column, units: Units) -> Column:
    """The span of all ``windows`` from ``start`` if ``whole``, else the ``inner`` spans moved there."""
    everything = F.struct(start.alias("start"), (start + windows - 1 + units.window).alias("end"))
    return F.when(whole, F.array(everything)).otherwise(F.transform("inner", lambda s: F.struct(
        (start + s["start"]).alias("start"), (start + s["end"]).alias("end"))))


def repeated_spans(rows: DataFrame, runs: DataFrame, units: Units, later_only: bool) -> DataFrame:
    """key and the list of (start, end) token spans covered by repeated windows.

    ``runs`` are the runs whose anchor occurs more than once.  With
    ``later_only`` a window counts as repeated only where a smaller doc_id has
    it too, else wherever it occurs twice.
    """
    contents = stage(_contents(runs, "doc_id"), "run_contents")
    inner = _spans_between(rows, contents, units, units.block, later_only)
    whole = F.col("doc_id") > F.col("earliest") if later_only else F.col("copies") > 1
    decided = (runs.join(contents.select("anchor", "content", "copies", "earliest"), ["anchor", "content"])
               .join(inner, ["anchor", "content"], "left"))
    return (decided.select("key", _placed(F.col("first"), F.col("windows"), whole, units).alias("spans"))
            .where("size(spans) > 0").groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_spans(rows: DataFrame, spans: DataFrame, units: Units, joiner: bytes | None) -> DataFrame:
    """What is left of every document: doc_id, tokens, removed, removed_runs, kept (bytes) and kept_sha256.

    ``joiner`` goes between kept words; None joins kept bytes as they are.
    """
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, data, offsets in text_slices(batch["text"]):
                codes, bounds, places = units.tokens(data, offsets)
                lists = batch["spans"].slice(row, len(offsets) - 1)
                pairs = pa.RecordBatch.from_struct_array(lists.flatten())
                base = np.repeat(bounds[:-1], lists.fill_null([]).value_lengths().to_numpy())
                depth = np.zeros(len(codes) + 1, np.int64)
                np.add.at(depth, base + pairs["start"].to_numpy(), 1)
                np.add.at(depth, base + pairs["end"].to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    dropped = gone[a:b]
                    if joiner is None:
                        kept = data[a:b][~dropped].tobytes()
                    else:
                        stay = np.flatnonzero(~dropped) + a
                        kept = joiner.join(data[s:e].tobytes() for s, e in zip(places[0][stay], places[1][stay]))
                    starts = int(dropped[:1].sum() + (dropped[1:] & ~dropped[:-1]).sum())
                    out.append((b - a, int(dropped.sum()), starts, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "tokens", "removed", "removed_runs", "kept", "kept_sha256"])

    schema = f"doc_id {kind}, tokens long, removed long, removed_runs long, kept binary, kept_sha256 string"
    return rows.join(spans, "key", "left").mapInArrow(cut, schema)

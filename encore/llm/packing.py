"""Training sequences of a fixed length, packed from whole documents.

A document is its token ids and one end id.  Only documents longer than a
sequence are cut, into full sequences and one shorter first piece.  Pieces are
packed best-fit decreasing, in a hierarchy: each partition packs its own pieces, its
fullest sequences are done, and the underfull ones go up as single items to
be packed again with those of other partitions, until one partition is left.

Two bins that are at most half full would have been packed together, so each
partition has at most one such bin, and only such a bin can still join
another.  Sending up the emptiest bins is therefore enough.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_documents, stage

SEQUENCE = 2048
END_ID = 0
#: Pieces that one task packs.
PIECES_PER_TASK = 100_000
#: Underfull bins that a partition sends up, and partitions that meet in one of the next round.
CARRIED, FAN_IN = 10_000, 8

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoder(path: str):
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file, run by tiktoken.

    Both give the same ids; tiktoken takes a seventh of the time.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The vocabulary spells bytes as printable characters: those that print stand for themselves.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): n for word, n in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids.

    The fast encoder gives up on white space of about a million characters in
    a row; such a text goes through the ``tokenizers`` library.
    """
    from tokenizers import Tokenizer

    fast, slow = load_encoder(path), None

    def encode(text: str) -> np.ndarray:
        nonlocal slow
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            slow = slow or Tokenizer.from_file(path)
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def cut(total: int, length: int) -> list[int]:
    """Starts of a document's pieces: full ones at the end, what is left over first."""
    first = total % length or length
    return [0, *range(first, total, length)]


def token_pieces(documents: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE,
                 end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and, unless left out, the piece's token ids."""
    path = tokenizer or default_tokenizer()
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = token_encoder(path)
        for batch in batches:
            rows, starts, lengths, sums, pieces, ids = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                tokens = encode_text(text.as_py() or "")
                tokens = np.append(tokens, end_id).astype("<u4")
                for k, start in enumerate(cut(len(tokens), length)):
                    piece = tokens[start:start + length] if start else tokens[:len(tokens) % length or length]
                    rows.append(row)
                    pieces.append(k)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    if with_ids:
                        ids.append(piece.astype(np.int32))
            columns = {"doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "piece": pa.array(pieces, pa.int32()),
                       "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()),
                       "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every item and fill of every bin, largest items first.

    Open bins are kept by their free room, and the rooms in use as the bits of
    one integer, so the tightest fit is the lowest set bit from the size up.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, fills = 0, []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = number, fills[number]
        fills[number] += size
        room -= size
        if room:
            open_bins[room].append(number)
            rooms |= 1 << room
    return bins, offsets, np.array(fills, np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Rows are spread over tasks by a hash of doc_id, start and checksum.
    """
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    columns = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        task = table["task"][0].as_py()
        bins, offsets, fills = best_fit(table["length"].to_numpy(), capacity)
        return (table.drop_columns(["task"])
                .append_column("bin", pa.array((task << 32) + bins))
                .append_column("place", pa.array(offsets))
                .append_column("fill", pa.array(fills[bins])))

    keyed = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(tasks)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    local = stage(keyed.groupBy("task").applyInArrow(pack, f"{schema}, bin long, place long, fill long"), "packed")
    if tasks == 1:
        return local.select(*columns, F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))

    def emptiest(table: pa.Table) -> pa.Table:
        order = np.argsort(table["fill"].to_numpy(), kind="stable")[:CARRIED]
        return table.take(pa.array(order))

    def merge(table: pa.Table) -> pa.Table:
        bins, offsets, fills = best_fit(table["fill"].to_numpy(), capacity)
        numbers = table["bin"].to_numpy()
        firsts = np.zeros(len(fills), np.int64)
        firsts[bins[offsets == 0]] = numbers[offsets == 0]  # a merged bin goes by its first member's number
        merged = table.select(["task", "bin"]).append_column("into", pa.array(firsts[bins]))
        return merged.append_column("shift", pa.array(offsets)).append_column("fill", pa.array(fills[bins]))

    # moves: where each bin that was sent up has ended, and how far into that sequence.
    carried = (local.where(F.col("fill") < capacity).where("place = 0")
               .select(F.shiftright("bin", 32).alias("task"), "bin", "fill")
               .groupBy("task").applyInArrow(emptiest, "task long, bin long, fill long"))
    moves = None
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        merged = stage(carried.withColumn("task", F.floor(F.col("task") / FAN_IN)).groupBy("task")
                       .applyInArrow(merge, "task long, bin long, into long, shift long, fill long"), "merged")
        step = merged.select("bin", "into", "shift")
        if moves is None:
            moves = step
        else:
            later = step.toDF("into", "then", "further")
            moves = moves.join(later, "into", "left").select(
                "bin", F.coalesce("then", "into").alias("into"),
                (F.col("shift") + F.coalesce("further", F.lit(0))).alias("shift"))
        carried = (merged.where("bin = into").select("task", "bin", "fill")
                   .groupBy("task").applyInArrow(emptiest, "task long, bin long, fill long"))
    return local.join(moves, "bin", "left").select(
        *columns, F.coalesce("into", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``with_ids`` adds the token ids themselves.  A null or empty text is one
    piece that holds the end id alone; an empty table gives an empty result.
    Repeated rows and rows that share a doc_id are each packed.
    """
    pieces = token_pieces(documents, tokenizer, with_ids=with_ids)
    if not with_ids:
        return pack_pieces(stage(pieces, "token_pieces"))
    # Packing needs only the lengths; the ids join their place afterwards, so no task holds those of many pieces.
    numbered = stage(pieces.withColumn("number", F.monotonically_increasing_id()), "token_pieces")
    return pack_pieces(numbered.drop("ids")).join(numbered.select("number", "ids"), "number").drop("number")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` in sequences of 2,048 tokens, without the ids."""
    return pack_documents(read_documents(spark, root), with_ids=False)

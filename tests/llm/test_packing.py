from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import packing
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents


@pytest.mark.parametrize("per_task", [100_000, 3])
def test_pieces_round_trip_and_fit(spark, monkeypatch, per_task):
    """Pieces joined in order are the document's ids, and sequences have no gap, in one round or several."""
    monkeypatch.setattr(packing, "PIECES_PER_TASK", per_task)
    texts = [*ODD_TEXTS, "a <|endoftext|> b", *(f"word{k} " * k for k in range(40))]
    ids = [*ODD_IDS, *range(100, 141)]
    got = packing.pack_documents(documents(spark, texts, ids)).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.piece, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in zip(ids, texts):
        if ids.count(i) == 1 and i is not None:
            joined = [x for _, _, part in sorted(pieces[i]) for x in part]
            assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE


def test_white_space_of_any_length_is_encoded(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_000_000, "x " * 10]
    got = packing.token_pieces(documents(spark, texts)).groupBy("doc_id").agg({"length": "sum"}).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    assert {r.doc_id: r[1] for r in got} == {k: 1 + len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in enumerate(texts)}


def test_at_most_one_sequence_more_than_the_tokens_need(spark):
    got = packing.pack_documents(documents(spark, [f"word{k} " * (37 * k % 900 + 1) for k in range(400)]), with_ids=False).collect()
    least = -(-sum(r.length for r in got) // packing.SEQUENCE)
    assert least <= len({r.sequence_id for r in got}) <= least + 1


def test_cut_puts_the_short_piece_first():
    assert packing.cut(5, 4) == [0, 1]
    assert packing.cut(8, 4) == [0, 4]
    assert packing.cut(3, 4) == [0]


def test_best_fit_fills_bins():
    bins, offsets, fills = packing.best_fit(np.array([3, 7, 5, 5, 10]), 10)
    assert sorted(fills) == [10, 10, 10] and bins[0] == bins[1] and offsets[0] == 7


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, ["a"]).limit(0)).count() == 0

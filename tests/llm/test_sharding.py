from __future__ import annotations

import random
import zlib

from encore.llm import sharding
from encore.llm.capacity_tree import CapacityTree, best_fit_decreasing
from tests.llm.rows import ODD_IDS, ODD_TEXTS, documents


def test_every_row_once_with_gapless_slots(spark):
    got = sharding.shard_documents(documents(spark, ODD_TEXTS, ODD_IDS)).collect()
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in got) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in zip(ODD_IDS, ODD_TEXTS))
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert 0 <= shard < 16 and slots == list(range(len(slots)))


def test_even_bytes_and_whole_groups(spark):
    rng = random.Random(3)
    texts = ["t" * rng.randint(1, 400) + str(k) for k in range(3_000)] + ["same text"] * 50 + ["hot"] * 60_000
    got = sharding.shard_documents(documents(spark, texts)).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() < 1.01 * sizes.min()
    homes = got.groupby("text_crc32")["shard"].nunique()
    assert list(homes[homes > 1].index) == [zlib.crc32(b"hot")]  # more than a shard's share, so it is split


def test_empty_table(spark):
    assert sharding.shard_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_tree_finds_the_tightest_bin():
    rng, tree, plain = random.Random(1), CapacityTree(), []
    for k in range(5_000):
        if rng.random() < 0.6:
            entry = (rng.randint(0, 900), k)
            tree.add(*entry)
            plain.append(entry)
        else:
            size = rng.randint(0, 1_000)
            want = min((e for e in plain if e[0] >= size), default=None)
            assert tree.take_tightest(size) == want
            if want:
                plain.remove(want)


def test_best_fit_decreasing_packs_tightly():
    bins, used = best_fit_decreasing([6, 5, 4, 3, 2], 10)
    assert used == 2 and bins[0] == bins[2] and bins[1] == bins[3] == bins[4]

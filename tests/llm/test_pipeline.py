from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import documents


def test_every_stage_drops_its_own_and_clean_documents_are_packed(spark, scratch_dir):
    """Texts are random words made up for the test; each kind of unwanted document comes once."""
    rng = random.Random(2)

    def prose(count):
        return [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('lnrst')}{rng.choice('aeiou')}{rng.choice('bdgkm')}" for _ in range(count)]

    clean = [prose(150) for _ in range(20)]
    item = prose(40)
    near = [*clean[1][:-1], "other"]
    leaked = prose(60) + item + prose(60)
    texts = [" ".join(t) for t in [*clean, clean[0], near, leaked]] + ["12 34 56", None]
    documents(spark, texts, langs=["en", None] * 12 + ["en"]).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    packed = {r.doc_id for r in got}
    assert packed - {20, 21} >= set(range(2, 20)) and not packed & {22, 23, 24}
    assert len(packed & {0, 20}) == 1 and len(packed & {1, 21}) == 1
    assert sum(r.length for r in got if r.doc_id == 2) > 150


def test_empty_corpus(spark, scratch_dir):
    documents(spark, ["a"]).limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0

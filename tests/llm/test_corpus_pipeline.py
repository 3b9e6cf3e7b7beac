"""The corpus pipeline keeps clean documents and applies every stage's decisions."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(6)
    text = lambda n=80: " ".join("".join(rng.choices("abcdefghijkl", k=5)) for _ in range(n))
    item, copied = text(40), text()
    rows = [(i, text(), "en", "a", None) for i in range(60)]
    rows += [(100, copied, "en", "a", 1), (101, copied + " more", "en", "a", 1), (102, text() + " " + item, "en", "a", 1)]
    # Made-up abuse: documents from 200 on hold a toxic word.
    rows += [(200 + i, f"{text(20)} zorgle {text(20)} zorgle {text(20)} zorgle", "en", "a", 1) for i in range(20)]
    rows += [(None, None, None, None, None), (300, "", None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(r[0], 1, int(r[0] >= 200)) for r in rows if r[0] is not None and r[0] != 300], "doc_id long, quality int, toxic int") \
        .write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {*range(60), 100, None, 300}
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.columns == [*docs.columns, "shard"]
    assert {r.doc_id for r in result.collect()} <= ids

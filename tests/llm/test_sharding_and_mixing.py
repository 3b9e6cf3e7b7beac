"""Shards against the published algorithm, and mixes against targets shared out step by step."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from faultscope.llm import mixing, sharding


def jump(key, shards):
    """The algorithm as published, for one key."""
    key %= 1 << 64
    shard, following = -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        following = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_jump_hash_equals_the_published_algorithm():
    keys = np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 500)
    for shards in (1, 2, 8, 9, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [jump(int(k), shards) for k in keys]


def test_shards_and_slots_with_null_and_repeated_keys(spark):
    rows = [(None, "a"), (None, "b"), (3, None), (3, None)] + [(i, "x") for i in range(200)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, shard string")
    placed = sharding.number_slots(sharding.assign_shards(docs, 4), ["doc_id", "text"]).collect()
    assert len(placed) == len(rows)
    assert all(r.shard == jump(r.doc_id or 0, 4) for r in placed)
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


def shared_out(sizes, weights, most):
    """Targets by sharing what exceeds a limit again and again."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total, given = sum(weight[n] for n in open_), left
        left = 0.0
        for n in list(open_):
            target[n] += given * weight[n] / total
            if target[n] >= most * sizes[n]:
                left += target[n] - most * sizes[n]
                target[n] = float(most * sizes[n])
                open_.remove(n)
    return target


def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "B": 500, "é": 30, None: 7}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(frame, (5, 2, 1), 3).collect()}
    expected = shared_out(sizes, (5, 2, 1), 3)
    assert {k: round(v, 6) for k, v in found.items()} == {k: round(v, 6) for k, v in expected.items()}


def test_a_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 50), ["a", "b", None][i % 3], i) for i in range(1500)] + [(None, None, "a", 0), (7, "", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, draw int")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.frames.word_count("text")).alias("n")).collect()}
    sizes = {s: sum(len((t or "").split()) for _, t, source, _ in rows if source == s) for s in ("a", "b", None)}
    for source, target in shared_out(sizes, (5, 2, 1), 3).items():
        assert abs(taken[source] - target) <= 25
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_documents(docs.repartition(5)).collect()))
    assert mixing.mix_documents(docs.limit(0)).count() == 0

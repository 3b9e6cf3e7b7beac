"""Keyword extraction, training and exact similarity scoring against a brute-force reference."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from faultscope.operators import similarity
from faultscope.plans import cause_model
from test_rules import crash_rows


def py_keywords(text):
    words = [w.lower() for w in (text or "").split()]
    return [w for w in words if len(w.encode()) > 2 and w not in ("the", "and", "for", "are")]


def jaccard(a, b):
    a, b = set(a), set(b)
    union = a | b
    return len(a & b) / len(union) if union else 0.0


def brute_best(query_words, model_rows):
    best = None
    for key, cause in model_rows:
        score = jaccard(query_words, key.split())
        if score > 0 and (best is None or score > best[0] or (score == best[0] and key < best[1])):
            best = (score, key, cause)
    return best


def test_keywords_keep_order_repeats_and_punctuation(spark):
    df = spark.createDataFrame([(1, "The bus is ON fire, fire"), (2, "  \t "), (3, "über  das x")],
                               "example_id long, description string")
    got = {r.example_id: r for r in similarity.extract_keywords(df).collect()}
    assert got[1].keywords == ["bus", "fire,", "fire"]
    assert got[1].key == "bus fire, fire "
    assert got[2].keywords == [] and got[2].key == ""
    assert got[3].keywords == ["über", "das"]


def test_seed_scores(spark):
    seeds = similarity.seed_model(spark)
    df = crash_rows(spark, [
        (1, "Segmentation Fault", "0", "0", ""), (2, "Stack Buffer Overflow", "0", "0", ""),
        (3, "Integer Division by Zero", "0", "0", ""), (4, "Deadlock / Infinite Loop", "0", "0", ""),
        (5, "System Call Failure", "0", "0", ""), (6, "stack corruption", "0", "0", ""),
        (7, "Timeout", "0", "0", ""),
    ])
    got = {r.record_seq: r for r in similarity.analyze_ml(df, seeds).collect()}
    assert got[1].confidence == 1.0 and got[1].model_key == "segmentation fault"
    assert abs(got[2].confidence - 2 / 3) < 1e-12
    assert got[3].confidence == 0.5
    assert abs(got[4].confidence - 1 / 3) < 1e-12
    assert got[5].confidence == 0.25
    assert got[6].model_key == "heap corruption"
    assert (got[7].model_key, got[7].probable_cause, got[7].confidence) == (None, "Unknown cause", 0.0)
    assert got[7].ml_prediction == "ML: Unknown cause (0.000000%)"
    similar = {r.fault_type: r.n_similar for r in similarity.similar_causes(df, seeds).collect()}
    assert similar["Deadlock / Infinite Loop"] == 1
    assert similar["System Call Failure"] == 0


def test_training_last_example_wins(spark):
    ex = spark.createDataFrame(
        [(1, "disk failure now", "A"), (2, "Disk failure NOW", "B"), (3, "", "C"), (4, "xx", "D")],
        "example_id long, description string, cause string")
    got = {r.model_key: r for r in similarity.train_cause_model(ex).collect()}
    assert got["disk failure now "].cause == "B" and got["disk failure now "].examples == 2
    assert got[""].examples == 2 and got[""].cause == "D"
    assert got["deadlock"].trained is False and got["deadlock"].examples == 0
    assert len(got) == 8 + 2


def test_prediction_equals_brute_force(spark, tables):
    crashes = cause_model.crash_rows(spark, tables)
    model = cause_model.train_cause_model(spark, tables)
    model_rows = [(r.model_key, r.cause) for r in model.collect()]
    sample = crashes.filter(F.col("record_seq") < 400).select("record_seq", "fault_type", "backtrace").collect()
    got = {r.record_seq: r for r in similarity.predict_cause(
        crashes.filter(F.col("record_seq") < 400), model).collect()}
    for row in sample:
        want = brute_best(set(py_keywords(row.fault_type + " " + row.backtrace)), model_rows)
        have = got[row.record_seq]
        if want is None:
            assert have.model_key is None and have.confidence == 0.0
        else:
            assert (have.model_key, have.cause) == (want[1], want[2])
            assert abs(have.confidence - want[0]) < 1e-12


def test_probabilities_sum_to_one(spark, tables):
    rows = cause_model.cause_probabilities(spark, tables).collect()
    assert abs(sum(r.probability for r in rows) - 1.0) < 1e-9


def test_history_gate(spark):
    analysed = spark.createDataFrame([(i, "Timeout", "cause x") for i in range(10)],
                                     "record_seq long, fault_type string, probable_cause string")
    assert cause_model.retrain_from_history(analysed).count() == 8
    more = analysed.unionByName(spark.createDataFrame([(10, "Timeout", "cause y")], analysed.schema))
    model = {r.model_key: r for r in cause_model.retrain_from_history(more).collect()}
    assert model["timeout cause "].cause == "cause y" and model["timeout cause "].examples == 11


def test_odd_tables_run(spark, odd_tables):
    if not os.path.isdir(odd_tables):
        return
    assert cause_model.predict_cause(spark, odd_tables).count() >= 0


def test_a_word_in_every_key_changes_no_result_and_makes_no_pairs(spark, monkeypatch):
    # Made-up keys that all hold one word, some of them two more common ones.
    rng = random.Random(21)
    monkeypatch.setattr(similarity, "COMMON_KEYS", 12)
    word = lambda: f"word{rng.randrange(60)}"
    make = lambda: " ".join(dict.fromkeys(["always", *rng.sample(["often", "mostly"], rng.randint(0, 2)), *(word() for _ in range(rng.randint(0, 6)))]))
    keys = sorted({make() + " " for _ in range(150)})
    model = spark.createDataFrame([(k, f"cause of {k}", True, 1) for k in keys], similarity.MODEL_SCHEMA)
    texts = sorted({make() for _ in range(80)} | {"always", "unknown words", "often mostly", "word1 unknown"})
    queries = spark.createDataFrame([(t,) for t in texts], "fault_type string")
    score = lambda t, k: len(set(t.split()) & set(k.split())) / len(set(t.split()) | set(k.split()))
    best = {t: min(((-score(t, k), k) for k in keys if score(t, k) > 0), default=None) for t in texts}
    got = similarity.score_fault_types(queries, model).collect()
    assert {r.fault_type: (-r.score, r.model_key) for r in got} == {t: b for t, b in best.items() if b}
    alike = {r.fault_type: r.causes for r in similarity.similar_causes(queries, model).collect()}
    assert alike == {t: sorted(f"cause of {k}" for k in keys if score(t, k) > 0.3) for t in texts}


def test_common_words_make_few_rows_however_many_texts_and_keys_share_them(spark, monkeypatch):
    # Made-up word sets over a small vocabulary, so that nearly every text shares a word with every key.
    rng = random.Random(5)
    monkeypatch.setattr(similarity, "COMMON_KEYS", 20)
    words = [f"word{i}" for i in range(90)]
    make = lambda: " ".join(rng.sample(words[:30] if rng.random() < 0.7 else words, rng.randint(4, 9)))
    keys, texts = sorted({make() + " " for _ in range(600)}), sorted({make() for _ in range(500)})
    model = spark.createDataFrame([(k, f"cause of {k}", True, 1) for k in keys], similarity.MODEL_SCHEMA)
    queries = spark.createDataFrame([(t,) for t in texts], "fault_type string")
    made = []
    keep = similarity.materialize
    monkeypatch.setattr(similarity, "materialize", lambda df: made.append(keep(df)) or made[-1])
    got = {r.fault_type: (-r.score, r.model_key) for r in similarity.score_fault_types(queries, model).collect()}
    score = lambda t, k: len(set(t.split()) & set(k.split())) / len(set(t.split()) | set(k.split()))
    assert got == {t: min((-score(t, k), k) for k in keys if score(t, k) > 0) for t in texts}
    asked, kinds = (next(df for df in made if df.columns == names) for names in (["often"], ["key_often", "c"]))
    rows = similarity.smallest_sharing(asked, kinds).count()
    assert rows < 6 * asked.count()
    # Blocks of any size give the same rows.
    monkeypatch.setattr(similarity, "ASKED_BLOCK", 150)
    monkeypatch.setattr(similarity, "KEY_BLOCK", 130)
    monkeypatch.setattr(similarity, "_KEY_PIECE", 17)
    assert got == {r.fault_type: (-r.score, r.model_key) for r in similarity.score_fault_types(queries, model).collect()}

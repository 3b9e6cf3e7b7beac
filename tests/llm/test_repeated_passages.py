"""Removal of recurring passages against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from faultscope.llm.repeated_passages import remove_repeats, text_key


def brute_force(texts, window):
    split = [(t or "").encode().split() for t in texts]
    uses = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    result = []
    for w in split:
        gone = {k for i in range(len(w) - window + 1) if uses[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        result.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone)))
    return result


def cleaned(spark, texts, window):
    docs = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    found = docs.withColumn("text_key", text_key(F.col("text"))).join(remove_repeats(docs, window), "text_key")
    return [(r.n_words, r.n_removed, bytes(r.kept)) for r in found.orderBy("place").collect()]


def test_removed_words_equal_the_comparison_of_all_windows(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["é", "B", "b,"]) + str(rng.randrange(300))
    shared = [[word() for _ in range(n)] for n in (11, 12, 13, 20, 60)]
    texts = [None, "", " \n", "one two", "a " * 40, "b " * 12, "b " * 11]
    for _ in range(60):
        parts = [[word() for _ in range(rng.randint(0, 30))] for _ in range(3)]
        for part in rng.sample(shared, 2):
            at = rng.randrange(3)
            parts[at] = parts[at] + part[rng.randint(0, 2) :]
        texts.append(rng.choice([" ", "\t\n"]).join(w for p in parts for w in p))
    texts += texts[-3:]
    assert cleaned(spark, texts, 12) == brute_force(texts, 12)


def test_an_empty_table_gives_no_rows(spark):
    assert cleaned(spark, [], 12) == []

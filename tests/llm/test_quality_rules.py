"""Quality rules against plain Python measures on made-up and stored documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from faultscope.llm import frames, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    uses = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if uses[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_report_equals_plain_measures_on_odd_documents(spark, odd_tables):
    docs = frames.read(spark, odd_tables, "documents")
    report = quality_rules.quality_report(spark, odd_tables)
    assert report.columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    got = Counter(tuple(r)[:7] for r in report.collect())
    assert got == Counter((r.doc_id, *measured(r.text)) for r in docs.collect())
    assert report.where("base_failed and kept").count() == 0


def test_rules_keep_prose_and_reject_junk_of_each_kind(spark):
    # Made-up texts: ordinary words, then one text for each rule, and a very long text.
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]
    good = " ".join(words(60))
    texts = [
        good, good, " ".join(words(300_000)), "too short", None, "", " ".join(words(6) * 9), good.replace(" ", " $$$ "),
        "\n".join([*words(12), "line", "line", "line", *["other"] * 10]), "x" * 400 + " " + " ".join(words(10)),
        " ".join(w for w in words(30) for _ in "12"), " ".join("12 4567 89" for _ in range(1)) + " 1 2 3 4 5 6 7 8 9 0",
    ]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id long, text string, words string, n_words string")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [0, 1, 2]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_order_prefers_rejections_per_second_among_what_is_left():
    seconds = {"slow": 10.0, "quick": 1.0, "same as quick": 2.0, "never": 0.1}
    patterns = [(frozenset(["quick", "same as quick", "slow"]), 50), (frozenset(["slow"]), 40), (frozenset(), 900)]
    assert quality_rules.best_order(seconds, patterns) == ["quick", "slow", "never", "same as quick"]

"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from faultscope.llm import spelling_variants


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(uses: Counter) -> set[tuple]:
    known = {w: n for w, n in uses.items() if len(w) >= 6 and n >= 5}
    forms, rows = {}, {}
    for word, n in known.items():
        alike = sorted((-known[w], w) for w in known if near(word, w))
        form = alike[0] if alike and -alike[0][0] >= 5 * n else None
        forms[word] = form and form[1]
        rows[word] = (n, len(alike), form and -form[0])
    def root(word):
        return root(forms[word]) if forms[word] else word
    return {(w, forms[w], root(w), *row) for w, row in rows.items()}


@pytest.mark.parametrize("state_words", [20_000, 3])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, state_words):
    # Made-up words over few letters, so that many are near; with small states the machine is cut deep.
    monkeypatch.setattr(spelling_variants, "STATE_WORDS", state_words)
    rng = random.Random(4)
    made = {"".join(rng.choices("abé", [5, 3, 1], k=rng.randint(5, 9))) for _ in range(250)}
    made |= {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    uses = Counter({w: rng.choice([1, 4, 5, 6, 30, 31, 160, 900]) for w in made})
    tokens = [rng.choice([w, w.replace("a", "A")]) for w in uses.elements()]
    rng.shuffle(tokens)
    texts = [rng.choice(" 7\n-").join(tokens[i::40]) for i in range(40)] + [None, "", "12 -"]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = spelling_variants.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(uses)
    assert any(r[1] not in (None, r[2]) for r in rows)


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0

"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from faultscope.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, source string, set_id int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent):
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(percent, 100):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min(sets[k][0] for k, h in enumerate(group) if h == g) for g in group}
    return sorted((doc_id, len(s), lowest[g]) for (doc_id, s), g in zip(sets, group, strict=True))


def edited_copies(seed):
    """Chains of copies, each with a few words changed, so that a group's ends are far apart."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows, doc_id = [], 1000
    for _ in range(12):
        words = [word() for _ in range(rng.choice([3, 5, 60, 200]))]
        for _ in range(rng.choice([1, 2, 8])):
            doc_id -= 1
            rows.append((doc_id, rng.choice([" ", "\n", "\t "]).join(words)))
            words = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                words[rng.randrange(len(words))] = word()
    return rows


def groups(spark, rows, percent):
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(docs, percent).collect())


def test_groups_equal_the_comparison_of_all_pairs(spark):
    rows = edited_copies(3) + [(1, ""), (2, None), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "É a b c d e"), (7, "é a b c d e")]
    assert groups(spark, rows, 85) == brute_force(rows, 85)


def test_blocks_of_a_large_family_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr("faultscope.llm.near_duplicates.BLOCK_SETS", 3)
    rows = edited_copies(4)
    assert groups(spark, rows, 80) == brute_force(rows, 80)


def test_repeated_ids_and_rows_keep_one_result_each(spark):
    text = "a b c d e f g"
    assert groups(spark, [(5, text), (5, text), (5, "other"), (9, text)], 80) == [(5, 1, 5), (5, 3, 5), (5, 3, 5), (9, 3, 5)]


def test_an_empty_table_gives_no_rows(spark):
    assert groups(spark, [], 80) == []

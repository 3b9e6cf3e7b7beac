"""Cheapest repairs against a search through all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from faultscope.llm import conversation_repair as repair


def judged(rows):
    """Turns in order with their first fault."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, out = set(), []
    for _, role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return rows, out


def cheapest(turns):
    """Cost, audit and repaired lines by trying every edit, up to two inserted turns in a row."""

    @cache
    def best(i, roles, inserts):
        found = [(0, "", ())] if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []
        add = lambda cost, letter, line, rest: found.append((cost + rest[0], letter + rest[1], ((line,) if line is not None else ()) + rest[2]))
        start = "s" if roles[:1] == "s" else ""
        tail = lambda role: start + ("ua" if (roles + role[0]).endswith("ua") else roles[len(start):] + role[0])
        valid = lambda role: re.fullmatch("s?(ua)*u?", roles + role[0])
        if inserts < 2:
            for role in ("user", "assistant"):
                if valid(role):
                    add(3, "I", f"{role}:", best(i, tail(role)[:4], inserts + 1))
        if i < len(turns):
            role, text, fault = turns[i]
            add(4, "D", None, best(i + 1, roles, 0))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                if valid(role):
                    add(more, "K", f"{role}:{text}", best(i + 1, tail(role), 0))
                for other in ("user", "assistant"):
                    if other != role and valid(other):
                        add(3 + more, "R", f"{other}:{text}", best(i + 1, tail(other), 0))
        return min(found) if found else (10**6, "", ())

    return best(0, "", 0)


def expected(rows):
    rows, turns = judged(rows)
    count = lambda fault: sum(t[2] == fault for t in turns)
    initials = [t[0][0] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit, lines = cheapest(tuple(turns))
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(rng, turns):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", None, "Done. \t", "é.", "a.\n b"]
    return [(rng.choice([None, *range(turns + 1)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.") for _ in range(turns)]


def test_repairs_are_the_cheapest_however_conversations_are_cut(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_TURNS", 3)
    rng = random.Random(8)
    talks = {i: made_up(rng, rng.randint(1, 9)) for i in range(150)} | {None: made_up(rng, 5), 1 << 60: made_up(rng, 60)}
    talks[1000] = [(t, "user", "Same.") for t in range(40)] + [(7, "user", "Same.")] * 30
    rows = [(c, *row, "x") for c, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    report = repair.repair_report(turns)
    assert report.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r[0]: tuple(r)[1:] for r in report.collect()}
    assert got == {c: expected(talk) for c, talk in talks.items()}


def test_sound_conversations_stay_and_an_empty_table_has_none(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. " + "Long. " * 100_000), (2, 0, "tool", "x"), (2, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(map(tuple, repair.repair(turns).collect()))
    assert got == [(c, t + 1, role, text) for c, t, role, text in rows[:3]]
    assert repair.repair(turns.limit(0)).count() == repair.repair_report(turns.limit(0)).count() == 0

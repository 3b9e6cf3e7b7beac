"""Spelling variants: frequent words that differ by one letter, found with finite automata.

The vocabulary is an automaton.  Composed with a transducer that makes one
edit and with the vocabulary again, it accepts exactly the pairs of words that
are one inserted, deleted or replaced letter apart.  Both words of such a pair
are alike up to the edit and after it.  The machine is therefore cut by
its first letters: where two words part within them, the rest is equal and
a join finds the pair.  All other pairs start in the same state, and each
such state is composed and read out on its own.  Crowded states are cut
further on, so no task holds a large part of the vocabulary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm import frames, words

LEAST_LETTERS, LEAST_USES = 6, 5
# A word's form is used this many times more often.
FORM_RATIO = 5
# Letters read before the machine is first cut, and the most words that start in one state.
FIRST_CUT, STATE_WORDS = 3, 20_000

# Different words that a task counts before it passes them on.
HELD_WORDS = 500_000

_RUN = re.compile("[a-zÀ-ÿ]+")
_NEAR = "word string, n_near long, less long, near string"


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    uses: Counter = Counter()
    flushed = lambda: pd.DataFrame({"word": list(uses), "n": list(uses.values())})
    for batch in batches:
        for _, piece in words.pieces(batch["text"]):
            text = b"\n".join(piece).lower().decode("utf-8", "surrogatepass")  # bytes lower only A to Z
            uses.update(w for w in _RUN.findall(text) if len(w) >= LEAST_LETTERS)
            if len(uses) > HELD_WORDS:
                yield flushed()
                uses.clear()
    if uses:
        yield flushed()


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of at least six letters with at least five uses in the texts of ``docs``, and their number ``n``."""
    counts = docs.select("text").mapInPandas(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


class Acceptor:
    """The minimal automaton of sorted distinct words: equal endings share their states."""

    def __init__(self, sorted_words: list[str]) -> None:
        self.states: list[tuple[bool, dict[str, int]]] = []
        known: dict[tuple, int] = {}

        def settled(final: bool, ways: list) -> int:
            key = (final, tuple(ways))
            if key not in known:
                known[key] = len(self.states)
                self.states.append((final, dict(ways)))
            return known[key]

        # States along the last word may still get more ways out; all others are settled.
        ways: list[list] = [[]]
        final, last = [False], ""
        for word in [*sorted_words, ""]:
            same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            for i in range(len(last), same, -1):
                ways[i - 1].append((last[i - 1], settled(final.pop(), ways.pop())))
            ways += [[] for _ in word[same:]]
            final += [False] * (len(word) - same)
            final[-1] = word != ""
            last = word
        self.start = settled(False, ways[0])

    def common_endings(self, a: int, b: int) -> Iterator[str]:
        """What both states accept."""
        read: list[str] = []
        waiting = [(a, b, 0, "")]
        while waiting:
            a, b, depth, letter = waiting.pop()
            read[depth:] = [letter]
            (final_a, ways_a), (final_b, ways_b) = self.states[a], self.states[b]
            if final_a and final_b:
                yield "".join(read)
            waiting += [(ways_a[c], ways_b[c], depth + 1, c) for c in ways_a.keys() & ways_b.keys()]

    def _edits(self, state: int) -> Iterator[tuple[str, str]]:
        """Endings from ``state`` that begin with the edit."""
        final, ways = self.states[state]
        for c, after_c in ways.items():
            if final and self.states[after_c][0]:
                yield "", c
            for d, after_d in ways.items():
                if c < d:
                    yield from ((c + end, d + end) for end in self.common_endings(after_c, after_d))
                if c != d and d in self.states[after_c][1]:
                    yield from ((d + end, c + d + end) for end in self.common_endings(after_d, self.states[after_c][1][d]))

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """All pairs of accepted words that are one edit apart, each pair once."""
        read: list[str] = []
        waiting = [(self.start, 0, "")]
        while waiting:
            state, depth, letter = waiting.pop()
            read[depth:] = [letter]
            waiting += [(target, depth + 1, c) for c, target in self.states[state][1].items()]
            for one, other in self._edits(state):
                start = "".join(read)
                yield start + one, start + other


def _compose(state: pd.DataFrame) -> pd.DataFrame:
    """Near words among those that begin in one state: for each word their number and the most used of them."""
    uses = dict(zip(state["word"], state["n"], strict=True))
    near: Counter = Counter()
    best: dict[str, tuple[int, str]] = {}
    for one, other in Acceptor(sorted(uses)).near_pairs():
        for word, found in ((one, (-uses[other], other)), (other, (-uses[one], one))):
            near[word] += 1
            best[word] = min(best.get(word, found), found)
    rows = [(word, n, *best[word]) for word, n in near.items()]
    return pd.DataFrame(rows, columns=["word", "n_near", "less", "near"])


def _parted(words_left: DataFrame, first: int, cut: int) -> DataFrame:
    """Near words that part after ``first`` to ``cut`` - 1 equal letters."""
    places = F.sequence(F.lit(first), F.least(F.lit(cut - 1), F.length("word")))
    placed = words_left.select("word", "n", F.explode(places).alias("place"))
    part = lambda start, length="length(word)": F.expr(f"substring(word, place + {start}, {length})")
    edit = lambda letter, parts, rest: F.struct(letter.alias("letter"), parts.alias("parts"), rest.alias("rest"))
    # A word has a letter of its own here, or none where the other word has one more.
    own = F.when(F.col("place") < F.length("word"), edit(part(1, 1), part(1, 1) != part(2, 1), part(2)))
    read = placed.select("word", "n", "place", F.explode(F.array(own, edit(F.lit(""), F.lit(True), part(1)))).alias("edit"))
    # No more words than the alphabet has letters are equal before and after this place.
    alike = read.where("edit is not null").groupBy("place", F.expr("left(word, place)"), "edit.rest").agg(
        F.collect_list(F.struct("word", "n", "edit.letter", "edit.parts")).alias("alike")
    )
    pairs = alike.where(F.size("alike") > 1).select("alike", F.explode("alike").alias("one"))
    pairs = pairs.select("one", F.explode("alike").alias("other")).where("one.word <> other.word")
    near = pairs.where("(one.letter <> '' or other.parts) and (other.letter <> '' or one.parts)")
    best = F.min(F.struct((-F.col("other.n")).alias("less"), F.col("other.word").alias("near"))).alias("best")
    return near.groupBy("one.word").agg(F.count(F.lit(1)).alias("n_near"), best).select("word", "n_near", "best.*")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``vocabulary`` (word, n) with near words: their number and the most used of them."""
    left, first, cut = vocabulary, 0, FIRST_CUT
    found = []
    while True:
        found.append(_parted(left, first, cut))
        state = F.expr(f"left(word, {cut})").alias("state")
        left = left.select("word", "n", state)
        crowded = frames.checkpointed(left.groupBy("state").count().where(F.col("count") > STATE_WORDS).select("state"))
        found.append(left.join(crowded, "state", "left_anti").groupBy("state").applyInPandas(_compose, _NEAR))
        if crowded.isEmpty():
            break
        left, first, cut = left.join(crowded, "state", "left_semi").select("word", "n"), cut, 2 * cut
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = F.min(F.struct("less", "near")).alias("best")
    return every.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.*")


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """The last word that forms lead to from each ``word`` of ``forms`` (word, form).

    Every form has five times the uses of the one before, so a chain is
    short, and each step here doubles the part of it that is behind.
    """
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(int(math.log(most, FORM_RATIO)).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = frames.checkpointed(roots.join(further, "root").select("word", F.col("further").alias("root")))
    return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Frequent words of ``docs`` with the more usual spelling that each may be a variant of.

    Needs ``text``; null and empty texts have no words, and other columns are
    not read.  One row per word of at least six letters and five uses:
    ``word``, its ``form`` (the most used near word, if that has five times
    the uses; else null), ``root`` (where forms lead to in the end), ``n``
    uses, ``n_near`` near words and the form's uses ``form_n``.  Equally used
    near words rank by code point.  An empty table gives no rows.
    """
    known = frames.checkpointed(vocabulary(docs))
    usual = -F.col("less") >= FORM_RATIO * F.col("n")
    forms = frames.checkpointed(
        known.join(near_words(known), "word", "left").select(
            "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("less")).alias("form_n"),
        )
    )
    most = forms.agg(F.max("n")).first()[0] or 1
    return forms.join(_roots(forms, most), "word").select("word", "form", "root", "n", "n_near", "form_n")

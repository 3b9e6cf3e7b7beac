"""Quality rules for documents, tried in the order that rejects most for the least work.

A document stays if it breaks no rule, and the first broken rule settles it.
So the order of the rules decides how much work is done, but never a verdict.
Every rule is timed on a sample, and its rejections there are counted.  The
rule with most rejections per second goes first, then the best one for the
documents that are left, and so on.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import frames

# Documents, about, on which the rules are timed.
SAMPLE = 5_000
WINDOW = 5


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside five-word sequences that the text has more than once."""

    def sequences(hashes: Column) -> Column:
        later = lambda i: [F.get(hashes, i + k) for k in range(1, WINDOW)]
        return F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, *later(i))), 1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))

    def covered(places: Column) -> Column:
        to_next = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(to_next, F.lit(0), lambda total, n: total + n)

    def repeated(placed: Column) -> Column:
        same = lambda p, i: F.coalesce(F.get(placed, i)["hash"] == p["hash"], F.lit(False))
        return F.transform(F.filter(placed, lambda p, i: same(p, i - 1) | same(p, i + 1)), lambda p: p["place"])

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        found = _bound(F.sort_array(_bound(placed, repeated)), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)

    return _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), sequences), count)


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(frames.WORD))


# What the rules measure, from a text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_lines": lambda text, words: F.size(_lines(text)),
    "n_dup_lines": lambda text, words: _bound(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
    "n_repeat_words": lambda text, words: _repeat_words(words),
    "n_stutters": lambda text, words: F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))),
    "n_letters": lambda text, words: F.length(F.regexp_replace(text, r"\P{L}+", "")),
}

# When a document breaks a rule; ``m`` gives a measure by name.
Rule = Callable[[Callable[[str], Column]], Column]
BASE_RULES: dict[str, Rule] = {
    "fewer than 10 words": lambda m: m("n_words") < 10,
    "over 20% of words in repeated passages": lambda m: 100 * m("n_repeat_words") > 20 * m("n_words"),
}
RULES: dict[str, Rule] = BASE_RULES | {
    "a symbol for every ten words": lambda m: 10 * m("n_symbols") > m("n_words"),
    "over 40% of lines repeated": lambda m: 100 * m("n_dup_lines") > 40 * m("n_lines"),
    "words of over 15 letters in the mean": lambda m: m("word_chars") > 15 * m("n_words"),
    "every fifth word repeats the one before": lambda m: 5 * m("n_stutters") > m("n_words"),
    "under half of the characters are letters": lambda m: 2 * m("n_letters") < m("word_chars"),
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(frames.WORD), F.lit(0))


def _broken(rule: str, text: Column, words: Column, known: Iterable[str] = ()) -> Column:
    """Whether a document breaks ``rule``; measures in ``known`` are columns already."""
    return RULES[rule](lambda name: F.col(name) if name in known else MEASURES[name](text, words))


def cascade(order: list[str], text: Column, words: Column, known: Iterable[str] = ()) -> Column:
    """True for a document that breaks no rule; rules after the first broken one are not worked out."""
    kept = F.lit(True)
    for rule in reversed(order):
        kept = F.when(_broken(rule, text, words, known), F.lit(False)).otherwise(kept)
    return kept


def best_order(seconds: dict[str, float], patterns: list[tuple[frozenset[str], int]]) -> list[str]:
    """Rules by rejections per second among the documents that earlier rules leave.

    ``patterns`` are the sets of rules that documents break together, with
    the number of such documents.
    """
    order: list[str] = []
    while len(order) < len(seconds):
        left = [(broken, n) for broken, n in patterns if broken.isdisjoint(order)]
        gain = lambda rule: sum(n for broken, n in left if rule in broken) / seconds[rule]
        order.append(max((r for r in seconds if r not in order), key=lambda r: (gain(r), -seconds[r])))
    return order


def plan_rules(docs: DataFrame) -> list[str]:
    """The order in which to try the rules on ``docs``, from their cost and rejections on a sample."""
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    text = F.coalesce("text", F.lit("")).alias("text")
    sample = frames.checkpointed(docs.select(text).sample(share, seed=11))
    verdict = lambda rule: _bound(_words(F.col("text")), lambda words: _broken(rule, F.col("text"), words))
    verdicts = {rule: verdict(rule) for rule in RULES}

    def timed(rule: str) -> float:
        start = time.perf_counter()
        sample.agg(F.count_if(verdicts[rule])).collect()
        return time.perf_counter() - start

    # The first run of each rule also compiles it.
    seconds = {rule: min(timed(rule), timed(rule)) for rule in RULES}
    broken = F.array_compact(F.array(*(F.when(v, F.lit(rule)) for rule, v in verdicts.items())))
    patterns = sample.groupBy(broken.alias("broken")).count().collect()
    return best_order(seconds, [(frozenset(r["broken"]), r["count"]) for r in patterns])


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without those that break a quality rule; columns unchanged.

    Needs ``text``.  Null and empty texts have too few words and go.  An
    empty table stays empty.
    """
    text = F.coalesce("text", F.lit(""))
    order = plan_rules(docs)
    return docs.where(_bound(text, lambda t: _bound(_words(t), lambda words: cascade(order, t, words))))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails the basic rules, and whether it stays."""
    docs = frames.read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    listed = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text, words = F.col("text"), F.col("words")
    measured = docs.withColumn("words", _words(text)).select(
        "doc_id", "text", "words", *(MEASURES[name](text, words).cast("long").alias(name) for name in listed)
    )
    failed = F.lit(False)
    for rule in BASE_RULES:
        failed = failed | _broken(rule, text, words, listed)
    return measured.select("doc_id", *listed, failed.alias("base_failed"), cascade(plan_rules(docs), text, words, listed).alias("kept"))

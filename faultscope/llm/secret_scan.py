"""Finding secrets in texts: known forms by pattern, unknown ones by tests for randomness.

A long run of letters, digits and the signs of Base64 is reported if it looks
drawn at random from the alphabet of some encoding (its letters are used
evenly, and neither their runs nor their order show a pattern) and does not
look like the text around it.  ``/``, ``-`` and ``_`` also join ordinary words
and paths, so a run is tested whole and in the parts between them.  How
unlike text it must be is set for the corpus as a whole and for each length,
so that few reports are ordinary words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import frames

# Known forms: kind, pattern, the group that holds the secret, and its least length.
FORMS = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# What is tested of a run: Base64, its URL-safe form, and the parts between joining signs.
_CANDIDATES = tuple(re.compile(rf"[A-Za-z0-9{signs}]{{20,}}={{0,2}}") for signs in ("+/", "_-", "+"))
_JOINING = re.compile(r"[/_-]")

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Alphabets of common encodings, narrowest first.
ALPHABETS = (
    _DIGITS,
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LOWER,
    _UPPER,
    _UPPER + "234567",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _DIGITS + _UPPER + _LOWER,
    _DIGITS + _UPPER + _LOWER + "+/",
    _DIGITS + _UPPER + _LOWER + "-_",
)

# A string counts as random unless one of the tests gives it less than this chance.
LEAST_CHANCE = 0.001
# Share of reports that may be ordinary words, controlled within each range of lengths.
FALSE_DISCOVERIES = 0.01
LENGTHS = (20, 28, 36, 52, 100)
# Unlikeness is counted in steps of a tenth of a power of ten, up to 10 to the -30.
STEPS = 300

_FOUND = "array<struct<start:int,rank:int,end:int,kind:string,lengths:int,unlike:int>>"


def _tail(square_sum: float, freedom: int) -> float:
    """Chance of a chi-squared value of at least ``square_sum`` (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((square_sum / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def randomness(token: str) -> float:
    """Smallest chance that the tests give ``token`` as a random string in the narrowest fitting encoding."""
    token = token.rstrip("=")
    alphabet = next(a for a in ALPHABETS if set(token) <= set(a))
    place = np.array([alphabet.index(c) for c in token], np.float64)
    n, size = len(place), len(alphabet)
    even = _tail(size / n * sum(v * v for v in Counter(token).values()) - n, size - 1)
    high = place >= size / 2
    up, down = int(high.sum()), int((~high).sum())
    expected = 1 + 2 * up * down / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    run_chance = math.erfc(abs(runs - expected) / math.sqrt(2 * variance)) if variance > 0 else 0.0
    centred = place - place.mean()
    serial = float(centred[1:] @ centred[:-1] / max(centred @ centred, 1e-9))
    return min(even, run_chance, math.erfc(abs(serial) * math.sqrt(n / 2)))


class TextLetters:
    """How often ordinary text uses groups of letters, to judge how unlike text a string is."""

    def __init__(self, counts: dict[str, int]) -> None:
        letters = sorted(_LOWER, key=lambda c: (-counts.get(c, 0), c))
        total = sum(counts.get(c, 0) + 1 for c in letters)
        self.group, seen = {}, 0
        for letter in letters:  # five groups of about equal use
            self.group[letter] = min(4, 5 * seen // total)
            seen += counts.get(letter, 0) + 1
        self.group |= dict.fromkeys(_UPPER, 5) | dict.fromkeys(_DIGITS + "+", 6)
        uses = np.ones(7)
        for letter, group in self.group.items():
            uses[group] += counts.get(letter, 0)
        self.share = uses / uses.sum()

    def chance(self, token: str) -> float:
        """Chance that text as ordinary as the corpus has a string as unusual as ``token``, joining signs aside."""
        parts = _JOINING.split(token.rstrip("="))
        token = "".join(p.lower() if p[1:].islower() or p[1:].isupper() else p for p in parts)
        expected = self.share * len(token)
        seen = np.bincount([self.group[c] for c in token], minlength=7)
        return _tail(float(((seen - expected) ** 2 / expected).sum()), 6)


class KnownSpans:
    """Spans in order, to look up those around a place without comparing all of them."""

    def __init__(self, spans: Iterable[tuple[int, int]]) -> None:
        ordered = sorted(spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))

    def hold(self, start: int, end: int) -> bool:
        """Whether one of the spans covers ``start`` to ``end``."""
        before = bisect_right(self.starts, start)
        return before > 0 and self.reach[before - 1] >= end

    def touch(self, start: int, end: int) -> bool:
        """Whether one of the spans shares a place with ``start`` to ``end``."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start


def scan(text: str | None, letters: TextLetters) -> list[tuple]:
    """Spans of known forms in ``text``, and other spans that pass as random, with how unlike text they are.

    Random spans may lie within each other.
    """
    text = text or ""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(FORMS):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), rank, match.end(), kind, None, None))
    known = KnownSpans((f[0], f[2]) for f in found)
    runs = (run.span() for run in _RUN.finditer(text))
    for start, end in dict.fromkeys(m.span() for run in runs for pattern in _CANDIDATES for m in pattern.finditer(text, *run)):
        token = text[start:end]
        if known.hold(start, end) or randomness(token) < LEAST_CHANCE:
            continue
        if _JOINING.search(token) and known.touch(start, end):
            continue  # a known form with words or a path joined to it
        lengths = sum(end - start >= least for least in LENGTHS)
        unlike = min(STEPS, int(-10 * math.log10(max(letters.chance(token), 1e-300))))
        found.append((start, len(FORMS), end, "random", lengths, unlike))
    return found


def _count_letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(256, np.int64)
    for batch in batches:
        for text in batch["text"]:
            total += np.bincount(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    yield pd.DataFrame({"code": np.arange(128), "n": total[:128]})


def _scanned(text: Column, letters: TextLetters) -> Column:
    names = ("start", "rank", "end", "kind", "lengths", "unlike")

    @F.pandas_udf(_FOUND)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, f, strict=True)) for f in scan(t, letters)] for t in texts], dtype=object)

    return find(text)


def _thresholds(found: DataFrame) -> dict[int, int]:
    """Least unlikeness to report for each range of lengths, by Benjamini and Hochberg's procedure.

    ``found`` has one row for each range and step at most, with its count.
    """
    limits: dict[int, int] = {}
    counts: dict[int, Counter] = {}
    for row in found.collect():
        counts.setdefault(row.lengths, Counter())[row.unlike] = row.n
    for lengths, steps in counts.items():
        total, passed = sum(steps.values()), 0
        limits[lengths] = STEPS + 1
        for unlike in sorted(steps, reverse=True):
            passed += steps[unlike]
            if 10 ** (-unlike / 10) <= FALSE_DISCOVERIES * passed / total:
                limits[lengths] = unlike
    return limits


def _reported(spans: Column, limits: dict[int, int]) -> Column:
    """``spans`` in order, without random ones that are too much like text or lie within another."""

    @F.pandas_udf(_FOUND)
    def choose(rows: pd.Series) -> pd.Series:
        return pd.Series([outermost(row, limits) for row in rows], dtype=object)

    return choose(spans)


def outermost(spans: Iterable[dict], limits: dict[int, int]) -> list[dict]:
    """Known forms, and the random spans that reach their limit and lie in no other such span."""
    kept, reach = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["unlike"] is None:
            kept.append(span)
        elif span["unlike"] >= limits[span["lengths"]] and span["end"] > reach:
            kept.append(span)
            reach = span["end"]
    return sorted(kept, key=lambda s: (s["start"], s["rank"], s["end"]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in the texts of ``docs`` (doc_id, text; other columns are not read).

    One row per row of ``docs`` with ``spans``: an array of structs with the
    ``start`` and ``end`` of a secret in characters and its ``kind``, in order.
    Null and empty texts have none.
    """
    docs = docs.select("doc_id", "text")
    letters = docs.mapInPandas(_count_letters, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))
    letters = TextLetters({chr(r.code): r.n for r in letters.collect()})
    found = frames.checkpointed(docs.select("doc_id", _scanned(F.col("text"), letters).alias("spans")))
    random = found.select(F.explode("spans").alias("span")).where("span.unlike is not null")
    limits = _thresholds(random.groupBy("span.lengths", "span.unlike").agg(F.count(F.lit(1)).alias("n")))
    return found.select("doc_id", _reported(F.col("spans"), limits).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts of the known forms, a checksum of their places, and all places."""
    found = find_secrets(frames.read(spark, folder, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda spans: F.array_join(F.transform(spans, place), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in FORMS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )

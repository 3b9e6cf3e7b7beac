"""Removing passages that occur more than once in a corpus.

A passage is a window of consecutive words whose sequence also starts
somewhere else.  Comparing all windows would move the corpus many times over,
so the work goes in three steps:

1. Every window is filed under its anchor, the short phrase in it with the
   smallest hash.  Equal windows have equal anchors, so only windows whose
   anchor recurs can recur.  Neighbouring windows mostly share an anchor and
   form one segment.
2. Of equal segments one is looked at, and its windows are counted against
   those of all others.  What recurs is cut out as text: the passages.
3. Passages go to the texts that have their segment.  Each batch of texts
   compiles its passages into an Aho-Corasick automaton and runs through it,
   which finds every occurrence.  An automaton is thus as small as its batch,
   however many passages the corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import frames, words

WINDOW = 35
ANCHOR = 8
# Low bits of a sort key that hold a word's place, so that the first of equal phrases is the anchor.
_PLACE = np.uint64(28)


class Segments(NamedTuple):
    """Runs of windows that share an anchor; one entry per run."""

    text: np.ndarray
    anchor: np.ndarray
    segment: np.ndarray  # hash of all words that the windows cover
    start: np.ndarray  # first word, counted within the text
    windows: np.ndarray  # hashes of all windows, run after run
    bounds: np.ndarray  # where each run starts among them


def segments(texts: list[bytes], window: int) -> Segments:
    """The segments of ``texts``; texts of fewer than ``window`` words have none."""
    hashes, offsets = words.word_hashes(texts)
    starts, windows = words.sequences(hashes, offsets, window)
    phrase_starts, phrases = words.sequences(hashes, offsets, ANCHOR)
    phrase = np.zeros(len(hashes), np.uint64)
    phrase[phrase_starts] = phrases
    low = (phrase >> _PLACE << _PLACE) | np.arange(len(hashes), dtype=np.uint64)
    size, wanted = 1, window - ANCHOR + 1
    while size < wanted and len(low) > size:
        step = min(size, wanted - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    anchor = (low[starts] & np.uint64((1 << int(_PLACE)) - 1)).astype(np.int64) if len(starts) else starts
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    bounds = np.append(first, len(starts))
    begin, last = starts[first], starts[bounds[1:] - 1]
    text = np.searchsorted(offsets, begin, side="right") - 1
    covered = words.spans(hashes, begin, last + window)
    return Segments(text, phrase[anchor[first]], covered, begin - offsets[text], windows, bounds)


def _list_segments(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["text_key"].to_numpy(np.int64)
            for first, texts in words.pieces(batch["text"]):
                found = segments(texts, window)
                yield pd.DataFrame(
                    {
                        "text_key": keys[first + found.text],
                        "anchor": found.anchor.view(np.int64),
                        "segment": found.segment.view(np.int64),
                    }
                )

    return run


def _own(found: Segments, wanted: pd.Series) -> Iterator[tuple[int, int, int]]:
    """Text, run and place in ``wanted`` (segments for each text) of the first run of each wanted segment."""
    of_text = np.searchsorted(found.text, np.arange(len(wanted) + 1))
    for text, ids in enumerate(wanted):
        runs = found.segment[of_text[text] : of_text[text + 1]].view(np.int64)
        known, place = np.unique(runs, return_index=True)
        for i, run in enumerate(place[np.searchsorted(known, np.asarray(ids, np.int64))]):
            yield text, int(of_text[text] + run), i


def _list_windows(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in words.pieces(batch["text"]):
                found = segments(texts, window)
                runs = [r for _, r, _ in _own(found, batch["segments"].iloc[first : first + len(texts)])]
                windows = [found.windows[found.bounds[r] : found.bounds[r + 1]].view(np.int64) for r in runs]
                yield pd.DataFrame({"segment": found.segment[runs].view(np.int64), "windows": windows})

    return run


def _cut_passages(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in words.pieces(batch["text"]):
                found = segments(texts, window)
                rows = batch.iloc[first : first + len(texts)]
                ids, passages = [], []
                for text, run_, i in _own(found, rows["segments"]):
                    recurring = np.sort(rows["recurring"].iloc[text][i])
                    split = texts[text].split()
                    for part in np.split(recurring, np.flatnonzero(np.diff(recurring) > 1) + 1):
                        start = int(found.start[run_])
                        ids.append(int(found.segment[run_ : run_ + 1].view(np.int64)[0]))
                        passages.append(b" ".join(split[start + part[0] : start + part[-1] + window]))
                yield pd.DataFrame({"segment": np.array(ids, np.int64), "passage": pd.Series(passages, dtype=object)})

    return run


def covered(texts: list[list[bytes]], passages: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, which of its words lie in an occurrence of any of ``passages``."""
    number: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage in passages:
        automaton.add_word(tuple(number.setdefault(w, len(number) + 1) for w in passage), len(passage))
    if passages:
        automaton.make_automaton()
    result = []
    for text in texts:
        edges = np.zeros(len(text) + 1, np.int64)
        if passages and text:
            for end, length in automaton.iter(tuple(number.get(w, 0) for w in text)):
                edges[end + 1 - length] += 1
                edges[end + 1] -= 1
        result.append(np.cumsum(edges[:-1]) > 0)
    return result


def _clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in words.pieces(batch["text"]):
            rows = batch.iloc[first : first + len(texts)]
            split = [t.split() for t in texts]
            held = [i for i, p in enumerate(rows["passages"]) if p is not None and len(p)]
            distinct = {p for i in held for p in rows["passages"].iloc[i]}
            removed = [np.zeros(len(s), bool) for s in split]
            for i, found in zip(held, covered([split[i] for i in held], [p.split() for p in distinct]), strict=True):
                removed[i] = found
            kept = [b" ".join(w for w, r in zip(s, m, strict=True) if not r) if m.any() else b" ".join(s) for s, m in zip(split, removed, strict=True)]
            yield pd.DataFrame(
                {
                    "text_key": rows["text_key"].to_numpy(np.int64),
                    "n_words": [len(s) for s in split],
                    "n_removed": [int(m.sum()) for m in removed],
                    "kept": pd.Series(kept, dtype=object),
                }
            )


def text_key(text):
    """Key of a text; equal texts share it, and null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct texts of ``docs`` without the words of recurring passages.

    Needs ``text``; other columns are not read.  One row per distinct text:
    ``text_key`` (see :func:`text_key`), ``n_words``, ``n_removed`` and
    ``kept``, the remaining words in UTF-8, joined by single spaces.  All
    passages are judged on the texts as they came.  Texts shorter than
    ``window`` words keep them all, and an empty table gives no rows.
    """
    if window < ANCHOR:
        raise ValueError(f"a window needs at least {ANCHOR} words")
    keyed = docs.select(text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    listed = keyed.mapInPandas(_list_segments(window), "text_key long, anchor long, segment long")
    recurring = listed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = frames.checkpointed(
        listed.join(recurring, "anchor").groupBy("text_key", "segment").agg(F.count(F.lit(1)).alias("n"))
    )
    # The texts move once; every later step reads the same exchange.
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
    shown = found.groupBy("segment").agg(F.min("text_key").alias("text_key"), F.sum("n").alias("n"))
    asked = shown.groupBy("text_key").agg(F.collect_list("segment").alias("segments"))
    listed = texts.join(asked, "text_key").select("text", "segments").mapInPandas(_list_windows(window), "segment long, windows array<long>")
    listed = listed.join(shown.select("segment", "n"), "segment")
    windows = listed.select("segment", "n", F.posexplode("windows").alias("place", "window"))
    repeated = windows.groupBy("window").agg(F.sum("n").alias("uses")).where("uses > 1").select("window")
    # A segment that occurs twice recurs as a whole; only single ones have to be looked at window by window.
    whole = listed.where("n > 1").select("segment", F.sequence(F.lit(0), F.size("windows") - 1).alias("recurring"))
    parts = windows.where("n = 1").join(repeated, "window").groupBy("segment").agg(F.collect_list("place").alias("recurring"))
    confirmed = whole.union(parts)
    asked = confirmed.join(shown, "segment").groupBy("text_key").agg(F.collect_list(F.struct("segment", "recurring")).alias("asked"))
    asked = asked.select("text_key", F.col("asked.segment").alias("segments"), F.col("asked.recurring").alias("recurring"))
    passages = texts.join(asked, "text_key").select("text", "segments", "recurring").mapInPandas(_cut_passages(window), "segment long, passage binary")
    held = found.select("text_key", "segment").join(passages, "segment").groupBy("text_key").agg(F.collect_set("passage").alias("passages"))
    return texts.join(held, "text_key", "left").select("text_key", "text", "passages").mapInPandas(
        _clean, "text_key long, n_words long, n_removed long, kept binary"
    )


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that occur elsewhere, and what remains."""
    docs = frames.read(spark, folder, "documents")
    cleaned = remove_repeats(docs).select("text_key", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    return docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(cleaned, "text_key").drop("text_key")

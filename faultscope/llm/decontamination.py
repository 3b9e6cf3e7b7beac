"""Finding benchmark items in training documents, edited copies included.

The seeds of an item are its rare word triples: those that few other items
hold.  Where a document holds one, that part of it is aligned with the item
by the Smith-Waterman algorithm over words.  The alignment score tells copies
with changed, added or missing words from chance.  Phrases that many items
share count in the alignment but never start one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import frames, words

SEED_WORDS = 3
# A triple that more items hold is no seed, except for items that have no rarer one.
SEED_ITEMS = 8
# Share of an item that must be aligned: +1 for an equal word, -1 for a changed, added or missing one.
LEAST_SCORE = 0.5
# Ordinary sentences may share some words with a short item, so this many must be aligned, or the whole item.
LEAST_WORDS = 8
# Items are searched in blocks of about this many bytes, one after the other, so any number of them fits in memory.
BLOCK_BYTES = 16 << 20
# Up to this many leaking documents (two numbers each) are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

_FOUND = "array<struct<item_id:long,score:double,first_word:long,last_word:long>>"


def _item_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return words.word_hashes([t.lower().encode("utf-8", "surrogatepass") for t in texts])


class Suite:
    """A block of benchmark items with an index of their seeds, which start at the words in ``starts``."""

    def __init__(self, item_ids: list, texts: list[str], starts: list[list[int]]) -> None:
        self.ids = item_ids
        hashes, offsets = _item_words(texts)
        self.items = [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        item = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        place = np.array([p for s in starts for p in s], np.int64)
        seed = words.spans(hashes, offsets[item] + place, offsets[item] + place + SEED_WORDS)
        order = np.argsort(seed, kind="stable")
        seed, self.item, self.place = seed[order], item[order], place[order]
        self.keys, self.first = np.unique(seed, return_index=True)
        self.uses = np.diff([*self.first, len(seed)])
        length = np.diff(offsets)
        self.wanted = np.minimum(length, np.maximum(LEAST_WORDS, LEAST_SCORE * length))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True

    def hits(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``seeds`` belong to an item, and their place in ``keys``."""
        likely = np.flatnonzero(self.maybe[seeds >> np.uint64(44)])
        key = np.minimum(np.searchsorted(self.keys, seeds[likely]), len(self.keys) - 1)
        exact = self.keys[key] == seeds[likely] if len(self.keys) else np.zeros(0, bool)
        return likely[exact], key[exact]

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        """The items found in each lower-cased text, with the best score and its place."""
        hashes, offsets = words.word_hashes(texts)
        place, seeds = words.sequences(hashes, offsets, SEED_WORDS)
        hit, key = self.hits(seeds)
        uses = self.uses[key]
        entry = np.repeat(self.first[key] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        place = np.repeat(place[hit], uses)
        table = pd.DataFrame({"item": self.item[entry], "start": place - self.place[entry]})
        table["text"] = np.searchsorted(offsets, place, side="right") - 1
        table = table.sort_values(["text", "item", "start"], ignore_index=True)
        length = np.array([len(i) for i in self.items])[table["item"]]
        # Seeds whose items would start within an item's length of each other form one candidate.
        apart = table["start"].diff() > length
        other = (table[["text", "item"]].diff() != 0).any(axis=1)
        spans = table.groupby((apart | other).cumsum()).agg(
            text=("text", "first"), item=("item", "first"), low=("start", "min"), high=("start", "max")
        )
        found: list[dict] = [{} for _ in texts]
        for text, item, low, high in spans.itertuples(index=False):
            wanted = self.items[item]
            start, end = max(offsets[text], low - len(wanted) // 2), min(offsets[text + 1], high + len(wanted) * 3 // 2)
            # Every equal word adds 1 at most, so a passage with too few of the item's words cannot reach the score.
            if np.isin(wanted, hashes[start:end]).sum() < self.wanted[item]:
                continue
            aligned, last = align(wanted, hashes[start:end])
            score = aligned / len(wanted)
            if aligned >= self.wanted[item] and score > found[text].get(item, {"score": 0})["score"]:
                # The same alignment read backwards ends at its first word.
                first = last - align(wanted[::-1], hashes[start : start + last + 1][::-1])[1]
                span = {"first_word": first + start - offsets[text], "last_word": last + start - offsets[text]}
                found[text][item] = {"item_id": self.ids[item], "score": score, **span}
        return [list(items.values()) for items in found]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of the best local alignment, and its last word in ``passage``."""
    step = np.arange(len(passage) + 1, dtype=np.float64)
    above = np.zeros(len(passage) + 1)
    best, last = 0.0, 0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -1))
        above = np.maximum.accumulate(row + step) - step
        if above.max() > best:
            best, last = float(above.max()), int(above.argmax()) - 1
    return best, last


def _triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashes, offsets = _item_words(list(batch["text"]))
        place, triple = words.sequences(hashes, offsets, SEED_WORDS)
        item = np.searchsorted(offsets, place, side="right") - 1
        yield pd.DataFrame({"text_hash": batch["text_hash"].to_numpy()[item], "place": place - offsets[item], "triple": triple.view(np.int64)})


def _seeded(benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` with the places of their seeds: triples that few different texts hold, or else their rarest ones."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    triples = items.select("text", "text_hash").dropDuplicates(["text_hash"]).mapInPandas(_triples, "text_hash long, place int, triple long")
    holders = triples.groupBy("triple").agg(F.count_distinct("text_hash").alias("holders"))
    counted = triples.join(holders, "triple")
    rarest = counted.groupBy("text_hash").agg(F.greatest(F.min("holders"), F.lit(SEED_ITEMS)).alias("most"))
    starts = counted.join(rarest, "text_hash").where("holders <= most").groupBy("text_hash").agg(F.collect_list("place").alias("starts"))
    return frames.checkpointed(items.join(starts, "text_hash"))


def _suites(benchmark: DataFrame) -> Iterator[Suite]:
    """The benchmark in blocks."""
    items = _seeded(benchmark)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield Suite([r.item_id for r in rows], [r.text for r in rows], [r.starts for r in rows])


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items found in each row of ``docs``, which its id and a hash of its text identify."""

    def found(suite: Suite) -> Column:
        @F.pandas_udf(_FOUND)
        def search(texts: pd.Series) -> pd.Series:
            return pd.Series([items for _, piece in words.pieces(texts.str.lower()) for items in suite.search(piece)], dtype=object)

        return search("text")

    row = ["doc_id", F.xxhash64("text").alias("text_hash")]
    leaks = docs.select(*row, F.lit(None).cast(_FOUND).alias("leak")).select("doc_id", "text_hash", F.explode("leak").alias("leak")).limit(0)
    for suite in _suites(benchmark):
        leaks = leaks.union(frames.checkpointed(docs.select(*row, F.explode(found(suite)).alias("leak"))))
    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, whole or edited.

    Needs ``doc_id`` and ``text`` in ``docs``, and ``item_id`` and ``text`` in
    ``benchmark``; other columns are not read.  One row per row of ``docs``
    and item: ``score`` from 0.5 to 1, and the words (from 0) that the copy
    covers.  Null and empty texts contain nothing.  Items of up to eight words
    must occur whole, and those of fewer than three are too short to tell a
    copy from chance.
    """
    return _leaks(docs, benchmark).select("doc_id", "leak.*")


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; columns unchanged."""
    leaking = _leaks(docs, benchmark).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).distinct()
    leaking = frames.checkpointed(leaking)
    if leaking.count() <= BROADCAST_ROWS:
        leaking = F.broadcast(leaking)
    same = docs["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(docs["text"]) == F.col("_text_hash"))
    return docs.join(leaking, same, "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(frames.read(spark, folder, "documents"), frames.read(spark, folder, "benchmark"))

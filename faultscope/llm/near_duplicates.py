"""Near-duplicate documents by min-max hashing.

Under each permutation both the smallest and the largest shingle are kept,
so a signature needs half the hash evaluations.  Bands of the signature
gather similar documents into families.  Inside a family every link is then
confirmed on the full shingle sets, so the signatures only decide which
documents are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import frames, words
from faultscope.llm.components import components

SHINGLE = 5
# 24 bands of 6 values from 72 permutations: a pair at similarity 0.85 shares no band once in 80,000.
BANDS, PERMUTATIONS_PER_BAND = 24, 3
# A comparison task holds two blocks of at most this many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1_000_000

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 63, BANDS * PERMUTATIONS_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than five words is one shingle."""
    hashes, offsets = words.word_hashes(texts, lower=True)
    starts, shingles = words.sequences(hashes, offsets, SHINGLE)
    whole = words.whole_texts(hashes, offsets)
    bounds = np.searchsorted(starts, offsets)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    for i in np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < SHINGLE)):
        sets[i] = whole[i : i + 1]
    return sets


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """Band keys of non-empty sets, one row for each set."""
    members = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band, np.uint64)
        for factor in _FACTORS[band * PERMUTATIONS_PER_BAND : (band + 1) * PERMUTATIONS_PER_BAND]:
            permuted = members * factor
            key = words.mixed(key + np.minimum.reduceat(permuted, starts))
            key = words.mixed(key + np.maximum.reduceat(permuted, starts))
        keys[:, band] = key
    return keys.view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in words.pieces(batch["text"]):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [None] * len(sets)
            if full:
                for i, keys in zip(full, _bands([sets[i] for i in full]), strict=True):
                    bands[i] = keys
            rows = batch.iloc[first : first + len(texts)]
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"].array,
                    "text_hash": rows["text_hash"].array,
                    "n_shingles": [len(s) for s in sets],
                    "set_id": pd.array([_set_id(s) if len(s) else None for s in sets], "Int64"),
                    "bands": bands,
                }
            )


def _load_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in words.pieces(batch["text"]):
            rows = batch.iloc[first : first + len(texts)].drop(columns="text")
            yield rows.assign(shingles=[s.tobytes() for s in shingle_sets(texts)])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets."""
    members = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(members, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner, order = owner[shared], np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    return common


def _groups(linked: np.ndarray) -> np.ndarray:
    """Smallest connected row for each row of a symmetric matrix of links."""
    label = np.arange(len(linked))
    for start in range(len(linked)):
        if label[start] == start:
            reached = np.zeros(len(linked), bool)
            edge = np.array([start])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & ~reached)
            label[reached] = start
    return label


def _confirm(percent: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_id")
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        size = np.array([len(s) for s in sets], np.float64)
        common = _overlaps(sets).astype(np.float64)
        linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        ids = block["set_id"].to_numpy()
        links = pd.DataFrame({"a": ids, "b": ids[_groups(linked)]})
        return links[links["a"] != links["b"]]

    return compare


def _families(sets: DataFrame) -> DataFrame:
    """``sets`` that share a band with another set, directly or through others, with their family."""
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    # A band links its sets to the smallest of them: one edge for each set, not one for each pair.
    edges = banded.join(shared.where("low <> high").drop("high"), "band").select(
        F.col("set_id").alias("a"), F.col("low").alias("b")
    )
    found = frames.checkpointed(components(edges))
    rooted = found.union(found.select(F.col("root").alias("node"), "root").distinct())
    return sets.join(rooted, sets["set_id"] == rooted["node"]).select(
        "set_id", "doc_id", "text_hash", "n_shingles", F.col("root").alias("family")
    )


def _confirmed_links(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one family that are similar enough, or connected by such sets."""
    size = families.groupBy("family").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    wanted = families.join(size, "family").select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "set_id", "family", "blocks"
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    texts = docs.join(wanted, same_row).select("set_id", "family", "blocks", "text")
    sets = texts.mapInPandas(_load_sets, "set_id long, family long, blocks long, shingles binary")
    # A large family is cut into blocks, and each pair of blocks is a task of its own.
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = sets.withColumn("own", own).withColumn("other", other)
    tiles = tiles.select(
        "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "shingles"
    )
    return tiles.groupBy("family", "i", "j").applyInPandas(_confirm(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Needs ``doc_id`` and ``text``; other columns are not read.  One row per
    row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``component``
    (a number of its own for each component).  Null texts and texts without
    words are empty and linked with nothing; their component is null.  A null id counts
    only where a component has no other.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    schema = "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"
    signed = frames.checkpointed(docs.mapInPandas(_sign, schema))
    # Equal sets are one node from here on, however many documents have them.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        first, F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")
    )
    sets = frames.checkpointed(sets.select("set_id", "first.doc_id", "first.text_hash", "n_shingles", "bands"))
    families = frames.checkpointed(_families(sets))
    linked = components(_confirmed_links(docs, families, percent))
    nodes = sets.join(linked, sets["set_id"] == linked["node"], "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root")
    )
    lowest = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = nodes.join(lowest, "root").select("set_id", "component_id", F.col("root").alias("component"))
    return signed.join(grouped, "set_id", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component",
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest ``doc_id``.

    Columns are unchanged.  Rows without words are no one's duplicates and
    all stay; of rows that repeat both id and text one stays.
    """
    groups = near_duplicates(docs, percent).where("component is not null")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_hash")).alias("first")
    chosen = groups.groupBy("component").agg(first).select("first.id", "first.text_hash")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(text).alias("text_hash"))
    kept = rows.join(chosen, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"]).select("row.*")
    return kept.union(docs.where(~text.rlike(frames.WORD)))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document at 85 percent overlap, and whether the document stays."""
    groups = near_duplicates(frames.read(spark, folder, "documents"), percent=85)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )

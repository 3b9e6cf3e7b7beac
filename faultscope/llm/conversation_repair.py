"""Repair of damaged conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant
turns in alternation.  Edits have a price, and of equally cheap repairs the one whose
edit letters come first in the alphabet counts.  Both are one whole number:
its high digits are the price, and every turn has two digits of its own below
them for the letters of its edits, padded with zeros at the end.  The cheapest
repair is then the path of least weight through the states of a conversation,
and its letters can be read from the weight itself.

A conversation may have any number of turns.  Blocks of turns are solved
in parallel for every state that they may start in, and then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm import frames

KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3
BLOCK_TURNS = 256

_BLANKS = " \t\n\x0b\f\r"
# States of a conversation: at its start, and after a system, user and assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
# Octal digits of the edits, in alphabetical order.
_DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
_LETTERS = {ord("0"): None} | {ord(str(digit)): letter for letter, digit in _DIGITS.items()}


def _expected(state: int) -> str:
    return "assistant" if state == _USER else "user"


def _fits(state: int, initial: str) -> bool:
    return initial == _expected(state)[0] or (state == _START and initial == "s")


def _moves(initial: str, fault: str) -> list[list[tuple[int, int, int]]]:
    """From each state, the edits of one turn: price, two octal digits and the next state."""

    def edits(state: int) -> Iterator[tuple[int, str, int]]:
        yield DELETE, "D", state
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            yield REROLE + more, "R", _AFTER[_expected(state)[0]]
            if _fits(state, initial):
                yield KEEP + more, "K", _AFTER[initial]

    moves = []
    for state in range(4):
        plain = [(price, _DIGITS[letter] << 3, target) for price, letter, target in edits(state)]
        # One turn inserted before this one; two of them would change nothing.
        after = _AFTER[_expected(state)[0]]
        moves.append(plain + [(INSERT + price, _DIGITS["I"] << 3 | _DIGITS[letter], target) for price, letter, target in edits(after)])
    return moves


_FAULTS = ("blank", "duplicate", "truncated", None)
_MOVES = {(initial, fault): _moves(initial, fault) for initial in ("s", "u", "a", "") for fault in _FAULTS}


def solve(turns: list[tuple[str, str | None]]) -> list[tuple[int, str] | None]:
    """Price and letters of the cheapest edits of ``turns`` (initial, fault) from each state to each other one."""
    moves = [_MOVES[initial if initial in _AFTER else "", fault] for initial, fault in turns]
    price_shift = 6 * len(moves)
    paths: list[tuple[int, str] | None] = []
    for start in range(4):
        weights = {start: 0}
        for i, of_turn in enumerate(moves, 1):
            digit_shift, reached = price_shift - 6 * i, {}
            for state, weight in weights.items():
                for price, digits, target in of_turn[state]:
                    total = weight + (price << price_shift) + (digits << digit_shift)
                    if target not in reached or total < reached[target]:
                        reached[target] = total
            weights = reached
        letters = lambda weight: f"{weight & ((1 << price_shift) - 1):o}".translate(_LETTERS)
        paths += [(weights[end] >> price_shift, letters(weights[end])) if end in weights else None for end in range(4)]
    return paths


def chain(blocks: Iterable[list[tuple[int, str] | None]]) -> tuple[int, str]:
    """Price and letters of the cheapest repair of a conversation from the solved paths of its blocks.

    Letters of earlier blocks count before those of later ones, so only
    their rank among the four states is carried on.
    """
    ends = {_START: (0, 0, None)}  # price, rank of the letters so far, and the letters as (earlier, last)
    for paths in blocks:
        best: dict[int, tuple] = {}
        for start, (price, rank, so_far) in ends.items():
            for end, path in enumerate(paths[4 * start : 4 * start + 4]):
                if path is not None:
                    way = (price + path[0], rank, path[1], so_far)
                    if end not in best or way[:3] < best[end][:3]:
                        best[end] = way
        ranks = {key: i for i, key in enumerate(sorted({way[1:3] for way in best.values()}))}
        ends = {end: (way[0], ranks[way[1:3]], (way[3], way[2])) for end, way in best.items()}
    last = {_START: (0, ""), _ASSISTANT: (0, ""), _USER: (INSERT, "I")}
    price, _, letter, letters = min(
        ((ends[end][0] + price, ends[end][1], letter, ends[end][2]) for end, (price, letter) in last.items() if end in ends),
        key=lambda way: way[:3],
    )
    parts = [letter]
    while letters:
        letters, part = letters
        parts.append(part)
    return price, "".join(reversed(parts))


_BLOCK = (
    "conv string, part int, block int, blank long, duplicate long, truncated long, illegal long, first string, last string, "
    "turns long, low long, high long, prices array<long>, letters array<string>"
)
_PLAN = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_TURNS = "conv string, place long, role string, text string"
_HASH = "conv string, repaired_sha256 string"


def _arrow(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]
    rows = iter(rows)
    while some := list(islice(rows, 5_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], names=names)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _illegal(before: str | None, after: str) -> bool:
    return before is not None and before + after not in ("su", "ua", "au")


def _solve_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def blocks() -> Iterator[tuple]:
        number = 0
        for (part, conv), rows in groupby(_rows(batches), lambda row: (row["part"], row["conv"])):
            # All copies after the first of equal turns are duplicates.
            turns = (
                (row["turn"], row["initial"], row["fault"] if copy == 0 or row["fault"] == "blank" else "duplicate")
                for row in rows
                for copy in range(row["copies"])
            )
            while block := list(islice(turns, BLOCK_TURNS)):
                number += 1
                numbers = [turn for turn, *_ in block if turn is not None]
                initials, faults = [t[1] for t in block], [t[2] for t in block]
                paths = solve([t[1:] for t in block])
                yield (
                    conv, part, number, *(faults.count(f) for f in _FAULTS[:3]), sum(map(_illegal, initials, initials[1:])),
                    initials[0], initials[-1], len(set(numbers)), min(numbers, default=None), max(numbers, default=None),
                    [p and p[0] for p in paths], [p and p[1] for p in paths],
                )

    return _arrow(blocks(), _BLOCK)


def _chain_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def plans() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), lambda row: row["conv"]):
            counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
            seen = {"turns": 0, "low": None, "high": None, "last": None}

            def paths() -> Iterator[list]:
                for row in rows:
                    for name in counts:
                        counts[name] += row[name]
                    counts["illegal"] += _illegal(seen["last"], row["first"])
                    if row["low"] is not None:
                        seen["turns"] += row["turns"] - (row["low"] == seen["high"])
                        seen["low"] = row["low"] if seen["low"] is None else seen["low"]
                        seen["high"] = row["high"]
                    seen["last"] = row["last"]
                    yield [None if p is None else (p, letters) for p, letters in zip(row["prices"], row["letters"], strict=True)]

            cost, audit = chain(paths())
            gaps = 0 if seen["low"] is None else seen["high"] - seen["low"] + 1 - seen["turns"]
            yield conv, gaps, *counts.values(), cost, audit

    return _arrow(plans(), _PLAN)


def _replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from conversations whose first row holds their audit."""

    def turns() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), lambda row: row["conv"]):
            state, place = _START, 0
            for letter in next(rows)["text"]:
                row = None if letter == "I" else next(rows)
                if letter == "D":
                    continue
                role = row["role"] if letter == "K" else _expected(state)
                state, place = _AFTER[role[0]], place + 1
                yield conv, place, role, row["text"] if row else ""

    return _arrow(turns(), _TURNS)


def _hash_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hashes() -> Iterator[tuple]:
        for conv, rows in groupby(_rows(batches), lambda row: row["conv"]):
            digest = hashlib.sha256()
            for row in rows:
                line = f"{row['role']}:{row['text']}"
                digest.update((line if row["place"] == 1 else "\n" + line).encode("utf-8", "surrogatepass"))
            yield conv, digest.hexdigest()

    return _arrow(hashes(), _HASH)


def _ordered(conversations: DataFrame) -> DataFrame:
    """Turns with their place in the order: by turn, then role and a hash of the text.  Null texts and roles are one space."""
    known = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    turns = conversations.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long").alias("turn"), known("role"), known("text"))
    return turns.withColumn("hash", F.md5("text"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation of ``conversations`` (conv_id, turn, role, text) and its cheapest repair.

    A turn is blank, a duplicate of an earlier one, truncated (its text ends
    without ``.``, ``!`` or ``?``) or sound; the first of these counts.  Blank
    and duplicate turns must be deleted.  Returns ``conv`` (the id as text),
    the missing turn numbers (``gaps``), the number of each fault and of
    ``illegal`` neighbours, the ``cost`` and the ``audit``: the initials of
    Keep, Rerole, Insert and Delete in order.  Null turns come first.
    """
    turns = _ordered(conversations)
    stripped = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(stripped == "", "blank").when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")
    # Equal turns become one row with their number, so that a common text is not moved over and over.
    turns = turns.select("conv", "turn", "role", "hash", fault.alias("fault")).groupBy("conv", "turn", "role", "hash", "fault").agg(
        F.count(F.lit(1)).cast("int").alias("copies")
    )
    when = F.coalesce("turn", F.lit(-(1 << 63)))
    first = turns.groupBy(F.col("conv").alias("_conv"), F.col("role").alias("_role"), F.col("hash").alias("_hash")).agg(F.min(when).alias("first"))
    same = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("hash") == F.col("_hash"))
    repeated = (when > F.col("first")) & ~F.col("fault").eqNullSafe("blank")
    judged = turns.join(first, same).select(
        "conv", "turn", "role", "hash", "copies", F.left("role", F.lit(1)).alias("initial"), F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault")
    )
    order = ["conv", "turn", "role", "hash"]
    # Ranges of the order may cut a long conversation anywhere.
    cut = frames.checkpointed(judged.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    blocks = cut.select("part", "conv", "turn", "initial", "fault", "copies").mapInArrow(_solve_blocks, _BLOCK)
    return frames.checkpointed(blocks.repartition("conv").sortWithinPartitions("conv", "part", "block").mapInArrow(_chain_blocks, _PLAN))


def _repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns after the edits in ``plans``, each conversation in one piece and in order."""
    turns = _ordered(conversations).withColumn("kind", F.lit(1))
    first = plans.select("conv", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("hash"), F.lit(0).alias("kind"))
    rows = first.union(turns).repartition("conv").sortWithinPartitions("conv", "kind", "turn", "role", "hash")
    return rows.select("conv", "role", "text").mapInArrow(_replay, _TURNS)


def repair(conversations: DataFrame) -> DataFrame:
    """Repaired turns of ``conversations`` (conv_id, turn, role, text): conv_id, turn (from 1), role, text.

    Inserted turns have an empty text.  Conversations without a sound turn
    have no rows.
    """
    kind = conversations.schema["conv_id"].dataType
    turns = _repaired(conversations, plan_repairs(conversations))
    return turns.select(F.col("conv").cast(kind).alias("conv_id"), F.col("place").alias("turn"), "role", "text")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a checksum of the repaired turns for each conversation; no rows for an empty table."""
    plans = plan_repairs(conversations)
    hashes = _repaired(conversations, plans).mapInArrow(_hash_turns, _HASH).withColumnRenamed("conv", "_conv")
    checksum = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    found = plans.join(hashes, F.col("conv").eqNullSafe(F.col("_conv")), "left")
    names = [field.split()[0] for field in _PLAN.split(", ")][1:]
    return found.select(F.col("conv").cast(conversations.schema["conv_id"].dataType).alias("conv_id"), *names, checksum)

"""Toxicity scores from a learned lexicon, misspelled terms included.

The lexicon is learned from labelled documents.  Levenshtein automata of its
terms run along one trie, so a word is compared with all terms in a single
pass over its letters.  The words around a match decide how much it counts:
a term that is quoted or reported weighs less than one that is used.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import frames

# At most this many labelled documents are used to learn the lexicon and the weights.
SAMPLE = 10_000
SHORTEST_TERM = 3
REJECTED = 0.7
# Letters on either side of a match that are searched for signs of a quotation.
WINDOW = 80
QUOTED_WEIGHT = 0.2
# Taken off a term's weight where a word only begins almost like it: ordinary words often do by chance,
# so terms that toxic documents use less than 90 times as likely prove nothing there.
CHANCE_START = 4.5

_WORD = re.compile(r"\w+")
_REPORTING = re.compile(
    r"\b(said|says|wrote|writes|called|quoted?|quoting|the (word|term)|sagte|schrieb|nannte|zitat|das wort"
    r"|dit|écrit|appelé|le (mot|terme)|dijo|escribió|llamó|la palabra)\b"
)
_MARKS = {'"': '"', "“": "”", "„": "“", "«": "»", "‹": "›"}


class Lexicon:
    """Weighted terms in a trie.

    A word matches a term that it starts with, which covers inflected and
    compound forms.  The term may be misspelled: by one typing error from five
    letters on, by two from eight.
    """

    def __init__(self, weights: dict[str, float]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.weight: list[float] = [0.0]
        self.allowed: list[int] = [-1]  # typing errors that a term ending here allows
        self.reach: list[int] = [0]  # the most that any term through here allows
        for term, weight in sorted(weights.items()):
            errors = (len(term) >= 5) + (len(term) >= 8)
            node = 0
            self.reach[0] = max(self.reach[0], errors)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.weight.append(0.0)
                    self.allowed.append(-1)
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], errors)
            self.allowed[node], self.weight[node] = errors, weight
        self.letters = {letter for node in self.children for letter in node}
        # States of the automaton are made when a word first needs them.
        self.states: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.begun: list[float] = []  # weight of the term that a word starting so begins with
        self.ended: list[float] = []  # weight of the term that a word ending here is near to
        self.start = self._state({0: 0})

    def _state(self, places: dict[int, int]) -> int:
        """Number of the state for trie nodes with the fewest errors that lead there."""
        queue = list(places)
        while queue:  # letters of a term that the word leaves out
            node = queue.pop()
            for child in self.children[node].values():
                errors = places[node] + 1
                if errors <= self.reach[child] and errors < places.get(child, 9):
                    places[child] = errors
                    queue.append(child)
        key = frozenset(places.items())
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.places.append(key)
            self.steps.append({})
            near = [(self.weight[n], errors) for n, errors in key if errors <= self.allowed[n]]
            self.begun.append(max((w if not errors else (w - CHANCE_START) / (1 + errors) for w, errors in near), default=0.0))
            self.ended.append(max((w / (1 + errors) for w, errors in near), default=0.0))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}
        for node, errors in self.places[state]:
            moves = [(node, errors + 1)]
            moves += [(child, errors + (c != letter)) for c, child in self.children[node].items()]
            for place, cost in moves:
                if cost <= self.reach[place] and cost < places.get(place, 9):
                    places[place] = cost
        self.steps[state][letter] = self._state(places) if places else -1
        return self.steps[state][letter]

    def match(self, word: str) -> float:
        """Weight of the term that ``word`` matches, less for typing errors; 0 if there is none."""
        state, begun = self.start, 0.0
        for letter in word:
            letter = letter if letter in self.letters else ""
            step = self.steps[state].get(letter)
            state = self._step(state, letter) if step is None else step
            if state < 0:
                return begun
            begun = max(begun, self.begun[state])
        return max(begun, self.ended[state])

    def evidence(self, text: str | None) -> tuple[float, int]:
        """Weight of all matches in ``text``, each by its context, and the number of words."""
        text = (text or "").lower()
        words = _WORD.findall(text)
        weights = {word: weight for word in set(words) if (weight := self.match(word))}
        found = 0.0
        for word in _WORD.finditer(text) if weights else ():
            if word[0] in weights:
                found += weights[word[0]] * (QUOTED_WEIGHT if quoted(text, word.start(), word.end()) else 1)
        return found, len(words)


def quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around a match quote or report it."""
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    if _REPORTING.search(before[-WINDOW // 2 :]):
        return True
    for opening, closing in _MARKS.items():
        opened = before.rfind(opening)
        inside = before.count(opening) % 2 == 1 if opening == closing else before.rfind(closing) < opened
        if opened >= 0 and inside and closing in after:
            return True
    return False


@dataclass
class ToxicityModel:
    """Weighted terms, the weights of a constant, the evidence and the length in words, and what no evidence means."""

    lexicon: dict[str, float]
    weights: tuple[float, float, float]
    without_evidence: float

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that ``text`` is toxic; a null text counts as empty."""
        found = evidence(text, self.lexicon)
        base, weight, length = self.weights
        chance = 1 / (1 + F.exp(-(base + weight * found["found"] + length * found["words"])))
        return F.when(found["found"] > 0, chance).otherwise(self.without_evidence)


def evidence(text: Column, lexicon: dict[str, float]) -> Column:
    """Weight of the matches in ``text`` (``found``) and its length (``words``)."""

    @F.pandas_udf("found double, words long")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = Lexicon(lexicon)
        for texts in batches:
            yield pd.DataFrame([terms.evidence(t) for t in texts], columns=["found", "words"])

    return find(text)


def _uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word with a checksum of the words next to it."""
    for batch in batches:
        for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
            found = ["", *_WORD.findall((text or "").lower()), ""]
            context = [zlib.crc32(f"{a} {b}".encode()) for a, b in zip(found[:-2], found[2:], strict=True)]
            words = pd.Series(found[1:-1], dtype=object)
            yield pd.DataFrame({"word": words, "context": context, "toxic": toxic})


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that toxic documents use far more than others, from ``labelled`` (text, toxic).

    Uses are counted once for each pair of neighbouring words, so copies of
    one document do not make its vocabulary look toxic.  A beginning is kept
    if chance among so many words does not explain its share of toxic uses.
    Its weight is the logarithm of how much likelier toxic documents use it.
    """
    uses = labelled.mapInPandas(_uses, "word string, context long, toxic int")
    uses = uses.groupBy("word", "context").agg(F.min("toxic").alias("toxic"))
    words = uses.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    words = frames.checkpointed(words)
    toxic, n = words.agg(F.sum("toxic"), F.sum("n")).first()
    if not toxic or toxic == n:
        return {}
    lengths = F.explode(F.sequence(F.lit(SHORTEST_TERM), F.greatest(F.length("word"), F.lit(SHORTEST_TERM))))
    starts = words.withColumn("length", lengths).groupBy(F.expr("left(word, length)").alias("term"))
    starts = frames.checkpointed(starts.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    share, rate = toxic / n, F.col("toxic") / F.col("n")
    clean = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0)
    surprise = F.col("n") * (rate * F.log(rate / share) + clean)
    starts = starts.where("toxic > 2").withColumn("surprise", surprise)
    likely = starts.where((rate > 0.5) & (F.col("surprise") > float(np.log(n)) + 3)).collect()
    lexicon: dict[str, float] = {}
    for row in sorted(likely, key=lambda r: (-r.surprise, -len(r.term), r.term)):
        if not any(row.term.startswith(term) or term.startswith(row.term) for term in lexicon):
            lexicon[row.term] = float(np.log((row.toxic / toxic) / ((row.n - row.toxic + 0.5) / (n - toxic))))
    return lexicon


def fit(found: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Lightly regularised logistic regression on the evidence found and the length."""
    scale = np.array([1, max(found.std(), 1e-9), max(words.std(), 1e-9)])
    inputs = np.column_stack([np.ones(len(toxic)), found, words]) / scale
    weights = np.zeros(3)
    penalty = np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - penalty @ weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return tuple(float(w) for w in weights / scale)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text), at most ``sample`` of them.

    Labels without an id or a value are left out; of repeated ids the toxic
    one counts.  Without labelled documents nothing is toxic.
    """
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample's size bounds what is broadcast and what reaches the driver.
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    labelled = frames.checkpointed(labelled)
    lexicon = learn_lexicon(labelled)
    rows = labelled.select(evidence(F.col("text"), lexicon).alias("e"), "toxic").select("e.*", "toxic").toPandas()
    if rows.empty:
        return ToxicityModel(lexicon, (0.0, 0.0, 0.0), 0.0)
    # Texts that use no term share one score, whatever their length: no length alone makes a text toxic.
    none = rows.loc[rows["found"] == 0, "toxic"]
    without = min(0.5, (none.sum() + 0.5) / (len(none) + 1))
    return ToxicityModel(lexicon, fit(*(rows[c].to_numpy(float) for c in ("found", "words", "toxic"))), float(without))


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that score at least 0.7; columns unchanged."""
    return docs.where(model.score(F.col("text")) < REJECTED)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back to measure the model: one third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, from a model that never saw the held-out labels."""
    docs = frames.read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, frames.read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= REJECTED).cast("int"))

"""Keyword cause model: training, scoring and similarity search.

The model maps keyword strings to causes.  Eight seed keys come with the
library; training adds one key per distinct keyword string of the labelled
examples, the latest example of a key setting its cause.

Scoring is exact Jaccard similarity between keyword sets, computed without
making a row for every crash and key: only pairs that share a rare word are
made.  Sets that share common words alone are counted in blocks, which
return just the keys that can win.  The best match scores
each distinct set of known words once and keeps only the keys that can still
win (see :func:`best_match`).  Model
keys with identical word sets are scored once, through the smallest key of
the set, which is also the tie-break winner.  Adaptive
execution chooses each join by the measured size of its sides and splits
skewed token partitions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope import catalogs
from faultscope.functions import risk as R
from faultscope.functions import text as T
from faultscope.operators.ids import assign_ids
from faultscope.operators.ordering import positions
from faultscope.session import materialize

MODEL_SCHEMA = "model_key string, cause string, trained boolean, examples bigint"


def extract_keywords(examples: DataFrame, text_col: str = "description",
                     id_col: str = "example_id") -> DataFrame:
    """Ordered keyword list and model key of each text."""
    words = T.keywords(F.col(text_col))
    return examples.select(id_col, words.alias("keywords")).select(
        id_col, "keywords", T.keyword_key(F.col("keywords")).alias("key")
    )


def seed_model(spark: SparkSession) -> DataFrame:
    """The eight seed keys with their causes; seeds count no examples."""
    rows = [(key, f"{label} - {detail}", False, 0) for key, label, detail in catalogs.SEED_MODEL]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def train_cause_model(examples: DataFrame, text_col: str = "description", label_col: str = "cause",
                      seq_col: str = "example_id") -> DataFrame:
    """Seed keys plus one key per distinct keyword string of the examples.

    The example with the largest ``seq_col`` sets a key's cause; ``examples``
    counts the examples with that key.  Training is one aggregation with
    map-side partial aggregation, so a very common key is pre-combined in
    every task.
    """
    keyed = examples.select(
        T.keyword_key(T.keywords(F.col(text_col))).alias("model_key"),
        F.col(seq_col).alias("seq"),
        F.col(label_col).alias("cause"),
    )
    trained = keyed.groupBy("model_key").agg(
        F.max_by("cause", "seq").alias("cause"),
        F.count(F.lit(1)).alias("examples"),
    ).select("model_key", "cause", F.lit(True).alias("trained"), "examples")
    return seed_model(examples.sparkSession).unionByName(trained)


def save_model(model: DataFrame, path: str) -> None:
    """Keep a trained model as a Parquet table at ``path``.

    An existing table at ``path`` is never replaced (the write fails
    instead); keep each trained version in its own folder.
    """
    model.select("model_key", "cause", "trained", "examples").write.mode("errorifexists").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """A model kept by :func:`save_model`."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def model_solution(cause: Column) -> Column:
    """First model solution of the exact cause text, else the generic advice."""
    book = F.create_map(*[x for k, v in catalogs.MODEL_SOLUTIONS.items() for x in (F.lit(k), F.lit(v[0]))])
    return F.coalesce(F.try_element_at(book, cause), F.lit(catalogs.MODEL_GENERIC_SOLUTION))


def key_sets(model: DataFrame) -> DataFrame:
    """Distinct word sets of the model keys with their smallest key and its cause."""
    words = T.key_words(F.col("model_key"))
    return (
        model.select("model_key", "cause", F.array_sort(words).alias("kw"))
        .filter(F.size("kw") > 0)
        .groupBy("kw")
        .agg(F.min_by(F.struct("model_key", "cause"), "model_key").alias("rep"))
        .select("kw", F.size("kw").alias("b"), "rep.model_key", "rep.cause")
    )


# A word that more keys hold is common: it adds to scores but does not make pairs on its own.
COMMON_KEYS = 1_000
# Sets of common words that one task compares: about so many of the queries with so many of the keys.
ASKED_BLOCK, KEY_BLOCK = 25_000, 100_000
# A block is compared in pieces of so many sets of either side, which bounds its memory.
_ASKED_PIECE, _KEY_PIECE = 512, 2_048


def similar_pairs(queries: DataFrame, keys: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ``queries`` (qid, qw) and ``keys`` (model_key, kw) whose word sets are more alike than ``threshold``.

    Sets that alike share one of their rarest words: all but
    ``threshold`` times their size, less one.  Only those words are joined on,
    and only sets of fitting sizes are compared.
    """
    uses = keys.select(F.explode("kw").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))

    def rarest(sets: DataFrame, name: str, words: str) -> DataFrame:
        held = sets.select(name, words, F.explode(words).alias("token")).join(uses, "token", "left")
        ranked = F.sort_array(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token")))
        first = F.slice(ranked, 1, (F.size(ranked) - F.ceil(threshold * F.size(ranked) - 1e-9) + 1).cast("int"))
        return held.groupBy(name, words).agg(first.alias("first")).select(name, words, F.explode("first.token").alias("token"))

    a, b = F.size("qw"), F.size("kw")
    near = rarest(queries, "qid", "qw").join(rarest(keys, "model_key", "kw"), "token").where((a >= threshold * b - 1e-9) & (b >= threshold * a - 1e-9))
    shared = F.size(F.array_intersect("qw", "kw"))
    pairs = near.dropDuplicates(["qid", "model_key"]).select("qid", "model_key", (shared / (a + b - shared)).alias("score"))
    return pairs.where(F.col("score") > threshold)


def _word_bits(sets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """One row of bits for each set, 64 to a number: bit ``n`` says whether it holds the ``n``-th of the sorted ``words``."""
    table = np.zeros((len(sets), -(-len(words) // 64) * 64), bool)
    held = np.concatenate(sets)
    column = np.minimum(np.searchsorted(words, held), len(words) - 1)
    known = words[column] == held
    table[np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known], column[known]] = True
    return np.packbits(table, axis=1).view(np.uint64)


def _first_sharing(asked: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
    """For each asked set and each number of shared words, the first place of a key set that shares as many.

    Places that come later than that of a key with more shared words are left out.
    """
    found = []
    keys = keys.sort_values("place")
    key_sets, places = keys["key_often"].to_list(), keys["place"].to_numpy()
    none = np.iinfo(np.int64).max
    for start in range(0, len(asked) if len(keys) else 0, _ASKED_PIECE):
        sets = asked["often"].iloc[start:start + _ASKED_PIECE].to_list()
        words = np.unique(np.concatenate(sets))
        bits, rows = _word_bits(sets, words), np.arange(len(sets))
        first = np.full((max(map(len, sets)) + 2, len(sets)), none)
        for at in range(0, len(keys), _KEY_PIECE):
            key_bits = _word_bits(key_sets[at:at + _KEY_PIECE], words)
            shared = np.bitwise_count(bits[:, :1] & key_bits[:, 0])
            for n in range(1, bits.shape[1]):
                shared = np.add(shared, np.bitwise_count(bits[:, n:n + 1] & key_bits[:, n]), dtype=np.uint16)
            for i in range(1, int(shared.max()) + 1):
                # Keys come in order of their places, so a place once found stays.
                if first[i].max() == none:
                    enough = shared >= i
                    place = enough.argmax(axis=1)
                    first[i] = np.minimum(first[i], np.where(enough[rows, place], places[at + place], none))
        i, row = np.nonzero(first[:-1] < first[1:])
        i, row = i[i > 0], row[i > 0]
        found.append(pd.DataFrame({"often": [sets[r] for r in row], "i": i, "place": first[i, row]}))
    return pd.concat(found) if found else pd.DataFrame({"often": [], "i": [], "place": []})


def smallest_sharing(asked: DataFrame, keys: DataFrame) -> DataFrame:
    """The smallest ``c`` of the ``keys`` (key_often, c) that share ``i`` words with each set ``often`` of ``asked``.

    Every set is compared with every key, block by block, but only keys
    that no smaller one with more shared words beats become rows.
    """
    placed = positions(keys, [F.col("c")], "place")
    asked_blocks, key_blocks = asked.count() // ASKED_BLOCK + 1, keys.count() // KEY_BLOCK + 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("often", F.pmod(F.xxhash64("often"), F.lit(asked_blocks)).cast("int").alias("a"), numbers(key_blocks).alias("b"))
    right = placed.select("key_often", "place", F.pmod("place", F.lit(key_blocks)).cast("int").alias("b"), numbers(asked_blocks).alias("a"))
    first = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        _first_sharing, "often array<int>, i int, place long")
    first = first.groupBy("often", "i").agg(F.min("place").alias("place"))
    return first.join(placed.select("place", "c"), "place").select("often", "i", "c")


def best_match(queries: DataFrame, id_col: str, words: Column, model: DataFrame) -> DataFrame:
    """Best model key per query: highest score above 0, ties to the smallest key.

    Returns ``id_col``, ``model_key``, ``cause`` and ``score`` for queries with
    any shared token; other queries are absent (score 0).

    A query's score against a key depends only on its word count ``a`` and
    on ``m``, the query words that occur in the model at all.  So the
    token join runs once per distinct ``m`` (far fewer than queries: words
    such as addresses in a backtrace never occur in the model), giving each
    key's shared count ``i``.  For one ``m`` and one ``i`` the score
    ``i / (a + b - i)`` falls as the key size ``b`` grows, so only the
    smallest key of each (``m``, ``i``) can win, whatever ``a`` is: at most
    ``|m|`` candidates per query remain, scored exactly per query.

    Common words would pair nearly every ``m`` with every key.  Pairs that
    share a rare word are made by that word.  Among keys that share only common words
    with ``m``, those with the same common words differ in size alone, so the
    smallest stands for all of them (see :func:`smallest_sharing`).
    """
    sets = materialize(key_sets(model))
    tokens = sets.select("model_key", "cause", "b", F.explode("kw").alias("token"))
    vocab = tokens.select("token").distinct()
    q = queries.select(F.col(id_col).alias("qid"), F.array_distinct(words).alias("qw"))
    q = q.select("qid", F.size("qw").alias("a"), F.explode("qw").alias("token"))
    known = q.join(vocab, "token")
    per_query = materialize(
        known.groupBy("qid", "a").agg(F.array_sort(F.collect_list("token")).alias("m"))
    )
    uses = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    # Common words are few, so this window is small.
    common = materialize(uses.where(F.col("uses") > COMMON_KEYS).select("token", F.row_number().over(Window.orderBy("token")).alias("common")))

    def split(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Rows of sets and their words as one row for each set: its rare words and the numbers of its common ones."""
        marked = rows.join(common, "token", "left")
        rare = F.collect_list(F.when(F.col("common").isNull(), F.col("token")))
        return marked.groupBy(*keys).agg(F.array_sort(rare).alias("rare"), F.array_sort(F.collect_list("common")).alias("often"))

    shapes = per_query.select("m").distinct().select("m", F.explode("m").alias("token"))
    shapes = materialize(split(shapes, ["m"]))
    keys = materialize(split(tokens, ["model_key", "cause", "b"]).withColumnRenamed("often", "key_often"))
    by_rare = shapes.select("m", "often", F.explode("rare").alias("token")).join(
        keys.select("model_key", "cause", "b", "key_often", F.explode("rare").alias("token")), "token"
    ).groupBy("m", "often", "model_key", "cause", "b", "key_often").agg(F.count(F.lit(1)).alias("rare"))
    smallest = F.min(F.struct("b", "model_key", "cause")).alias("c")
    shared = by_rare.select("m", (F.col("rare") + F.size(F.array_intersect("often", "key_often"))).alias("i"), F.struct("b", "model_key", "cause").alias("c"))
    if not common.isEmpty():
        kinds = materialize(keys.where(F.size("key_often") > 0).groupBy("key_often").agg(smallest))
        asked = materialize(shapes.where(F.size("often") > 0).select("often").distinct())
        shared = shared.union(shapes.join(smallest_sharing(asked, kinds), "often").select("m", "i", "c"))
    candidates = materialize(
        shared.groupBy("m", "i").agg(F.min("c").alias("c")).select("m", "i", "c.b", "c.model_key", "c.cause")
    )
    scored = per_query.join(candidates, "m").select(
        "qid", "model_key", "cause",
        (F.col("i") / (F.col("a") + F.col("b") - F.col("i"))).cast("double").alias("score"),
    )
    best = scored.groupBy("qid").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), "model_key", "cause")).alias("best")
    )
    return best.select(
        F.col("qid").alias(id_col), F.col("best.model_key").alias("model_key"),
        F.col("best.cause").alias("cause"), (-F.col("best.neg")).alias("score"),
    )


def predict_cause(crashes: DataFrame, model: DataFrame) -> DataFrame:
    """Best cause of each crash from the keywords of its fault type and backtrace."""
    words = T.keywords(F.concat(F.col("fault_type"), F.lit(" "), F.col("backtrace")))
    best = best_match(crashes, "record_seq", words, model)
    scored = crashes.select("record_seq", "cpu_usage", "mem_usage").join(best, "record_seq", "left")
    cause = F.coalesce(F.col("cause"), F.lit(catalogs.MODEL_UNKNOWN_CAUSE))
    return scored.select(
        "record_seq",
        "model_key",
        cause.alias("cause"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("confidence"),
        F.when(F.col("model_key").isNotNull(), model_solution(F.col("cause"))).otherwise(F.lit("")).alias("solution"),
        R.load_risk("cpu_usage", "mem_usage").alias("risk"),
    )


def score_fault_types(crashes: DataFrame, model: DataFrame) -> DataFrame:
    """Best model key of each distinct fault type (keywords of ``fault_type + ' '``)."""
    types = crashes.select("fault_type").distinct()
    words = T.keywords(F.concat(F.col("fault_type"), F.lit(" ")))
    return best_match(types, "fault_type", words, model)


def analyze_ml(crashes: DataFrame, model: DataFrame) -> DataFrame:
    """Similarity-based triage of each crash by its fault type, with load-based severity.

    Distinct fault types are scored once and joined back, so the work of
    scoring does not grow with repeated crash rows.
    """
    best = score_fault_types(crashes, model)
    scored = crashes.join(best, "fault_type", "left")
    cause = F.coalesce(F.col("cause"), F.lit(catalogs.MODEL_UNKNOWN_CAUSE))
    conf = F.coalesce(F.col("score"), F.lit(0.0))
    solution = F.when(F.col("model_key").isNotNull(), model_solution(F.col("cause"))).otherwise(F.lit(""))
    prediction = F.concat(F.lit("ML: "), cause, F.lit(" ("), R.six_decimals(conf * F.lit(100.0)), F.lit("%)"))
    keep = [c for c in crashes.columns if c not in
            ("probable_cause", "severity", "solution_hint", "confidence", "solution", "ml_prediction")]
    return scored.select(
        *keep,
        "model_key",
        cause.alias("probable_cause"),
        R.load_risk("cpu_usage", "mem_usage").alias("severity"),
        solution.alias("solution_hint"),
        conf.alias("confidence"),
        solution.alias("solution"),
        prediction.alias("ml_prediction"),
    )


def similar_causes(crashes: DataFrame, model: DataFrame,
                   threshold: float = catalogs.SIMILAR_THRESHOLD) -> DataFrame:
    """Causes of every model key with similarity above ``threshold`` per distinct fault type.

    Every key counts, so keys sharing a word set each add their cause.
    """
    types = crashes.select("fault_type").filter(F.col("fault_type").isNotNull()).distinct()
    words = T.keywords(F.col("fault_type"))
    per_set = (
        model.select("model_key", "cause", F.array_sort(T.key_words(F.col("model_key"))).alias("kw"))
        .filter(F.size("kw") > 0)
        .groupBy("kw")
        .agg(F.min("model_key").alias("model_key"), F.collect_list("cause").alias("causes"))
    )
    per_set = materialize(per_set)
    asked = types.select(F.col("fault_type").alias("qid"), F.array_distinct(words).alias("qw"))
    pairs = similar_pairs(asked, per_set.select("model_key", "kw"), threshold)
    hits = pairs.join(per_set.select("model_key", "causes"), "model_key").groupBy("qid").agg(
        F.sort_array(F.flatten(F.collect_list("causes"))).alias("causes")
    )
    out = types.join(hits.withColumnRenamed("qid", "fault_type"), "fault_type", "left")
    causes = F.coalesce(F.col("causes"), F.array().cast("array<string>"))
    return out.select("fault_type", causes.alias("causes"), F.size(causes).cast("int").alias("n_similar"))


def cause_counts(examples: DataFrame, label_col: str = "cause") -> DataFrame:
    """Examples per exact cause label."""
    return examples.groupBy(F.col(label_col).alias("cause")).agg(F.count(F.lit(1)).alias("n"))


def cause_probabilities(examples: DataFrame, label_col: str = "cause") -> DataFrame:
    """Each trained cause's share of all examples."""
    counts = cause_counts(examples, label_col)
    return counts.select("cause", "n", (F.col("n") / counts.agg(F.sum("n")).scalar()).alias("probability"))


def common_causes(examples: DataFrame, label_col: str = "cause") -> DataFrame:
    """Trained causes ranked by example count, ties by cause text."""
    ranked = positions(cause_counts(examples, label_col), [F.col("n").desc(), F.col("cause").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "cause", "n")


def holdout_accuracy(examples: DataFrame, train_percent: int = 80) -> DataFrame:
    """How often a model trained on the earlier examples predicts the cause of the later ones.

    One row: ``trained``, ``held_out`` and ``correct`` examples, and their
    share ``accuracy`` (null when nothing is held out).  A win of a seed key
    counts as wrong, as its cause is no label.
    """
    ordered = assign_ids(examples, "example_id", name="place")
    trained = examples.count() * train_percent // 100
    model = train_cause_model(ordered.where(F.col("place") <= trained))
    later = ordered.where(F.col("place") > trained).select("example_id", "description", F.col("cause").alias("label"))
    best = best_match(later, "example_id", T.keywords(F.col("description")), model)
    # Trained keys end in a space, seed keys do not.
    right = F.col("model_key").endswith(" ") & (F.col("cause") == F.col("label"))
    counts = later.join(best, "example_id", "left").agg(
        F.lit(trained).cast("long").alias("trained"), F.count(F.lit(1)).alias("held_out"), F.count_if(right).alias("correct"))
    return counts.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("held_out")))

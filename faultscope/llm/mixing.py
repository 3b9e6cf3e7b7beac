"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a token budget from its weight.  A budget above the
source's own size is met with complete epochs first; what remains is filled
with documents drawn without replacement, better documents earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm import frames

SEED = 17
# Draws are searched through two levels of this many equal ranges.
RANGES = 1024


def text_quality(text: Column) -> Column:
    """Weight from 0.1 to 1: falls with the number of markup and filler signs per word."""
    signs = F.coalesce(F.regexp_count(text, F.lit(r"[#$%&*|<>{}\[\]\\^~=_]+")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - signs / F.greatest(frames.word_count(text), F.lit(1)))


def draw(quality: Column, *keys: Column | str) -> Column:
    """Place of a document in its source's drawing order, from 0 (first) to 1.

    The waiting time ``-ln(u) / quality`` is exponential, so taking documents
    in this order draws them without replacement in proportion to quality.
    The result is that waiting time brought to the range 0 to 1.
    """
    return 1 - F.exp(F.log(frames.uniform(*keys, seed=SEED)) / quality)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Target size per source from ``sizes`` (source, source_size; one row per source).

    Sources in code-point order, null last, weigh ``weights``, repeating.
    The targets add up to the size of all sources; none exceeds
    ``max_epochs`` times its source, and what is cut off goes to the others
    by weight.  Closed form of that sharing: a target is the smaller of its
    limit and ``level * weight``, with one level for all.
    """
    # One row per source: these windows are as small as the list of sources.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    weighted = weighted.withColumn("limit", F.col("source_size") * max_epochs)
    # Sources reach their limit in this order as the level rises.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", rest / open_weight)
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("limit").cast("double"), F.max("level").over(all_rows) * F.col("weight")).alias("target"),
    )


def _first_above(sums: DataFrame, range_column: str) -> DataFrame:
    """Per source, the range in which the running size passes ``rest``, with ``rest`` reduced to it."""
    running = Window.partitionBy("source").orderBy(range_column).rowsBetween(Window.unboundedPreceding, 0)
    upto = sums.withColumn("upto", F.sum("size").over(running)).withColumn("before", F.col("upto") - F.col("size"))
    return upto.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("upto"))).withColumn(
        "rest", F.col("rest") - F.col("before")
    )


def plan_mix(drawn: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """How far each source is read, from ``drawn`` (source, size, draw; one row per document).

    One row per source: ``source_size``, ``target``, complete ``epochs``, and
    the last ``draw`` that is read once more (``below`` and ``last``, see
    :func:`times`).  The document at the edge is taken if that brings the
    source nearer to its target.
    """
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs.cast("long"))
    plan = frames.checkpointed(plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    coarse = F.floor(F.col("draw") * RANGES)
    fine = F.floor(F.col("draw") * (RANGES * RANGES))
    edge = plan.select(F.col("source").alias("_source"), "rest")
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    sums = drawn.groupBy("source", coarse.alias("coarse")).agg(F.sum("size").alias("size"))
    edge = _first_above(sums.join(edge, same_source), "coarse")

    edge = edge.select(F.col("source").alias("_source"), F.col("coarse").alias("_coarse"), "rest")
    near = drawn.join(edge, same_source & (coarse == F.col("_coarse")))
    sums = near.groupBy("source", "rest", fine.alias("fine")).agg(F.sum("size").alias("size"))
    edge = _first_above(sums, "fine")

    edge = edge.select(F.col("source").alias("_source"), F.col("fine").alias("_fine"), "rest")
    near = drawn.join(edge, same_source & (fine == F.col("_fine")))
    # About one document in a million of the source is left in each of these windows.
    order = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum("size").over(order) - F.col("size") / 2
    last = near.withColumn("taken", middle <= F.col("rest")).groupBy("source").agg(
        (F.max("_fine") / (RANGES * RANGES)).alias("below"), F.max(F.when(F.col("taken"), F.col("draw"))).alias("last")
    )
    last = last.withColumnRenamed("source", "_source")
    return frames.checkpointed(plan.join(last, same_source, "left").drop("_source", "rest"))


def times() -> Column:
    """How often the mix takes a document, from its ``draw`` and its source's row of the plan."""
    once_more = F.coalesce(F.col("draw") < F.col("below"), F.lit(False)) | F.coalesce(
        F.col("draw") <= F.col("last"), F.lit(False)
    )
    return F.col("epochs") + once_more.cast("long")


def _drawn(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    return docs.withColumn("size", frames.word_count(text)).withColumn(
        "draw", draw(text_quality(text), F.col("doc_id"), F.coalesce(text, F.lit("")))
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, columns unchanged.

    Needs ``doc_id``, ``text`` and ``source``; a null text has no words, null
    is a source of its own, and documents without words are repeated with the
    complete epochs of their source.  Rows that repeat both id and text are
    drawn together.  An empty table stays empty.
    """
    plan = plan_mix(frames.checkpointed(_drawn(docs.select("doc_id", "text", "source")).drop("text")), weights, max_epochs)
    whole = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source")
    plan = plan.withColumnRenamed("source", "_source")
    mixed = _drawn(whole).join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("times", times())
    copies = F.explode(F.sequence(F.lit(1), F.col("times")))
    return mixed.where("times > 0").select("row", copies).select("row.*")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all documents takes.

    Sources in name order weigh 5, 2, 1, repeating, and no document is read
    more than three times.
    """
    docs = frames.read(spark, folder, "documents").select("doc_id", "text", "source")
    drawn = frames.checkpointed(_drawn(docs).drop("text"))
    plan = plan_mix(drawn).withColumnRenamed("source", "_source")
    return drawn.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times()).alias("taken")
    )

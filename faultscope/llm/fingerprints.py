"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, weighted by how often it uses them.  Each sample
draws one word and weight with randomness that depends on the word alone
(gamma-distributed steps and heights), so two texts draw the same one with a
chance equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm import frames

# Samples per fingerprint: the likeness of two fingerprints is off by 0.09 at most in two cases of three.
SAMPLES = 32
# Characters of text that one task counts the words of; it holds a count for every different word of every text.
TASK_CHARS = 4 << 20
_GAPS = r"[\x20\x09-\x0D]+"
_DIGITS = 4


def _sample(sample: int) -> Column:
    """Height of a word's draw, from ``term`` and ``weight``; the smallest of a text is its sample.

    The published height is c exp(-r (t - b + 1)) with gamma-distributed r and
    c (shape 2), uniform b and t = floor(ln(weight) / r + b).  Here r is the
    sum of the exponential numbers -ln(u) and -ln(v), and b the share of the
    first, which has the same distribution.  The height becomes
    c v (u v)^t, and t is 0 as long as weight < 1 / v: one logarithm, for c,
    is enough for nearly all words.  Any other word or t gives another
    height, so equal heights mean equal draws.
    """
    bits = F.xxhash64("term", F.lit(sample))
    uniform = lambda shift: (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) * 2.0**-21
    v, weight = uniform(0), F.col("weight")
    u = frames.uniform("term", seed=sample)
    steps = F.floor((F.log(weight) - F.log(u)) / -F.log(u * v))
    return -F.log(uniform(21) * uniform(42)) * v * F.when(weight * v < 1, 1.0).otherwise(F.pow(u * v, steps))


def fingerprints(texts: DataFrame, keys: list[str], names: tuple[str, str]) -> DataFrame:
    """Fingerprints of two versions of each text, from ``texts`` (keys, and a string column for each name).

    ``keys`` must be unique.  Words that both versions use equally often are
    drawn once for both.  Returns ``keys`` and, under each name, the samples
    as text, four hexadecimal digits each; texts without words have no row or null.
    """
    version = lambda name, n: F.struct(F.col(name).alias("text"), F.lit(n).alias("version"))
    used = texts.select(*keys, F.explode(F.array(version(names[0], 0), version(names[1], 1))).alias("of"))
    used = used.select(*keys, "of.version", F.explode(F.split("of.text", _GAPS)).alias("word")).where("word <> ''")
    used = used.select(*keys, F.xxhash64("word").alias("term"), "version")
    weights = used.groupBy(*keys, "term").agg(F.sum("version").alias("second"), F.count(F.lit(1)).alias("both"))
    first, second = F.col("both") - F.col("second"), F.col("second")
    use = lambda weight, version: F.struct(weight.alias("weight"), F.lit(version).alias("version"))
    # Version 2 stands for both.
    versions = F.when(first == second, F.array(use(first, 2))).otherwise(F.array(use(first, 0), use(second, 1)))
    drawn = weights.select(*keys, "term", F.explode(versions).alias("use")).where("use.weight > 0")
    drawn = drawn.select(*keys, "term", "use.version", F.col("use.weight").cast("double").alias("weight"))
    lowest = drawn.groupBy(*keys, "version").agg(*(F.min(_sample(i)).alias(f"s{i}") for i in range(SAMPLES)))

    def merged(version: int) -> Column:
        own = F.col("version").isin(version, 2)
        digits = lambda i: F.right(F.lpad(F.hex(F.xxhash64(F.min(F.when(own, F.col(f"s{i}"))))), 16, "0"), F.lit(_DIGITS))
        samples = F.lower(F.concat(*(digits(i) for i in range(SAMPLES))))
        return F.when(F.max(own), samples).alias(names[version])

    return lowest.groupBy(*keys).agg(merged(0), merged(1))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, from 0 to 1; two texts without words are alike, one without is like no other."""
    sample = lambda text, i: F.substring(text, 1 + i * _DIGITS, F.lit(_DIGITS))
    places = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    equal = F.size(F.filter(places, lambda i: sample(a, i) == sample(b, i)))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(equal / SAMPLES)


def following(rows: DataFrame, order: list[Column], names: list[str]) -> DataFrame:
    """``rows`` with ``next``: a struct of ``names`` from the row after it in ``order``; the first follows the last.

    Rows are dealt into ranges of the order.  Only the first row of each
    range is looked at from outside it, so no task sees all rows.
    """
    ranged = frames.checkpointed(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    own = F.struct(*names)
    inside = ranged.withColumn("next", F.lead(own).over(Window.partitionBy("range").orderBy(*order)))
    place = Window.partitionBy("range").orderBy(*order)
    firsts = ranged.withColumn("place", F.row_number().over(place)).where("place = 1").select("range", own.alias("first"))
    # One row per range.
    ranges = Window.orderBy("range")
    wrapped = F.first("first").over(ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(ranges), wrapped).alias("after"))
    return inside.join(F.broadcast(firsts), "range").withColumn("next", F.coalesce("next", "after")).drop("range", "after")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and say how alike they are.

    The edited version has the last third of its characters replaced by the
    beginning of the next document, in descending order of ``doc_id`` (the
    first one follows the last).  Needs ``doc_id`` and ``text``; other
    columns are not read.  A null text is empty, a null id comes last, and
    rows that repeat both id and text count as one document but keep a row
    each.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keys = ["id", "text_key"]
    keyed = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(F.col("doc_id").isNull(), text).alias("text_key"), text.alias("text")
    )
    sizes = keyed.groupBy("doc_id", *keys).agg(F.first(F.length("text")).alias("n_chars"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text_key")]
    ordered = frames.checkpointed(following(sizes, order, keys))
    # What each document hands to the one before it.
    given = ordered.select(
        F.col("next.id").alias("id"), F.col("next.text_key").alias("text_key"),
        F.struct(*keys).alias("before"), F.floor(F.col("n_chars") / 3).alias("wanted"),
    )
    parts = (ordered.agg(F.sum("n_chars")).first()[0] or 0) // TASK_CHARS + 1
    texts = keyed.select(*keys, "text").repartition(parts, *keys).groupBy(*keys).agg(F.first("text").alias("text"))
    heads = texts.join(given, keys).select("before.*", "wanted", F.expr("left(text, wanted)").alias("head"))
    edited = F.concat(F.expr("left(text, length(text) - wanted)"), "head")
    versions = texts.join(heads, keys).select(*keys, "text", edited.alias("edited"))
    hashes = versions.select(*keys, F.sha2("edited", 256).alias("edited_sha256"))
    prints = frames.checkpointed(hashes.join(fingerprints(versions, keys, ("text", "edited")), keys, "left"))

    theirs = prints.select(F.struct(*keys).alias("next"), F.col("text").alias("of_next"))
    found = ordered.join(prints, keys).join(theirs, "next")
    joined = lambda name: F.coalesce(name, F.lit(""))
    found = found.select(
        *keys, "n_chars", "edited_sha256",
        joined("text").alias("fingerprint"), joined("edited").alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("of_next")).alias("near_next"),
    )
    return keyed.select("doc_id", *keys).join(found, keys).drop(*keys)


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, with their likeness."""
    return compare_edited(frames.read(spark, folder, "documents")).withColumn("n_chars", F.col("n_chars").cast("long"))

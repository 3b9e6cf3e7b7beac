"""What happened on a host over time: load before crashes, crash loops, cascades of faults, and cores of crashes.

One busy host may send a large part of all rows.  So every host's history is
cut into hours that different tasks handle, and what one hour must know of
those before it is carried over in a table with one row per host and hour.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions import risk


def _hour(time: Column) -> Column:
    return F.date_trunc("hour", time).cast("timestamp_ntz")


def load_before_crash(crashes: DataFrame, samples: DataFrame) -> DataFrame:
    """The last load sample that each crash's host took before it, however old.

    ``crashes`` needs ``record_seq``, ``host`` and ``event_time``; those without
    a time are left out.  ``samples`` are host metrics.  A sample taken at the
    very time of the crash counts, and of samples taken at once the one with the largest id.
    Crashes without an earlier sample have nulls.
    """
    memory = F.when(F.col("memory_total_kb") > 0, 100.0 * F.col("memory_used_kb") / F.col("memory_total_kb"))
    sampled_at = F.col("sampled_at").cast("timestamp_ntz")
    sample = F.struct(sampled_at.alias("sampled_at"), "sample_id", "cpu_percent", memory.alias("mem_percent"))
    taken = samples.where("host is not null and sampled_at is not null").select(
        "host", sampled_at.alias("time"), sample.alias("sample"), F.lit(None).cast("long").alias("record_seq"), F.lit(False).alias("crash")
    )
    dated = crashes.where("event_time is not null").select(
        "host", F.col("event_time").alias("time"), F.lit(None).cast(taken.schema["sample"].dataType).alias("sample"), "record_seq", F.lit(True).alias("crash")
    )
    history = taken.union(dated).withColumn("hour", _hour(F.col("time")))
    # Rows of the same time see each other, so their order does not matter.
    so_far = Window.partitionBy("host", "hour").orderBy("time")
    here = history.withColumn("here", F.max("sample").over(so_far)).where("crash")
    earlier = Window.partitionBy("host").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = history.groupBy("host", "hour").agg(F.max("sample").alias("last")).select("host", "hour", F.max("last").over(earlier).alias("earlier"))
    found = here.join(hours, ["host", "hour"], "left").select("record_seq", "time", F.coalesce("here", "earlier").alias("sample"))
    age = F.unix_micros(F.col("time").cast("timestamp")) - F.unix_micros(F.col("sample.sampled_at").cast("timestamp"))
    return found.select(
        "record_seq", "sample.sample_id", F.floor(age / 1_000_000).alias("age_seconds"), "sample.cpu_percent", "sample.mem_percent",
        F.when(F.col("sample").isNotNull(), risk.load_risk("sample.cpu_percent", "sample.mem_percent")).alias("risk"),
    )


def _joined(runs: DataFrame, within: list[str], gap: Column) -> DataFrame:
    """``runs`` (started_at, ended_at, crashes, fault_types) joined where one starts at most ``gap`` after another's end."""
    before = Window.partitionBy(*within).orderBy("started_at")
    apart = F.col("started_at") - F.lag("ended_at").over(before) > gap
    marked = runs.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(1)))
    numbered = marked.withColumn("run", F.sum("apart").over(before))
    return numbered.groupBy(*within, "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("crashes").alias("crashes"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("fault_types")))).alias("fault_types"),
    ).drop("run")


def crash_loops(crashes: DataFrame, gap: timedelta = timedelta(minutes=10), least: int = 3) -> DataFrame:
    """Runs of at least ``least`` crashes on one host that follow each other within ``gap``.

    Needs ``host``, ``event_time`` and ``fault_type``; rows equal in all three
    are one crash, and those without a time are left out.  Returns ``host``,
    ``started_at``, ``ended_at``, ``crashes`` and the sorted ``fault_types``.
    """
    pause = F.lit(gap)
    single = crashes.where("event_time is not null").select("host", "event_time", "fault_type").distinct().select(
        "host", _hour(F.col("event_time")).alias("hour"), F.col("event_time").alias("started_at"), F.col("event_time").alias("ended_at"),
        F.lit(1).cast("long").alias("crashes"), F.array(F.coalesce("fault_type", F.lit(""))).alias("fault_types"),
    )
    hourly = _joined(single, ["host", "hour"], pause)
    # Only runs near the borders of their hour may go on in another one; the rest are complete.
    touches = (F.col("started_at") - F.col("hour") <= pause) | (F.col("hour") + F.lit(timedelta(hours=1)) - F.col("ended_at") <= pause)
    open_or_long = hourly.withColumn("complete", F.when(~touches, F.col("started_at"))).where(F.col("complete").isNull() | (F.col("crashes") >= least))
    loops = _joined(open_or_long, ["host", "complete"], pause)
    return loops.where(F.col("crashes") >= least).select("host", "started_at", "ended_at", "crashes", "fault_types")


def fault_cascades(crashes: DataFrame, within: timedelta = timedelta(hours=1), least: int = 2) -> DataFrame:
    """How often each fault type follows another one on the same host, against how often it comes before.

    Needs ``host``, ``event_time`` and ``fault_type``; rows equal in all three
    are one crash, and those without a time or type are left out.  A crash
    counts once for each ``other_type`` that comes at most ``within`` later
    (``followed``) or earlier (``preceded``).  Pairs followed fewer than
    ``least`` times are left out.
    """
    span = within // timedelta(microseconds=1)
    time = F.unix_micros(F.col("event_time").cast("timestamp")).alias("time")
    single = crashes.where("event_time is not null and fault_type <> ''").select("host", "fault_type", time).distinct()
    single = single.withColumn("range", F.floor(F.col("time") / span))
    # Whether a type occurs near a crash shows from its first and last time in the crash's own range and the two next to it.
    ends = single.groupBy("host", "range", F.col("fault_type").alias("other_type")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    near = ends.withColumn("shift", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("range", F.col("range") + F.col("shift"))
    end = lambda name, shift: F.max(F.when(F.col("shift") == shift, F.col(name)))
    near = near.groupBy("host", "range", "other_type").agg(
        end("first", 0).alias("first_here"), end("last", 0).alias("last_here"),
        end("first", -1).alias("first_after"), end("last", 1).alias("last_before"),
    )
    both = single.join(near, ["host", "range"]).where("fault_type <> other_type")
    later = (F.col("last_here") > F.col("time")) | (F.col("first_after") <= F.col("time") + span)
    earlier = (F.col("first_here") < F.col("time")) | (F.col("last_before") >= F.col("time") - span)
    pairs = both.groupBy("fault_type", "other_type").agg(F.count_if(later).alias("followed"), F.count_if(earlier).alias("preceded"))
    total = single.groupBy("fault_type").agg(F.count(F.lit(1)).alias("crashes"))
    return pairs.where(F.col("followed") >= least).join(total, "fault_type").select("fault_type", "other_type", "crashes", "followed", "preceded")


def link_cores(crashes: DataFrame, cores: DataFrame, within: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Logged crashes joined to the core dumps that they left, each crash and each core once.

    ``crashes`` needs ``record_seq``, ``host``, ``event_time`` and ``fault_type``;
    ``cores`` needs ``core_path``, ``host``, ``modified_at``, ``fault_type`` and
    ``top_function``.  A core belongs to the crash right before it on its
    host, if no other core comes between them and it is at most ``within`` later.
    """
    time = lambda name: F.col(name).cast("timestamp_ntz")
    event = lambda at, is_core, seq, path: F.struct(at.alias("time"), F.lit(is_core).alias("is_core"), seq.alias("record_seq"), path.alias("core_path"))
    none = lambda kind: F.lit(None).cast(kind)
    logged = crashes.where("event_time is not null").select("host", event(time("event_time"), False, F.col("record_seq"), none("string")).alias("event"))
    history = logged.union(cores.select("host", event(time("modified_at"), True, none("long"), F.col("core_path")).alias("event")))
    history = history.withColumn("hour", _hour(F.col("event.time")))
    hours = history.groupBy("host", "hour").agg(F.max("event").alias("last"))
    hours = hours.select("host", "hour", F.lag("last").over(Window.partitionBy("host").orderBy("hour")).alias("earlier"))
    before = F.lag("event").over(Window.partitionBy("host", "hour").orderBy("event"))
    placed = history.withColumn("before", before).join(hours, ["host", "hour"]).select("event", F.coalesce("before", "earlier").alias("before"))
    delay = F.col("event.time") - F.col("before.time")
    dumped = placed.where(F.col("event.is_core") & ~F.col("before.is_core") & (delay <= F.lit(within)))
    micros = lambda name: F.unix_micros(F.col(name).cast("timestamp"))
    seconds = F.floor((micros("event.time") - micros("before.time")) / 1_000_000)
    pairs = dumped.select("event.core_path", F.col("before.record_seq").alias("record_seq"), seconds.alias("delay_seconds"))
    found = cores.select("core_path", "host", "fault_type", "top_function").join(pairs, "core_path", "left")
    of_crash = found.where("record_seq is not null").select("record_seq", "core_path", "top_function", "delay_seconds")
    columns = ["record_seq", "core_path", "host", "fault_type", "top_function", "delay_seconds"]
    return crashes.join(of_crash, "record_seq", "left").select(*columns).union(found.where("record_seq is null").select(*columns))

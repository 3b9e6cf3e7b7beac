"""Core dumps: debugger transcripts, crash-folder listings and sidecar metadata.

Transcripts are parsed row by row with Spark's regular-expression functions
(each transcript is read whole in its task).  Parsed cores become crash
rows and join the logged crashes by a union, never by modifying inputs.
Listings and sidecars are matched with an equi-join on the sidecar path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope import catalogs
from faultscope.functions import rules, stack

CRASH_REPORT_COLUMNS = catalogs.CRASH_COLUMNS

# End of the year 9999 in epoch seconds; larger times are in another unit and count as missing.
LAST_SECOND = 253402300799


def parse_transcripts(transcripts: DataFrame) -> DataFrame:
    """Signal, fault address, frames, registers and parse status of each transcript.

    ``parsed_ok`` means a signal or a frame was found; otherwise
    ``parse_error`` holds a fixed message.  ``timestamp`` is the modification
    time as ``YYYY-MM-DDTHH:MM:SS``.
    """
    text = F.col("transcript")
    frames = stack.frames(text)
    signal = F.regexp_extract(text, stack.SIGNAL_PATTERN, 1)
    address = F.regexp_extract(text, stack.ADDRESS_PATTERN, 1)
    parsed = transcripts.select(
        "core_path",
        F.col("file_description"),
        F.col("transcript"),
        F.when(signal != F.lit(""), signal).alias("crash_signal"),
        F.when(address != F.lit(""), address).alias("fault_address"),
        frames.alias("frames"),
        stack.registers(text).alias("registers"),
        F.date_format(F.col("modified_at"), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
    )
    top = F.get(F.col("frames"), 0)
    ok = F.col("crash_signal").isNotNull() | (F.size("frames") > 0)
    return parsed.select(
        "core_path", "file_description", "transcript", "crash_signal",
        rules.signal_number(F.col("crash_signal"), catalogs.TRANSCRIPT_SIGNAL_NUMBERS).alias("signal_number"),
        "fault_address", "frames", "registers",
        top.getField("function").alias("top_function"),
        top.getField("file").alias("top_file"),
        F.coalesce(top.getField("line"), F.lit(0)).alias("top_line"),
        F.size("frames").cast("int").alias("n_frames"),
        ok.alias("parsed_ok"),
        F.when(~ok, F.lit(catalogs.CORE_PARSE_ERROR)).alias("parse_error"),
        "timestamp",
    )


def extract_frames(transcripts: DataFrame) -> DataFrame:
    """One row per backtrace frame in text order, all threads included."""
    return transcripts.select("core_path", F.posexplode(stack.frames(F.col("transcript"))).alias("pos", "f")) \
        .select("core_path", F.col("pos").cast("int").alias("pos"), "f.frame_no", "f.address", "f.function",
                "f.file", "f.line")


def extract_registers(transcripts: DataFrame) -> DataFrame:
    """Register name to hex value of each transcript; the last value of a name wins."""
    return transcripts.select("core_path", stack.registers(F.col("transcript")).alias("registers")) \
        .select("core_path", "registers", F.size("registers").cast("int").alias("n_registers"))


def detect_executable(transcripts: DataFrame) -> DataFrame:
    """Program named in each core's file-type description, or ''."""
    return transcripts.select("core_path", stack.executable(F.col("file_description")).alias("executable"))


def debugger_binary(description: Column) -> Column:
    """First word of the detected program, or a placeholder when none was found."""
    program = stack.executable(description)
    first = F.get(F.split(program, " "), 0)
    return F.when(program != F.lit(""), first).otherwise(F.lit(catalogs.CORE_DEFAULT_BINARY))


def cores_to_crashes(parsed: DataFrame) -> DataFrame:
    """Crash rows of parsed cores: fixed severity, confidence and debugger hint.

    Unparsed transcripts are dropped.  The backtrace is the first 300
    characters of the transcript with carriage returns and line feeds as
    spaces.
    """
    ok = parsed.filter(F.col("parsed_ok"))
    function = F.coalesce(F.col("top_function"), F.lit(catalogs.CORE_UNKNOWN_FUNCTION))
    snippet = F.translate(F.substring(F.col("transcript"), 1, catalogs.CORE_BACKTRACE_CHARS), "\r\n", "  ")
    return ok.select(
        "core_path",
        F.coalesce(F.col("timestamp"), F.lit(catalogs.CORE_DEFAULT_TIMESTAMP)).alias("timestamp"),
        F.coalesce(F.col("crash_signal"), F.lit(catalogs.CORE_UNKNOWN_SIGNAL)).alias("fault_type"),
        F.coalesce(F.col("top_file"), F.lit("")).alias("file"),
        F.col("top_line").cast("int").alias("line"),
        F.lit(0.0).alias("cpu_usage"),
        F.lit(0.0).alias("mem_usage"),
        F.concat(F.lit(catalogs.CORE_CAUSE_PREFIX), function).alias("probable_cause"),
        F.lit(catalogs.CORE_SEVERITY).alias("severity"),
        F.concat(F.lit("gdb "), debugger_binary(F.col("file_description")), F.lit(" "),
                 F.col("core_path")).alias("solution_hint"),
        F.lit(catalogs.CORE_CONFIDENCE).alias("confidence"),
        F.coalesce(snippet, F.lit("")).alias("backtrace"),
        F.lit(catalogs.CORE_SOLUTION).alias("solution"),
        F.lit(catalogs.CORE_PRODUCER_TAG).alias("ml_prediction"),
    )


def parse_failures(parsed: DataFrame) -> DataFrame:
    """Transcripts that gave no signal and no frame, with their parse error."""
    return parsed.filter(~F.col("parsed_ok")).select("core_path", "parse_error")


def union_crash_sources(logged: DataFrame, cores: DataFrame) -> DataFrame:
    """Logged crashes followed by core-derived crashes; every row kept.

    ``source`` is 'log' or 'core' and ``record_key`` the record sequence as
    text or the core path.
    """
    cols = list(CRASH_REPORT_COLUMNS)
    log_rows = logged.select(F.lit("log").alias("source"), F.col("record_seq").cast("string").alias("record_key"),
                             *cols)
    core_rows = cores.select(F.lit("core").alias("source"), F.col("core_path").alias("record_key"), *cols)
    return log_rows.unionByName(core_rows)


def basename(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def directory(path: Column) -> Column:
    """Text before the last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_core_name(name: Column) -> Column:
    """Core naming: exactly 'core', 'core.*' or '*.core' with a stem; never '*.json'."""
    named = (name == F.lit("core")) | name.startswith("core.") | (
        name.endswith(".core") & (F.length(name) > F.lit(5))
    )
    return named & ~name.endswith(".json")


def scan_core_files(listing: DataFrame) -> DataFrame:
    """Core files of a crash-folder listing with folder, name, size and time."""
    name = basename(F.col("path"))
    return listing.filter(is_core_name(name)).select(
        "path", directory(F.col("path")).alias("directory"), name.alias("basename"), "length", "modified_at"
    )


def read_sidecars(sidecars: DataFrame) -> DataFrame:
    """Typed metadata of each sidecar; a body that is not one JSON object gives nulls.

    ``pid`` and ``signal`` are integers only when written as JSON numbers.
    ``event_time`` comes from the ``timestamp`` field, epoch seconds as text.
    """
    # Parsing stops after the first value.  The body is put into a list before its own hash, which
    # it cannot hold itself: only if the hash comes second is the body one complete value.
    seal = F.xxhash64("body")
    sealed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(","), seal.cast("string"), F.lit("]")))
    doc = F.try_variant_get(sealed, "$[0]", "variant")
    whole = F.try_variant_get(sealed, "$[1]", "bigint") == seal
    parsed = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & whole, F.lit(False))

    def text_field(field: str) -> Column:
        return F.try_variant_get(doc, f"$.{field}", "string")

    def int_field(field: str) -> Column:
        value = F.try_variant_get(doc, f"$.{field}", "variant")
        numeric = F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        return F.when(numeric, F.try_variant_get(doc, f"$.{field}", "int"))

    stamp = text_field("timestamp")
    seconds = F.when(stamp.rlike(r"^\d+$"), stamp.try_cast("bigint"))
    event_time = F.when(seconds <= LAST_SECOND, F.timestamp_seconds(F.least(seconds, F.lit(LAST_SECOND))))
    out = sidecars.select(
        F.regexp_replace(F.col("path"), r"\.json$", "").alias("core_path"),
        parsed.alias("parsed"),
        text_field("core_file").alias("core_file"),
        text_field("executable").alias("executable"),
        int_field("pid").alias("pid"),
        int_field("signal").alias("signal"),
        event_time.alias("event_time"),
        text_field("hostname").alias("hostname"),
        text_field("pid").alias("pid_text"),
        text_field("signal").alias("signal_text"),
        text_field("timestamp").alias("timestamp_text"),
        "modified_at",
    )
    # A value is trusted only from a body that is one complete JSON object.
    fields = [c for c in out.columns if c not in ("core_path", "parsed", "modified_at")]
    return out.select("core_path", "parsed",
                      *[F.when(F.col("parsed"), F.col(c)).alias(c) for c in fields], "modified_at")


def core_inventory(listing: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Files named like cores joined to their sidecar metadata for display.

    Size is in KB rounded half-even to one decimal; missing metadata shows '?'.
    """
    name = basename(F.col("path"))
    lower = F.lower(name)
    files = listing.filter(F.contains(lower, F.lit("core")) & ~lower.endswith(".json")).select(
        "path", name.alias("filename"), "length", "modified_at"
    )
    meta = read_sidecars(sidecars).select(
        F.col("core_path").alias("path"), "executable", "pid_text", "signal_text"
    )
    joined = files.join(meta, "path", "left")

    def shown(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("?"))

    return joined.select(
        "path", "filename",
        F.bround(F.col("length") / F.lit(1024.0), 1).alias("size_kb"),
        F.date_format(F.col("modified_at"), "yyyy-MM-dd HH:mm:ss").alias("mtime"),
        shown("executable").alias("executable"),
        shown("pid_text").alias("pid"),
        shown("signal_text").alias("signal"),
    )


def signal_distribution(inventory: DataFrame) -> DataFrame:
    """Inventoried core files per signal text, '?' included."""
    return inventory.groupBy("signal").agg(F.count(F.lit(1)).alias("n"))


def enrich_signals(sidecar_rows: DataFrame) -> DataFrame:
    """First signal pattern with each sidecar's signal number, else Unknown."""
    pattern = rules.first_signal_pattern(F.col("signal"))
    return sidecar_rows.select(
        "core_path", "signal",
        pattern.getField("pattern_name").alias("pattern_name"),
        pattern.getField("severity").alias("severity"),
        pattern.getField("description").alias("description"),
        pattern.getField("hint").alias("hint"),
    )


def resolve_signal_names(sidecar_rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Signal numbers of sidecars to names, and transcript signal names to numbers."""
    numbers = sidecar_rows.select("signal").filter(F.col("signal").isNotNull()).distinct()
    to_name = numbers.select(F.lit("to_name").alias("direction"), F.col("signal").alias("number"),
                             rules.signal_name(F.col("signal")).alias("name"))
    names = parsed.select("crash_signal").filter(F.col("crash_signal").isNotNull()).distinct()
    to_number = names.select(
        F.lit("to_number").alias("direction"),
        rules.signal_number(F.col("crash_signal"), catalogs.METADATA_SIGNAL_NUMBERS).alias("number"),
        F.col("crash_signal").alias("name"),
    )
    return to_name.unionByName(to_number)


def core_transcript_gaps(listing: DataFrame, transcripts: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Per crash-folder host: listed cores, and how many lack a transcript or a sidecar.

    The host is the name of the folder holding the core.  Transcripts
    whose core is not in the listing are counted for their host as
    ``orphan_transcripts``.  Every join is on the unique core path, so a
    host with a large share of all cores does not skew any task.
    """
    cores = scan_core_files(listing).select("path", basename(F.col("directory")).alias("host"))
    have_transcript = transcripts.select(F.col("core_path").alias("path"), F.lit(True).alias("t")).dropDuplicates(
        ["path"])
    have_sidecar = sidecars.select(F.regexp_replace(F.col("path"), r"\.json$", "").alias("path"),
                                   F.lit(True).alias("s")).dropDuplicates(["path"])
    joined = cores.join(have_transcript, "path", "left").join(have_sidecar, "path", "left")
    per_host = joined.groupBy("host").agg(
        F.count(F.lit(1)).alias("cores"),
        F.count_if(F.col("t").isNull()).alias("missing_transcript"),
        F.count_if(F.col("s").isNull()).alias("missing_sidecar"),
    )
    orphans = (
        transcripts.select(F.col("core_path").alias("path"), "host")
        .join(cores.select("path"), "path", "left_anti")
        .groupBy("host").agg(F.count(F.lit(1)).alias("orphan_transcripts"))
    )
    out = per_host.join(orphans, "host", "full")
    return out.select(
        "host",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("cores", "missing_transcript", "missing_sidecar", "orphan_transcripts")],
    )


def crash_site(transcript: Column, depth: int = 3) -> Column:
    """The first ``depth`` named functions of the crashing thread's backtrace; null without a named frame.

    Further backtraces in a transcript start where the frame numbers stop rising.
    """

    def top_names(frames: Column) -> Column:
        number = lambda i: F.get(frames, i)["frame_no"]
        later = F.sequence(F.lit(1), F.greatest(F.size(frames), F.lit(1)))
        restarts = F.filter(later, lambda i: number(i) <= number(i - 1))
        first = F.slice(frames, F.lit(1), F.coalesce(F.get(restarts, F.lit(0)), F.size(frames)))
        return F.slice(F.filter(F.transform(first, lambda f: f["function"]), lambda name: name != "??"), 1, depth)

    # The one-element arrays make Spark find the frames and names once, not once for each use.
    site = lambda names: F.when(F.size(names) > 0, F.array_join(names, " "))
    return F.get(F.transform(F.transform(F.array(stack.frames(transcript)), top_names), site), F.lit(0))


def core_crash_sites(transcripts: DataFrame, depth: int = 3) -> DataFrame:
    """Cores that crashed at the same place: cores, hosts, first and last time for each ``site``."""
    sites = transcripts.select("host", "modified_at", crash_site(F.col("transcript"), depth).alias("site")).where("site is not null")
    return sites.groupBy("site").agg(
        F.count(F.lit(1)).alias("cores"), F.countDistinct("host").alias("hosts"),
        F.min("modified_at").alias("first_at"), F.max("modified_at").alias("last_at"),
    )


def program_crash_report(listing: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Core dumps, devices and disk space of each crashing program, and the place in its code that crashes most.

    The program is read from core names like ``core.<program>.<pid>.<time>``;
    other files are left out.  Equally frequent sites rank by name.
    """
    program = F.regexp_extract("basename", r"(?s)^core\.(.+)\.[0-9]+\.[0-9]+\z", 1)
    dumps = scan_core_files(listing).select("path", "directory", "length", program.alias("program")).where("program <> ''")
    sites = transcripts.select(F.col("core_path").alias("path"), crash_site(F.col("transcript")).alias("site")).where("site is not null")
    space = dumps.groupBy("program").agg(
        F.count(F.lit(1)).alias("cores"), F.countDistinct("directory").alias("devices"), F.sum("length").alias("bytes"))
    counts = dumps.join(sites, "path").groupBy("program", "site").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("program").agg(F.min(F.struct((-F.col("n")).alias("less"), "site")).alias("top"))
    return space.join(top, "program", "left").select(
        "program", "cores", "devices", "bytes", F.col("top.site").alias("top_site"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_site_cores"))

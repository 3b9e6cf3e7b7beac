"""Column expressions for lenient text handling.

Uploaded crash fields arrive as text.  These helpers turn them into typed
values with the forgiving rules of the crash CSV format: numbers are read
from the longest valid prefix, anything unreadable becomes a default, and
timestamps are accepted only in the two layouts devices write.  All of them
are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultscope import catalogs

# Leading integer after leading whitespace: optional sign, then digits.
_INT_PREFIX = r"^\s*([+-]?\d+)"
# Longest leading decimal number: sign, digits, fraction, exponent.
_DOUBLE_PREFIX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
# Accepted event-time layouts: date, then a space or T, then a clock time.
_EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
# Whitespace that separates words: space, tab, newline, CR, form feed, VT.
_WORD_SPLIT = r"[ \t\n\r\f\u000B]+"


def text_or_empty(col: Column | str) -> Column:
    """Null text becomes the empty string; other text is kept unchanged."""
    return F.coalesce(_c(col), F.lit(""))


def leading_int(col: Column | str) -> Column:
    """Integer prefix of the text (``12abc`` is 12, ``3.7`` is 3); 0 otherwise.

    Values outside the 32-bit range, empty text and text without digits give 0.
    """
    prefix = F.regexp_extract(_c(col), _INT_PREFIX, 1)
    return F.coalesce(prefix.try_cast("int"), F.lit(0))


def leading_double(col: Column | str) -> Column:
    """Longest decimal prefix of the text as a double (``12.5%`` is 12.5); 0.0 otherwise.

    Only decimal notation counts: ``nan``, ``inf`` and hex text give 0.0.
    """
    prefix = F.regexp_extract(_c(col), _DOUBLE_PREFIX, 1)
    value = prefix.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(0.0))


def event_time(col: Column | str) -> Column:
    """Event time from timestamp text, or null when the text has another shape.

    White space around the text is ignored; ``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DDTHH:MM:SS``
    with an optional fraction are accepted.  Impossible dates give null.
    """
    trimmed = F.trim(_c(col), F.lit(" \t\n\r\f\v"))
    as_space = F.regexp_replace(trimmed, "T", " ")
    return F.when(trimmed.rlike(_EVENT_TIME_SHAPE), as_space.try_cast("timestamp_ntz"))


def keywords(col: Column | str) -> Column:
    """Ordered keyword list of a text, as the cause model uses it.

    Words are whitespace-separated and lower-cased; a word is kept when it
    is longer than two UTF-8 bytes and is not a stop word.  Order, repeats
    and punctuation stay.
    """
    words = F.split(F.lower(text_or_empty(col)), _WORD_SPLIT)
    stop = F.array(*[F.lit(w) for w in catalogs.STOP_WORDS])
    return F.filter(words, lambda w: (F.octet_length(w) > 2) & ~F.array_contains(stop, w))


def keyword_key(words: Column) -> Column:
    """Model key of a keyword list: every word followed by one space."""
    return F.concat_ws("", F.transform(words, lambda w: F.concat(w, F.lit(" "))))


def key_words(key: Column | str) -> Column:
    """Distinct words of a model key split on whitespace."""
    parts = F.split(_c(key), _WORD_SPLIT)
    return F.array_distinct(F.filter(parts, lambda w: w != F.lit("")))


def contains_ci(haystack: Column, needle: str) -> Column:
    """Literal, case-insensitive substring test against a lower-cased haystack."""
    return F.contains(haystack, F.lit(needle.lower()))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The usual text of a number, as Python and SQL engines print it, has plain
# digits from 0.0001 up to 1e16; Java's only from 0.001 up to 1e7.
_PLAIN_LIMITS = (1e-4, 1e16)


def double_text(col: Column | str) -> Column:
    """A double as its usual text: shortest digits, plain from 0.0001 to below 1e16, else like ``5e-05``.

    The value is bound once (through a one-element ``transform``), so an
    expensive input expression is not repeated in the generated code.
    """

    def render(value: Column) -> Column:
        parts = F.split(F.abs(value).cast("string"), "E")
        digits = F.regexp_replace(F.translate(F.get(parts, 0), ".", ""), r"(?<=.)0+$", "")
        exponent = F.get(parts, 1).cast("int")
        whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
        fraction = F.substring(digits, exponent + 2, F.length(digits))
        large = F.concat(whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
        power = F.concat(F.when(exponent < 0, "-").otherwise("+"), F.lpad(F.abs(exponent).cast("string"), 2, "0"))
        power = F.when(F.abs(exponent) > 99, F.regexp_replace(exponent.cast("string"), r"^(?=\d)", "+")).otherwise(power)
        scientific = F.concat(F.regexp_replace(F.get(parts, 0), r"\.0$", ""), F.lit("e"), power)
        low, high = _PLAIN_LIMITS
        plain = (F.abs(value) >= low) & (F.abs(value) < high)
        text = F.when(plain & (exponent > 0), large).when(plain, small).otherwise(scientific)
        sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
        return F.when(exponent.isNull(), value.cast("string")).otherwise(F.concat(sign, text))

    return F.get(F.transform(F.array(_c(col)), render), 0)

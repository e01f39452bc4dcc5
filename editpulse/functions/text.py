"""Column expressions for the two edit line formats.

A history line is seven tokens split by one space::

    tag artid revid title edit_time username userid

A live message appends the producer's UTC ingest second (``yyyy-MM-dd HH:mm:ss``),
so it has nine tokens. Every helper returns a JVM-side ``Column`` so the parsing
stays inside whole-stage code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing whitespace removed before splitting: spaces, tabs, CR and LF.
TRAILING_WHITESPACE = r"\s+$"
# What a text that loses trailing whitespace can end in: whitespace, or a line separator after it.
OPEN_END = r"[\s\x{85}\x{2028}\x{2029}]"
# A newline inside a live message, with the whitespace around it.
EMBEDDED_NEWLINE = r"\s*\n\s*"
# Shape of the edit-time token: ISO-8601 second with `Z` or a four-digit offset.
EDIT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{4})$"
# Parse pattern for that token; `XX` accepts `Z` and `+HHMM`, not `+HH:MM`.
EDIT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXX"
INGEST_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"

HISTORY_TOKENS = 7
LIVE_TOKENS = 9

_EPOCH_NTZ = "1970-01-01 00:00:00"


def strip_trailing(c: Column) -> Column:
    """Remove trailing whitespace (spaces, tabs, carriage returns, newlines)."""
    return F.regexp_replace(c, TRAILING_WHITESPACE, "")


def repair_newlines(c: Column) -> Column:
    """Collapse each newline and the whitespace around it into one space."""
    return F.regexp_replace(c, EMBEDDED_NEWLINE, " ")


def live_text(value: Column) -> Column:
    """A live message with its newlines repaired and trailing whitespace removed.

    Most messages need neither, so each pattern only meets text that it can change.
    """
    open_end = F.substring(value, -1, 1).rlike(OPEN_END)
    repaired = repair_newlines(value)
    return F.when(open_end, strip_trailing(repaired)).when(value.rlike(r"\n"), repaired).otherwise(value)


def split_tokens(c: Column) -> Column:
    """Split on single spaces, keeping empty tokens (two spaces give an empty token)."""
    return F.split(c, " ", -1)


def token(tokens: Column, i: int) -> Column:
    """Token ``i`` (0-based) or NULL when the line is shorter; never raises."""
    return F.get(tokens, i)


def edit_date(edit_time: Column) -> Column:
    """First 10 characters of the edit-time token, as written."""
    return F.substring(edit_time, 1, 10)


def edit_clock(edit_time: Column) -> Column:
    """Characters 12 to 19 of the edit-time token; empty when the token is shorter."""
    return F.substring(edit_time, 12, 8)


def edit_instant(edit_time: Column) -> Column:
    """The true instant of an edit-time token, or NULL when it is not a real instant.

    The shape check keeps out forms the parser would otherwise tolerate; the
    strict parser then rejects impossible dates such as February 30 or month 13.
    The offset in the token makes the result independent of the session time zone.
    """
    return F.when(
        edit_time.rlike(EDIT_TIME_SHAPE),
        F.try_to_timestamp(edit_time, F.lit(EDIT_TIME_PATTERN)),
    )


def ingest_instant(date_token: Column, time_token: Column) -> Column:
    """The ingest second of a live message read as UTC, or NULL when invalid.

    Text of this shape means the same to a cast as to a parse by pattern, and
    the cast takes a fraction of the time.
    """
    text = F.concat(date_token, F.lit(" "), time_token)
    return F.when(text.rlike(INGEST_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def utc_second_text(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    wall = F.timestamp_add("SECOND", F.unix_seconds(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
    return F.date_format(wall, SECOND_FORMAT)


def utc_instant_text(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def bucket_start(ts: Column, size: str) -> Column:
    """Start of the epoch-aligned tumbling bucket of ``size`` (a duration such as '1 second')."""
    return F.window(ts, size).start

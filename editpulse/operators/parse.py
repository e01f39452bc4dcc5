"""Parsing raw edit lines and live messages into typed edit rows.

History lines are split into the nine text columns of the edit table. Lines that
cannot be typed are never dropped silently: ``parse_edit_lines`` tags each line
with a reject ``reason`` so one pass over the input feeds both the valid edits
and the quarantine table. Live messages are parsed the same way, after the
newline the producer leaves before the ingest stamp is repaired.

Everything is a projection or a filter, so a scan of the raw lines pipelines
straight into the parse without a shuffle. Message de-duplication runs after
the parse, on the narrow parsed columns, so the shuffle it needs never carries
the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.text import (
    HISTORY_TOKENS,
    LIVE_TOKENS,
    edit_clock,
    edit_date,
    edit_instant,
    ingest_instant,
    live_text,
    split_tokens,
    strip_trailing,
    token,
)

# Text columns of the normalized edit table, in order.
EDIT_COLUMNS = [
    "revision",
    "artid",
    "revid",
    "arttitle",
    "revtime",
    "date",
    "time",
    "username",
    "userid",
]
VALID_EDIT_COLUMNS = EDIT_COLUMNS + ["rev_ts", "src_file", "byte_offset"]
LIVE_EDIT_COLUMNS = EDIT_COLUMNS + [
    "proc_time",
    "proc_ts",
    "arrival_ts",
    "partition_id",
    "msg_offset",
]
MESSAGE_KEY = ["partition_id", "msg_offset"]
EDIT_TOPIC = "edit-events"

# Reject reasons.
FIELD_COUNT = "field_count"
BAD_TIMESTAMP = "bad_timestamp"
NULL_VALUE = "null_value"
BAD_INGEST_TIME = "bad_ingest_time"

_TOKENS = "_tokens"
_INSTANT = "_instant"


def _once(df: DataFrame, expensive: Column) -> DataFrame:
    """Add ``expensive`` as a column that is computed exactly once per row.

    Callers filter parsed lines on their reject reason, and joins add inferred
    filters such as ``username IS NOT NULL``. The optimizer pushes filters
    below projections by inlining the projected expressions, which would run
    the regex split and the timestamp parse once in the filter and again in
    the projection. A one-element generator is a boundary filters on its
    output cannot cross, so the tokens and the parsed instant are computed a
    single time.
    """
    return df.select("*", F.inline(F.array(F.struct(expensive))))


def _edit_fields(tokens: Column) -> list[Column]:
    """The nine text columns from a token array; missing tokens give NULL."""
    edit_time = token(tokens, 4)
    date = edit_date(edit_time)
    clock = edit_clock(edit_time)
    return [
        token(tokens, 0).alias("revision"),
        token(tokens, 1).alias("artid"),
        token(tokens, 2).alias("revid"),
        token(tokens, 3).alias("arttitle"),
        F.concat(date, F.lit(" "), clock).alias("revtime"),
        date.alias("date"),
        clock.alias("time"),
        token(tokens, 5).alias("username"),
        token(tokens, 6).alias("userid"),
    ]


def parse_edit_lines(lines: DataFrame) -> DataFrame:
    """Parse every history line, keeping all of them.

    Input columns: ``src_file, byte_offset, value``. Output: the nine edit
    columns, ``rev_ts`` (the true instant, NULL when invalid), ``src_file``,
    ``byte_offset``, the raw ``value``, ``reason`` and any other input columns
    (such as a load number). ``reason`` is NULL for a valid line,
    ``field_count`` when the line (trailing whitespace removed) does not have
    exactly seven single-space separated tokens, else ``bad_timestamp`` when the
    edit time is not a real instant. The tag is never checked.
    """
    extra = [c for c in lines.columns if c not in ("src_file", "byte_offset", "value")]
    tokenized = _once(
        lines.select("src_file", "byte_offset", "value", *extra),
        split_tokens(strip_trailing(F.col("value"))).alias(_TOKENS),
    )
    tokens = F.col(_TOKENS)
    n_tokens = F.coalesce(F.size(tokens), F.lit(0))
    timed = _once(tokenized, edit_instant(token(tokens, 4)).alias(_INSTANT))
    rev_ts = F.col(_INSTANT)
    reason = F.when(n_tokens != HISTORY_TOKENS, F.lit(FIELD_COUNT)).when(
        rev_ts.isNull(), F.lit(BAD_TIMESTAMP)
    )
    return timed.select(
        *_edit_fields(tokens),
        F.when(n_tokens == HISTORY_TOKENS, rev_ts).alias("rev_ts"),
        "src_file",
        "byte_offset",
        "value",
        reason.alias("reason"),
        *extra,
    )


def normalize_edits(lines: DataFrame) -> DataFrame:
    """Split every raw history line into the nine edit columns, rejecting nothing.

    Trailing whitespace is removed before splitting on single spaces; a short
    line gives NULL for its missing tokens, extra tokens are ignored, and an
    empty line gives one empty token.
    """
    tokenized = lines.select(
        "src_file",
        "byte_offset",
        split_tokens(strip_trailing(F.col("value"))).alias(_TOKENS),
    )
    return tokenized.select(*_edit_fields(F.col(_TOKENS)), "src_file", "byte_offset")


def validate_edits(lines: DataFrame) -> DataFrame:
    """Valid history lines with their true edit instant ``rev_ts`` (repeated lines kept)."""
    return parse_edit_lines(lines).filter(F.col("reason").isNull()).select(*VALID_EDIT_COLUMNS)


def edit_rejects(lines: DataFrame) -> DataFrame:
    """History lines that cannot be typed, with the raw value and the reason."""
    return (
        parse_edit_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("src_file", "byte_offset", "value", "reason")
    )


def repair_edit_lines(rejects: DataFrame) -> DataFrame:
    """Valid edits from rejected lines that are complete and only badly written.

    Spaces, tabs and carriage returns around the line are ignored, and fields may
    be separated by several spaces. Further fields before the edit time belong to
    the title and are joined by ``_``. The edit time may hold a space for its ``T``
    and a colon in its offset. Article and revision ids must be digits. Lines that
    lack a field or have no real edit time are left out.
    """
    text = F.regexp_replace("value", r"^[ \t\r]+|[ \t\r]+\z", "")
    split = _once(rejects.select("src_file", "byte_offset", "value"), F.split(text, " +").alias(_TOKENS))
    tokens, n = F.col(_TOKENS), F.size(_TOKENS)
    clock = F.get(tokens, n - 3)
    spaced = ~F.contains(clock, F.lit("T"))
    written = F.when(spaced, F.concat(F.get(tokens, n - 4), F.lit("T"), clock)).otherwise(clock)
    written = F.regexp_replace(written, r"([+-][0-9]{2}):([0-9]{2})\z", "$1$2")
    title_fields = n - HISTORY_TOKENS + 1 - spaced.cast("int")
    title = F.array_join(F.slice(tokens, F.lit(4), F.greatest(title_fields, F.lit(0))), "_")
    fields = F.array(*(token(tokens, i) for i in range(3)), title, written, F.get(tokens, n - 2), F.get(tokens, n - 1))
    complete = (title_fields > 0) & token(tokens, 1).rlike(r"^[0-9]+\z") & token(tokens, 2).rlike(r"^[0-9]+\z")
    repaired = _once(split.filter(complete).select("src_file", "byte_offset", fields.alias(_TOKENS)),
                     edit_instant(token(tokens, 4)).alias("rev_ts"))
    return repaired.filter("rev_ts is not null").select(*_edit_fields(tokens), "rev_ts", "src_file", "byte_offset")


def parse_live_messages(messages: DataFrame) -> DataFrame:
    """Parse live messages, keeping all of them and tagging unusable ones.

    In ``value`` each newline with the whitespace around it becomes one space,
    trailing whitespace is removed and the text is split on single spaces. A
    message is usable when the value is present, has nine tokens and tokens 8
    and 9 form a valid ``yyyy-MM-dd HH:mm:ss``. ``reason`` is NULL for usable
    messages, else ``null_value``, ``field_count`` or ``bad_ingest_time``.
    """
    tokenized = _once(messages, split_tokens(live_text(F.col("value"))).alias(_TOKENS))
    tokens = F.col(_TOKENS)
    n_tokens = F.coalesce(F.size(tokens), F.lit(0))
    date_token, time_token = token(tokens, 7), token(tokens, 8)
    timed = _once(tokenized, ingest_instant(date_token, time_token).alias(_INSTANT))
    proc_ts = F.col(_INSTANT)
    rev_ts = F.when(n_tokens == LIVE_TOKENS, edit_instant(token(tokens, 4)))
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(n_tokens != LIVE_TOKENS, F.lit(FIELD_COUNT))
        .when(proc_ts.isNull(), F.lit(BAD_INGEST_TIME))
    )
    return timed.select(
        *_edit_fields(tokens),
        F.concat(date_token, F.lit(" "), time_token).alias("proc_time"),
        proc_ts.alias("proc_ts"),
        rev_ts.alias("rev_ts"),
        "arrival_ts",
        "partition_id",
        "msg_offset",
        "topic",
        "value",
        reason.alias("reason"),
    )


def distinct_messages(
    df: DataFrame, watermark_delay: str | None = None, watermark_column: str = "arrival_ts"
) -> DataFrame:
    """Keep one row per message ``(partition_id, msg_offset)``.

    Redelivered copies are equal in every column, so in a batch the rows (which
    must include the message id) are made distinct: a hash aggregate whose
    shuffle is keyed by the message id and therefore evenly spread whatever
    the skew of users or seconds. A stream remembers the ids it has seen, so the
    result is the same however late a message comes; the live monitor keeps them
    as ranges in its tables instead. Only with ``watermark_delay`` is a message
    forgotten, and one that trails the newest by more than the delay dropped.
    """
    missing = [c for c in MESSAGE_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"message id columns missing: {missing}")
    if df.isStreaming and watermark_delay is None:
        return df.dropDuplicates(MESSAGE_KEY)
    if df.isStreaming:
        return df.withWatermark(watermark_column, watermark_delay).dropDuplicatesWithinWatermark(
            MESSAGE_KEY
        )
    return df.distinct()


def usable_live_edits(
    messages: DataFrame,
    columns: list[str],
    topic: str = EDIT_TOPIC,
    watermark_delay: str | None = None,
    watermark_column: str = "arrival_ts",
) -> DataFrame:
    """Usable messages of one topic, each once, projected to ``columns``.

    ``columns`` may name any column of ``parse_live_messages``; the message id
    (and with a delay the watermark column) is kept for de-duplication. Ask
    only for the columns a query needs: the de-duplication shuffle carries
    exactly these.
    """
    for_delay = [watermark_column] if messages.isStreaming and watermark_delay else []
    keep = list(dict.fromkeys([*columns, *MESSAGE_KEY, *for_delay]))
    usable = (
        parse_live_messages(messages.filter(F.col("topic") == F.lit(topic)))
        .filter(F.col("reason").isNull())
        .select(*keep)
    )
    return distinct_messages(usable, watermark_delay, watermark_column).select(*columns)


def normalize_live_edits(
    messages: DataFrame, topic: str = EDIT_TOPIC, watermark_delay: str | None = None
) -> DataFrame:
    """Usable edits of one topic, each message once, with ingest second and arrival time.

    Works on a batch table of captured messages and on a stream alike. Unusable
    messages are dropped here; ``message_rejects`` quarantines them.
    """
    return usable_live_edits(messages, LIVE_EDIT_COLUMNS, topic, watermark_delay)


def message_rejects(
    messages: DataFrame, topic: str = EDIT_TOPIC, watermark_delay: str | None = None
) -> DataFrame:
    """Messages of one topic that cannot be used, each once, with the reason and raw value."""
    rejected = (
        parse_live_messages(messages.filter(F.col("topic") == F.lit(topic)))
        .filter(F.col("reason").isNotNull())
        .select("partition_id", "msg_offset", "value", "reason", "arrival_ts")
    )
    return distinct_messages(rejected, watermark_delay).drop("arrival_ts")

"""Reusable column expressions."""

from editpulse.functions.text import (
    EDIT_TIME_PATTERN,
    HISTORY_TOKENS,
    LIVE_TOKENS,
    SECOND_FORMAT,
    bucket_start,
    edit_clock,
    edit_date,
    edit_instant,
    ingest_instant,
    repair_newlines,
    split_tokens,
    strip_trailing,
    token,
    utc_instant_text,
    utc_second_text,
)

__all__ = [
    "EDIT_TIME_PATTERN",
    "HISTORY_TOKENS",
    "LIVE_TOKENS",
    "SECOND_FORMAT",
    "bucket_start",
    "edit_clock",
    "edit_date",
    "edit_instant",
    "ingest_instant",
    "repair_newlines",
    "split_tokens",
    "strip_trailing",
    "token",
    "utc_instant_text",
    "utc_second_text",
]

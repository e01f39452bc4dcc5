"""Readers for history text, count files and the live message log."""

from editpulse.sources.edit_log import (
    read_edit_log,
    read_edit_log_text,
    read_edit_log_updates,
)
from editpulse.sources.keyed_counts import (
    keyed_count_rejects,
    parse_keyed_counts,
    read_keyed_count_lines,
    read_keyed_counts,
)
from editpulse.sources.messages import (
    from_kafka_records,
    read_edit_stream,
    read_kafka_stream,
    read_message_stream,
    read_messages,
)

__all__ = [
    "from_kafka_records",
    "keyed_count_rejects",
    "parse_keyed_counts",
    "read_edit_log",
    "read_edit_log_text",
    "read_edit_log_updates",
    "read_edit_stream",
    "read_kafka_stream",
    "read_keyed_count_lines",
    "read_keyed_counts",
    "read_message_stream",
    "read_messages",
]

"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shardflow.functions.keys import (
    is_digits,
    sequence_key,
    shard_index,
)
from shardflow.functions.text import (
    csv_fields,
    message_id,
    message_id_sequence,
    message_id_shard,
    strict_utf8,
    strip_line_end,
)

__all__ = [
    "csv_fields",
    "is_digits",
    "message_id",
    "message_id_sequence",
    "message_id_shard",
    "sequence_key",
    "shard_index",
    "strict_utf8",
    "strip_line_end",
]

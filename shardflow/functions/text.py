"""Payload and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_utf8(c: Column | str) -> Column:
    """Decode bytes as strict UTF-8; null when any sequence is invalid.

    Overlong forms, surrogates and code points above U+10FFFF are invalid.
    A leading byte-order mark is kept as U+FEFF and nothing is normalised.
    """
    return F.try_validate_utf8(_col(c).cast("string"))


def strip_line_end(c: Column | str) -> Column:
    """Remove one trailing CR LF or LF."""
    return F.regexp_replace(_col(c), r"\r?\n\z", "")


def json_document(c: Column | str) -> Column:
    """The one JSON value that a text holds, as a VARIANT; null when anything else stands in it.

    The parser stops after the first value, so the text is put into a list
    before a closing mark, which must come second and last.  A text may bring that mark
    itself, but not two different ones in the same place.  An object that repeats a key is no valid value.
    """
    text = _col(c)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of text"]')))
    alone = (F.try_variant_get(listed, "$[1]", "string") == "end of text") & F.try_variant_get(listed, "$[2]", "variant").isNull()
    other = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"no more text"]')))
    closes = text.contains("]")  # only such a text can bring a mark, so that few are parsed twice
    return F.when(alone & (~closes | (F.try_variant_get(other, "$[1]", "string") == "no more text")), F.try_variant_get(listed, "$[0]", "variant"))


def csv_fields(c: Column | str) -> Column:
    """Split a CSV line on commas outside double quotes; quotes are removed.

    Returns an array of field strings.  A quote that is never closed holds the
    rest of the line.  The work is linear in the length of the line.
    """
    # Byte 1 marks a separator; where the text itself holds bytes 1 or 2, they are written as two characters meanwhile.
    text = F.replace(F.replace(_col(c), F.lit("\x02"), F.lit("\x02b")), F.lit("\x01"), F.lit("\x02a"))
    parts = F.split(text, '"', -1)  # every second part stands inside quotes
    marked = F.transform(parts, lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\x01")).otherwise(p))
    fields = F.split(F.array_join(marked, ""), "\x01", -1)
    return F.transform(fields, lambda f: F.replace(F.replace(f, F.lit("\x02a"), F.lit("\x01")), F.lit("\x02b"), F.lit("\x02")))


def message_id(shard: Column | str, sequence: Column | str) -> Column:
    """The identity of a record as ``shardId:sequenceNumber``."""
    return F.concat(_col(shard), F.lit(":"), _col(sequence))


def message_id_shard(mid: Column | str) -> Column:
    """Text before the last colon of a message id."""
    m = _col(mid)
    return F.regexp_extract(m, "(?s)^(.*):[^:]*$", 1)


def message_id_sequence(mid: Column | str) -> Column:
    """Text after the last colon of a message id."""
    m = _col(mid)
    return F.regexp_extract(m, "(?s):([^:]*)$", 1)

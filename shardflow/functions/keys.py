"""Order keys for shard ids and sequence numbers.

Sequence numbers are decimal strings that must be compared as unbounded
integers: they can be longer than any Spark numeric type (56 digits on some
streams), and plain text order is wrong when lengths differ.  The sort key
used everywhere is the number without leading zeros, prefixed by its digit
count padded to three digits: ``"0125"`` becomes ``"003125"``.  Text order
of the key equals numeric order for numbers of up to 999 digits, so the key
can be compared, min/max-aggregated, sorted and stored (Parquet statistics
then give each file's range).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: Column | str) -> Column:
    """True when the string is non-empty and all ASCII digits."""
    return _col(c).rlike(r"^[0-9]+\z")


def sequence_key(c: Column | str) -> Column:
    """Numeric-order sort key of a decimal string (see module docstring).

    Null stays null.  A string that is not all digits still gets a key, but
    callers compare keys only for validated numbers.
    """
    stripped = F.ltrim(_col(c), F.lit("0"))
    counted = F.concat(F.lpad(F.length(stripped).cast("string"), 3, "0"), stripped)
    return F.when(stripped == "", "0010").otherwise(counted)


def shard_index(c: Column | str) -> Column:
    """The integer after the first '-' of a shard id; null if there is none."""
    digits = F.regexp_extract(_col(c), "^[^-]*-([0-9]+)", 1)
    return F.when(digits == "", F.lit(None).cast("int")).otherwise(digits.try_cast("int"))

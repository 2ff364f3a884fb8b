"""Battle time text.

The game API writes battle times as compact ISO 8601 UTC text,
``yyyyMMdd'T'HHmmss.SSS'Z'``; some collectors wrote the extended form
``yyyy-MM-dd'T'HH:mm:ss'Z'``.  Both are read as UTC wall time and kept as
TIMESTAMP_NTZ, so the result never depends on the session time zone.  Text that
matches neither form, or names a time that does not exist (Feb 30, 24:00), is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_PATTERN = r"^[0-9]{8}T[0-9]{6}\.[0-9]{3}Z$"
EXTENDED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _compact_as_ntz(t: Column) -> Column:
    text = F.concat(
        F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"), F.substring(t, 7, 2),
        F.lit(" "), F.substring(t, 10, 2), F.lit(":"), F.substring(t, 12, 2), F.lit(":"),
        F.substring(t, 14, 6),
    )
    return text.try_cast("timestamp_ntz")


def _extended_as_ntz(t: Column) -> Column:
    text = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8))
    return text.try_cast("timestamp_ntz")


def compact_time(text) -> Column:
    t = _col(text)
    return F.when(t.rlike(COMPACT_PATTERN), _compact_as_ntz(t))


def extended_time(text) -> Column:
    t = _col(text)
    return F.when(t.rlike(EXTENDED_PATTERN), _extended_as_ntz(t))


def parse_battle_time(text) -> Column:
    """TIMESTAMP_NTZ from either accepted form, else null."""
    return F.coalesce(compact_time(text), extended_time(text))


def time_form(text) -> Column:
    """'compact', 'extended' or 'bad' for a battle time text."""
    return (
        F.when(compact_time(text).isNotNull(), F.lit("compact"))
        .when(extended_time(text).isNotNull(), F.lit("extended"))
        .otherwise(F.lit("bad"))
    )

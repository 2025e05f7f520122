"""ISO-8601 text to instants, without a hand-written parser.

A shape check comes first, because Spark's lenient timestamp reader accepts a
bare year or a bare time of day. The calendar check (no 30 February, no hour
25, offsets within range) is then left to Spark's own reader. Text without an
offset is read as UTC whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, an optional fraction, an optional Z or +HH:MM / -HH:MM.
STRICT_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
# The same, but any number of fraction digits (stored alert text); digits past
# the microsecond are cut before reading.
LENIENT_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def _read(text: Column, shape: str) -> Column:
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    with_zone = F.regexp_replace(with_zone, r"(\.\d{6})\d+", "$1")
    return F.when(text.rlike(shape), F.try_to_timestamp(with_zone))


def iso_instant(text: Column | str) -> Column:
    """Instant named by ISO-8601 text, or null when the text is no valid date-time."""
    text = F.col(text) if isinstance(text, str) else text
    return _read(text, LENIENT_ISO)


def strict_event_time(text: Column | str) -> Column:
    """Event time of a transaction record: strict ISO-8601 with at most six
    fraction digits, cut down to whole milliseconds."""
    text = F.col(text) if isinstance(text, str) else text
    return to_millis(_read(text, STRICT_ISO))


def to_millis(ts: Column) -> Column:
    """Cut an instant down to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 text in UTC with the offset written +00:00 and a fraction only
    when it is not zero. Needs the session zone to be UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(whole, frac, F.lit("+00:00")))

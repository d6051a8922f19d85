"""UTC calendar parts of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_parts(ts: Column) -> list[Column]:
    """``year``, ``month``, ``day`` (ints) of the UTC date of ``ts``."""
    day = utc_date(ts)
    return [F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")]


def parse_utc_text(text: Column) -> Column:
    """Timestamp of ISO-8601 text without a zone, read as UTC; null when unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]Z"))


def utc_text(ts: Column) -> Column:
    """The text that :func:`parse_utc_text` reads, to the microsecond, whatever the session's time zone is."""
    local = F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")

"""Timestamp values from JSON and text: instants and epoch seconds.

Accepted text is ISO-8601 date and time separated by 'T' or a space, with 'Z',
a +hh:mm/-hh:mm offset, or no zone (read as UTC). A JSON number is epoch
seconds with its fraction kept. Everything else is null. The rules do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2})?)(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


def parse_iso_text(text: Column) -> Column:
    """Instant of ISO-8601 text, or null. Fractions beyond microseconds are truncated."""
    t = F.regexp_extract(F.trim(text), ISO_PATTERN, 0)  # empty when it does not match
    has_seconds, has_zone = F.substring(t, 17, 1) == ":", t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    normal = F.concat(
        F.substring(t, 1, 10), F.lit("T"), F.substring(t, 12, 5), F.when(has_seconds, F.lit("")).otherwise(F.lit(":00")),
        F.substring(t, 17, 50), F.when(has_zone, F.lit("")).otherwise(F.lit("Z")),
    )
    return F.when(t != "", normal.try_cast("timestamp"))


def epoch_number_to_ts(seconds: Column) -> Column:
    """Instant from epoch seconds given as a decimal number, fractions kept (microseconds).

    Null only where a timestamp cannot hold the instant.
    """
    micros = F.floor(seconds.try_cast("decimal(24,6)") * F.lit(1_000_000))
    return F.timestamp_micros(micros.try_cast("long"))


def epoch_seconds(ts: Column) -> Column:
    """Floor of the instant in whole seconds since 1970-01-01 UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of the instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))

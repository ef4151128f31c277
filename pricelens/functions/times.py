"""Epoch and event-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of Spark's timestamp type, in seconds and milliseconds since 1970.
_MIN_SECONDS = -62135596800   # 0001-01-01T00:00:00Z
_MAX_SECONDS = 253402300799   # 9999-12-31T23:59:59Z


def epoch_to_timestamp(epoch: Column, unit: str = "s") -> Column:
    """Epoch number to a UTC timestamp; ``unit`` is 's' (default) or 'ms'.

    Out-of-range values give null instead of failing the query.
    """
    if unit == "s":
        ok = epoch.between(_MIN_SECONDS, _MAX_SECONDS)
        return F.when(ok, F.timestamp_seconds(epoch))
    if unit == "ms":
        ok = epoch.between(_MIN_SECONDS * 1000, _MAX_SECONDS * 1000)
        return F.when(ok, F.timestamp_millis(epoch))
    raise ValueError(f"unknown epoch unit {unit!r}")


def parse_iso_seconds(text: Column) -> Column:
    """Zoneless ISO-8601 text read as UTC, floored to epoch seconds.

    Accepts 'YYYY-MM-DD' then 'T' or one space, then 'HH:MM:SS' with an
    optional fraction. Null, empty, 'nan' and impossible dates give null.
    """
    shape = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$")
    normal = F.regexp_replace(text, " ", "T")
    ts = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"))
    return F.when(shape, F.unix_seconds(ts))

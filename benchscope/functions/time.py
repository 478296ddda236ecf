"""UTC time buckets that do not depend on the session time zone.

``date_trunc``, ``to_date`` and ``hour`` follow ``spark.sql.session.timeZone``;
the report buckets are defined in UTC, so they are computed on epoch
microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
          "day": 86_400_000_000}


def utc_trunc(ts: Column, unit: str) -> Column:
    """``ts`` truncated to the start of its UTC second, minute, hour or day."""
    width = F.lit(MICROS[unit])
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width).cast("bigint") * width)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS["day"])).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of the UTC day, 0..23."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS["hour"])), F.lit(24)).cast("int")

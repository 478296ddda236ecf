"""Unit conversions.  Means are taken over exact integer sums, then divided once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MIB = 1048576


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (NULL if either is NULL)."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_ms(micros: Column) -> Column:
    """Microseconds (or a mean of them) to milliseconds."""
    return micros / F.lit(1000.0)


def to_mib(nbytes: Column) -> Column:
    """Bytes to MiB."""
    return nbytes / F.lit(float(BYTES_PER_MIB))


def to_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` with the integer product taken first."""
    return (F.lit(100) * part) / whole

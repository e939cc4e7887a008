"""Time formatting and parsing on timestamp columns (session time zone UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a date, 'T' or a single space, a time to whole
# seconds, an optional fraction and an optional 'Z' or numeric offset.
ISO_DATE_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
                 r"(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z")


def iso_instant(ts: Column) -> Column:
    """UTC ISO-8601 text as an ``Instant`` prints it.

    The fraction is left out on whole seconds and printed with three digits
    on whole milliseconds, six otherwise: ``2026-03-02T00:00:16.396Z``.
    """
    micros = F.unix_micros(ts)
    frac = F.pmod(micros, F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return (F.when(ts.isNull(), F.lit(None).cast("string"))
            .when(frac == 0, F.concat(base, F.lit("Z")))
            .when(frac % 1000 == 0,
                  F.concat(base, F.lit("."), F.lpad((frac / 1000).cast("int").cast("string"), 3, "0"), F.lit("Z")))
            .otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit("Z"))))


def parse_iso(text: Column) -> Column:
    """Timestamp of ISO-8601 text (see ``ISO_DATE_TIME``); NULL for anything else.

    Text without an offset is read as UTC. Fractions beyond microseconds are
    truncated.
    """
    return F.when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microsecond exact."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

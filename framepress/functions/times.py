"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+00:00' in UTC, fractions of a second truncated; text order is time order."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    sod = F.pmod(secs, F.lit(86_400))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86_400)).cast("int"))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(
        ts.isNotNull(),
        F.concat(
            day.cast("string"),
            F.lit("T"),
            two(F.floor(sod / 3600)),
            F.lit(":"),
            two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
            F.lit(":"),
            two(F.pmod(sod, F.lit(60))),
            F.lit("+00:00"),
        ),
    )


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def utc_timestamp(text: str) -> Column:
    """A literal instant from ISO text read as UTC, whatever the session zone."""
    return F.to_timestamp(F.lit(text.replace("Z", "+00:00")), "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")

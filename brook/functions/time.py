"""Time helpers that do not depend on the session time zone.

All buckets are aligned to the Unix epoch and computed from epoch
microseconds, so an hour or a day is a UTC hour or day whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(col: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity."""
    d = F.lit(divisor).cast("long")
    return ((col - F.pmod(col, d)) / d).cast("long")


def epoch_ms_to_ts(col) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(col)


def bucket_start(ts, size_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_us`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us).cast("long")))


def utc_hour_start(ts) -> Column:
    return bucket_start(ts, MICROS_PER_HOUR)


def utc_day(ts) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def _pad(col: Column, width: int) -> Column:
    return F.lpad(col.cast("string"), width, "0")


def utc_text(ts, fraction_digits: int = 6) -> Column:
    """Render ``ts`` as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` in UTC."""
    us = F.unix_micros(ts)
    day = floor_div(us, MICROS_PER_DAY)
    rem = us - day * F.lit(MICROS_PER_DAY)
    hh = floor_div(rem, MICROS_PER_HOUR)
    mm = floor_div(rem - hh * F.lit(MICROS_PER_HOUR), 60 * MICROS_PER_SECOND)
    ss = floor_div(rem - hh * F.lit(MICROS_PER_HOUR) - mm * F.lit(60 * MICROS_PER_SECOND),
                   MICROS_PER_SECOND)
    frac = F.pmod(rem, F.lit(MICROS_PER_SECOND).cast("long"))
    parts = [F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"), F.lit(" "),
             _pad(hh, 2), F.lit(":"), _pad(mm, 2), F.lit(":"), _pad(ss, 2)]
    if fraction_digits:
        parts += [F.lit("."), F.substring(_pad(frac, 6), 1, fraction_digits)]
    return F.when(us.isNotNull(), F.concat(*parts))


def utc_hour_label(ts) -> Column:
    """Hour bucket name ``yyyy-MM-dd--HH`` of ``ts`` in UTC."""
    return F.concat(F.substring(utc_text(ts, 0), 1, 10), F.lit("--"),
                    F.substring(utc_text(ts, 0), 12, 2))



def parse_utc_seconds(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, null when the text has another shape
    or names no real time (such as 30 February or hour 24).

    Once the shape is checked, the fields are cut by position and assembled
    with ``try_make_timestamp`` in UTC, which is several times cheaper per
    row than a pattern-based parser.
    """
    t = F.col(text) if isinstance(text, str) else text

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    made = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                part(18, 2), F.lit("UTC"))
    shaped = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    # second 60 would roll over to the next minute instead of failing
    return F.when(shaped & (part(18, 2) < 60), made)

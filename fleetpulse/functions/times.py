"""Timestamp parsing and differences.

All timestamps are naive wall-clock values (``timestamp_ntz``). Parsing goes
straight from matched digit groups to that type, so no session time zone or
daylight-saving rule can shift a value, and a malformed or impossible date
gives null instead of failing the job. Differences are
computed from calendar days and time of day for the same reason (a
``timestamp_diff`` on naive values goes through the session time zone).
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture time of an envelope: exactly yyyyMMddHHmmss.
CAPTURE_PATTERN = r"^\d{14}$"

# GPS time of a transmission: d-M-yyyy H:m:s, zero padding optional.
GPS_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}:\d{1,2}:\d{1,2})$"

_EPOCH_DATE = "1970-01-01"


def _make(valid: Column, year, month, day, hour, minute, second) -> Column:
    parts = [p.try_cast("int") for p in (year, month, day, hour, minute, second)]
    stamp = F.try_make_timestamp_ntz(*parts)
    # make_timestamp rolls second 60 over to the next minute; reject it.
    return F.when(valid & (parts[5] < 60), stamp)


def parse_capture_time(text: Column) -> Column:
    """``yyyyMMddHHmmss`` text to timestamp_ntz, null when invalid."""
    parts = [F.substring(text, pos, n) for pos, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    return _make(text.rlike(CAPTURE_PATTERN), *parts)


def parse_gps_time(text: Column) -> Column:
    """``d-M-yyyy H:m:s`` text to timestamp_ntz, null when invalid."""
    year_first = F.regexp_replace(text, GPS_PATTERN, "$3-$2-$1 $4")
    return F.when(text.rlike(GPS_PATTERN), year_first.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a naive timestamp, exact (bigint)."""
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DATE).cast("date")).cast("bigint")
    minutes = days * F.lit(1440) + F.hour(ts) * F.lit(60) + F.minute(ts)
    second_micros = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    return minutes * F.lit(60_000_000) + second_micros


def micros_between(start: Column, end: Column) -> Column:
    """(end - start) in microseconds, exact."""
    return epoch_micros(end) - epoch_micros(start)


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes as a double."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in whole minutes, truncated toward zero."""
    return _div(micros_between(start, end), 60_000_000)


def _div(value: Column, by: int) -> Column:
    # Integral division truncating toward zero.
    return F.when(value >= 0, F.floor(value / F.lit(by))).otherwise(-F.floor(-value / F.lit(by))).cast("bigint")


def epoch_hour(ts: Column) -> Column:
    """Whole hours since 1970-01-01 of a naive timestamp (floor)."""
    return F.floor(epoch_micros(ts) / F.lit(3_600_000_000)).cast("bigint")


def hours_ago(ts: Column | str, hours: float) -> Column:
    """``ts`` minus a number of hours (naive arithmetic, no time zone)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))


def naive_literal(value: datetime) -> Column:
    """A naive timestamp literal; ``F.lit`` would send it through the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

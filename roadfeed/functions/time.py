"""Time expressions that do not depend on the session time zone.

All flooring and day/hour bucketing is integer arithmetic on epoch seconds,
and text rendering is assembled from the UTC date and second of day, so
results are the same whatever ``spark.sql.session.timeZone`` the caller runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "Mon, 19 Oct 2026 14:35:42 GMT": the weekday is skipped, the zone must be GMT or UTC.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
HTTP_DATE_PATTERN = r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) (?:GMT|UTC)$"


def epoch_floor(seconds: Column, step: int) -> Column:
    return seconds - F.pmod(seconds, F.lit(step))


def utc_floor(ts: Column, step_seconds: int) -> Column:
    """Timestamp floored to a multiple of ``step_seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(epoch_floor(F.unix_seconds(ts), step_seconds))


def utc_minute(ts: Column) -> Column:
    return utc_floor(ts, 60)


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of the instant in UTC, without offset."""
    s = F.unix_seconds(ts)
    day = F.floor(s / F.lit(86400))
    sod = s - day * F.lit(86400)
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d",
            F.date_from_unix_date(day.cast("int")).cast("string"),
            F.floor(sod / 3600),
            F.floor(F.pmod(sod, F.lit(3600)) / 60),
            F.pmod(sod, F.lit(60)),
        ),
    )


def wall_clock(ts: Column, zone: Column | str) -> Column:
    """Timestamp whose UTC rendering is the wall-clock time of ``ts`` in ``zone``."""
    return F.from_utc_timestamp(ts, zone if isinstance(zone, Column) else F.lit(zone))


def http_date(text: Column) -> Column:
    """Parse an HTTP ``Date`` header in UTC; NULL for any other form or an impossible date."""
    body = F.regexp_extract(text, HTTP_DATE_PATTERN, 1)
    return F.when(
        body != F.lit(""),
        F.try_to_timestamp(F.concat(body, F.lit(" +0000")), F.lit("dd MMM yyyy HH:mm:ss Z")),
    )


def http_date_minute(text: Column) -> Column:
    """Snapshot minute named by a response ``Date`` header (floored to 1 minute)."""
    return utc_minute(http_date(text))


def epoch_timestamp(seconds: Column) -> Column:
    """Timestamp of whole epoch seconds; NULL outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))


def epoch_minute(seconds: Column) -> Column:
    return epoch_timestamp(epoch_floor(seconds, 60))


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")

"""Time expressions.

Feeds carry epoch numbers and several text formats.  Results that are named
"UTC" are computed through ``convert_timezone`` so they do not depend on the
session time zone; jobs should still run with ``spark.sql.session.timeZone``
set to UTC so that displayed timestamps read as UTC.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats of the feeds.
SCHEDULE_DATE = "MM/dd/yyyy"  # date token of "01/15/2021 12:00:00 AM"
LONG_DATE = "MMM d, yyyy"  # roster page birth dates such as "FEB 28, 1999"
ISO_DATE = "yyyy-MM-dd"
SNAPSHOT_ID = "yyyyMMddHHmmss"  # salary snapshot and report names
CLOCK_12H = "hh:mm"

# The business day of the boards is the calendar day at a fixed UTC-5.
BUSINESS_ZONE = "-05:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(c))


def utc_format(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp as wall-clock text in UTC."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), _col(ts)), pattern)


def business_date(ts: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date of a timestamp at ``zone``."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), _col(ts)))


def business_time(day: Column | str, time: timedelta, zone: str = BUSINESS_ZONE) -> Column:
    """Timestamp of a time of day on a calendar date at ``zone``."""
    midnight = F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(day).cast("timestamp_ntz"))
    micros = F.unix_micros(F.to_timestamp_ltz(F.concat(midnight.cast("string"), F.lit("Z"))))
    return F.timestamp_micros(micros + F.lit(time // timedelta(microseconds=1)))


def parse_date_token(c: Column | str, pattern: str = SCHEDULE_DATE) -> Column:
    """Date from the first space-separated token; NULL when it does not parse."""
    return F.try_to_date(F.substring_index(_col(c), " ", 1), pattern)


def parse_long_date(c: Column | str, pattern: str = LONG_DATE, out: str = ISO_DATE) -> Column:
    """Re-format a text date such as ``FEB 28, 1999`` as ``1999-02-28``; NULL if unparseable."""
    return F.date_format(F.try_to_date(_col(c), pattern), out)


def parse_snapshot_id(c: Column | str) -> Column:
    """Snapshot names (``yyyyMMddHHmmss``) as timestamps; NULL when malformed."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(text, F.lit(SNAPSHOT_ID)))


def age_days(ts: Column | str, as_of: Column | str) -> Column:
    """Elapsed fractional days from ``ts`` to ``as_of``."""
    micros = F.unix_micros(_col(as_of)) - F.unix_micros(_col(ts))
    return micros / F.lit(86_400_000_000.0)

"""Date parsing, formatting and epoch conversions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.text import matches_fully

_MILLIS_PER_DAY = 86_400_000
_MICROS_PER_HOUR = 3_600_000_000

# Inclusive epoch millisecond bounds for years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null for invalid dates and other formats."""
    return F.when(
        matches_fully(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD or YYYYMMDD string after trimming spaces, returning null if it is invalid."""
    iso_text = F.regexp_replace(
        F.trim(text), r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"
    )
    return parse_iso_date(iso_text)


def compact_date(date_col: str) -> Column:
    """Format a date column as YYYYMMDD, the format used in dated folder names."""
    return F.replace(F.col(date_col).cast("string"), F.lit("-"))


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour. ``date_trunc`` would differ in time zones with half-hour offsets."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside years 1 to 9999."""
    return F.timestamp_millis(F.when(millis.between(*_EPOCH_MILLIS_RANGE), millis))


def epoch_millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, returning null outside years 1 to 9999."""
    epoch_days = F.floor(
        F.when(millis.between(*_EPOCH_MILLIS_RANGE), millis) / _MILLIS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))

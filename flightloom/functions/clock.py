"""UTC date and hour expressions, computed from epoch seconds to be independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The years 1 to 9999 in epoch seconds.
_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def floor_to(value: Column, step: int) -> Column:
    """Round the integer `value` down to the nearest multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null for out-of-range values instead of overflowing."""
    return F.timestamp_seconds(
        F.when(epoch_seconds.between(*_VALID_EPOCH_RANGE), epoch_seconds)
    )


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    """Extract the UTC hour from epoch seconds as a zero-padded, two-digit string."""
    return F.lpad(
        F.floor(F.pmod(epoch_seconds, F.lit(DAY)) / HOUR).cast("string"), 2, "0"
    )


def ingestion_day() -> Column:
    """Return `ingestion_date` as a date, whether it is stored as a string or a date."""
    return F.col("ingestion_date").cast("date")


def processing_timestamp(as_of: datetime | None) -> Column:
    """Return the start time of the query or micro-batch, or `as_of` if given, for reproducible results."""
    return F.current_timestamp() if as_of is None else F.lit(as_of)

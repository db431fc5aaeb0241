"""Day-first time stamps, as in `UserData_01062024_000000.csv`, and whole hours.

Stamps do not sort by time, so always order by the parsed instant. Everything here is in UTC,
whatever the session's time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_PYTHON_FORMAT = "%d%m%Y_%H%M%S"
_SPARK_FORMAT = "ddMMyyyy_HHmmss"
_EXTENSION_LENGTH = 4
_MICROS_PER_HOUR = 3_600_000_000

# Matches the timestamp format, excluding the invalid year 0000.
STAMP_PATTERN = r"[0-9]{4}(?!0000)[0-9]{4}_[0-9]{6}"


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be in UTC already."""
    return (
        instant.replace(tzinfo=UTC)
        if instant.tzinfo is None
        else instant.astimezone(UTC)
    )


def format_timestamp(instant: datetime) -> str:
    return as_utc(instant).strftime(_PYTHON_FORMAT)


def instant_of(stamp: str) -> datetime:
    return as_utc(datetime.strptime(stamp, _PYTHON_FORMAT))


def stamp_time(stamp: Column) -> Column:
    """Parse a timestamp string, returning null if it is invalid."""
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit(_SPARK_FORMAT + "X"))


def without_extension(name: Column) -> Column:
    """Strip the last four characters, such as `.zip`, from a file name; shorter names become ''."""
    return F.left(name, F.length(name) - _EXTENSION_LENGTH)


def hour_start(instant: Column, hours_later: int = 0) -> Column:
    """Truncate a timestamp to the hour, then add `hours_later` hours."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros
        - F.pmod(micros, F.lit(_MICROS_PER_HOUR))
        + hours_later * _MICROS_PER_HOUR
    )

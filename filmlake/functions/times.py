"""UTC date arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.parsing import column, parse_unsigned

SECONDS_PER_DAY = 86_400


def parse_epoch_seconds(text: Column | str) -> Column:
    """Parse 1 to 10 digits as epoch seconds. Millisecond timestamps and date strings return null."""
    return parse_unsigned(text, longest=10, kind="bigint")


def utc_day(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(column(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(epoch_seconds: Column | str) -> Column:
    """Truncate epoch seconds to the Monday that starts the UTC week."""
    return F.trunc(utc_day(epoch_seconds), "week")


def utc_month(epoch_seconds: Column | str) -> Column:
    """Truncate epoch seconds to the first day of the UTC month."""
    return F.trunc(utc_day(epoch_seconds), "month")

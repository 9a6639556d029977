"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_from_unix_date, expr, year

SECONDS_PER_DAY = 86_400
# The last second of the year 9999.
MAX_EPOCH_SECOND = 253_402_300_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_timestamp(seconds: str) -> Column:
    """Convert a column of integer epoch seconds to TIMESTAMP_NTZ."""
    return expr(f"timestampadd(SECOND, {seconds}, {_EPOCH})")


def precise_utc_timestamp(seconds: str) -> Column:
    """Convert a column of fractional epoch seconds to TIMESTAMP_NTZ, rounded to the nearest microsecond."""
    micros = f"floor({seconds}) * 1000000 + CAST(rint(({seconds} - floor({seconds})) * 1e6) AS BIGINT)"
    return expr(f"timestampadd(MICROSECOND, {micros}, {_EPOCH})")


def ceil_epoch_second(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch seconds, rounding up."""
    return expr(f"CAST(ceil(CAST({timestamp} - {_EPOCH} AS DECIMAL(20, 6))) AS BIGINT)")


def epoch_day(seconds: str) -> Column:
    """Convert a column of epoch seconds to days since 1970-01-01 in UTC."""
    return expr(f"CAST(floor({seconds} / {SECONDS_PER_DAY}) AS INT)")


def utc_date(seconds: str) -> Column:
    """Convert a column of epoch seconds to a UTC date."""
    return date_from_unix_date(epoch_day(seconds))


def utc_year(seconds: str) -> Column:
    """Extract the UTC year from a column of epoch seconds."""
    return year(utc_date(seconds))


def epoch_month(seconds: str) -> Column:
    """Convert a column of epoch seconds to months since January 1970 in UTC."""
    date = utc_date(seconds)
    return (year(date) - 1970) * 12 + F.month(date) - 1


def month_start(month: Column | str) -> Column:
    """Return the first day of the given :func:`epoch_month`."""
    return add_months(expr("DATE '1970-01-01'"), month)

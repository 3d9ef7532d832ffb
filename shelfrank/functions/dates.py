"""Date expressions evaluated in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 24 * 3600 * 1_000_000


def period_index(timestamp: Column | str, length_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    length = F.lit(length_micros)
    return F.call_function("div", micros - F.pmod(micros, length), length)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY_MICROS).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month formatted as 'yyyy-MM'."""
    return F.date_format(utc_date(timestamp).cast("timestamp_ntz"), "yyyy-MM")

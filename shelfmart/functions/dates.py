"""Date expressions for timezone-naive timestamps, independent of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions import ColumnOrName, as_column

# Date dimension member and key for events that have not occurred yet.
SENTINEL_DATE = date(1900, 1, 1)
SENTINEL_KEY = 19000101


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_literal(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def to_day(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def day_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(to_day(end), to_day(start))


def date_or_sentinel(moment: ColumnOrName) -> Column:
    return F.coalesce(to_day(moment), date_literal(SENTINEL_DATE))


def date_key(moment: ColumnOrName) -> Column:
    """Return the yyyyMMdd integer date key, or `SENTINEL_KEY` for null."""
    day = to_day(moment)
    key = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.coalesce(key, F.lit(SENTINEL_KEY))


def key_to_date(key: str) -> Column:
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def to_epoch_seconds(moment: ColumnOrName) -> Column:
    """Return wall-clock seconds since 1970-01-01, dropping fractional seconds."""
    days = F.unix_date(to_day(moment)).cast("bigint")
    return (
        days * 86400 + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)
    )


def format_timestamp(moment: ColumnOrName) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss. `date_format` would shift times that fall in a DST gap."""
    return F.substring_index(as_column(moment).cast("string"), ".", 1)

"""Date dimension generation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import SENTINEL_DATE, date_key, date_literal
from shelfmart.functions.text import label
from shelfmart.operators.joins import lookup

DATE_COLUMN = "calendar_date"

_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_SUNDAY, _SATURDAY = 1, 7


def days_between(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return every date from `start_date` to `end_date` inclusive, plus the sentinel date."""
    date_range = F.sequence(date_literal(start_date), date_literal(end_date))
    return _with_sentinel(spark.range(1, numPartitions=1), date_range)


def days_covering(df: DataFrame, column: str) -> DataFrame:
    """Return every date in the calendar years spanned by `column`, plus the sentinel date."""
    year_bounds = df.agg(
        F.year(F.min(column)).alias("first"), F.year(F.max(column)).alias("last")
    )
    date_range = F.expr("sequence(make_date(first, 1, 1), make_date(last, 12, 31))")
    return _with_sentinel(year_bounds, date_range)


def _with_sentinel(single_row_df: DataFrame, days: Column) -> DataFrame:
    sentinel = F.array(date_literal(SENTINEL_DATE))
    return single_row_df.select(
        F.explode(F.array_union(sentinel, F.coalesce(days, sentinel))).alias(
            DATE_COLUMN
        )
    )


def _week_of_period(date_col: Column, period: str) -> Column:
    """Return the week number within the period. Weeks start on Sunday; week 1 contains day 1."""
    start = F.trunc(date_col, period)
    return (
        F.floor((F.datediff(date_col, start) + F.dayofweek(start) - 1) / 7) + 1
    ).cast("int")


def build_date_dimension(
    days: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Derive the date dimension attributes for each `calendar_date`.

    If provided, `holidays` must have `calendar_date` and `holiday_name` columns.
    """
    if holidays is None:
        null_name = F.lit(None).cast("string")
        days = days.withColumns({"is_holiday": F.lit(False), "holiday_name": null_name})
    else:
        holiday_names = holidays.groupBy(DATE_COLUMN).agg(
            F.min("holiday_name").alias("holiday_name")
        )
        days = lookup(days, holiday_names, DATE_COLUMN, found="is_holiday")

    date_col = F.col(DATE_COLUMN)
    day_of_month = F.dayofmonth(date_col)
    suffix = F.coalesce(label(day_of_month, _ORDINAL_SUFFIXES), F.lit("th"))
    return days.select(
        date_key(date_col).alias("date_sk"),
        date_col,
        day_of_month.alias("day_of_month"),
        F.concat(day_of_month.cast("string"), suffix).alias("day_suffix"),
        F.dayofweek(date_col).alias("day_of_week"),
        F.date_format(date_col, "EEEE").alias("day_name"),
        F.ceil(day_of_month / 7).cast("int").alias("dow_in_month"),
        F.dayofyear(date_col).alias("day_of_year"),
        _week_of_period(date_col, "year").alias("week_of_year"),
        _week_of_period(date_col, "month").alias("week_of_month"),
        F.month(date_col).alias("month_number"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        F.quarter(date_col).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(date_col).cast("string")).alias("quarter_name"),
        F.year(date_col).alias("year_number"),
        F.date_format(date_col, "MM/dd/yyyy").alias("standard_date"),
        F.dayofweek(date_col).isin(_SUNDAY, _SATURDAY).alias("is_weekend"),
        "is_holiday",
        "holiday_name",
    )

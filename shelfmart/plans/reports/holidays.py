"""Sales and order activity on holidays, weekends and working days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.amounts import sum_amount
from shelfmart.functions.text import label
from shelfmart.operators.calendar import DATE_COLUMN, days_between
from shelfmart.plans.mart.refresh import Refresh
from shelfmart.plans.mart.tables import (
    CALENDAR_END,
    CALENDAR_START,
    DIM_DATE,
    FACT_ORDER_HISTORY,
    FACT_ORDERS,
)
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.warehouse import Warehouse

# Shop holidays that fall on the same date every year, keyed by MM-dd.
_FIXED_HOLIDAYS = {
    "01-01": "New Year",
    "05-01": "May Day",
    "12-25": "Winter Feast",
    "12-26": "Winter Feast",
}


def build_shop_holidays(spark: SparkSession) -> DataFrame:
    """Return `calendar_date` and `holiday_name` for fixed holidays and November's fourth Friday."""
    month_day = F.date_format(DATE_COLUMN, "MM-dd")
    is_book_friday = month_day.between("11-22", "11-28") & (
        F.dayname(DATE_COLUMN) == "Fri"
    )
    holiday_name = F.when(is_book_friday, "Book Friday").otherwise(
        label(month_day, _FIXED_HOLIDAYS)
    )
    dates = days_between(spark, CALENDAR_START, CALENDAR_END).where(
        F.col(DATE_COLUMN) >= CALENDAR_START
    )
    return dates.withColumn("holiday_name", holiday_name).dropna()


def summarize_trade_by_day_type(mart: Warehouse) -> DataFrame:
    """Aggregate day counts, sales, and received and delivered orders by year, weekend and holiday.

    Undelivered orders are counted under the sentinel year, 1900.
    """
    daily_sales = (
        mart.read(FACT_ORDERS)
        .groupBy("date_sk")
        .agg(F.count("*").alias("line_count"), F.sum("total_revenue").alias("revenue"))
    )
    daily_orders = (
        mart.read(FACT_ORDER_HISTORY)
        .selectExpr("stack(2, order_received_sk, 1, 0, delivered_sk, 0, 1)")
        .toDF("date_sk", "received", "delivered")
        .groupBy("date_sk")
        .agg(F.sum("received").alias("received"), F.sum("delivered").alias("delivered"))
    )
    daily_totals = (
        mart.read(DIM_DATE)
        .join(daily_sales, "date_sk", "left")
        .join(daily_orders, "date_sk", "left")
    )
    return daily_totals.groupBy(
        "year_number", "is_weekend", "holiday_name", "is_holiday"
    ).agg(
        F.count("*").alias("day_count"),
        F.sum(F.zeroifnull("line_count")).alias("line_count"),
        sum_amount("revenue").alias("revenue"),
        F.sum(F.zeroifnull("received")).alias("received_orders"),
        F.sum(F.zeroifnull("delivered")).alias("delivered_orders"),
    )


def holiday_trade(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh the mart with the shop's holidays and summarize activity by day type."""
    extracts = Extracts.at(spark, source_dir)
    mart = Warehouse(spark, target_dir)
    return summarize_trade_by_day_type(
        Refresh(extracts, mart, holidays=build_shop_holidays(spark)).finished()
    )

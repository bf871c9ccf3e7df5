"""Order fulfilment duration and outcome reports, built from valid status log events."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.functions.amounts import ratio
from shelfmart.functions.dates import SENTINEL_DATE, date_or_sentinel, day_diff, to_day
from shelfmart.functions.text import UNKNOWN
from shelfmart.operators.cube import GROUPING_ID_COLUMN, Cube, aggregate_grouping_sets
from shelfmart.operators.joins import lookup
from shelfmart.operators.ordering import top_n
from shelfmart.plans import status_log
from shelfmart.plans.olap.cubes import DATE_ROLES, build_lifecycle_cube
from shelfmart.plans.olap.stars import LiveStar
from shelfmart.plans.shop import AS_OF
from shelfmart.plans.status_log import PHASES


def _open_lifecycle_cube(spark: SparkSession, source_dir: str, as_of: datetime) -> Cube:
    return build_lifecycle_cube(LiveStar.at(spark, source_dir, as_of))


def get_orders_with_shipping_method(star: LiveStar) -> DataFrame:
    """Return the lifecycle rows with `method_id`, which is null for unknown shipping methods."""
    methods = star.shipping_methods().selectExpr(
        "method_id AS shipping_method_id", "method_id"
    )
    return lookup(star.lifecycle(), methods, "shipping_method_id")


def _average_measures(duration: str) -> Mapping[str, str]:
    return {
        "order_count": "order_count",
        "reached_orders": f"{duration}_orders",
        "avg_days_all": f"avg_{duration}",
        "avg_days_reached": f"avg_{duration}_reached",
    }


def _query_monthly_rollup(
    cube: Cube, measures: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    group_by = {"received_month": "received.month"}
    return cube.query(measures, group_by, totals="rollup", empty_total=True).drop(
        GROUPING_ID_COLUMN
    )


def lifecycle_cube_subtotals(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate lifecycle measures by shipping method and year received, with all subtotals."""
    measures = ["order_count", "cancelled_orders", *PHASES, "total_order_days"]
    group_by = {"method_id": "shipping.id", "received_year": "received.year"}
    return _open_lifecycle_cube(spark, source_dir, as_of).query(
        measures, group_by, totals="cube"
    )


def pending_time(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report days from receipt to 'Pending Delivery' per month and overall (null month)."""
    measures = {**_average_measures("days_pending"), "max_days": "max_days_pending"}
    return _query_monthly_rollup(
        _open_lifecycle_cube(spark, source_dir, as_of), measures
    )


def shipping_time(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report days to ship per quarter and overall (null quarter).

    The exact median is computed from a histogram of durations rather than from individual orders.
    """
    orders = LiveStar.at(spark, source_dir, as_of).lifecycle()
    histogram = orders.groupBy(
        F.trunc(to_day("order_received_date"), "quarter").alias("received_quarter"),
        day_diff(*PHASES["days_to_ship"]).alias("days"),
    ).count()
    frequency = F.zeroifnull("count")
    order_count = F.sum(frequency)
    reached_count = F.sum(F.when(F.isnotnull("days"), frequency).otherwise(0))
    total_days = F.sum(F.zeroifnull("days") * frequency)
    measures = [
        order_count.alias("order_count"),
        reached_count.alias("reached_orders"),
        ratio(total_days, order_count).alias("avg_days_all"),
        ratio(total_days, reached_count).alias("avg_days_reached"),
        F.percentile("days", 0.5, frequency).alias("median_days_reached"),
    ]
    return aggregate_grouping_sets(
        histogram, [["received_quarter"], []], measures, empty_total=True
    )


def shipping_method_delays(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank shipping methods by average days to ship and deliver, slowest first."""
    group_by = {"method_id": "shipping.id", "method_name": "shipping.name"}
    cube = _open_lifecycle_cube(spark, source_dir, as_of)
    methods = cube.query(_average_measures("days_under_way"), group_by, unknown=UNKNOWN)
    # The unpartitioned window is small: one row per known method, plus one for unknown methods.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("avg_days_reached")))
    return methods.withColumn(
        "delay_rank", F.when(F.isnotnull("avg_days_reached"), rank)
    )


def order_cancellations(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the cancellation count and rate per month and overall (null month)."""
    measures = ["order_count", "cancelled_orders", "cancellation_rate"]
    return _query_monthly_rollup(
        _open_lifecycle_cube(spark, source_dir, as_of), measures
    )


def delivery_time_by_country(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report average days from dispatch to delivery for each country."""
    group_by = {"country_id": "customer.country_id", "country_name": "customer.country"}
    return _open_lifecycle_cube(spark, source_dir, as_of).query(
        _average_measures("days_to_deliver"), group_by
    )


def lifecycle_by_date_role(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count orders per month for each of the six date dimension roles, in one pass over the log."""
    roles = [
        F.struct(
            F.lit(role).alias("date_role"),
            F.trunc(date_or_sentinel(milestone), "month").alias("role_month"),
        )
        for role, milestone in DATE_ROLES.items()
    ]
    orders = LiveStar.at(spark, source_dir, as_of).lifecycle()
    return (
        orders.select(F.inline(F.array(*roles)), "is_cancelled", "total_order_days")
        .groupBy("date_role", "role_month")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("is_cancelled").alias("cancelled_orders"),
            F.sum("total_order_days").alias("total_order_days"),
        )
    )


def delivery_cohorts(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report deliveries per month and their cumulative share for each monthly order cohort.

    Undelivered orders are grouped under the sentinel month, with a null share.
    """
    group_by = {
        "received_month": "received.month",
        "delivered_month": "delivered.month",
    }
    monthly_counts = _open_lifecycle_cube(spark, source_dir, as_of).query(
        ["order_count"], group_by
    )
    cohort_window = Window.partitionBy("received_month")
    is_delivered = F.col("delivered_month") != SENTINEL_DATE
    running_total = F.sum(F.when(is_delivered, F.col("order_count"))).over(
        cohort_window.orderBy("delivered_month")
    )
    return monthly_counts.withColumn(
        "cohort_orders", F.sum("order_count").over(cohort_window)
    ).withColumn(
        "cumulative_share", F.when(is_delivered, ratio(running_total, "cohort_orders"))
    )


def lifecycle_order_drillthrough(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF, n: int = 10
) -> DataFrame:
    """List the n longest-running orders per shipping method and month received."""
    group_columns = ["method_id", "received_month"]
    detail_columns = ["order_id", "status_id", *PHASES, "total_order_days"]
    orders = get_orders_with_shipping_method(LiveStar.at(spark, source_dir, as_of))
    orders = orders.withColumn(
        "received_month", F.trunc(to_day("order_received_date"), "month")
    )
    slowest_orders = top_n(
        orders, "total_order_days", n, "order_id", "order_rank", by=group_columns
    )
    return slowest_orders.select(*group_columns, "order_rank", *detail_columns)


def open_order_backlog(
    spark: SparkSession, source_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each shipping method's backlog on every day one of its orders opens or closes."""
    open_date = to_day("order_received_date")
    terminal_date = to_day(status_log.closing_time())
    close_date = F.when(terminal_date.isNotNull(), F.greatest(open_date, terminal_date))
    backlog_events = get_orders_with_shipping_method(
        LiveStar.at(spark, source_dir, as_of)
    ).select(
        "method_id",
        F.posexplode(F.array(open_date, close_date)).alias(
            "is_closing", "backlog_date"
        ),
    )
    daily_counts = (
        backlog_events.dropna(subset="backlog_date")
        .groupBy("method_id", "backlog_date")
        .agg(
            F.count_if(F.col("is_closing") == 0).alias("opened_orders"),
            F.count_if(F.col("is_closing") == 1).alias("closed_orders"),
        )
    )
    # Window partitions are bounded: each method has at most one row per day.
    running_window = Window.partitionBy("method_id").orderBy("backlog_date")
    net_change = F.col("opened_orders") - F.col("closed_orders")
    return daily_counts.withColumn(
        "open_orders", F.sum(net_change).over(running_window)
    )

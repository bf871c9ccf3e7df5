"""Sales by customer location. Customers with no known address are grouped under a null country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmart.functions.amounts import TOTAL_AMOUNT_TYPE, ratio, sum_amount
from shelfmart.operators.cube import LEVEL_COLUMN, Cube, Measure
from shelfmart.operators.joins import skew_join, lookup, deduplicate_by_key
from shelfmart.operators.ordering import rank_descending, top_n
from shelfmart.operators.rows import any_differs
from shelfmart.plans import shop
from shelfmart.plans.olap.cubes import build_conformed_dimensions, build_sales_cube
from shelfmart.plans.olap.stars import LiveStar
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE
from shelfmart.sources.scratch import materialize


def sales_by_customer_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drill down from total sales to country, city and customer.

    Lines are pre-aggregated per order, so counting orders does not need a distinct count.
    """
    star = LiveStar.at(spark, source_dir)
    measures = {
        "order_count": Measure("1", "count"),
        **{
            name: Measure(name, type=data_type)
            for name, data_type in shop.SALES_TOTALS.items()
        },
    }
    order_cube = Cube(
        lambda: shop.get_order_totals(star.extracts),
        measures,
        build_conformed_dimensions(star),
    )
    return order_cube.drill("customer", [*measures]).withColumnRenamed(
        "id", "customer_id"
    )


def revenue_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank countries, and cities across all countries, by revenue, with their share of the total."""
    cube = build_sales_cube(LiveStar.at(spark, source_dir))
    location_revenue = cube.drill("customer", ["revenue"], down_to="city")
    location_revenue = materialize(location_revenue.dropna(subset="revenue"))
    total_revenue = (
        location_revenue.where(F.col(LEVEL_COLUMN) == "all").select("revenue").scalar()
    )
    ranked = rank_descending(location_revenue, "revenue", LEVEL_COLUMN, "revenue_rank")
    return lookup(
        ranked, shop.get_countries(Extracts.at(spark, source_dir)), "country_id"
    ).select(
        LEVEL_COLUMN,
        "country_id",
        "country_name",
        "city",
        "revenue",
        ratio("revenue", total_revenue).alias("revenue_share"),
        F.col("revenue_rank").cast("int"),
    )


def revenue_growth_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue, year-to-date revenue and year-over-year growth per country."""
    group_by = {"country_id": "customer.country_id", "order_month": "date.month"}
    monthly_revenue = build_sales_cube(LiveStar.at(spark, source_dir)).query(
        ["revenue"], group_by, where={"date.day": F.isnotnull}
    )
    # Window partitions are bounded: each country has at most one row per month.
    year = F.year("order_month")
    month = F.month("order_month")
    ytd_window = Window.partitionBy("country_id", year).orderBy(month)
    prior_year_window = (
        Window.partitionBy("country_id")
        .orderBy(year * 12 + month)
        .rangeBetween(-12, -12)
    )
    return (
        monthly_revenue.withColumn(
            "prior_year_revenue", F.max("revenue").over(prior_year_window)
        )
        .withColumn(
            "ytd_revenue", F.sum("revenue").over(ytd_window).cast(TOTAL_AMOUNT_TYPE)
        )
        .select(*group_by, "revenue", "ytd_revenue", "prior_year_revenue")
        .withColumn(
            "growth",
            ratio(F.expr("revenue - prior_year_revenue"), "prior_year_revenue"),
        )
    )


def top_languages_by_country(
    spark: SparkSession, source_dir: str, n: int = 3
) -> DataFrame:
    """Rank the top n book languages by revenue in each country."""
    star = LiveStar.at(spark, source_dir)
    measures = {"quantity": "priced_quantity", "revenue": "revenue"}
    group_by = {"country_id": "customer.country_id", "language_id": "book.language_id"}
    language_sales = (
        build_sales_cube(star).query(measures, group_by).dropna(subset="revenue")
    )
    languages = star.extracts.earliest()["book_language"].select(
        "language_id", "language_name"
    )
    matched_sales = language_sales.join(languages, "language_id")
    top_languages = top_n(
        matched_sales, "revenue", n, "language_id", "revenue_rank", by=["country_id"]
    )
    return top_languages.join(
        shop.get_countries(star.extracts), "country_id", "left"
    ).select(
        "country_id",
        "country_name",
        "revenue_rank",
        "language_id",
        "language_name",
        *measures
    )


def build_residence_history(extracts: Extracts) -> DataFrame:
    """Build each customer's address history as contiguous, non-overlapping validity periods.

    The first period has a null `since` and the last a null `until`. `has_moved` is true when the
    customer's latest address is in a different city or country.
    """
    active_links = (
        extracts["customer_address"]
        .where(F.col("status_id") == shop.ACTIVE)
        .drop("status_id")
    )
    addresses = extracts["address"].select(
        EXTRACT_DATE, "address_id", "country_id", "city"
    )
    customer_addresses = lookup(
        active_links, addresses, [EXTRACT_DATE, "address_id"], on_miss="drop"
    )
    primary_addresses = deduplicate_by_key(
        customer_addresses, ["customer_id", EXTRACT_DATE], least="address_id"
    )

    # Window partitions are bounded: each customer has at most one address per extract.
    customer_window = Window.partitionBy("customer_id").orderBy(EXTRACT_DATE)
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    location = F.struct("country_id", "city")
    return primary_addresses.select(
        "customer_id",
        "country_id",
        "city",
        F.when(F.row_number().over(customer_window) > 1, F.col(EXTRACT_DATE)).alias(
            "since"
        ),
        F.lead(EXTRACT_DATE).over(customer_window).alias("until"),
        any_differs([(location, F.last(location).over(unbounded_window))]).alias(
            "has_moved"
        ),
    )


def revenue_by_address_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute revenue to the customer's location as of the order date.

    `moved_revenue` is the portion from customers who now live elsewhere. Orders that are undated
    or predate the customer's first known address are attributed to that first address.
    """
    extracts = Extracts.at(spark, source_dir)
    valid_at_order_date = F.expr(
        "(since IS NULL OR order_date >= since) AND coalesce(order_date < until, true)"
    )
    orders = skew_join(
        shop.get_order_totals(extracts),
        build_residence_history(extracts),
        "customer_id",
        "left",
        valid_at_order_date,
    )
    return orders.groupBy("country_id", "city").agg(
        F.sum("line_count").alias("line_count"),
        sum_amount("revenue").alias("revenue"),
        sum_amount(F.when(F.col("has_moved"), F.col("revenue"))).alias("moved_revenue"),
    )

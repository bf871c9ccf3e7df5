"""Cube definitions for the mart, and an entry point for querying them by name."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmart.functions.amounts import TOTAL_AMOUNT_TYPE
from shelfmart.functions.text import UNKNOWN
from shelfmart.operators.cube import (
    Cube,
    Dimension,
    Measure,
    Ratio,
    Totals,
    choose,
    drill_across,
)
from shelfmart.plans.olap.stars import LiveStar, Star
from shelfmart.plans.shop import AS_OF
from shelfmart.plans.status_log import MILESTONES, PHASES

# Maps each role-playing date dimension of the lifecycle cube to its milestone column.
DATE_ROLES = dict(
    zip(
        ("received", "pending", "in_progress", "delivered", "cancelled", "returned"),
        MILESTONES.values(),
    )
)

OVERVIEW_MEASURES = (
    "sales.quantity",
    "sales.revenue",
    "lifecycle.order_count",
    "lifecycle.cancellation_rate",
    "lifecycle.avg_days_to_deliver_reached",
)
OVERVIEW_ATTRIBUTES = ("date.year", "shipping.name", "customer.country")

_AUTHOR_ATTRIBUTES = {"id": "author_id", "name": "author_name"}


def _build_book_dimension(star: Star) -> Dimension:
    attributes = {
        "id": "book_id",
        "title": "title",
        "isbn": "isbn13",
        "publisher": "publisher_name",
        "language_id": "language_id",
        "language": "language_name",
    }
    return Dimension(star.books, star.book_key, attributes)


def build_conformed_dimensions(star: Star) -> dict[str, Dimension]:
    """Build the dimensions shared by the sales and lifecycle cubes for drill-across queries."""
    customer = Dimension(
        star.customers,
        star.customer_key,
        attributes={
            "id": "customer_id",
            "city": "city",
            "country_id": "country_id",
            "country": "country_name",
        },
        from_fact=star.customer_from_fact,
        levels={"country": "country_id", "city": "city", "customer": "id"},
        within={"city": "country_id", "country": "country_id"},
    )
    shipping_attributes = {"id": "method_id", "name": "method_name", "cost": "cost"}
    return {
        "customer": customer,
        "shipping": Dimension(
            star.shipping_methods, star.shipping_key, shipping_attributes
        ),
    }


def build_sales_cube(star: Star) -> Cube:
    """Build the order line cube by date, customer, shipping method, book and author (via bridge)."""
    measures = {
        "line_count": Measure("1", "count"),
        "quantity": Measure("quantity"),
        "revenue": Measure("revenue", type=TOTAL_AMOUNT_TYPE),
        "price_sum": Measure("price", type=TOTAL_AMOUNT_TYPE),
        "priced_quantity": Measure("nvl2(revenue, quantity, NULL)"),
        "average_price": Ratio("revenue", "priced_quantity"),
        "order_count": Measure("order_id", "count_distinct"),
        "book_count": Measure(*star.book_key, "count_distinct"),
        # ID sums have no analytical meaning; they are checksums for comparing two loads.
        "order_id_sum": Measure(
            "cast(order_id AS decimal(19,0))", type="decimal(38,0)"
        ),
        "line_id_sum": Measure("cast(line_id AS decimal(19,0))", type="decimal(38,0)"),
    }
    dimensions = {
        "date": star.order_calendar(),
        **build_conformed_dimensions(star),
        "book": _build_book_dimension(star),
        "author": Dimension(
            star.authorship, star.book_key, _AUTHOR_ATTRIBUTES, many_to_many=True
        ),
        "order": Dimension(from_fact={"id": "order_id", "line_id": "line_id"}),
    }
    return Cube(star.lines, measures, dimensions, star.line_header())


def _build_duration_measures(
    star: Star, name: str, days: str, milestones: Sequence[str]
) -> dict[str, Measure | Ratio]:
    """Build the sum, count, average and maximum measures for a duration.

    An order missing any of the `milestones` counts as 0 days, which lowers `avg_<name>`;
    `avg_<name>_reached` excludes those orders.
    """
    days_if_reached = (
        f"CASE WHEN {' AND '.join(map(star.has_reached, milestones))} THEN {days} END"
    )
    return {
        name: Measure(days),
        f"{name}_reached": Measure(days_if_reached),
        f"{name}_orders": Measure(days_if_reached, "count"),
        f"avg_{name}": Ratio(name, "order_count"),
        f"avg_{name}_reached": Ratio(f"{name}_reached", f"{name}_orders"),
        f"max_{name}": Measure(days_if_reached, "max", "int"),
    }


def build_lifecycle_cube(star: Star, date_role: str = "received") -> Cube:
    """Build the order-grain cube by six milestone dates, customer and shipping method.

    Each of the `DATE_ROLES` is a dimension, and `date` is an alias for `date_role`.
    """
    measures = {
        "order_count": Measure("1", "count"),
        "cancelled_orders": Measure("nullif(is_cancelled, 0)", "count"),
        "cancellation_rate": Ratio("cancelled_orders", "order_count"),
        "total_order_days": Measure("total_order_days"),
        "avg_total_order_days": Ratio("total_order_days", "order_count"),
    }
    for name, milestones in PHASES.items():
        measures |= _build_duration_measures(star, name, name, milestones)
    shipping_milestones = dict.fromkeys(
        [*PHASES["days_to_ship"], *PHASES["days_to_deliver"]]
    )
    measures |= _build_duration_measures(
        star,
        "days_under_way",
        "days_to_ship + days_to_deliver",
        list(shipping_milestones),
    )

    order_attributes = {
        "id": "order_id",
        "status": "current_status",
        **star.order_attributes,
    }
    for name in sorted({"order_id", "history_id"} & set(order_attributes.values())):
        measures[f"{name}_sum"] = Measure(
            f"cast({name} AS decimal(19,0))", type="decimal(38,0)"
        )
    dimensions = {
        "date": star.milestone_calendar(choose(DATE_ROLES, date_role, "date role")),
        **{
            role: star.milestone_calendar(milestone)
            for role, milestone in DATE_ROLES.items()
        },
        **build_conformed_dimensions(star),
        "order": Dimension(from_fact=order_attributes),
    }
    return Cube(star.lifecycle, measures, dimensions)


def build_authorship_cube(star: Star) -> Cube:
    """Build a cube over the bridge table as a factless fact, with one row per book and author."""
    dimensions = {
        "author": Dimension(from_fact=_AUTHOR_ATTRIBUTES),
        "book": _build_book_dimension(star),
    }
    return Cube(star.authorship, {"pair_count": Measure("1", "count")}, dimensions)


def build_cubes(star: Star, date_role: str = "received") -> dict[str, Cube]:
    return {
        "sales": build_sales_cube(star),
        "lifecycle": build_lifecycle_cube(star, date_role),
        "authorship": build_authorship_cube(star),
    }


def ad_hoc_cube_query(
    spark: SparkSession,
    source_dir: str,
    measures: Sequence[str] = OVERVIEW_MEASURES,
    by: Sequence[str] | Mapping[str, str] = OVERVIEW_ATTRIBUTES,
    where: Mapping[str, object] | None = None,
    totals: Totals = "rollup",
    date_role: str = "received",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Query measures across cubes by any attributes; defaults to a sales and lifecycle overview.

    Measures use the form "cube.measure"; see `Cube.query` for `by`, `where` and `totals`. An
    unknown name raises `UnknownName`, which lists the valid names.
    """
    cubes = build_cubes(LiveStar.at(spark, source_dir, as_of), date_role)
    return drill_across(cubes, measures, by, where, totals, unknown=UNKNOWN)

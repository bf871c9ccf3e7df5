from datetime import date

import pytest

from shelfmart.operators.cube import UnknownName
from shelfmart.plans.olap.cubes import ad_hoc_cube_query, build_sales_cube
from shelfmart.plans.olap.stars import LiveStar
from shelfmart.plans.reports import authors, fulfilment, geography
from tests.comparing import to_sorted_rows
from tests.shop_data import JANUARY, make_dirty_shop, make_clean_shop, write_source


@pytest.mark.parametrize(
    "report, total",
    [
        (fulfilment.order_cancellations, (None, 0, 0, None)),
        (fulfilment.pending_time, (None, 0, 0, None, None, None)),
        (fulfilment.shipping_time, (None, 0, 0, None, None, None)),
        (authors.author_book_counts, ("all", None, None, 0)),
    ],
)
def test_empty_source_returns_grand_total_row(spark, tmp_path, report, total):
    assert to_sorted_rows(report(spark, write_source(tmp_path))) == [total]


def test_unmatched_facts_map_to_unknown_member(spark, hostile_source):
    cube = build_sales_cube(LiveStar.at(spark, hostile_source))
    [(total_count,)] = to_sorted_rows(cube.query(["line_count"]))
    [(null_name_count,)] = to_sorted_rows(
        cube.query(["line_count"], where={"shipping.name": None})
    )
    counts_by_name = dict(
        to_sorted_rows(cube.query(["line_count"], ["shipping.name"], unknown="Unknown"))
    )
    assert sum(counts_by_name.values()) == total_count
    assert counts_by_name["Unknown"] == null_name_count > 0


@pytest.mark.parametrize(
    "request_",
    [
        {"measures": ["stock.quantity"]},
        {"measures": ["sales.revenue", "lifecycle.profit"]},
        {"date_role": "paid"},
        {"by": ["store.name"]},
        {"by": ["book.colour"]},
        {"where": {"date.decade": 2020}},
        {"totals": "some"},
        {"totals": {"odd": ["nothing"]}},
    ],
)
def test_rejects_unknown_names_before_reading_source(spark, tmp_path, request_):
    with pytest.raises(UnknownName, match="choose from"):
        ad_hoc_cube_query(spark, str(tmp_path / "absent"), **request_)


def test_none_filter_matches_unknown_member_label(spark, hostile_source):
    def count_lines(filters) -> int:
        total = ad_hoc_cube_query(
            spark, hostile_source, ["sales.line_count"], [], filters, None
        )
        return total.first().sales_line_count

    assert count_lines({"shipping.name": None}) == count_lines(
        {"shipping.name": "Unknown"}
    )
    assert (
        count_lines({"shipping.name": [None]}) >= count_lines({"shipping.id": None}) > 0
    )


def test_countries_with_same_name_are_grouped_separately(spark, tmp_path):
    shop = make_clean_shop() | {"country": [(1, "Twin", JANUARY), (2, "Twin", JANUARY)]}
    measures = ["sales.revenue", "lifecycle.order_count"]
    cells = ad_hoc_cube_query(
        spark, write_source(tmp_path, **shop), measures, ["customer.country"]
    )
    assert to_sorted_rows(cells) == [
        (0, 1, "Twin", 100, 1),
        (0, 2, "Twin", 70, 1),
        (1, None, None, 170, 2),
    ]


@pytest.mark.parametrize(
    ("report", "level"),
    [
        (geography.sales_by_customer_hierarchy, "level_name"),
        (geography.revenue_by_geography, "level_name"),
    ],
)
def test_each_rollup_level_sums_to_total_revenue(spark, hostile_source, report, level):
    shop = make_dirty_shop(seed=1)
    order_ids = {order[0] for order in shop["cust_order"]}
    lines = [line for line in shop["order_line"] if line[1] in order_ids]
    expected_total = sum(
        (price or 0) * (quantity or 0) for _, _, _, price, quantity, _ in lines
    )
    level_totals = report(spark, hostile_source).groupBy(level).sum("revenue")
    assert {revenue for _, revenue in level_totals.collect()} == {expected_total}

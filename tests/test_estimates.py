"""Compare sketch-based approximations with exact query results."""

from bisect import bisect_left, bisect_right

import pytest

from shelfmart.plans.reports import estimates
from tests.comparing import run_sql

BUYERS_SQL = """
SELECT ['publisher_year', 'publisher', 'year', 'all'][grouping(publisher, placed) + 1], publisher,
       placed, count(*), count(DISTINCT customer_id)
FROM order_line
JOIN (SELECT *, year(order_date) AS placed FROM cust_order) USING (order_id)
LEFT JOIN (
    SELECT book_id, first(publisher_name ORDER BY extract_date) AS publisher FROM book GROUP BY 1
) USING (book_id)
WHERE customer_id IS NOT NULL
GROUP BY CUBE (publisher, placed)
"""

LEAD_TIMES_SQL = """
WITH orders AS (
    SELECT method_id,
           max(second) FILTER (status_id = 4) - max(second) FILTER (status_id = 1) AS lead
    FROM (SELECT *, floor(epoch(status_date))::BIGINT AS second FROM order_history)
    JOIN cust_order USING (order_id)
    LEFT JOIN (SELECT DISTINCT method_id FROM shipping_method) ON method_id = shipping_method_id
    WHERE status_date <= '2026-01-01' AND coalesce(status_date >= order_date, true)
    GROUP BY order_id, method_id
)
SELECT if(grouping(method_id) = 0, 'method', 'all'), method_id, list(lead ORDER BY lead)
FROM orders
WHERE lead >= 0
GROUP BY ROLLUP (method_id)
"""


@pytest.fixture(params=["sample", "hostile"])
def source(request, sample, hostile_source):
    return sample("sf0.1") if request.param == "sample" else hostile_source


def query_exact_rows(source: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(source, query).to_pylist()]


def test_approx_distinct_buyers_within_tolerance(spark, source):
    exact = {row[:3]: row[3:] for row in query_exact_rows(source, BUYERS_SQL)}
    approx = {
        row[:3]: row[3:]
        for row in estimates.approx_distinct_buyers(spark, source).collect()
    }
    assert {cell: line_count for cell, (line_count, _) in approx.items()} == {
        cell: line_count for cell, (line_count, _) in exact.items()
    }
    errors = [
        (abs(approx[cell][1] - buyers), buyers) for cell, (_, buyers) in exact.items()
    ]
    assert all(error <= max(0.15 * buyers, 4) for error, buyers in errors)
    assert sum(
        error <= max(0.05 * buyers, 2) for error, buyers in errors
    ) >= 0.95 * len(errors)


def test_approx_percentiles_within_rank_error(spark, source):
    exact = {row[:2]: row[2] for row in query_exact_rows(source, LEAD_TIMES_SQL)}
    approx = estimates.approx_lead_time_percentiles(spark, source).collect()
    assert {row[:2]: row.order_count for row in approx} == {
        k: len(v) for k, v in exact.items()
    }
    for row in approx:
        lead_times, percentiles = exact[row[:2]], row[3:]
        assert list(percentiles) == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(lead_times, value) + 1, bisect_right(lead_times, value) + 1
            )
            assert any(
                abs(rank - quantile * len(lead_times)) <= 0.005 * len(lead_times) + 1
                for rank in ranks
            )


def test_approx_bestsellers_include_all_heavy_hitters(spark, source):
    counts_sql = (
        "SELECT book_id, count(*) FROM order_line WHERE book_id IS NOT NULL GROUP BY 1"
    )
    exact = dict(query_exact_rows(source, counts_sql))
    total = sum(exact.values())
    approx = estimates.approx_bestsellers(spark, source).collect()
    assert {row.book_id for row in approx} >= {
        b for b, n in exact.items() if n >= 0.005 * total
    }
    for book_id, line_count, total_lines in approx:
        assert total_lines == total and exact[book_id] >= 0.004 * total
        assert abs(line_count - exact[book_id]) <= 0.001 * total


def test_finds_bestsellers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    book_id_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS book_id"
    lines = spark.range(400_000, numPartitions=4).selectExpr(
        "id AS line_id", book_id_expr
    )
    lines.write.parquet(str(tmp_path / "order_line.parquet"))
    [(book_id, line_count, total)] = estimates.approx_bestsellers(
        spark, str(tmp_path)
    ).collect()
    assert (book_id, total) == (-1, 400_000) and abs(line_count - 2000) <= 400

"""Tests for the physical plan properties that jobs need to scale to large datasets."""

import inspect
import re
from datetime import datetime
from itertools import takewhile

import pytest

from shelfmart.catalog import discover_jobs
from shelfmart.plans.reports import authors, fulfilment, geography
from shelfmart.sources.extracts import Extracts, incremental_scan

REPORT_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "target_dir" not in inspect.signature(job).parameters
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, tidy_source, nothing_is_small, name
):
    plan = get_executed_plan(REPORT_JOBS[name](spark, tidy_source))
    assert not re.findall("Broadcast|Cartesian|Python|InPandas|InArrow", plan)


def test_watermark_filter_is_pushed_down_to_scan(spark, tidy_source):
    orders_df = Extracts.at(spark, tidy_source)["cust_order"]
    incremental_df = incremental_scan(
        orders_df, "order_date", datetime(2024, 1, 31, 12)
    )
    assert "GreaterThan(order_date,2024-01-31)" in get_executed_plan(incremental_df)


def test_reports_prune_unused_columns(spark, tidy_source):
    plan = get_executed_plan(authors.top_authors_by_revenue(spark, tidy_source))
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert {"struct<order_id:bigint>", "struct<book_id:bigint>"} <= set(read_schemas)
    assert not [
        schema for schema in read_schemas if "line_id" in schema or "title" in schema
    ]


def test_status_log_and_orders_are_each_shuffled_once_by_order_id(
    spark, tidy_source, nothing_is_small
):
    plan = get_executed_plan(fulfilment.order_cancellations(spark, tidy_source))
    assert plan.count("Exchange hashpartitioning(order_id") == 2


@pytest.mark.parametrize("job", [authors.sales_by_author_with_totals])
def test_all_aggregation_levels_share_one_order_line_scan(spark, hostile_source, job):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(job(spark, hostile_source))
    )
    assert sum("price" in columns for columns in scans) == 1


def test_window_group_limit_is_applied_before_shuffle(spark, tidy_source):
    plan = get_executed_plan(
        fulfilment.lifecycle_order_drillthrough(spark, tidy_source)
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def count_shuffles_before_aggregation(plan: str) -> int:
    """Return the maximum number of shuffles between an order line scan and its first aggregation."""
    node_path, shuffle_counts = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        node_path = [node for node in node_path if node[0] < depth] + [(depth, line)]
        if re.search(r"FileScan parquet \[[^]]*price", line):
            pre_agg_nodes = takewhile(
                lambda node: "Aggregate" not in node[1], reversed(node_path)
            )
            shuffle_counts.append(sum("Exchange" in text for _, text in pre_agg_nodes))
    return max(shuffle_counts)


@pytest.mark.parametrize(
    "job",
    [
        authors.top_authors_by_country,
        geography.top_languages_by_country,
    ],
)
def test_unaggregated_lines_are_shuffled_once_without_null_join_keys(
    spark, tidy_source, nothing_is_small, job
):
    plan = get_executed_plan(job(spark, tidy_source))
    assert count_shuffles_before_aggregation(plan) == 1
    assert re.search(r"price.*PushedFilters: \[[^]]*IsNotNull\(order_id\)", plan)

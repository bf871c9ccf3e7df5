"""Tests for the shuffle volume of load steps, using synthetic data with a small second extract."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfmart.operators.constraints import Constraints, constraint_report
from shelfmart.operators.dimensions import (
    Scd2Config,
    _exclude_unchanged_members,
    merge_scd1,
)
from shelfmart.operators.id_sets import IdSet
from shelfmart.operators.quarantine import split_duplicates
from shelfmart.plans import status_log
from shelfmart.plans.mart.sales import find_orphan_lines
from shelfmart.plans.mart.tables import FACT_ORDERS, SALES_REJECTS
from shelfmart.plans.olap.aggregates import SALES_AWAITING_ORDER, merge_monthly_sales
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.warehouse import Load
from tests.comparing import to_sorted_rows
from tests.shop_data import JANUARY, make_clean_shop, write_source

NUM_ORDERS = 500
SHUFFLED_ROWS_LIMIT = NUM_ORDERS // 5


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def busy_source(tmp_path_factory):
    shop = make_clean_shop()
    for n in range(100, 100 + NUM_ORDERS):
        shop["cust_order"].append((n, date(2024, 1, 5), 1 + n % 2, 1, JANUARY))
        shop["order_line"].append((n, n, 1 + n % 3, Decimal(10), 1, JANUARY))
        for status in (1, 4):
            event = (10 * n + status, n, status, datetime(2024, 1, 5 + status), JANUARY)
            shop["order_history"].append(event)
    shop["order_line"].append((50, 1, 99, Decimal(10), 1, JANUARY))
    shop["order_line"].append((51, 99, 1, Decimal(10), 1, JANUARY))
    return write_source(tmp_path_factory.mktemp("busy"), **shop)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_id_set_membership_is_exact_for_boundary_and_null_ids(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    members = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    non_members = [None, -64, -2, 1, 62, 127, 2**40]
    id_set = IdSet(
        spark.createDataFrame([(n,) for n in [None, *members, *members]], "id long"),
        "id",
    )
    df = spark.createDataFrame([(n,) for n in members + non_members], "id long")
    assert to_sorted_rows(id_set.inside(df)) == [(n,) for n in members]
    assert to_sorted_rows(id_set.outside(df)) == [(n,) for n in non_members]


def test_deduplication_shuffles_full_rows_only_for_duplicates(spark):
    distinct_rows = [(None, 1), (1, None), *[(n, n) for n in range(2, NUM_ORDERS)]]
    df = spark.createDataFrame(
        [*distinct_rows, (1, None), (7, 7), (7, 7)], "a long, b long"
    )
    deduplicated_df, duplicates_df = split_duplicates(df)
    assert (
        count_shuffled_rows(deduplicated_df) + count_shuffled_rows(duplicates_df)
        < SHUFFLED_ROWS_LIMIT
    )
    assert to_sorted_rows(deduplicated_df) == distinct_rows
    assert to_sorted_rows(duplicates_df) == [(1, None), (7, 7), (7, 7)]


@pytest.fixture
def only_sets_are_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})


def test_integer_key_uniqueness_is_checked_in_blocks(spark):
    keys_df = spark.range(-NUM_ORDERS, NUM_ORDERS).union(
        spark.sql("VALUES (-1), (63), (63), (NULL), (NULL)")
    )
    report_df = constraint_report(
        {"keys": keys_df}, {"keys": Constraints(unique={"id": ["id"]})}
    )
    assert count_shuffled_rows(report_df) < SHUFFLED_ROWS_LIMIT
    assert to_sorted_rows(report_df, "violations") == [(4,)]


@pytest.fixture
def long_log(spark):
    """Return (events, orders): six events per order, plus one duplicate, one early and one orphan."""
    events_df = spark.range(6 * NUM_ORDERS, numPartitions=1).selectExpr(
        "id AS history_id",
        "id DIV 6 AS order_id",
        "int(id % 6 + 1) AS status_id",
        "TIMESTAMP_NTZ '2024-01-06' AS status_date",
    )
    invalid_events = "(9001, 1, 1, '2024-01-06'), (9002, 2, 7, '2024-01-04'), (9003, -1, 1, '2024-01-06')"
    invalid_events = spark.sql(
        f"SELECT col1, col2, col3, to_timestamp_ntz(col4) FROM VALUES {invalid_events}"
    )
    orders_df = spark.range(NUM_ORDERS).selectExpr(
        "id AS order_id", "DATE '2024-01-05' AS order_date"
    )
    return events_df.union(invalid_events), orders_df


def test_cleaning_shuffles_only_events_of_suspect_orders(long_log):
    flagged_df = status_log.with_cleaning_columns(*long_log)
    assert count_shuffled_rows(flagged_df) < SHUFFLED_ROWS_LIMIT
    assert flagged_df.count() == 6 * NUM_ORDERS + 3
    invalid_df = flagged_df.where(
        "is_repeat OR NOT has_order OR status_date < order_date"
    )
    assert to_sorted_rows(invalid_df, "history_id") == [(9001,), (9002,), (9003,)]


def test_scd1_merge_does_not_shuffle_unchanged_members(spark, only_sets_are_small):
    existing_df = spark.range(1, 9001).selectExpr("id AS sk", "id", "'old' AS name")
    incoming_df = spark.range(1, 9002).selectExpr(
        "id", "if(id IN (7, 9001), 'new', 'old') AS name"
    )
    merged_df = merge_scd1(existing_df, incoming_df, ["id"], "sk", ["name"])
    assert count_shuffled_rows(merged_df) < SHUFFLED_ROWS_LIMIT
    assert to_sorted_rows(merged_df) == to_sorted_rows(
        incoming_df.selectExpr("id AS sk", "*")
    )


def test_scd2_excludes_unchanged_members_from_full_comparison(spark):
    existing_values = (
        "(1, 'a', 'b'), (2, 'a', NULL), (3, 'a', 'b'), (4, 'a', 'b'), (NULL, 'a', 'b')"
    )
    incoming_values = (
        "(1, 'a', 'b'), (2, NULL, 'a'), (3, 'a', 'c'), (4, 'a', 'b'), (NULL, 'a', 'b')"
    )
    existing_df, incoming_df = (
        spark.sql(f"VALUES {values} AS t(id, city, name)")
        for values in (existing_values, incoming_values)
    )
    existing_df = existing_df.selectExpr(
        "*", "if(id = 4, DATE '2024-01-01', NULL) AS end_date"
    )
    for df in _exclude_unchanged_members(
        existing_df, incoming_df, Scd2Config(("id",), "sk", ("city",), ("name",))
    ):
        assert to_sorted_rows(df, "id") == [(None,), (2,), (3,), (4,)]


def test_clean_events_of_valid_orders_are_not_shuffled(long_log):
    clean_df = status_log.filter_clean_events(*long_log, datetime(2024, 2, 1))
    assert count_shuffled_rows(clean_df) < SHUFFLED_ROWS_LIMIT
    assert to_sorted_rows(clean_df, "history_id") == [
        (n,) for n in range(6 * NUM_ORDERS)
    ]


def test_orphan_lines_are_found_without_shuffle(spark, only_sets_are_small):
    lines_df = spark.range(9002).selectExpr(
        "id AS line_id", "nullif(id, 9001) AS order_id"
    )
    orphans_df = find_orphan_lines(lines_df, spark.range(9000).toDF("order_id"))
    assert count_shuffled_rows(orphans_df) == 0
    assert to_sorted_rows(orphans_df) == [(9000, 9000)]


def test_aggregated_sales_are_not_reshuffled(
    spark, busy_source, store, monkeypatch, only_sets_are_small
):
    outputs = {}
    monkeypatch.setattr(
        Load, "replace", lambda _, table, rows: outputs.update({table.name: rows})
    )
    merge_monthly_sales(store.begin("sales"), Extracts.at(spark, busy_source), JANUARY)
    assert count_shuffled_rows(outputs[SALES_AWAITING_ORDER.name]) < 2 * NUM_ORDERS
    assert to_sorted_rows(outputs[SALES_AWAITING_ORDER.name], "order_id") == [(99,)]

"""Arrival order, restarts and replayed batches must not change a stream's final output."""

import shutil
import time
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from shelfmart.expected import build_expected_sql
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.streaming import addresses, sales, status
from shelfmart.streaming.feeds import Feed
from tests.comparing import assert_same_table, run_sql

STREAMING_JOBS = [
    sales.stream_sales_fact,
    sales.stream_daily_sales,
    status.stream_clean_order_history,
    status.stream_lifecycle_fact,
    status.stream_stuck_order_alerts,
    addresses.stream_address_versions,
]


def crash_before_publishing(feed: Feed) -> Feed:
    def apply(load, batch):
        feed.apply(load, batch)
        raise OSError("simulated crash")

    return replace(feed, apply=apply)


def crash_after_publishing(feed: Feed) -> Feed:
    def apply(load, batch):
        feed.apply(load, batch)
        load.publish()
        raise OSError("simulated crash")

    return replace(feed, apply=apply)


@pytest.fixture(scope="module")
def troubled_results(spark, hostile_source):
    """Return each stream's result when the middle extract arrives last and two batches crash."""
    original_drain = Feed.drain
    original_run_dates = Extracts.run_dates
    drain_counters = {}

    def drain_with_crashes(feed: Feed) -> None:
        call_index = next(drain_counters.setdefault(feed.name, count()))
        inject_crash = {1: crash_after_publishing, 2: crash_before_publishing}.get(
            call_index
        )
        if inject_crash:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                original_drain(inject_crash(feed))
        original_drain(feed)

    def reorder_run_dates(extracts: Extracts, *names: str):
        first, middle, last = original_run_dates(extracts, *names)
        return [last, first, middle]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Feed, "drain", drain_with_crashes)
        patch.setattr(Extracts, "run_dates", reorder_run_dates)
        tasks = [
            lambda job=job: job(spark, hostile_source).toArrow()
            for job in STREAMING_JOBS
        ]
        return dict(zip(STREAMING_JOBS, run_concurrently(spark, *tasks)))


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_output_is_unaffected_by_crashes_and_out_of_order_data(
    troubled_results, hostile_source, job
):
    result, expected = troubled_results[job], run_sql(
        hostile_source, build_expected_sql(job)
    )
    if "order_line_sk" in result.column_names:
        assert sorted(result["order_line_sk"].to_pylist()) == list(
            range(1, len(result) + 1)
        )
        result, expected = (
            table.drop_columns("order_line_sk") for table in (result, expected)
        )
    assert_same_table(result, expected)

"""Test the models for held-out accuracy, robustness to dirty data, and target leakage."""

import math
from datetime import date, timedelta
from pathlib import Path

import pandas as pd
import pytest

from shelfmart.plans.models.cancellation import predict_cancellation
from shelfmart.plans.models.delivery import predict_delivery_days
from shelfmart.plans.models.demand import forecast_daily_orders
from shelfmart.plans.models.training import TRAINING_CUTOFF
from shelfmart.session import run_concurrently
from tests.comparing import to_sorted_rows, run_sql
from tests.shop_data import make_dirty_shop, write_source

ORDERS_SQL = """
SELECT o.order_id, order_date,
       max(status_date::DATE) FILTER (status_id = 3) AS dispatched,
       max(status_date::DATE) FILTER (status_id = 4) AS delivered,
       delivered - dispatched AS days, (count(*) FILTER (status_id = 5) > 0)::INT AS cancelled
FROM cust_order o
LEFT JOIN order_history h ON h.order_id = o.order_id
    AND status_date <= '2026-01-01' AND coalesce(status_date >= order_date, true)
GROUP BY o.order_id, order_date
"""


def query_orders(source: str, query: str) -> pd.DataFrame:
    return run_sql(source, f"WITH orders AS ({ORDERS_SQL}) {query}").to_pandas()


def read_report_row(target: str, model_name: str) -> pd.Series:
    (file,) = Path(target, f"{model_name}_quality").glob("*/*.parquet")
    return pd.read_parquet(file).iloc[0]


def test_delivery_predictions_beat_mean_baseline(spark, sample, target):
    source = sample("sf0.01")
    predictions = predict_delivery_days(spark, source, target).toArrow().to_pandas()
    test_orders = query_orders(
        source, f"FROM orders WHERE days >= 0 AND dispatched >= '{TRAINING_CUTOFF}'"
    )
    train_orders = query_orders(
        source, f"FROM orders WHERE days >= 0 AND delivered < '{TRAINING_CUTOFF}'"
    )
    assert sorted(zip(predictions.order_id, predictions.actual_days)) == sorted(
        zip(test_orders.order_id, test_orders.days)
    )

    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    baseline_mae = (predictions.actual_days - train_orders.days.mean()).abs().mean()
    assert mae <= 0.7 * baseline_mae
    metrics = read_report_row(target, "delivery_days")
    assert (metrics.mean_error, metrics.baseline_mean_error) == pytest.approx(
        (mae, baseline_mae)
    )


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, sample, target):
    source = sample("sf0.1")
    predictions = predict_cancellation(spark, source, target).toArrow().to_pandas()
    test_orders = query_orders(
        source, f"FROM orders WHERE order_date >= '{TRAINING_CUTOFF}'"
    )
    assert sorted(zip(predictions.order_id, predictions.is_cancelled)) == sorted(
        zip(test_orders.order_id, test_orders.cancelled)
    )

    positive_ranks = predictions.cancel_probability.rank()[
        predictions.is_cancelled == 1
    ]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(predictions) - len(positive_ranks)
    )
    assert auc >= 0.64
    assert (
        abs(predictions.cancel_probability.mean() - predictions.is_cancelled.mean())
        <= 0.03
    )
    assert read_report_row(target, "cancellation_risk").area_under_roc == pytest.approx(
        auc
    )


def test_forecast_beats_yearly_mean_baseline(spark, sample, target):
    source = sample("sf0.1")
    forecast = forecast_daily_orders(spark, source, target).toArrow().to_pandas()
    method_stats = query_orders(
        source,
        """
        SELECT shipping_method_id AS method_id,
               count(*) FILTER (order_date BETWEEN '2024-10-01' AND '2025-09-30') / 365 AS mean,
               count(*) FILTER (order_date BETWEEN '2025-10-01' AND '2025-12-31') AS actual
        FROM cust_order SEMI JOIN shipping_method ON method_id = shipping_method_id GROUP BY 1
        """,
    ).set_index("method_id")
    assert len(forecast) == 92 * len(method_stats)
    assert (
        forecast.groupby("method_id").actual_orders.sum().to_dict()
        == method_stats.actual.to_dict()
    )

    error = (forecast.actual_orders - forecast.predicted_orders).abs().sum()
    baseline_error = (
        (forecast.actual_orders - forecast.method_id.map(method_stats["mean"]))
        .abs()
        .sum()
    )
    assert error <= 0.8 * baseline_error
    metrics = read_report_row(target, "order_forecast")
    assert (metrics.total_error, metrics.baseline_total_error) == pytest.approx(
        (error, baseline_error)
    )


def postpone_late_deliveries(shop):
    def postpone_event(history_id, order_id, status, event_time, extract_date):
        should_postpone = (
            event_time
            and TRAINING_CUTOFF <= event_time.date() < date(2025, 12, 1)
            and status == 4
        )
        return (
            history_id,
            order_id,
            status,
            event_time + timedelta(days=20) if should_postpone else event_time,
            extract_date,
        )

    shop["order_history"] = [postpone_event(*event) for event in shop["order_history"]]


def forget_events_of_scored_orders(shop):
    scored_ids = {
        order_id
        for order_id, order_date, *_ in shop["cust_order"]
        if order_date and order_date >= TRAINING_CUTOFF
    }
    shop["order_history"] = [
        event for event in shop["order_history"] if event[1] not in scored_ids
    ]


def forget_orders_of_the_forecast_quarter(shop):
    shop["cust_order"] = [
        o for o in shop["cust_order"] if not o[1] or o[1] < date(2025, 10, 1)
    ]


@pytest.mark.parametrize(
    "job, change_the_future",
    [
        (predict_delivery_days, postpone_late_deliveries),
        (predict_cancellation, forget_events_of_scored_orders),
        (forecast_daily_orders, forget_orders_of_the_forecast_quarter),
    ],
)
def test_predictions_are_valid_and_free_of_target_leakage(
    spark, hostile_source, tmp_path, job, change_the_future
):
    shop = make_dirty_shop(seed=1)
    change_the_future(shop)
    sources = (hostile_source, write_source(tmp_path, **shop))
    results = run_concurrently(
        spark, *[lambda s=source: job(spark, s).collect() for source in sources]
    )
    original, modified = ({row[:-2]: row[-2:] for row in rows} for rows in results)

    common_keys = original.keys() & modified.keys()
    assert any(original[key][0] != modified[key][0] for key in common_keys)
    assert all(
        original[key][1] == pytest.approx(modified[key][1], rel=1e-6)
        for key in common_keys
    )
    assert all(math.isfinite(value) and value >= 0 for _, value in original.values())


def test_scores_orders_with_empty_training_set(spark, tidy_source):
    scores = predict_cancellation(spark, tidy_source, cutoff=date(2000, 1, 1)).collect()
    assert len(scores) == 2 and all(0 < row.cancel_probability < 1 for row in scores)


def test_scores_orders_with_no_cancellations_in_training_set(spark, tidy_source):
    [score] = predict_cancellation(
        spark, tidy_source, cutoff=date(2024, 2, 1)
    ).collect()
    assert 0 <= score.cancel_probability < 0.5


def test_forecast_preserves_yearly_seasonal_peak(spark, tmp_path):
    days = [date(2023, 1, 1) + timedelta(days=n) for n in range(1004)]
    order_dates = [day for day in days for _ in range(20 if day.month == 12 else 1)]
    orders = [(n, day, 1, 1, days[-1]) for n, day in enumerate(order_dates)]
    methods = [(1, "Post", None, days[-1])]
    source = write_source(tmp_path, cust_order=orders, shipping_method=methods)
    december_forecast = forecast_daily_orders(spark, source).where(
        "month(forecast_date) = 12"
    )
    assert all(
        18 < predicted < 22
        for (predicted,) in to_sorted_rows(december_forecast, "predicted_orders")
    )

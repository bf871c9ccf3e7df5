"""Forecasting daily orders per shipping method, for capacity planning."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.amounts import ratio
from shelfmart.functions.dates import date_literal, day_diff
from shelfmart.operators.joins import semi_join
from shelfmart.plans.models.training import report_metrics
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.scratch import materialize
from shelfmart.sources.warehouse import Warehouse

MODEL_NAME = "order_forecast"
HISTORY_RANGE = (date(2023, 1, 1), date(2025, 9, 30))
FORECAST_END_DATE = date(2025, 12, 31)

# Shipping methods are added and retired, so their shares weight orders with exponential decay.
_SHARE_HALF_LIFE_DAYS = 30
_BASELINE_DAYS = 365


def _explode_date_range(start: date, end: date) -> Column:
    return F.explode(F.sequence(date_literal(start), date_literal(end))).alias(
        "order_date"
    )


def _with_calendar_features(days: DataFrame, origin: date) -> DataFrame:
    trend = day_diff(date_literal(origin), "order_date") / 365.25
    month_flags = [F.month("order_date") == month for month in range(2, 13)]
    weekday_flags = [F.dayofweek("order_date") == weekday for weekday in range(2, 8)]
    features = [
        feature.cast("double") for feature in (trend, *month_flags, *weekday_flags)
    ]
    return days.withColumn("features", array_to_vector(F.array(*features)))


def _predict_daily_totals(
    history_df: DataFrame, days: DataFrame, history: tuple[date, date]
) -> DataFrame:
    """Add total daily orders as `prediction`, by Poisson regression on trend, month and weekday."""
    if history_df.isEmpty():
        return days.withColumn("prediction", F.lit(0.0))
    calendar = history_df.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(*history)
    )
    totals = history_df.groupBy("order_date").agg(F.sum("orders").alias("label"))
    train_df = calendar.join(totals, "order_date", "left").fillna(0, ["label"])
    estimator = GeneralizedLinearRegression(family="poisson", regParam=0.001, tol=1e-4)
    model = estimator.fit(materialize(_with_calendar_features(train_df, history[1])))
    return model.transform(_with_calendar_features(days, history[1]))


def forecast_daily_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    history: tuple[date, date] = HISTORY_RANGE,
    until: date = FORECAST_END_DATE,
) -> DataFrame:
    """Forecast each known shipping method's orders for every day after `history`, up to `until`.

    Trend and seasonality are fitted across all methods, since low-volume methods have too few
    orders to estimate them. The total is then allocated by each method's recent share.
    """
    extracts = Extracts.at(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    methods = extracts["shipping_method"].select("method_id").distinct()
    daily_orders = (
        extracts["cust_order"]
        .where(F.col("order_date").between(history[0], until))
        .groupBy(F.col("shipping_method_id").alias("method_id"), "order_date")
        .agg(F.count("*").alias("orders"))
    )
    daily_orders = materialize(semi_join(daily_orders, methods, "method_id"))
    history_df = daily_orders.where(F.col("order_date") <= history[1])

    age = day_diff("order_date", date_literal(history[1]))
    weight = F.col("orders") * F.pow(0.5, age / _SHARE_HALF_LIFE_DAYS)
    method_stats = history_df.groupBy("method_id").agg(
        F.sum(weight).alias("weight"),
        (F.sum(F.when(age < _BASELINE_DAYS, F.col("orders"))) / _BASELINE_DAYS).alias(
            "baseline"
        ),
    )
    share = F.zeroifnull(ratio("weight", history_df.agg(F.sum(weight)).scalar()))

    days = methods.join(method_stats, "method_id", "left").select(
        "*", _explode_date_range(history[1] + timedelta(days=1), until)
    )
    predictions = _predict_daily_totals(history_df, days, history)
    predictions = predictions.join(daily_orders, ["method_id", "order_date"], "left")
    forecast = predictions.select(
        "method_id",
        F.col("order_date").alias("forecast_date"),
        F.zeroifnull("orders").alias("actual_orders"),
        (F.col("prediction") * share).alias("predicted_orders"),
        F.zeroifnull("baseline").alias("baseline_orders"),
    )
    forecast = warehouse.store(MODEL_NAME, forecast)
    metrics = forecast.selectExpr(
        "sum(actual_orders) AS actual_orders",
        "sum(abs(actual_orders - predicted_orders)) AS total_error",
        "sum(abs(actual_orders - baseline_orders)) AS baseline_total_error",
    )
    report_metrics(warehouse, MODEL_NAME, metrics)
    return forecast.drop("baseline_orders")

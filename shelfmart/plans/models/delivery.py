"""Prediction of an order's delivery time in days, as of dispatch."""

from datetime import date, datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import day_diff, to_day
from shelfmart.operators.joins import lookup
from shelfmart.plans import shop, status_log
from shelfmart.plans.models.training import (
    TRAINING_CUTOFF,
    to_categorical,
    report_metrics,
    train_model,
)
from shelfmart.plans.status_log import PHASES
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.scratch import materialize
from shelfmart.sources.warehouse import Warehouse

MODEL_NAME = "delivery_days"
FEATURES = ["method", "country", "dispatch_month"]


def _build_features(extracts: Extracts, as_of: datetime, cutoff: date) -> DataFrame:
    is_shipping_event = F.col("status_id").isin(shop.IN_PROGRESS, shop.DELIVERED)
    events = extracts["order_history"].where(is_shipping_event)
    orders = status_log.build_order_milestones(events, shop.orders(extracts), as_of)
    return (
        lookup(orders, shop.get_current_addresses(extracts), "customer_id")
        .select(
            "order_id",
            day_diff(*PHASES["days_to_deliver"]).alias("actual_days"),
            to_categorical("shipping_method_id").alias("method"),
            to_categorical("country_id").alias("country"),
            to_categorical(F.month("in_progress_date")).alias("dispatch_month"),
            (to_day("delivered_date") < cutoff).alias("is_example"),
            (to_day("in_progress_date") >= cutoff).alias("is_scored"),
        )
        .where("actual_days >= 0")
    )


def predict_delivery_days(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders delivered before `cutoff`, and score those dispatched on or after it.

    Shipping method, country and season have multiplicative effects, so the model is log-linear,
    which also dampens outliers such as parcels lost for months. It is fitted on one weighted row
    per combination of features, which gives the same model as fitting on every order.
    """
    warehouse = Warehouse(spark, target_dir)
    deliveries = materialize(
        _build_features(Extracts.at(spark, source_dir), as_of, cutoff)
    )
    train_df = deliveries.where("is_example")
    test_df = deliveries.where("is_scored")

    weighted_train_df = train_df.groupBy(*FEATURES).agg(
        F.avg(F.log1p("actual_days")).alias("label"), F.count("*").alias("orders")
    )
    estimator = LinearRegression(
        weightCol="orders", regParam=0.001, solver="l-bfgs", tol=1e-4
    )
    model = train_model(warehouse, MODEL_NAME, estimator, FEATURES, weighted_train_df)
    scored = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", F.lit(0.0))
    )
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    predictions = warehouse.store(
        MODEL_NAME, scored.select("order_id", "actual_days", predicted_days)
    )

    mean_days = F.lit(train_df.agg(F.avg("actual_days")).first()[0]).cast("double")
    metrics = predictions.agg(
        F.count("*").alias("orders"),
        F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))).alias(
            "mean_error"
        ),
        F.avg(F.abs(F.col("actual_days") - mean_days)).alias("baseline_mean_error"),
    )
    report_metrics(warehouse, MODEL_NAME, metrics)
    return predictions

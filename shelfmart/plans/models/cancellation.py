"""Cancellation risk scoring for new orders."""

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.amounts import ratio
from shelfmart.operators.joins import lookup
from shelfmart.operators.ordering import rank_descending
from shelfmart.plans import shop, status_log
from shelfmart.plans.models.training import (
    TRAINING_CUTOFF,
    to_categorical,
    report_metrics,
    train_model,
)
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.scratch import materialize
from shelfmart.sources.warehouse import Warehouse

MODEL_NAME = "cancellation_risk"
FEATURES = ["method", "country", "order_value", "order_size", "customer_record"]

# Smooth each customer's cancellation rate toward a prior rate, weighted as this many orders.
_PRIOR_ORDERS, _PRIOR_RATE = 30, 0.1


def _log_bucket(value: Column, step: float) -> Column:
    """Bucket a value on a log scale, so that similar orders aggregate into one weighted example."""
    return F.rint(F.log(value) / step) * step


def _build_features(extracts: Extracts, as_of: datetime, cutoff: date) -> DataFrame:
    cancellations = extracts["order_history"].where(
        F.col("status_id") == shop.CANCELLED
    )
    dated_orders = shop.get_order_totals(extracts, how="left").dropna(
        subset="order_date"
    )
    orders = materialize(
        status_log.build_order_milestones(cancellations, dated_orders, as_of).select(
            *dated_orders.columns,
            "is_cancelled",
            (F.col("order_date") < cutoff).alias("is_example")
        )
    )
    customer_history = (
        orders.where("is_example")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("past_orders"),
            F.sum("is_cancelled").alias("past_cancellations"),
        )
    )
    countries = shop.get_current_addresses(extracts).select("customer_id", "country_id")
    orders = lookup(
        orders, customer_history.join(countries, "customer_id", "full"), "customer_id"
    )

    # Leave-one-out encoding: exclude each training row's own label to avoid target leakage.
    train_flag = F.col("is_example").cast("int")
    cancelled_count = F.zeroifnull("past_cancellations") - train_flag * F.col(
        "is_cancelled"
    )
    order_count = F.zeroifnull("past_orders") - train_flag
    smoothed_rate = (cancelled_count + _PRIOR_ORDERS * _PRIOR_RATE) / (
        order_count + _PRIOR_ORDERS
    )
    return orders.select(
        "order_id",
        "is_cancelled",
        "is_example",
        to_categorical("shipping_method_id").alias("method"),
        to_categorical("country_id").alias("country"),
        _log_bucket(F.greatest("revenue", F.lit(1)), 0.5).alias("order_value"),
        _log_bucket(F.greatest("line_count", F.lit(1)), 1.0).alias("order_size"),
        _log_bucket(smoothed_rate, 0.2).alias("customer_record"),
    )


def compute_ranking_metrics(scores: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC, mean predicted risk and actual cancellation rate."""
    score_counts = scores.groupBy(
        F.lit("all").alias("scope"), "cancel_probability"
    ).agg(F.count("*").alias("orders"), F.sum("is_cancelled").alias("cancelled"))
    ranked = rank_descending(
        score_counts, "cancel_probability", "scope", "rank", weight="orders"
    )
    total = F.sum("orders").cast("double")
    positives = F.sum("cancelled").cast("double")
    rank_sum = F.sum(F.expr("cancelled * (rank + (orders - 1) / 2)"))
    discordant_pairs = rank_sum - positives * (positives + 1) / 2
    return ranked.agg(
        F.sum("orders").alias("orders"),
        (1 - ratio(discordant_pairs, positives * (total - positives))).alias(
            "area_under_roc"
        ),
        ratio(F.sum(F.expr("cancel_probability * orders")), total).alias(
            "mean_probability"
        ),
        ratio(positives, total).alias("cancellation_rate"),
    )


def predict_cancellation(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime = shop.AS_OF,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders placed before `cutoff`, and predict cancellation probability for the rest.

    The logistic regression uses shipping method, order value and size, and the customer's country
    and historical cancellation rate. No feature uses the status events of a scored order.
    """
    warehouse = Warehouse(spark, target_dir)
    orders = _build_features(Extracts.at(spark, source_dir), as_of, cutoff)
    train_df = orders.where("is_example").groupBy(*FEATURES, "is_cancelled").count()
    estimator = LogisticRegression(
        labelCol="is_cancelled", weightCol="count", regParam=0.01, tol=1e-5
    )
    model = train_model(warehouse, MODEL_NAME, estimator, FEATURES, train_df)

    test_df = orders.where("NOT is_example")
    risk = vector_to_array("probability")[1] if model else F.lit(_PRIOR_RATE)
    scored = (model.transform(test_df) if model else test_df).withColumn(
        "cancel_probability", risk
    )
    scores = warehouse.store(
        MODEL_NAME, scored.select("order_id", "is_cancelled", "cancel_probability")
    )
    report_metrics(warehouse, MODEL_NAME, compute_ranking_metrics(scores))
    return scores

"""Shared helpers for training and saving models, and reporting their evaluation metrics."""

import logging
import uuid
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import ColumnOrName, as_column
from shelfmart.functions.text import UNKNOWN
from shelfmart.sources.scratch import materialize
from shelfmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The order-level models train on orders before this date and score the rest.
TRAINING_CUTOFF = date(2025, 7, 1)

# Feature hashing fixes the model size regardless of id cardinality, and needs no vocabulary.
_NUM_HASH_FEATURES = 1 << 13


def to_categorical(column: ColumnOrName) -> Column:
    """Cast a column to a categorical string feature, mapping null to the `UNKNOWN` category."""
    return F.coalesce(as_column(column).cast("string"), F.lit(UNKNOWN))


def train_model(
    warehouse: Warehouse,
    name: str,
    estimator: Estimator,
    features: list[str],
    train_df: DataFrame,
) -> PipelineModel | None:
    """Fit a model, save it under `models/` and reload it. Return None if `train_df` is empty."""
    train_df = materialize(train_df)
    if train_df.isEmpty():
        log.warning("no earlier orders to train the %s model on", name)
        return None
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    path = warehouse.folder.path(f"models/{name}-{uuid.uuid4().hex}")
    Pipeline(stages=[hasher, estimator]).fit(train_df).save(path)
    log.info("saved the %s model to %s", name, path)
    return PipelineModel.load(path)


def report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Write one row of evaluation metrics to `<name>_quality`, and log it."""
    log.info(
        "%s: %s", name, warehouse.store(f"{name}_quality", metrics).first().asDict()
    )

"""Incremental order lifecycle change feed: each run reads new events and emits only changes."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.functions.dates import date_literal, midnight, to_day
from shelfmart.operators.rows import any_differs, route
from shelfmart.plans import status_log
from shelfmart.session import run_concurrently
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.schemas import EXTRACT_DATE
from shelfmart.sources.scratch import materialize
from shelfmart.sources.tables import Table
from shelfmart.sources.warehouse import Load, Warehouse, writes

_MILESTONES = list(status_log.MILESTONES.values())

# Accumulated state per order: the latest timestamp of each status, and the order header. Events can
# arrive before the header, so `milestones` holds only the dates that are valid given both.
_ORDER_STATE_COLUMNS = {
    **dict.fromkeys(_MILESTONES, "timestamp_ntz"),
    "has_order": "boolean",
    "order_date": "date",
}
_RESULT_COLUMNS = {"status_id": "int", "total_order_days": "int"}

ORDER_PROGRESS = Table(
    "order_progress",
    {
        "order_id": "bigint",
        **_ORDER_STATE_COLUMNS,
        "milestones": "array<date>",
        "is_open": "boolean",
        **_RESULT_COLUMNS,
    },
    ("order_id",),
)
ORDER_CHANGES = Table(
    "order_changes",
    {
        "run_date": "date",
        "order_id": "bigint",
        "change_type": "string",
        **_RESULT_COLUMNS,
    },
)


def _get_order_updates(
    extracts: Extracts, previous: date | None, day: date
) -> DataFrame:
    """Return per-order updates: new headers, and events that arrived or took effect since `previous`."""
    events = status_log.prefilter_events(
        extracts.through(day)["order_history"], midnight(day)
    )
    if previous:
        is_new = F.col(EXTRACT_DATE) > date_literal(previous)
        events = events.where(is_new | status_log.is_future(midnight(previous)))
    orders = extracts.between(previous, day)["cust_order"]
    headers = orders.select("order_id", "order_date", F.lit(True).alias("has_order"))
    milestone_times = events.groupBy("order_id").agg(*status_log.milestone_aggregates())
    updates = milestone_times.join(headers, "order_id", "full")
    return updates.select("order_id", F.struct(*_ORDER_STATE_COLUMNS).alias("news"))


@writes(ORDER_PROGRESS, ORDER_CHANGES)
def apply_order_news(
    load: Load, extracts: Extracts, previous: date | None, day: date
) -> None:
    """Upsert the orders that have updates or are still open, leaving all others unchanged."""
    order_state = (
        load.before(ORDER_PROGRESS)
        .select(
            "order_id",
            *_ORDER_STATE_COLUMNS,
            "is_open",
            F.col("milestones").alias("before"),
        )
        .join(_get_order_updates(extracts, previous, day), "order_id", "full")
        .where("news IS NOT NULL OR is_open")
        .withColumns(
            {name: F.greatest(name, f"news.{name}") for name in _ORDER_STATE_COLUMNS}
        )
    )

    validated = status_log.nullify_early_milestones(
        order_state.withColumn("known", F.struct(*_ORDER_STATE_COLUMNS))
    )
    is_reportable = F.col("has_order") & F.isnotnull("order_received_date")
    progress = status_log.with_durations(status_log.with_status(validated), day).select(
        "order_id",
        "known.*",
        "before",
        F.when(is_reportable, F.array(*map(to_day, _MILESTONES))).alias("milestones"),
        (is_reportable & status_log.closing_time().isNull()).alias("is_open"),
        *[F.when(is_reportable, F.col(name)).alias(name) for name in _RESULT_COLUMNS],
    )
    progress = materialize(progress)

    change_type = route(
        {
            "insert": F.isnull("before"),
            "update": any_differs([("milestones", "before")]),
            "aged": F.col("is_open"),
        }
    )
    changes = progress.where(
        F.isnotnull("milestones") & change_type.isNotNull()
    ).withColumns({"run_date": date_literal(day), "change_type": change_type})
    run_concurrently(
        load.spark,
        lambda: load.append(ORDER_CHANGES, changes),
        lambda: load.upsert(ORDER_PROGRESS, progress),
    )


def lifecycle_change_feed(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return, per run, the orders that are new, updated by events, or still open and ageing."""
    extracts = Extracts.at(spark, source_dir)
    warehouse = Warehouse(spark, target_dir)
    for previous, day in pairwise(
        [None, *extracts.run_dates("cust_order", "order_history")]
    ):
        warehouse.run(
            f"{ORDER_CHANGES.name}-{day}", apply_order_news, extracts, previous, day
        )
    return warehouse.read(ORDER_CHANGES)

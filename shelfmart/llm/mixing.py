"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its shuffled documents, repeated once per epoch. A document's virtual
finish time is its source's cumulative word count through that document, divided by the source's
weight. Sorting all queues by finish time interleaves them so that every prefix of the result holds
the sources in proportion; the mix is the prefix that fills the budget. When a queue is exhausted,
its share is redistributed to the others.

Running totals are computed over evenly sized range partitions, so no task handles a whole source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.operators.joins import lookup
from shelfmart.sources.scratch import materialize

MAX_EPOCHS = 3
_WORD = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count) per document; null text has size 0.

    Rows are deduplicated by id, keeping the largest. Rows with a null id cannot be referenced in a
    mix and are dropped. The result is materialized so that the texts are read only once.
    """
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0)
    )
    sizes = documents.where("doc_id IS NOT NULL").select(
        "doc_id", F.col("source").cast("string"), word_count.cast("long").alias("size")
    )
    largest = sizes.groupBy("doc_id").agg(
        F.max(F.struct("size", "source")).alias("largest")
    )
    return materialize(largest.select("doc_id", "largest.source", "largest.size"))


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, null last."""
    sources = sizes.select("source").distinct()
    ranked = _with_running_total(
        sources, [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select("source", weights[cycle_index].alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Return `source`, `weight`, `source_size` and `target`, the word count allocated per source.

    The budget is split by weight. Each target is capped at `max_epochs` times the source's size,
    and the excess is redistributed among the other sources. Null is treated as a regular source. A
    source without a positive weight gets a target of 0; one listed twice uses its larger weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        _with_source_key(weights)
        .groupBy("_source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = lookup(_with_source_key(totals), source_weights, "_source").drop(
        "_source"
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    capacity = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        capped_words, active_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not active_weight
            or (budget - capped_words) / active_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_words) / active_weight
    target = F.least(capacity.cast("double"), F.col("weight") * words_per_weight)
    return sources.select("source", "weight", "source_size", target.alias("target"))


def schedule_fair_queue(
    sizes: DataFrame,
    targets: DataFrame,
    budget: int,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the mix schedule: `doc_id`, zero-based `epoch`, `finish_time` and start `word_offset`.

    A document is selected if its midpoint is within the budget, so the mix deviates from the budget
    by at most half a document. Documents with no words are never selected. Ties are broken by id
    and the order is randomised by a hash of id and seed, so the result is deterministic regardless
    of partitioning.
    """
    queued = _with_source_key(sizes.where("size > 0")).withColumn(
        "_luck", F.xxhash64("doc_id", F.lit(seed))
    )
    queued = _with_running_total(
        queued, ["_source", "_luck", "doc_id"], F.col("size"), "_sent"
    )
    source_offsets = _with_running_total(
        _with_source_key(targets), ["_source"], F.col("source_size"), "_end"
    )
    queued = lookup(
        queued,
        source_offsets.where("weight > 0").drop("source"),
        "_source",
        on_miss="drop",
    )

    cumulative_words = (
        F.col("_sent") - F.col("_end") + (F.col("epoch") + 1) * F.col("source_size")
    )
    scheduled = queued.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    scheduled = scheduled.select(
        "doc_id",
        "epoch",
        "size",
        (cumulative_words / F.col("weight")).alias("finish_time"),
    )
    merged = _with_running_total(
        scheduled, ["finish_time", "doc_id", "epoch"], F.col("size"), "_filled"
    )
    return merged.where(2 * F.col("_filled") - F.col("size") <= 2 * budget).select(
        "doc_id",
        "epoch",
        "finish_time",
        (F.col("_filled") - F.col("size")).alias("word_offset"),
    )


def build_mix_report(
    documents: DataFrame,
    weights: DataFrame | None = None,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Report how much each (`doc_id`, `source`, `text`) document contributes to the mix.

    Returns `doc_id`, `size`, `source_size`, the source's `target`, `taken` (words contributed),
    `source` and `copies`. `weights` has `source` and `weight` columns and defaults to
    `assign_cyclic_weights`; `budget` defaults to the corpus word count. See
    `compute_document_sizes` for null and duplicate handling and `schedule_fair_queue` for
    tie-breaking. Texts are never split, other columns are ignored, and empty input returns no rows.
    """
    sizes, targets, schedule = _plan_mix(documents, weights, budget, max_epochs, seed)
    copies = schedule.groupBy("doc_id").agg(F.count("*").alias("copies"))
    report = lookup(
        _with_source_key(sizes), _with_source_key(targets).drop("source"), "_source"
    )
    report = report.join(copies, "doc_id", "left").fillna({"copies": 0})
    words_taken = (F.col("size") * F.col("copies")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame | None = None,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with one row for each time a document is selected.

    Adds `epoch`, `finish_time` and `word_offset`, overwriting columns with those names; sort by
    `word_offset` to read the mix in order. See `build_mix_report` for parameters and edge cases.
    """
    _, _, schedule = _plan_mix(documents, weights, budget, max_epochs, seed)
    valid_docs = documents.where("doc_id IS NOT NULL").drop(
        "epoch", "finish_time", "word_offset"
    )
    packed = valid_docs.select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated = packed.withColumn("place", row_number).where("place = 1")
    return deduplicated.join(schedule, "doc_id").select(
        "row.*", "epoch", "finish_time", "word_offset"
    )


def _plan_mix(
    documents: DataFrame,
    weights: DataFrame | None,
    budget: int | None,
    max_epochs: int,
    seed: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    sizes = compute_document_sizes(documents)
    if weights is None:
        weights = assign_cyclic_weights(sizes)
    if budget is None:
        budget = sizes.agg(F.sum("size")).first()[0] or 0
    targets = compute_source_targets(sizes, weights, budget, max_epochs)
    return sizes, targets, schedule_fair_queue(sizes, targets, budget, max_epochs, seed)


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add `_source`, a null-safe join key for `source`."""
    return df.withColumn(
        "_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )


def _with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the inclusive running sum of `value`. `order_by` must have no ties."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep partitions stable across task retries.
    partitioned = materialize(partitioned)
    # This unpartitioned window is small: it has only one row per shuffle partition.
    preceding_total = F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")
    partition_sums = partitioned.groupBy("_range").agg(F.sum(value).alias("_sum"))
    offsets = F.broadcast(
        partition_sums.select("_range", preceding_total.alias("_before"))
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = partitioned.join(offsets, "_range").withColumn(
        output_col, F.col("_before") + F.sum(value).over(window)
    )
    return result.drop("_range", "_before")

"""Pipeline that builds a training data mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the source directory. Its
result is written to Parquet before the next stage reads it. Every stage passes all columns
through, treats null text as empty and accepts an empty table. See the individual operators for
how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.decontamination import drop_contaminated
from shelfmart.llm.mixing import mix_documents
from shelfmart.llm.near_duplicates import drop_near_duplicates
from shelfmart.llm.queries import read_table
from shelfmart.llm.secret_scan import mask_secrets
from shelfmart.llm.staging import stage_to_parquet
from shelfmart.llm.toxicity import drop_toxic, train_toxicity
from shelfmart.sources.scratch import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    train_df = read_table(spark, sf_dir, "documents")
    labels_df = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, train_toxicity(train_df, labels_df))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping documents, and recompute `n_chars` if present."""
    masked_df = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count, cycling source weights through 1, 2 and 3."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix.

    Each stage writes to a new subdirectory of `target_dir`, which defaults to shared storage.
    """
    output_dir = resolve_output_folder(spark, target_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs

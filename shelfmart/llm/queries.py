"""Queries that run each operator on a full table in a source directory and summarise the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.decontamination import flag_contaminated
from shelfmart.llm.embedding_duplicates import find_embedding_duplicate_groups
from shelfmart.llm.html_extraction import extract_main_text, learn_weights
from shelfmart.llm.labelled import in_fold
from shelfmart.llm.language_model import score_language, train_language_model
from shelfmart.llm.mixing import build_mix_report
from shelfmart.llm.near_duplicates import find_near_duplicate_groups
from shelfmart.llm.quality import score_quality
from shelfmart.llm.repeated_passages import remove_repeated_passages
from shelfmart.llm.secret_scan import BASE_RULES, find_secrets
from shelfmart.llm.toxicity import score_toxicity, train_toxicity
from shelfmart.llm.unigrams import count_words, score_unigrams
from shelfmart.sources.extracts import source_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table: `documents`, `labels`, `pages`, `embeddings` or `benchmark`."""
    return spark.read.parquet(source_path(source_dir, name))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's article text, using weights learned from the same pages."""
    pages = read_table(spark, source_dir, "pages")
    return extract_main_text(pages, learn_weights(pages))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models.

    One seventh of the documents are held out from training.
    """
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(7, 2)
    train_df = documents.where(~held_out)
    model = train_language_model(train_df, keep_training=True)
    eval_df = documents.where(held_out | held_out.isNull())
    scores = score_language(eval_df, model, with_training=True)
    baseline = score_unigrams(documents, count_words(train_df)).withColumnRenamed(
        "doc_id", "_id"
    )
    return scores.join(baseline, F.expr("doc_id <=> _id")).select(
        "doc_id",
        held_out.alias("held_out"),
        *[
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ],
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a hash of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth of the labels.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    scores = score_quality(documents, labels, host=F.col("source"), path=F.col("lang"))
    return scores.withColumn("held_out", held_out)


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 100-byte passages; return per-document counts and a hash of what remains."""
    n_removed = F.aggregate(
        "removed", F.expr("0L"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_passages(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's same-label matches and duplicate group at a cosine threshold of 0.93."""
    return find_embedding_duplicate_groups(
        read_table(spark, source_dir, "embeddings"), threshold=0.93
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix with weights 1, 2 and 3."""
    return build_mix_report(read_table(spark, source_dir, "documents"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% similarity of two-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents"), words=2, percent=80
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark passages."""
    documents = read_table(spark, source_dir, "documents")
    return flag_contaminated(documents, read_table(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability and spans, holding out a fifth of the labels."""
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity(
        documents, read_table(spark, source_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_words",
        "spans",
    )

"""Split documents into training folds and draw bounded samples of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.batches import select_texts
from shelfmart.llm.staging import settled


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as text, modulo `num_folds`, is `fold`; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row per document, with its `doc_id` and a `label` of 0 or 1.

    Null ids and other label values are dropped. Conflicting labels resolve to 1.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled documents, returning `doc_id`, `text` as bytes and `label`.

    Labels come from `get_valid_labels`. Sampling orders by a hash of the id, so it is deterministic.
    The sampled labels are broadcast to avoid shuffling the corpus, and `limit` bounds their size.
    """
    matched_labels = get_valid_labels(labels, label_col).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    sample = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    return settled(sample.dropDuplicates(["doc_id"]))

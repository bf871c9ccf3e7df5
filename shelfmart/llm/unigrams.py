"""An exact word unigram model with add-one smoothing, as a baseline for language model scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.batches import (
    Batches,
    map_batches,
    map_text_chunks,
    iter_chunks,
    select_texts,
)
from shelfmart.llm.staging import settled
from shelfmart.llm.words import split_words
from shelfmart.operators.joins import lookup

# Words are never empty, so the empty string can serve as the end-of-text token.
_END_TOKEN = b""
_CHUNK_BYTES = 1 << 22
_WORDS_PER_FLUSH = 500_000
_COMMON_WORD_BYTES = 32


def count_words(documents: DataFrame) -> DataFrame:
    """Return each `word` as bytes with its total `count`, including the empty end-of-text token."""

    def merge_counts(tables: list[pa.Table]) -> list:
        totals = pa.concat_tables(tables).group_by("values", use_threads=False)
        totals = totals.aggregate([("counts", "sum")])
        return [totals[name].combine_chunks() for name in ("values", "counts_sum")]

    def count_partition(batches: Batches) -> Iterator[list]:
        tables = []
        for batch in iter_chunks(batches, _CHUNK_BYTES):
            yield [[_END_TOKEN], [batch.num_rows]]
            tables.append(
                pa.Table.from_struct_array(split_words(batch["text"])[0].value_counts())
            )
            if sum(map(len, tables)) > _WORDS_PER_FLUSH:
                yield merge_counts(tables)
                tables = []
        if tables:
            yield merge_counts(tables)

    partial_counts = map_batches(
        select_texts(documents).select("text"), count_partition, "word binary, n long"
    )
    return settled(partial_counts.groupBy("word").agg(F.sum("n").alias("count")))


def score_unigrams(
    documents: DataFrame, counts: DataFrame, max_broadcast_words: int = 250_000
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `base_score` for each document.

    A text's tokens are its words plus an end-of-text token. Each scores
    log10((c + 1) / (N + V + 1)), where c is its count, N the total token count and V the vocabulary
    size. Up to `max_broadcast_words` short, frequent words are broadcast; the rest of the
    vocabulary, which may be arbitrarily large, is joined.

    Null text is treated as empty. Rows with the same id and text are deduplicated.
    """
    is_short = F.length("word") <= _COMMON_WORD_BYTES
    freq_bucket = (
        F.when(is_short, F.floor(F.log2("count") * 4)).otherwise(-1).alias("level")
    )
    histogram = sorted(
        counts.groupBy(freq_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    vocab_sizes = np.cumsum([0, *(row[1] for row in histogram)])
    total_tokens = sum(row[2] for row in histogram)
    common_buckets = [
        row.level
        for row, n in zip(histogram, vocab_sizes[1:])
        if n <= max_broadcast_words
    ]
    is_common = is_short & freq_bucket.isin(common_buckets) | (
        F.col("word") == _END_TOKEN
    )
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        counts.where(is_common).toArrow()
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        vocabulary = broadcast_counts.value["word"].combine_chunks()
        log_counts = np.append(
            np.log10(broadcast_counts.value["count"].to_numpy() + 1), 0.0
        )
        words, sizes = split_words(batch["text"])
        word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
        rows = np.repeat(np.arange(len(sizes)), sizes)
        end_id = vocabulary.index(_END_TOKEN).as_py()
        n_rare = np.bincount(rows[word_ids < 0], minlength=len(sizes))
        return [
            batch["doc_id"],
            batch["version"],
            sizes + 1,
            sizes - n_rare + (end_id >= 0),
            np.bincount(rows, log_counts[word_ids], len(sizes)) + log_counts[end_id],
            pa.ListArray.from_arrays(
                np.append(0, np.cumsum(n_rare)), words.filter(word_ids < 0)
            ),
        ]

    key_columns = ["doc_id", "version"]
    texts = select_texts(
        documents, F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")
    )
    schema = "doc_id long, version long, n_tokens long, known long, gain double, rare array<binary>"
    scored_df = settled(
        map_text_chunks(texts, score_batch, schema, _CHUNK_BYTES).dropDuplicates(
            key_columns
        )
    )
    rare_words = scored_df.select(*key_columns, F.explode("rare").alias("word"))
    rare_words = lookup(
        rare_words, counts.where(~is_common), "word", on_miss="drop"
    ).selectExpr(
        *key_columns, "0L AS n_tokens", "1L AS known", "log10(count + 1) AS gain"
    )
    log_denominator = float(np.log10(total_tokens + vocab_sizes[-1] + 1))
    return (
        rare_words.unionByName(scored_df.drop("rare"))
        .groupBy(key_columns)
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("known").alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            (F.sum("gain") - F.sum("n_tokens") * log_denominator).alias("base_score"),
        )
        .drop("version")
    )

"""Helpers for running numpy code over a DataFrame in chunks of bounded size.

Callbacks return their output as a sequence of columns in schema order. Each column is a list, a
numpy array or an Arrow array.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmart.llm.arrays import chunk_by_size, lengths_to_offsets

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 19
_GROUPS_PER_BATCH = 256


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` as UTF-8 bytes and `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text"), *extra_cols
    )


def decode_texts(chunk: pa.RecordBatch) -> list[str]:
    """Decode the chunk's `text` column, substituting U+FFFD for invalid UTF-8."""
    return [text.decode(errors="replace") for text in chunk["text"].to_pylist()]


def iter_chunks(
    batches: Batches, piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `piece_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), piece_bytes
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow record batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of the DataFrame, as split by `iter_chunks`."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, piece_bytes)), schema
    )


def make_text_udf(
    func: Callable[[pa.RecordBatch], Sequence], return_type: str
) -> Callable:
    """Build an Arrow UDF over a text column from a function returning one value per chunk row.

    Other columns stay in the JVM, so a DataFrame with any schema can be filtered or transformed.
    """
    arrow_type = (
        to_arrow_schema(StructType.fromDDL(f"value {return_type}")).field(0).type
    )

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        results = map(func, iter_chunks([pa.record_batch({"text": texts})]))
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return lambda column: apply(encode_utf8(column))


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Call `func` with each batch of complete, contiguous groups and the group sizes.

    Groups must be bounded in size and keys must be non-null.
    """

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch, group_sizes in _iter_group_batches(batches, keys):
            yield from func(batch, group_sizes)

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. Groups must be bounded in size and keys must be non-null.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch.
    """

    def process_groups(
        batch: pa.RecordBatch, group_sizes: np.ndarray
    ) -> Iterator[Sequence]:
        results = map(
            func, map(batch.slice, lengths_to_offsets(group_sizes), group_sizes)
        )
        while batch_results := list(islice(results, _GROUPS_PER_BATCH)):
            yield [np.concatenate(column) for column in zip(*batch_results)]

    return map_group_batches(df, keys, process_groups, schema)


def _iter_group_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_group = []
    for batch in batches:
        rows = pa.concat_batches([*pending_group, batch])
        key_changes = [
            np.asarray(pc.not_equal(rows[key][1:], rows[key][:-1])) for key in keys
        ]
        group_starts = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
        if group_starts[-1]:
            yield rows.slice(0, group_starts[-1]), np.diff(group_starts)
        pending_group = [rows.slice(group_starts[-1])]
    for rows in pending_group:
        yield rows, np.array([rows.num_rows])

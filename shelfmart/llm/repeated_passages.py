"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

Two suffixes start with the same passage if they share a bucket in a suffix array sorted to the
passage length. The array is built following Schürmann and Stoye ("An incomplex algorithm for
fast suffix array construction", 2007): suffixes are bucketed by their first q-gram, and buckets
are refined by sorting on the bucket pointers of later offsets. Each pass reuses the pointers
refined by the previous pass.

To distribute the array across tasks, suffixes are partitioned by their passage's *anchor*, the
fixed-length substring with the lowest hash (its minimizer). Equal passages have equal anchors, so
no match is lost. Adjacent suffixes usually share an anchor and are shuffled as one *segment* of
text. Hashes are used only for partitioning; equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import (
    chunk_by_size,
    pack_eight_grams,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
)
from shelfmart.llm.batches import (
    Batches,
    map_batches,
    map_text_chunks,
    iter_chunks,
    select_texts,
)
from shelfmart.llm.staging import settled, stage_to_parquet
from shelfmart.operators.joins import lookup

_Q_GRAM = 8
_ANCHOR_BYTES = 24
_SCAN_BYTES = 1 << 15
_OFFSET_MASK = np.uint64((1 << 24) - 1)
_PART_BYTES = 1 << 17
_COMBINE_BYTES = 1 << 21
_SORT_BYTES = 1 << 16
_SAMPLE_FRACTION = 0.02
# A row with a null segment is a span that is already known to be a duplicate.
_SEGMENT_SCHEMA = "anchor long, doc_id long, start int, end int, segment binary"
_SPAN_COLUMNS = ["doc_id", "start", "end"]


def remove_repeated_passages(
    documents: DataFrame, length: int = 100, waves: int = 3, crowd: int = 20_000
) -> DataFrame:
    """Remove every passage of `length` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a lower id, or at a lower offset in the same document. For each
    `doc_id`, `text` row, returns the id, `n_bytes`, the maximal `removed` spans as `start` and
    `end` byte offsets, and the `kept` bytes. A span boundary may split a multi-byte character.

    Anchors are divided into `waves` sequential shuffle passes to reduce peak disk usage. An anchor
    with more than about `crowd` distinct segments is treated as skewed, and its passages are
    partitioned individually. Neither parameter changes the result.

    Null text is treated as empty. Rows with the same id are treated as copies of one document and
    each get its result. A row with a null id is left intact and does not affect other rows. Long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if length < _Q_GRAM:
        raise ValueError(f"passages must have at least {_Q_GRAM} bytes")
    texts = select_texts(documents)
    text_parts = _split_long_texts(texts.where("doc_id IS NOT NULL"), length)
    skewed_anchors = _find_skewed_anchors(text_parts, length, crowd)

    def find_wave_spans(wave: int) -> DataFrame:
        segments = map_batches(
            text_parts, partial(_extract_segments, length, wave, waves), _SEGMENT_SCHEMA
        )
        balanced_df = _split_skewed_segments(segments, skewed_anchors, length)
        sorted_df = balanced_df.repartition("anchor").sortWithinPartitions("anchor")
        spans = map_batches(
            sorted_df,
            partial(_find_repeated_spans, length),
            "doc_id long, start int, end int",
        )
        packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
        return settled(
            spans.repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_set(packed_span))
        )

    all_spans = reduce(DataFrame.union, map(find_wave_spans, range(waves))).toDF(
        "doc_id", "spans"
    )
    doc_spans = all_spans.groupBy("doc_id").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_text_chunks(lookup(texts, doc_spans, "doc_id"), _remove_spans, schema)


def compute_bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to `depth` bytes.

    Suffixes of at least `depth` bytes get the same pointer if and only if those bytes are equal.
    """
    size = len(data)
    pointers = np.full(size + depth, size, np.int64)
    suffixes, slots = np.arange(size), np.arange(size)
    keys = pack_eight_grams(data).byteswap()
    sorted_depth = _Q_GRAM
    while True:
        order = np.argsort(keys)
        starts, sizes = find_runs(keys[order])
        suffixes = suffixes[order]
        pointers[suffixes] = np.repeat(slots[starts], sizes)
        if sorted_depth == depth:
            return pointers[:size]
        unresolved = np.repeat(sizes > 1, sizes)
        suffixes = suffixes[unresolved]
        slots = slots[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * (size + 1) + pointers[suffixes + offset]
        sorted_depth += offset


def _split_long_texts(texts: DataFrame, length: int) -> DataFrame:
    """Split texts at `base` offsets into parts that overlap so each passage fits in one part."""
    last_start = F.greatest(F.length("text") - length, F.lit(0))
    exploded_df = texts.withColumn(
        "base", F.explode(F.sequence(F.lit(0), last_start, F.lit(_PART_BYTES)))
    )
    part = F.substring("text", F.col("base") + 1, _PART_BYTES + length - 1)
    return exploded_df.withColumn("text", part)


def _find_skewed_anchors(text_parts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Estimate from a sample which anchors have too many distinct segments for one task."""
    sample = text_parts.sample(_SAMPLE_FRACTION, seed=0)
    segments = map_batches(
        sample, partial(_extract_segments, length, 0, 1), _SEGMENT_SCHEMA
    ).dropna()
    distinct_counts = segments.groupBy("anchor").agg(
        F.count_distinct(F.xxhash64("segment")).alias("n")
    )
    skewed_anchors = distinct_counts.where(F.col("n") > crowd * _SAMPLE_FRACTION)
    return stage_to_parquet(
        skewed_anchors.select("anchor", F.lit(True).alias("crowded"))
    )


def _split_skewed_segments(
    segments: DataFrame, skewed_anchors: DataFrame, length: int
) -> DataFrame:
    """Explode the segments of skewed anchors into passages, each keyed by its own hash."""
    should_split = F.col("crowded") & F.isnotnull("segment")
    max_shift = F.when(should_split, F.length("segment") - length).otherwise(0)
    shifts = F.explode(F.sequence(F.lit(0), max_shift))
    passage = F.substring("segment", F.col("shift") + 1, length)
    start = F.col("start") + F.col("shift")
    return (
        lookup(segments, skewed_anchors, "anchor")
        .withColumn("shift", shifts)
        .select(
            F.when(should_split, F.xxhash64(passage))
            .otherwise(F.col("anchor"))
            .alias("anchor"),
            "doc_id",
            start.alias("start"),
            F.when(should_split, start + length).otherwise(F.col("end")).alias("end"),
            F.when(should_split, passage).otherwise(F.col("segment")).alias("segment"),
        )
    )


def _find_anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets where the passage anchor changes, and the new anchor's hash at each."""
    width = min(_ANCHOR_BYTES, length // 2 + _Q_GRAM // 2) // _Q_GRAM * _Q_GRAM
    n_candidates = length - width + 1
    change_offsets, anchors = [], []
    for scan_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        grams = pack_eight_grams(
            data[scan_start : scan_start + _SCAN_BYTES + length - 1]
        )
        count = len(grams) - width + 1
        hashes = np.uint64(0)
        for offset in range(0, width, _Q_GRAM):
            hashes = mix64(hashes + grams[offset : offset + count])
        minima = hashes & ~_OFFSET_MASK | np.arange(count, dtype=np.uint64)
        window = 1
        while window < n_candidates:
            step = min(window, n_candidates - window)
            minima = np.minimum(minima[:-step], minima[step:])
            window = window + step
        starts = np.flatnonzero(run_start_mask(minima))
        change_offsets.append(scan_start + starts)
        anchors.append(mix64(hashes[minima[starts] & _OFFSET_MASK]))
    return np.concatenate(change_offsets), np.concatenate(anchors).view(np.int64)


def _extract_segments(
    length: int, wave: int, waves: int, batches: Batches
) -> Iterator[list]:
    """Yield the wave's segments, emitting duplicates found map-side as spans without their bytes.

    A segment stays buffered while it keeps recurring, so a task shuffles a frequent one only once.
    """
    buffered = []
    for segments in _cut(length, wave, waves, batches):
        earliest, has_duplicates, duplicate_spans = _deduplicate_segments(
            pa.concat_batches([*buffered, segments])
        )
        buffered = [earliest.filter(has_duplicates)]
        yield earliest.filter(~has_duplicates).columns
        partition_keys = mix64(duplicate_spans[0].view(np.uint64)).view(np.int64)
        yield [
            partition_keys,
            *duplicate_spans,
            pa.nulls(len(partition_keys), pa.binary()),
        ]
    yield from (segments.columns for segments in buffered)


def _cut(
    length: int, wave: int, waves: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for piece in iter_chunks(batches, _COMBINE_BYTES):
        data = b"".join(piece["text"].to_pylist())
        if len(data) < length:
            continue
        sizes = pc.binary_length(piece["text"]).to_numpy()
        text_offsets = lengths_to_offsets(sizes)
        change_offsets, anchors = _find_anchors(data, length)
        starts = np.sort(np.append(change_offsets, text_offsets))
        anchors = anchors[np.searchsorted(change_offsets, starts, side="right") - 1]
        rows = np.searchsorted(text_offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:] + length - 1, len(data)), (text_offsets + sizes)[rows]
        )
        should_emit = (ends - starts >= length) & (anchors % waves == wave)
        starts = starts[should_emit]
        ends = ends[should_emit]
        rows = rows[should_emit]
        anchors = anchors[should_emit]
        shifts = (piece["base"].to_numpy() - text_offsets)[rows]
        for part in starmap(slice, chunk_by_size(ends - starts, 4 * _COMBINE_BYTES)):
            byte_ranges = map(slice, starts[part].tolist(), ends[part].tolist())
            segments = {
                "anchor": anchors[part],
                "doc_id": piece["doc_id"].take(rows[part]),
                "start": starts[part] + shifts[part],
                "end": ends[part] + shifts[part],
                "segment": pa.array(
                    (data[byte_range] for byte_range in byte_ranges), pa.binary()
                ),
            }
            yield pa.record_batch(segments)


def _is_first_occurrence(
    groups: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the occurrences with the lowest (id, offset) in their group."""
    is_first = np.ones(len(groups), bool)
    sentinel = np.iinfo(np.int64).max
    for values in (ids, offsets.astype(np.int64)):
        minima = np.full(groups.max(initial=0) + 1, sentinel)
        np.minimum.at(minima, groups[is_first], values[is_first])
        is_first &= values == minima[groups]
    return is_first


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, list]:
    """Return each segment's first occurrence, whether it has duplicates, and their spans."""
    groups = segments["segment"].dictionary_encode().indices.to_numpy()
    ids, starts, ends = (segments[name].to_numpy() for name in _SPAN_COLUMNS)
    is_first = _is_first_occurrence(groups, ids, starts)
    unique_rows = np.sort(
        np.flatnonzero(is_first)[np.unique(groups[is_first], return_index=True)[1]]
    )
    has_duplicates = np.bincount(groups)[groups[unique_rows]] > 1
    ids = ids[~is_first]
    starts = starts[~is_first]
    ends = ends[~is_first]
    is_span_start = run_start_mask(ids)
    is_span_start[1:] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    return (
        segments.take(unique_rows),
        has_duplicates,
        [ids[is_span_start], starts[is_span_start], ends[np.roll(is_span_start, -1)]],
    )


def _find_repeated_spans(length: int, batches: Batches) -> Iterator[list]:
    """Yield the repeated spans in a stream of segments sorted by anchor.

    Only the current anchor's distinct segments are buffered, regardless of the duplicate count.
    """
    buffered = []
    for batch in batches:
        yield batch.filter(batch["segment"].is_null()).select(_SPAN_COLUMNS).columns
        segments, _, duplicate_spans = _deduplicate_segments(
            pa.concat_batches([*buffered, batch.drop_null()])
        )
        yield duplicate_spans
        if segments.num_rows:
            last_anchor_start = find_runs(segments["anchor"].to_numpy())[0][-1]
            yield from _find_segment_overlaps(
                segments.slice(0, last_anchor_start), length
            )
            buffered = [segments.slice(last_anchor_start)]
    for segments in buffered:
        yield from _find_segment_overlaps(segments, length)


def _find_segment_overlaps(segments: pa.RecordBatch, length: int) -> Iterator[list]:
    """Yield the repeated spans among distinct segments, sorting a few anchors at a time."""
    _, group_sizes = find_runs(segments["anchor"].to_numpy())
    segments = segments.filter(np.repeat(group_sizes > 1, group_sizes))
    group_sizes = group_sizes[group_sizes > 1]
    bounds = np.append(0, np.cumsum(group_sizes))
    for start, end in chunk_by_size(group_sizes, _SORT_BYTES // length):
        part = segments.slice(bounds[start], bounds[end] - bounds[start])
        ids, starts, ends = (part[name].to_numpy() for name in _SPAN_COLUMNS)
        counts = ends - starts - length + 1
        suffixes = concat_ranges(lengths_to_offsets(ends - starts), counts)
        buckets = compute_bucket_pointers(
            b"".join(part["segment"].to_pylist()), length
        )[suffixes]
        ids = np.repeat(ids, counts)
        offsets = concat_ranges(starts, counts)
        duplicates = np.flatnonzero(~_is_first_occurrence(buckets, ids, offsets))
        run_starts, run_lengths = find_runs(
            suffixes[duplicates] - np.arange(len(duplicates))
        )
        run_starts = duplicates[run_starts]
        yield [
            ids[run_starts],
            offsets[run_starts],
            offsets[run_starts] + run_lengths + length - 1,
        ]


def _remove_spans(piece: pa.RecordBatch) -> list:
    removed_spans, cleaned_texts = [], []
    for text, packed_spans in zip(piece["text"].to_pylist(), piece["spans"]):
        spans = (
            packed_spans.values.to_numpy()
            if packed_spans.is_valid
            else np.empty(0, np.int64)
        )
        starts, ends = (
            bounds.tolist() for bounds in merge_spans(*np.divmod(spans, 1 << 32))
        )
        removed_spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
    return [
        piece["doc_id"],
        pc.binary_length(piece["text"]),
        removed_spans,
        cleaned_texts,
    ]

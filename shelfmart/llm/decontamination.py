"""Detect benchmark passages in documents using q-gram filtering and banded alignment.

Texts are lowercased for comparison, and each run of non-alphanumeric characters is collapsed to
one space. A *window* is any m-character substring of a benchmark item. By the q-gram lemma, a
substring within k edits of a window shares at least m + 1 - q(k + 1) of its q-grams, all on k + 1
adjacent diagonals. Shared q-grams are therefore counted along overlapping diagonal bands, and only
the windows that reach this bound in a band are aligned there. The filter has no false negatives.

The benchmark is broadcast and indexed in blocks of bounded size. The corpus is scanned once per
block, and its texts are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import chunk_by_size, merge_spans, concat_ranges, find_runs
from shelfmart.llm.batches import (
    Batches,
    decode_texts,
    map_batches,
    map_text_chunks,
    iter_chunks,
    select_texts,
    encode_utf8,
)
from shelfmart.llm.staging import exclude_by_ids, stage_to_parquet
from shelfmart.llm.words import SPACE, fold_characters
from shelfmart.operators.joins import lookup

_SLOT_BITS = 22
_HITS_PER_BATCH = 1 << 20
_CHARACTERS_PER_BATCH = 1 << 17
_ALIGNMENTS_PER_BATCH = 1 << 12
_INFINITE_DISTANCE = 1 << 14


@dataclass(frozen=True)
class MatchTolerance:
    """Match criteria: any `window` consecutive characters of an item, within `error_rate`.

    Shorter items are matched in full. Items with fewer than `min_length` characters are skipped,
    because they could match by chance.
    """

    window: int = 64
    error_rate: float = 0.08
    q: int = 9
    min_length: int = 27

    def __post_init__(self):
        lengths = np.arange(self.min_length, self.window + 1)
        if not len(lengths) or self.shared_grams(lengths).min() < 1:
            raise ValueError(
                "the q-gram bound must be positive: lower q or the error rate"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.error_rate).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edits(lengths) + 1)

    @property
    def band_step(self) -> int:
        """The stride between bands, in diagonals. Each band is twice this wide."""
        return int(self.window * self.error_rate) + 1

    @property
    def segment(self) -> int:
        """The segment length used to index items. Each window is contained in exactly one."""
        return 4 * self.window


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    segments_per_block: int = 12_500,
) -> DataFrame:
    """Return one row per matching document (`doc_id`, `text`) and item (`item_id`, `text`).

    `start` and `end` are code point offsets enclosing the matches in the document, and `edits` is
    the minimum edit distance of any matching window. About `segments_per_block` segments are
    broadcast at a time.

    Null and empty texts never match. Rows with the same id count as one document or item, as do
    items with a null id; documents with a null id cannot be identified and are skipped. Long texts
    are not truncated, other columns are ignored, and an empty input produces no rows.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), encode_utf8("text").alias("text")
    )
    split_items = partial(_split_into_segments, tolerance)
    segments = stage_to_parquet(
        map_text_chunks(items, split_items, "item_id long, segment string")
    )
    num_blocks = max(math.ceil(segments.count() / segments_per_block), 1)
    texts = select_texts(documents).where("doc_id IS NOT NULL")

    def search(block: int) -> DataFrame:
        block_segments = segments.where(
            F.pmod(F.xxhash64("item_id", "segment"), F.lit(num_blocks)) == block
        )
        broadcast_segments = documents.sparkSession.sparkContext.broadcast(
            block_segments.distinct().toArrow()
        )
        schema = "doc_id long, item_id long, start long, end long, edits int"
        block_matches = stage_to_parquet(
            map_batches(
                texts, partial(_search_block, broadcast_segments, tolerance), schema
            )
        )
        broadcast_segments.destroy()
        return block_matches

    matches = reduce(DataFrame.union, map(search, range(num_blocks)))
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, `n_items` and `matches` for each input row.

    See `find_benchmark_matches`. With an empty benchmark, no document is contaminated.
    """
    match = F.struct("item_id", "start", "end", "edits")
    matches_df = find_benchmark_matches(documents, benchmark, tolerance)
    matches_df = matches_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    matches = F.coalesce("matches", F.array())
    return lookup(documents.select("doc_id"), matches_df, "doc_id").select(
        "doc_id",
        F.isnotnull("matches").alias("contaminated"),
        F.size(matches).cast("long").alias("n_items"),
        matches.alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop the documents reported by `find_benchmark_matches`, preserving all columns."""
    return exclude_by_ids(
        documents,
        stage_to_parquet(find_benchmark_matches(documents, benchmark, tolerance)),
    )


def _normalise_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised characters, their offsets in the source texts, and text boundaries."""
    characters, text_offsets = fold_characters(texts)
    is_alnum = characters != SPACE
    positions = np.flatnonzero(is_alnum | np.append(False, is_alnum[:-1]))
    bounds = np.append(np.searchsorted(positions, text_offsets), len(positions))
    return (
        characters[positions],
        positions - np.repeat(text_offsets, np.diff(bounds)),
        bounds,
    )


def _split_into_segments(tolerance: MatchTolerance, piece: pa.RecordBatch) -> list:
    characters, _, bounds = _normalise_texts(decode_texts(piece))
    rows, segments = [], []
    for row, item_chars in enumerate(np.split(characters, bounds[1:-1])):
        text = item_chars.tobytes().decode("utf-16-le").rstrip()
        if len(text) >= tolerance.min_length:
            num_windows = max(len(text) - tolerance.window, 0) + 1
            for start in range(
                0, num_windows, tolerance.segment - tolerance.window + 1
            ):
                rows.append(row)
                segments.append(text[start : start + tolerance.segment])
    return [piece["item_id"].take(np.array(rows, np.int64)), segments]


def _hash_qgrams(characters: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each offset along the last axis."""
    count = max(characters.shape[-1] - q + 1, 0)
    hashes = np.zeros((*characters.shape[:-1], count), np.uint32)
    for offset in range(q):
        hashes += characters[..., offset : offset + count]
        hashes *= np.uint32(0x9E3779B1)
    return (hashes >> 32 - _SLOT_BITS).astype(np.intp)


class _Regions(NamedTuple):
    """Runs of `counts` consecutive windows from `starts`, each in one segment and diagonal band."""

    segments: np.ndarray
    diagonals: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Regions":
        return _Regions(*(column[indexer] for column in self))

    def split(self, max_windows: int) -> Iterator["_Regions"]:
        """Split into runs of at most `max_windows` windows, yielded in batches for alignment."""
        num_parts = -(-self.counts // max_windows)
        repeated = self.take(np.repeat(np.arange(len(num_parts)), num_parts))
        offsets = concat_ranges(np.zeros_like(num_parts), num_parts) * max_windows
        counts = np.minimum(repeated.counts - offsets, max_windows)
        subregions = repeated._replace(starts=repeated.starts + offsets, counts=counts)
        for start in range(0, len(counts), _ALIGNMENTS_PER_BATCH):
            yield subregions.take(slice(start, start + _ALIGNMENTS_PER_BATCH))


class _QGramIndex:
    """An inverted index of q-gram positions in a block of segments."""

    def __init__(self, segments: list[str], tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.lengths = np.array([len(segment) for segment in segments], np.int64)
        self.windows = np.minimum(self.lengths, tolerance.window)
        self.bounds = tolerance.shared_grams(self.windows)
        self.budgets = tolerance.edits(self.windows)
        padded = "".join(segment.ljust(tolerance.segment) for segment in segments)
        self.characters = np.frombuffer(padded.encode("utf-16-le"), np.uint16)

        slots = _hash_qgrams(
            self.characters.reshape(-1, tolerance.segment), tolerance.q
        )
        in_bounds = np.arange(slots.shape[1]) + tolerance.q <= self.lengths[:, None]
        order = np.argsort(slots[in_bounds])
        self.segments, self.offsets = (
            axis[order].astype(np.int32) for axis in np.nonzero(in_bounds)
        )
        counts = np.bincount(slots[in_bounds], minlength=1 << _SLOT_BITS)
        self.used = counts > 0
        self.firsts = np.append(0, np.cumsum(counts)).astype(np.int32)

    def hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of q-gram hits as (index entries, text positions).

        Batches overlap so that every match is fully contained in at least one.
        """
        overlap = self.tolerance.window + self.tolerance.band_step
        for start in range(0, len(text), _CHARACTERS_PER_BATCH):
            slots = _hash_qgrams(
                text[start : start + _CHARACTERS_PER_BATCH + overlap], self.tolerance.q
            )
            positions = np.flatnonzero(self.used[slots])
            entry_starts = self.firsts[slots[positions]]
            counts = self.firsts[slots[positions] + 1] - entry_starts
            for low, high in chunk_by_size(counts, _HITS_PER_BATCH):
                batch = slice(low, high + overlap)
                yield concat_ranges(entry_starts[batch], counts[batch]), np.repeat(
                    positions[batch] + start, counts[batch]
                )

    def regions(self, entries: np.ndarray, positions: np.ndarray) -> _Regions:
        """Find the windows whose hits reach the q-gram bound within one band."""
        q = self.tolerance.q
        band_step = self.tolerance.band_step
        segment_length = self.tolerance.segment
        offsets = self.offsets[entries]
        bands = (
            (self.segments[entries].astype(np.int64) << 32)
            + (positions - offsets) // band_step
            + segment_length
        )
        # Sort hits by a composite (band, offset) key that keeps bands more than a window apart.
        key_stride = 2 * segment_length
        keys = bands * key_stride + offsets
        keys = np.sort(np.append(keys, keys - key_stride))

        lookahead = keys[self.bounds.min() - 1 :]
        first = np.flatnonzero(
            lookahead - keys[: len(lookahead)] <= self.tolerance.window - q
        )
        base_keys = keys[first] - keys[first] % key_stride
        segments = base_keys // key_stride >> 32
        last = first + self.bounds[segments] - 1
        low = np.maximum(
            keys.take(last, mode="clip") + q - self.windows[segments], base_keys
        )
        high = np.minimum(
            keys[first], base_keys + (self.lengths - self.windows)[segments]
        )
        meets_bound = (last < len(keys)) & (low <= high)

        low, end = merge_spans(low[meets_bound], high[meets_bound] + 1)
        segments, bands = np.divmod(low // key_stride, 1 << 32)
        return _Regions(
            segments, (bands - segment_length) * band_step, low % key_stride, end - low
        )

    def align(
        self, regions: _Regions, text: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run banded alignment on the substring common to all windows of each region.

        Returns the minimum edit distance and the end position of that alignment. The distance is a
        lower bound for every window in the region. Only text within `limits` can match.
        """
        starts = regions.starts + regions.counts - 1
        lengths = self.windows[regions.segments] - regions.counts + 1
        rows = (
            np.arange(lengths.max())[:, None]
            + regions.segments * self.tolerance.segment
        )
        band_offsets = np.arange(2 * self.tolerance.band_step, dtype=np.int16)[:, None]
        positions = np.arange(len(rows) + len(band_offsets))[:, None] + (
            regions.diagonals + starts
        )
        text_chars = text.take(positions, mode="clip") * (
            (limits[0] <= positions) & (positions < limits[1])
        )
        costs = np.zeros((len(band_offsets), len(starts)), np.int16)
        final_costs = np.full_like(costs, _INFINITE_DISTANCE)
        for row, pattern_chars in enumerate(
            self.characters.take(rows + starts, mode="clip")
        ):
            deletion_costs = costs[1:] + 1
            costs += text_chars[row : row + len(band_offsets)] != pattern_chars
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for gap in (
                1 << power for power in range((len(band_offsets) - 1).bit_length())
            ):
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            if (is_finished := lengths == row + 1).any():
                final_costs[:, is_finished] = costs[:, is_finished]
        return final_costs.min(axis=0), positions[0] + lengths + final_costs.argmin(
            axis=0
        )

    def candidates(self, text: np.ndarray) -> Iterator[_Regions]:
        """Yield single-window candidates, pruning runs of adjacent windows with one alignment."""
        for entries, positions in self.hits(text):
            for regions in self.regions(entries, positions).split(
                self.tolerance.window // 4 + 1
            ):
                edits, _ = self.align(regions, text, np.array([0, len(text)]))
                yield from regions.take(edits <= self.budgets[regions.segments]).split(
                    1
                )

    def matches(
        self, text: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield verified matches in concatenated texts as [row, segment, first, last, edits]."""
        max_span = self.tolerance.window + 2 * self.tolerance.band_step
        for windows in self.candidates(text):
            # A band may overlap several texts, so align it within each one separately.
            starts = windows.diagonals + windows.starts
            low, high = np.searchsorted(
                bounds[1:-1], [starts, starts + max_span], side="right"
            )
            rows = concat_ranges(low, high - low + 1)
            candidates = windows.take(np.repeat(np.arange(len(low)), high - low + 1))
            limits = np.array([bounds[rows], bounds[rows + 1] - 1])
            edits, ends = self.align(candidates, text, limits)
            span = [ends - self.windows[candidates.segments], ends - 1]
            first, last = np.clip(span, *limits - [[0], [1]])
            is_match = edits <= self.budgets[candidates.segments]
            yield [
                column[is_match]
                for column in (rows, candidates.segments, first, last, edits)
            ]


def _search_block(
    block: Broadcast, tolerance: MatchTolerance, batches: Batches
) -> Iterator[list]:
    """Yield a block's matches, one row per run of windows with the same document and segment."""
    index = _QGramIndex(block.value["segment"].to_pylist(), tolerance)
    item_ids = block.value["item_id"].combine_chunks()
    for chunk in iter_chunks(batches):
        text, offsets, bounds = _normalise_texts(decode_texts(chunk))
        for rows, segments, first, last, edits in index.matches(text, bounds):
            run_starts, _ = find_runs(rows * len(item_ids) + segments)
            yield [
                chunk["doc_id"].take(rows[run_starts]),
                item_ids.take(segments[run_starts]),
                offsets[np.minimum.reduceat(first, run_starts)],
                offsets[np.maximum.reduceat(last, run_starts)] + 1,
                np.minimum.reduceat(edits, run_starts),
            ]

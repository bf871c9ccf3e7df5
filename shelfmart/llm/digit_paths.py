"""Compact encoding of context counts as digit *paths*, each keyed by its starting context.

Within a word, each digit's context is the previous context extended by one digit. One hash and a few
digits therefore encode one context per digit, and a context's counts are the sum over the paths
through it. Words are split into paths at fixed offsets, so all paths through a context share a
starting context. The first path is short, which reduces skew by spreading the continuations of a
frequent word over many starting contexts.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
    mix64,
)

CONTEXT_BYTES = 24
END = b"\n"
PATH_DIGITS = 7
_FIRST_PATH_DIGITS = 3
_BYTES = pa.array([bytes([byte]) for byte in range(256)], pa.large_binary())


class Paths(NamedTuple):
    """Columnar paths. Each 32-bit spelling has its digits on top and its length in the low 4 bits."""

    contexts: np.ndarray
    spellings: np.ndarray
    counts: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Paths"]) -> "Paths":
        empty_columns = [
            np.empty(0, dtype) for dtype in (np.uint64, np.uint32, np.int64)
        ]
        return cls(*map(np.concatenate, zip(empty_columns, *parts)))

    @classmethod
    def unpacked(cls, data: bytes) -> "Paths":
        stream = io.BytesIO(data)
        dtypes = ("<u8", "<i8", "<u4", "<i8")
        deltas, run_lengths, spellings, counts = (
            _read(stream, dtype) for dtype in dtypes
        )
        return cls(np.repeat(np.cumsum(deltas), run_lengths), spellings, counts)

    def packed(self) -> bytes:
        """Serialise sorted paths, with run-length and delta encoding for the contexts."""
        starts, run_lengths = find_runs(self.contexts)
        deltas = np.diff(self.contexts[starts], prepend=np.uint64(0))
        return b"".join(
            map(
                _compress_byte_planes,
                (deltas, run_lengths, self.spellings, self.counts),
            )
        )

    @property
    def size(self) -> int:
        return len(self.counts)

    @property
    def lengths(self) -> np.ndarray:
        return (self.spellings & 15).astype(np.intp)

    def at(self, indices: np.ndarray | slice) -> "Paths":
        return Paths(*(column[indices] for column in self))

    def starting_from(self, contexts: np.ndarray) -> "Paths":
        """Return the paths that start from any of `contexts`. The paths must be sorted."""
        contexts = np.sort(contexts)
        contexts = contexts[run_start_mask(contexts)]
        starts, ends = (
            self.contexts.searchsorted(contexts, side) for side in ("left", "right")
        )
        return self.at(concat_ranges(starts, ends - starts))

    def added(self) -> tuple["Paths", np.ndarray]:
        """Return the sorted distinct paths with summed counts, and each input's index in them."""
        order, contexts = _argsort_with_values(self.contexts)
        key_order, keys = _argsort_with_values(
            path_keys(contexts, self.spellings.take(order)).view(np.uint64)
        )
        order = order.take(key_order)
        is_first = run_start_mask(keys)
        inverse = np.empty(self.size, np.intp)
        starts = np.flatnonzero(is_first)
        inverse[order] = np.cumsum(is_first) - 1
        counts = np.bincount(inverse, self.counts).astype(np.int64)
        return (
            Paths(contexts.take(starts), keys.take(starts).astype(np.uint32), counts),
            inverse,
        )

    def cells(self) -> np.ndarray:
        """Return context hash * 16 + digit for every digit of every path, as a flat array."""
        lengths = self.lengths
        depths = concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint64)
        prefixes = (
            np.repeat(self.spellings | np.uint64(1 << 32), lengths) >> 28 - 4 * depths
        )
        return (
            _hash_values(
                np.repeat(self.contexts, lengths) ^ _hash_values(prefixes >> 4)
            )
            << 4
            | prefixes & 15
        )


class PathIndex:
    """Index of the distinct `paths` of all four predictors over a batch of text blocks.

    Each block starts with `CONTEXT_BYTES` bytes of history, which are not predicted. `lengths` holds
    the digit count of each of the 256 byte values, and `digits` holds their concatenated digits.
    """

    def __init__(
        self, blocks: Sequence[bytes], lengths: np.ndarray, digits: np.ndarray
    ):
        data = b"".join(blocks)
        sizes = np.array([len(block) for block in blocks], np.intp)
        block_starts = lengths_to_offsets(sizes)
        windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=1)
        ngrams = pa.array(
            windows[concat_ranges(block_starts + CONTEXT_BYTES, sizes - CONTEXT_BYTES)]
            >> 24
        ).dictionary_encode()
        self._grams = ngrams.indices.to_numpy()
        five_grams = ngrams.dictionary.to_numpy()

        vocabulary, prev_word_ids, word_ids, split_indices = _words(data, block_starts)
        _, offsets, vocab_bytes = vocabulary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(vocabulary) + 1)
        vocab_bytes = np.frombuffer(vocab_bytes, np.uint8, offsets[-1])
        vocab_digits = digits[
            concat_ranges(
                lengths_to_offsets(lengths)[vocab_bytes], lengths[vocab_bytes]
            )
        ]
        self._word_digits = np.add.reduceat(lengths[vocab_bytes], offsets[:-1])
        paths_per_word, prefix_hashes, spellings, word_hashes = _cut(
            vocab_digits, self._word_digits
        )

        # A word that starts in the history is counted in full, then its prefix is subtracted.
        self._words, self._beginnings = np.split(
            word_ids, [len(word_ids) - len(split_indices)]
        )
        self._cut, signs = split_indices, np.repeat(
            [1, -1], [len(self._words), len(split_indices)]
        )
        last_bytes = (five_grams >> 32).astype(np.intp)
        ngram_counts = np.bincount(self._grams)
        self._gram_digits = lengths[last_bytes]
        vocab_ids = np.arange(len(vocabulary))
        seeds = [
            five_grams >> 16 & 0xFFFF,
            five_grams & 0xFFFFFFFF,
            np.zeros_like(word_hashes),
            word_hashes[prev_word_ids],
        ]
        seeds = np.concatenate(
            [seed + np.uint64(n + 1 << 48) for n, seed in enumerate(seeds)]
        )
        entry_ids = np.concatenate([last_bytes, last_bytes, vocab_ids, word_ids])
        word_counts = np.bincount(word_ids, signs, len(vocabulary)).astype(np.int64)
        counts = np.concatenate([ngram_counts, ngram_counts, word_counts, signs])
        sizes = paths_per_word[entry_ids]
        path_indices = concat_ranges(
            lengths_to_offsets(paths_per_word)[entry_ids], sizes
        )
        contexts = np.repeat(_hash_values(seeds), sizes) + prefix_hashes[path_indices]
        self.paths, self._places = Paths(
            contexts, spellings[path_indices], np.repeat(counts, sizes)
        ).added()

    def spread(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Map one value per digit of `paths` to the blocks' digits, as one array per predictor."""
        lengths = self.paths.lengths
        ngram_lengths = self._gram_digits
        word_lengths = self._word_digits
        digit_indices = concat_ranges(
            lengths_to_offsets(lengths)[self._places], lengths[self._places]
        )
        ends = np.cumsum([ngram_lengths.sum(), ngram_lengths.sum(), word_lengths.sum()])
        by_predictor = np.split(values.take(digit_indices), ends)
        ngram_indices = concat_ranges(
            lengths_to_offsets(ngram_lengths)[self._grams], ngram_lengths[self._grams]
        )
        full_lengths = word_lengths[self._words]
        skipped = np.zeros(len(self._words), np.intp)
        skipped[self._cut] = word_lengths[self._beginnings]
        word_indices = concat_ranges(
            lengths_to_offsets(word_lengths)[self._words] + skipped,
            full_lengths - skipped,
        )
        text_indices = concat_ranges(
            lengths_to_offsets(full_lengths) + skipped, full_lengths - skipped
        )
        return map(
            np.take,
            by_predictor,
            (ngram_indices, ngram_indices, word_indices, text_indices),
        )


def path_keys(contexts: np.ndarray, spellings: np.ndarray) -> np.ndarray:
    """Build sort keys with the context's run number in the high bits and the spelling in the low."""
    return np.cumsum(run_start_mask(contexts)) << 32 | spellings


def _argsort_with_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values of an unsigned array.

    Much faster than `argsort` when there are many duplicates. The high bits are sorted first, with
    each index packed into the low bits, so the final stable sort runs on nearly sorted input.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values << 64 - int(values.max(initial=1)).bit_length() & ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    nearly_sorted = values.take(order)
    final_order = np.argsort(nearly_sorted, kind="stable")
    return order.take(final_order), nearly_sorted.take(final_order)


def _compress_byte_planes(values: np.ndarray) -> bytes:
    """Compress each byte plane separately, omitting high-order planes that are all zero."""
    width = (
        int(values.view(f"u{values.itemsize}").max(initial=0)).bit_length() + 7
    ) // 8
    raw_planes = (
        values.view(np.uint8)[byte_index :: values.itemsize].copy()
        for byte_index in range(width)
    )
    planes = [pa.compress(plane, "zstd", asbytes=True) for plane in raw_planes]
    return b"".join(
        [np.array([len(values), width, *map(len, planes)], "<u4").tobytes(), *planes]
    )


def _read(stream: io.BytesIO, dtype: str) -> np.ndarray:
    size, width = np.frombuffer(stream.read(8), "<u4").tolist()
    values = np.zeros(size, dtype)
    for byte_index, length in enumerate(
        np.frombuffer(stream.read(4 * width), "<u4").tolist()
    ):
        plane = pa.decompress(stream.read(length), size, "zstd", asbytes=True)
        values.view(np.uint8)[byte_index :: values.itemsize] = np.frombuffer(
            plane, np.uint8
        )
    return values


def _hash_values(values: np.ndarray) -> np.ndarray:
    return mix64(mix64(mix64(values)))


def _words(
    data: bytes, block_starts: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, previous word ids, predicted word ids and indices of split words.

    The vocabulary starts with the 256 byte values, and words include their trailing delimiter. A
    word is split if it starts in the history; the ids of those prefixes follow the predicted words.
    """
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_values[:-1] == ord(" ")) | (byte_values[:-1] == END[0])
    is_boundary[block_starts[:, None] + np.arange(3)] = True
    offsets = np.flatnonzero(is_boundary)
    first_words = offsets.searchsorted(block_starts + CONTEXT_BYTES, "right") - 1
    block_ends = np.append(block_starts, len(data))[1:]
    words_per_block = offsets.searchsorted(block_ends) - first_words
    is_split = offsets[first_words] < block_starts + CONTEXT_BYTES
    prefixes = [
        data[word_start : block_start + CONTEXT_BYTES]
        for word_start, block_start in zip(
            offsets[first_words[is_split]], block_starts[is_split]
        )
    ]

    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(_BYTES.type, len(offsets) - 1, buffers)
    encoded = pa.concat_arrays(
        [_BYTES, words, pa.array(prefixes, _BYTES.type)]
    ).dictionary_encode()
    ids = encoded.indices.to_numpy()[len(_BYTES) :]
    predicted_indices = concat_ranges(first_words, words_per_block)
    prev_word_ids = ids[np.append(predicted_indices, first_words[is_split]) - 1]
    predicted_ids = ids[predicted_indices]
    split_indices = lengths_to_offsets(words_per_block)[is_split]
    return (
        encoded.dictionary,
        prev_word_ids,
        np.append(predicted_ids, ids[len(words) :]),
        split_indices,
    )


def _cut(digits: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split words into paths, given each word's digit count in `lengths`.

    Returns the number of paths per word, each path's prefix hash (over the earlier paths of its
    word), each path's spelling, and each word's hash.
    """
    padding = PATH_DIGITS - _FIRST_PATH_DIGITS
    paths_per_word = (lengths + padding - 1) // PATH_DIGITS + 1
    positions = concat_ranges(np.zeros_like(paths_per_word), paths_per_word)
    word_starts = lengths_to_offsets(paths_per_word)
    ends = np.minimum(
        (positions + 1) * PATH_DIGITS - padding, np.repeat(lengths, paths_per_word)
    )
    sizes = ends - np.maximum(positions * PATH_DIGITS - padding, 0)
    shifted = digits.astype(np.int64) << 28 - 4 * concat_ranges(
        np.zeros_like(sizes), sizes
    )
    spellings = np.add.reduceat(shifted, lengths_to_offsets(sizes)) | sizes
    hashes = _hash_values((positions << 32 | spellings).view(np.uint64))
    prefix_hashes = np.cumsum(hashes) - hashes
    prefix_hashes -= np.repeat(prefix_hashes[word_starts], paths_per_word)
    return (
        paths_per_word,
        prefix_hashes,
        spellings.astype(np.uint32),
        np.add.reduceat(hashes, word_starts),
    )

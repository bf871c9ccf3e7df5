"""Bitwise logistic context mixing (Mahoney, 2005), vectorised with NumPy.

Each byte is Huffman-coded as four-bit *digits*, usually just one, and predicted bit by bit.
Several *predictors* each hash a different context, with the byte's earlier digits, to 60 bits.
A context hash and the next digit identify a *cell*, and the counts of a context's sixteen cells
give the log odds of each next bit. A *mixer* takes a weighted sum of the log odds, using a weight
set that a *gate* selects from the contexts' confidence levels. An adaptive probability map (APM)
then corrects the sum. The weights and APM are learned online: predict first, then update.

A *count table* is an array of two rows: distinct cells in ascending order, and their counts.
`Paths` store the same counts far more compactly and give the same predictions.

Log odds are always those of the observed bit. The mixer has no bias and the APM is an odd
function, so the probabilities of a bit's two values sum to one.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfmart.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from shelfmart.llm.digit_paths import (
    END,
    PATH_DIGITS,
    CONTEXT_BYTES,
    Paths,
    PathIndex,
    path_keys,
)
from shelfmart.llm.logistic import sigmoid

# Contexts: the last two bytes, the last four, the word prefix, and that plus the previous word.
NUM_PREDICTORS = 4
# A cell's prediction holds the log odds of its four bits and its context's confidence level.
PREDICTION_BYTES = 5

_NUM_LEVELS = 3
_NUM_GATES = _NUM_LEVELS ** (NUM_PREDICTORS - 1)
_CONFIDENCE_THRESHOLD = 8
# Fixed-point scales for log odds and weights, chosen so that weighted sums fit in 16 bits.
_ODDS_STEPS, _WEIGHT_STEPS = 12, 64
_NUM_KNOTS = 17
_STEP_BYTES = 1 << 16
_FIRST_BLOCK, _LAST_BLOCK = 256, 4096
_ADAPTATION_RATE = 0.02
# The prior weight, and the regularisation strength towards it and towards zero APM corrections.
_FIRST_WEIGHT, _FIRMNESS = 0.3, 30.0

_DIGITS = np.arange(16)
# Sizes of the four accumulators that `learn_online` returns as one flat array.
_MIXER_STATS_SIZES = (
    _NUM_GATES * NUM_PREDICTORS**2,
    _NUM_GATES * NUM_PREDICTORS,
    _NUM_KNOTS,
    _NUM_KNOTS,
)
MIXER_STATS_LENGTH = sum(_MIXER_STATS_SIZES)


def encode_symbols(text: bytes) -> bytes:
    """Return the model input: `CONTEXT_BYTES` of padding, the lowercased words and a terminator."""
    return END * CONTEXT_BYTES + b" ".join(text.lower().split()) + END


@dataclass(frozen=True)
class PredictorOutputs:
    """Predictor outputs for concatenated texts of `sizes` bytes.

    `opinions[predictor, n]` packs the log odds of the nth digit's four bits into one integer, and
    `gates[n]` selects its weights. The digits of the kth byte start at `firsts[k]`.
    """

    sizes: np.ndarray
    firsts: np.ndarray
    opinions: np.ndarray
    gates: np.ndarray


@dataclass(frozen=True)
class Layout:
    """The Huffman code that maps text to digits and to the cells in which they are counted.

    `lengths` holds each byte's code length in digits. `steps` holds the concatenated codes, with
    each digit stored as tree node * 16 + digit.
    """

    lengths: np.ndarray
    steps: np.ndarray

    @classmethod
    def suiting(cls, frequencies: np.ndarray) -> "Layout":
        """Build a 16-ary Huffman code from the frequencies of the 256 byte values."""
        heap = sorted((n + 1, [byte]) for byte, n in enumerate(frequencies))
        paths = [[] for _ in heap]
        while (node := len(heap)) > 1:
            weights, branches = zip(*[heapq.heappop(heap) for _ in _DIGITS])
            for digit, members in enumerate(branches):
                for byte in members:
                    paths[byte].insert(0, node * 16 + digit)
            heapq.heappush(heap, (sum(weights), sum(branches, [])))
        return cls(np.array(list(map(len, paths))), np.array(sum(paths, []), np.uint32))

    def cells(self, blocks: Sequence[bytes]) -> np.ndarray:
        """Return context hash * 16 + digit for the blocks' nth digit, indexed by `[predictor, n]`.

        Each block starts with `CONTEXT_BYTES` bytes of context, which are not predicted.
        """
        path_index = PathIndex(blocks, self.lengths, self.steps & 15)
        return np.array(list(path_index.spread(path_index.paths.cells())))

    def reading(self, texts: Sequence[bytes]) -> PathIndex:
        """Build the path index over all digits of texts produced by `encode_symbols`."""
        return PathIndex(list(_blocks(texts)), self.lengths, self.steps & 15)

    def tally(self, texts: Sequence[bytes]) -> np.ndarray:
        """Build the count table over all digits of texts produced by `encode_symbols`."""
        return build_count_table(self.reading(texts).paths)

    def evidence(
        self, texts: Sequence[bytes], predictions: np.ndarray
    ) -> PredictorOutputs:
        """Map predictions for the cells of `self.tally(texts)` to the texts' digits."""
        paths = self.reading(texts).paths
        indices = build_count_table(paths)[0].searchsorted(paths.cells())
        # No digit uses a cell that is missing from the count table, so its prediction is arbitrary.
        return self.evidence_along(
            texts, np.pad(predictions.T, ((0, 1), (0, 0)))[indices]
        )

    def evidence_along(
        self, texts: Sequence[bytes], predictions: np.ndarray
    ) -> PredictorOutputs:
        """Map predictions for the paths of `self.reading(texts)` to the texts' digits."""
        padded = np.ndarray(
            len(predictions),
            "<i8",
            predictions.tobytes() + bytes(3),
            0,
            PREDICTION_BYTES,
        )
        log_odds, levels = [], []
        for packed in self.reading(texts).spread(padded):
            log_odds.append(packed.astype(np.int32))
            levels.append(packed.view(np.int8)[4::8].copy())
        gates = sum(level * _NUM_LEVELS**n for n, level in enumerate(levels[1:]))
        data = np.frombuffer(b"".join(text[CONTEXT_BYTES:] for text in texts), np.uint8)
        sizes = np.array([len(text) - CONTEXT_BYTES for text in texts])
        digit_offsets = np.append(0, np.cumsum(self.lengths.take(data)))
        return PredictorOutputs(sizes, digit_offsets, np.array(log_odds), gates)


def _blocks(texts: Sequence[bytes]) -> Iterator[bytes]:
    """Split encoded texts into blocks, each prefixed with its context bytes."""
    for text in texts:
        for start in range(0, len(text) - CONTEXT_BYTES, _STEP_BYTES):
            yield text[start : start + CONTEXT_BYTES + _STEP_BYTES]


def _counts_to_log_odds(
    match_counts: np.ndarray, mismatch_counts: np.ndarray
) -> np.ndarray:
    """Convert a predictor's counts to smoothed log odds, scaled by `_ODDS_STEPS`."""
    odds = (match_counts + np.float32(0.2)) / (mismatch_counts + np.float32(0.2))
    return np.clip(np.rint(np.log(odds) * _ODDS_STEPS), -127, 127)


def _split_like(values: np.ndarray, arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
    return np.split(
        values, np.cumsum([array.shape[-1] for array in arrays[:-1]], dtype=int), -1
    )


def _sum_counts_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by cell, returning the count table and each input cell's index in it."""
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return (
        np.array([unique_cells, np.bincount(inverse, counts).astype(np.uint64)]),
        inverse,
    )


def build_count_table(paths: Paths) -> np.ndarray:
    """Aggregate path counts by cell, dropping cells with a zero count."""
    count_table = _sum_counts_by_cell(
        paths.cells(), np.repeat(paths.counts, paths.lengths)
    )[0]
    return count_table[:, count_table[1] > 0]


def _iter_branch_counts(
    count_table: Sequence[np.ndarray], offsets: np.ndarray | int = 0
) -> Iterator[np.ndarray]:
    """Yield how often each cell's context preceded the first 0, 1, 2, 3 and 4 bits of its digit.

    The input may be several concatenated count tables that start at `offsets`.
    """
    cells = count_table[0]
    counts = count_table[1].astype(float)
    for shift in range(4, -1, -1):
        is_start = run_start_mask(cells >> shift)
        is_start[offsets] = True
        branch_ids = np.cumsum(is_start)
        yield np.bincount(branch_ids, counts).take(branch_ids)


def _predict_from_branches(branch_counts: Iterator[np.ndarray]) -> np.ndarray:
    parent_counts = next(branch_counts)
    predictions = np.empty((PREDICTION_BYTES, len(parent_counts)), np.int8)
    predictions[4] = (parent_counts > 0).astype(np.int8) + (
        parent_counts >= _CONFIDENCE_THRESHOLD
    )
    for log_odds, counts in zip(predictions, branch_counts):
        log_odds[:] = _counts_to_log_odds(
            counts.astype(np.float32), (parent_counts - counts).astype(np.float32)
        )
        parent_counts = counts
    return predictions


def predict_cells(
    counts: np.ndarray, queries: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return predictions for each array of cells in `queries`, using the count table `counts`."""
    cells = np.concatenate([counts[0], *queries])
    num_known = counts.shape[1]
    merged, inverse = _sum_counts_by_cell(
        cells, np.pad(counts[1], (0, len(cells) - num_known))
    )
    return _split_like(
        _predict_from_branches(_iter_branch_counts(merged)).take(
            inverse[num_known:], axis=1
        ),
        queries,
    )


def predict_leave_one_out(
    count_tables: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return the merged count table and each table's leave-one-out and in-sample predictions."""
    stacked = np.hstack(count_tables)
    merged, inverse = _sum_counts_by_cell(*stacked)
    own_counts = _iter_branch_counts(
        stacked,
        lengths_to_offsets(np.array([table.shape[1] for table in count_tables])),
    )
    total_counts = list(_iter_branch_counts(merged))
    other_counts = (
        total.take(inverse) - own for total, own in zip(total_counts, own_counts)
    )
    in_sample = _predict_from_branches(iter(total_counts)).take(inverse, axis=1)
    return (
        merged,
        _split_like(_predict_from_branches(other_counts), count_tables),
        _split_like(in_sample, count_tables),
    )


def predict_paths(counts: Paths, queries: Sequence[Paths]) -> list[np.ndarray]:
    """Return predictions for each query's digits, using `counts` minus that query's own counts.

    All paths must be distinct and sorted in ascending order.
    """
    query_paths = Paths.joined(queries)
    sizes = np.array([paths.size for paths in queries])
    zeroed = query_paths._replace(counts=np.zeros_like(query_paths.counts))
    merged, indices = Paths.joined(
        [zeroed, counts.starting_from(query_paths.contexts)]
    ).added()
    keys, totals = path_keys(merged.contexts, merged.spellings), merged.counts
    indices, own_counts, query_ids = (
        indices[: query_paths.size],
        query_paths.counts,
        np.repeat(range(len(sizes)), sizes),
    )
    digit_offsets = np.append(0, np.cumsum(query_paths.lengths))

    # If no other path shares a context, every branch count equals the count of the path itself.
    unshared_predictions = _predict_from_branches(
        iter([np.maximum(totals.take(indices) - own_counts, 0)] * 5)
    )
    predictions, starts = (
        np.repeat(unshared_predictions.T, query_paths.lengths, axis=0),
        digit_offsets[:-1],
    )
    for depth in range(PATH_DIGITS):
        cells, has_digit = keys >> 4 * (PATH_DIGITS - depth), keys & 15 > depth
        context_ids = np.cumsum(run_start_mask(cells >> 4))
        is_shared = has_digit & (np.bincount(context_ids, has_digit) > 1).take(
            context_ids
        )
        if not len(remaining := np.flatnonzero(is_shared.take(indices))):
            break
        indices, own_counts, query_ids, starts = (
            row.take(remaining) for row in (indices, own_counts, query_ids, starts)
        )
        is_queried = (
            np.bincount(context_ids.take(indices), minlength=context_ids[-1] + 1) > 0
        )
        is_needed = has_digit & is_queried.take(context_ids)
        indices, needed_indices = np.cumsum(is_needed).take(
            indices
        ) - 1, np.flatnonzero(is_needed)
        keys, cells, totals = (
            row.take(needed_indices) for row in (keys, cells, totals)
        )
        branch_counts = (
            total.take(indices) for total in _iter_branch_counts((cells, totals))
        )
        if own_counts.any():
            own_branch_counts = _iter_branch_counts(
                (cells.take(indices), own_counts),
                np.flatnonzero(run_start_mask(query_ids)),
            )
            branch_counts = map(np.subtract, branch_counts, own_branch_counts)
        for column, row in zip(
            predictions[depth:].T, _predict_from_branches(branch_counts)
        ):
            column[starts] = row
    return np.split(predictions, digit_offsets[np.cumsum(sizes[:-1])])


def _apply_corrections(logits: np.ndarray, corrections: np.ndarray) -> np.ndarray:
    return logits + np.sign(logits) * np.interp(
        np.abs(logits), np.arange(_NUM_KNOTS), corrections
    )


def learn_online(outputs: PredictorOutputs) -> np.ndarray:
    """Train the mixer on texts held out from the counts, taking a Newton step after each block.

    Returns the mixer statistics: the accumulated Hessians and right-hand sides of the Newton
    equations, for the weights and then the APM. Statistics from different texts can be summed.
    """
    stats, start = np.zeros(MIXER_STATS_LENGTH), 0
    hessians, rhs, apm_hessians, apm_rhs = _unpack_mixer_stats(stats)
    while start < len(outputs.gates):
        block = slice(start, start + min(max(start // 2, _FIRST_BLOCK), _STEP_BYTES))
        weights, corrections = _fit_mixer(stats)
        gates = outputs.gates[block]
        packed_log_odds = outputs.opinions[:, block].copy()
        for gate in np.flatnonzero(np.bincount(gates)):
            log_odds = packed_log_odds.compress(gates == gate, axis=1).view(np.int8)
            inputs = log_odds / np.float32(_ODDS_STEPS)
            logits = weights[gate].astype(np.float32) @ inputs
            errors = sigmoid(-logits)
            variances = errors * (1 - errors)
            hessians[gate] += np.einsum("pn,qn->pq", inputs * variances, inputs)
            rhs[gate] += inputs @ (errors + variances * logits)

            knots = np.minimum(np.rint(np.abs(logits)), _NUM_KNOTS - 1).astype(np.intp)
            signs = np.sign(logits)
            shifts = corrections.astype(np.float32).take(knots)
            errors = sigmoid(-logits - signs * shifts)
            variances = errors * (1 - errors)
            apm_hessians += np.bincount(knots, variances, _NUM_KNOTS)
            apm_rhs += np.bincount(
                knots, errors * signs + variances * shifts, _NUM_KNOTS
            )
        start = block.stop
    return stats


def _unpack_mixer_stats(stats: np.ndarray) -> list[np.ndarray]:
    hessians, rhs, *apm_stats = np.split(stats, np.cumsum(_MIXER_STATS_SIZES[:-1]))
    return [
        hessians.reshape(_NUM_GATES, NUM_PREDICTORS, -1),
        rhs.reshape(_NUM_GATES, -1),
        *apm_stats,
    ]


def _fit_mixer(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve for `weights[gate, predictor]` and the APM corrections from the mixer statistics."""
    hessians, rhs, apm_hessians, apm_rhs = _unpack_mixer_stats(stats)
    weights = np.linalg.solve(
        hessians + _FIRMNESS * np.eye(NUM_PREDICTORS),
        (rhs + _FIRMNESS * _FIRST_WEIGHT)[..., None],
    )
    corrections = apm_rhs / (apm_hessians + _FIRMNESS)
    corrections[0] = 0
    return np.clip(weights[..., 0], -1, 1), corrections


@dataclass(frozen=True)
class Mixer:
    """Initial `weights[predictor, gate]`, and lookup tables of cost and error by weighted sum."""

    weights: np.ndarray
    outcomes: np.ndarray

    @classmethod
    def taught(cls, stats: np.ndarray) -> "Mixer":
        weights, corrections = _fit_mixer(stats)
        logits = np.arange(1 << 16).astype(np.int16) / (_ODDS_STEPS * _WEIGHT_STEPS)
        corrected = _apply_corrections(logits, corrections)
        lookup_tables = [np.logaddexp(0, -corrected) / np.log(2), sigmoid(-corrected)]
        return cls(weights.T.copy(), np.array(lookup_tables, np.float32))

    def bits(self, outputs: PredictorOutputs) -> np.ndarray:
        """Return the code length in bits of each encoded text.

        All texts are processed together, block by block. Each text has its own copy of the weights,
        updated after every block, so its code length does not depend on the rest of the batch.
        """
        lengths = outputs.sizes
        offsets = lengths_to_offsets(outputs.sizes)
        bits = np.zeros(len(lengths))
        weight_deltas = np.zeros((NUM_PREDICTORS, len(lengths)))
        position = 0
        while len(active := np.flatnonzero(lengths > position)):
            size = min(max(position, _FIRST_BLOCK), _LAST_BLOCK)
            for rows in np.array_split(active, -(-len(active) * size // _STEP_BYTES)):
                starts = outputs.firsts[offsets[rows] + position]
                ends = outputs.firsts[
                    offsets[rows] + np.minimum(lengths[rows], position + size)
                ]
                costs, gradient = self._code(
                    outputs, starts, ends - starts, weight_deltas[:, rows]
                )
                bits[rows] += costs
                weight_deltas[:, rows] += np.clip(
                    gradient * (_ADAPTATION_RATE / size), -0.05, 0.05
                )
            position += size
        return bits

    def _code(
        self,
        outputs: PredictorOutputs,
        starts: np.ndarray,
        lengths: np.ndarray,
        weight_deltas: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code length in bits and the weight gradient for each block of digits."""
        digit_indices = concat_ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)
        weight_indices = np.repeat(
            np.arange(len(starts)) * _NUM_GATES, lengths
        ) + outputs.gates.take(digit_indices)
        weights = (
            np.clip(self.weights[:, None] + weight_deltas[:, :, None], -1, 1)
            * _WEIGHT_STEPS
        )
        # Pack four copies of each weight into one integer to match a digit's four packed log odds.
        weights = np.repeat(np.rint(weights).astype(np.int16), 4, axis=2).view(np.int64)

        inputs = [row.take(digit_indices).view(np.int8) for row in outputs.opinions]
        logits = sum(
            row.take(weight_indices).view(np.int16) * log_odds
            for row, log_odds in zip(weights, inputs)
        )
        table_indices = logits.view(np.uint16).astype(np.intp)
        costs, errors = (table.take(table_indices) for table in self.outcomes)
        gradient = [
            np.add.reduceat(errors * log_odds, 4 * offsets) for log_odds in inputs
        ]
        return np.add.reduceat(costs, 4 * offsets), np.array(gradient) / _ODDS_STEPS

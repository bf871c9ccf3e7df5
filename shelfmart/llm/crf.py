"""A linear-chain conditional random field that tags each word as inside or outside a span."""

from dataclasses import dataclass

import numpy as np

from shelfmart.llm.arrays import HASH_MULTIPLIER, mix64
from shelfmart.llm.words import SPACE, fold_characters

STEM_LENGTH = 5
# A word's hash shares these bits with its stem's hash, so related words can be matched by hash.
STEM_MASK = np.uint64(0xFFFFFF << 40)

_SLOT_BITS = 18
_NUM_TEMPLATES = 6
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Tokens:
    """The concatenated words of several texts, where a word is a run of letters and digits.

    `rows` is the index of each word's text, and `starts` and `ends` are code point offsets in it.
    `words` and `stems` hash the lowercased word and its prefix; `slots` are its hashed features.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    stems: np.ndarray
    slots: np.ndarray
    first: np.ndarray


def tokenize(texts: list[str]) -> Tokens:
    characters, text_offsets = fold_characters(texts)
    boundaries = np.flatnonzero(np.diff(characters != SPACE, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts
    counts = np.diff(np.searchsorted(starts, text_offsets), append=len(starts))
    rows = np.repeat(np.arange(len(texts)), counts)
    four_grams = np.ndarray(
        len(characters) + 4, "<u8", characters.tobytes() + bytes(16), strides=2
    )
    masks = np.array([(1 << 16 * count) - 1 for count in range(5)], np.uint64)

    def read_chars(offsets: np.ndarray, count: np.ndarray) -> np.ndarray:
        return four_grams[offsets] & masks.take(count, mode="clip")

    prefix = mix64(read_chars(starts, lengths))
    middle = read_chars(starts + 4, lengths - 4)
    suffix = read_chars(np.maximum(ends - 4, starts), lengths)
    stems = mix64(prefix + (middle & masks[STEM_LENGTH - 4]) + np.uint64(1))
    words = mix64(prefix ^ middle)
    remaining = np.flatnonzero(lengths > 8)
    offset = 8
    while len(remaining):
        next_chars = read_chars(starts[remaining] + offset, lengths[remaining] - offset)
        words[remaining] = mix64(words[remaining] ^ next_chars)
        offset += 4
        remaining = remaining[lengths[remaining] > offset]
    words = stems & STEM_MASK | words & ~STEM_MASK

    is_first = np.diff(rows, prepend=-1) != 0
    prev_words = np.roll(words, 1) * ~is_first
    next_words = np.roll(words * ~is_first, -1)
    slots = np.empty((_NUM_TEMPLATES, len(words)), np.int32)
    for template_slots, feature in zip(
        slots, (words, stems, prefix, suffix, prev_words, next_words)
    ):
        template_slots[:] = feature * HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)
    return Tokens(
        rows,
        starts - text_offsets[rows],
        ends - text_offsets[rows],
        words,
        stems,
        slots,
        is_first,
    )


@dataclass(frozen=True)
class Tagger:
    """A two-state CRF with transition scores `transitions[previous, current]`.

    State 0 is outside a span and 1 is inside. A word's emission score for the inside state is
    `bias` plus its feature `weights`. Every text starts from and returns to the outside state.
    """

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def scores(self, tokens: Tokens) -> np.ndarray:
        total = sum(
            table.take(slots) for table, slots in zip(self.weights, tokens.slots)
        )
        return np.clip(total + self.bias, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each word is inside a span, given its whole text."""
        return self.forward_backward(tokens)[0]

    def forward_backward(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and the forward odds of the inside state."""
        emissions = np.exp(self.scores(tokens))
        transitions = np.exp(self.transitions)
        is_last = np.roll(tokens.first, -1)
        forward = _forward_odds(emissions, transitions, tokens.first)
        backward = _forward_odds(emissions[::-1], transitions.T, is_last[::-1])[::-1]
        odds = forward * backward / emissions
        return odds / (1 + odds), forward


def _forward_odds(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Evaluate the recurrence odds = emission * (t01 + t11 * previous) / (t00 + t10 * previous)."""
    (_, t01), (t10, t11) = transitions / transitions[0, 0]
    return _scan_mobius_maps(
        emissions * t11 * ~is_first, emissions * t01, t10 * ~is_first
    )


def _scan_mobius_maps(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute the prefix scan of x = (a * previous + b) / (c * previous + 1), starting from 0.

    Two Möbius maps compose into one, so composing adjacent pairs halves the sequence. A long text
    therefore takes a logarithmic number of array operations.
    """
    if len(b) < 2:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = b.copy()
    values[odd] = _scan_mobius_maps(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def fit_tagger(
    tokens: Tokens, labels: np.ndarray, steps: int = 60, l2_penalty: float = 0.05
) -> Tagger:
    """Fit a tagger by maximising the labels' L2-regularised conditional likelihood with AdaGrad."""
    prior = np.log((labels.sum() + 0.01) / ((~labels).sum() + 10))
    weights = np.zeros((_NUM_TEMPLATES, 1 << _SLOT_BITS), np.float32)
    tagger = Tagger(weights, np.array(prior), np.zeros((2, 2)))
    # The bias absorbs span entry and exit, so only the inside-to-inside transition is learned.
    parameters = [tagger.weights, tagger.bias, tagger.transitions[1:, 1]]
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    num_inside_pairs = (labels & np.roll(labels, 1) & ~tokens.first).sum()
    for _ in range(steps):
        marginals, forward = tagger.forward_backward(tokens)
        errors = labels - marginals
        prev_inside_odds = (
            np.roll(forward, 1) * ~tokens.first * np.exp(tagger.transitions[1, 1])
        )
        slot_errors = [
            np.bincount(slots, errors, 1 << _SLOT_BITS) for slots in tokens.slots
        ]
        gradients = [
            np.array(slot_errors, np.float32) - l2_penalty * tagger.weights,
            errors.sum(),
            num_inside_pairs
            - (marginals * prev_inside_odds / (1 + prev_inside_odds)).sum()
            - tagger.transitions[1, 1],
        ]
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter += gradient / np.sqrt(accumulator)
    return tagger

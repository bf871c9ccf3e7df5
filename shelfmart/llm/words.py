"""Vectorized tokenization and character normalization for batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmart.llm.arrays import lengths_to_offsets

SPACE = ord(" ")
_BMP_SIZE = 1 << 16


def _fold_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else SPACE


_FOLDING_TABLE = np.array(
    [_fold_character(chr(code)) for code in range(_BMP_SIZE)], np.uint16
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize binary texts and return a flat array of words and the word count per text.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = token_lists.flatten().view(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = token_lists.offsets.to_numpy()
    return words.filter(non_empty), np.diff(
        offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets)
    )


def fold_characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points and the start offset of each text.

    Each text is followed by a space. Alphanumeric characters in the Basic Multilingual Plane are
    lowercased and all other characters become spaces. The number of code points is preserved, so
    offsets remain valid for the original texts.
    """
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<i4")
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    return _FOLDING_TABLE.take(code_points, mode="clip"), offsets

"""Validation and normalization of raw text from the shop's forms and imports."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions import ColumnOrName, as_column

UNKNOWN = "Unknown"

_LATIN_LETTER = r"[\p{L}&&\p{IsLatin}]"
_NON_LATIN_LETTER = r"[\p{L}&&\P{IsLatin}]"


def is_garbled(text: ColumnOrName) -> Column:
    """Check for two consecutive question marks, a sign of conversion with the wrong code page."""
    return as_column(text).contains("??")


def is_blank(text: ColumnOrName) -> Column:
    return F.trim(text) == ""


def is_mixed_script(text: ColumnOrName) -> Column:
    """Check whether the text contains both Latin and non-Latin letters."""
    text_col = as_column(text)
    has_non_ascii = F.octet_length(text_col) > F.char_length(text_col)
    return (
        has_non_ascii
        & text_col.rlike(_NON_LATIN_LETTER)
        & text_col.rlike(_LATIN_LETTER)
    )


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def label(code: ColumnOrName, labels: Mapping) -> Column:
    """Look up the label for a code, returning null for unmapped codes."""
    entries = [F.lit(item) for entry in labels.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), as_column(code))

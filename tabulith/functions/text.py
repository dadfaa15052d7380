"""Column expressions for string matching and substring extraction."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import element_at, instr, split, substr, when

from tabulith.functions import ColumnOrName, as_column
from tabulith.functions.logic import any_of

_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}_]"


def contains_any_term(text: ColumnOrName, terms: Iterable[str]) -> Column:
    """Check for a literal, case-sensitive match of any term with no adjacent letter, digit or underscore."""
    text, terms = as_column(text), list(terms)
    alternatives = "|".join(re.escape(term) for term in terms)
    whole_word_pattern = (
        rf"(?:^|{_NON_WORD_PATTERN})(?:{alternatives})(?:{_NON_WORD_PATTERN}|\z)"
    )
    # Prefilter with a substring search so that most rows skip the slower regex.
    return any_of(text.contains(term) for term in terms) & text.rlike(
        whole_word_pattern
    )


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not considered empty."""
    text = as_column(text)
    return text.isNull() | (text == "")


def substring_after(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring after the first delimiter, or the whole string if the delimiter is not found."""
    return element_at(split(text, re.escape(delimiter), 2), -1)


def substring_from(text: ColumnOrName, delimiter: str) -> Column:
    """Return the substring starting at the first delimiter, or null if the delimiter is not found."""
    start = instr(text, delimiter)
    return when(start > 0, substr(text, start))

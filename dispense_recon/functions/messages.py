"""Parse free-text log messages.

Words are delimited by single spaces, so two consecutive spaces produce an empty word.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIRST_LINE_PATTERN = r"\A[^\r\n]*"
# Anchored to word starts and possessive (no backtracking), so matching is linear in line length.
_WORD_WITH_DIGIT_PATTERN = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def begins_with_words(message: Column, prefix: str) -> Column:
    """Check whether the message starts with `prefix` as whole words. Supports predicate pushdown."""
    return message.startswith(f"{prefix} ") | (message == prefix)


def word_at(message: Column | str, position: int) -> Column:
    """Return the word at the zero-based `position`, or null if the message has too few words."""
    before_word, through_word = (
        F.substring_index(message, " ", count) for count in (position, position + 1)
    )
    return F.when(
        F.octet_length(before_word) < F.octet_length(message), last_word(through_word)
    )


def last_word(message: Column | str) -> Column:
    """Return the substring after the last space in the message."""
    return F.substring_index(message, " ", -1)


def message_pattern(message: Column | str) -> Column:
    """Return the message's first line, with every word that contains a digit masked as `#`."""
    first_line = F.regexp_extract(
        F.coalesce(message, F.lit("")), _FIRST_LINE_PATTERN, 0
    )
    return F.regexp_replace(first_line, _WORD_WITH_DIGIT_PATTERN, "#")

"""Clean and normalize keys and free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(text: Column | str) -> Column:
    """Remove all spaces, including internal ones. Other whitespace is preserved."""
    return F.replace(text, F.lit(" "))


def or_na(text: Column | str) -> Column:
    """Replace missing values with `NA`. Sources encode them as null or the string `None`."""
    return F.coalesce(F.nullif(text, F.lit("None")), F.lit("NA"))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, leaving accented characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def fold_key(text: Column | str) -> Column:
    """Normalize a key to match a database collation that ignores case and trailing spaces."""
    return ascii_upper(F.rtrim(text))


def squash_key(text: Column | str) -> Column:
    """Remove spaces and uppercase a key so that it matches despite common data entry errors."""
    return ascii_upper(strip_spaces(text))


def escape_html(text: Column | str) -> Column:
    """Escape `&`, `<` and `>` so the text is safe to use as HTML element content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text

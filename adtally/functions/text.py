"""Locale-independent string expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_label(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return ascii_lower(trim(text))


def normalize_name(text: Column | str) -> Column:
    """Collapse runs of spaces, tabs and line breaks to one space, then normalize as a label."""
    return normalize_label(regexp_replace(text, r"[ \t\r\n]+", " "))


def trigrams(text: Column | str) -> Column:
    """Return the distinct substrings of three code points, in a single pass over the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"

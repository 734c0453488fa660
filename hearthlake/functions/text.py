"""Text cleaning. "Whitespace" always means ASCII whitespace; non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

# Case-insensitive placeholders that scraped pages use for missing values.
NULL_WORDS = ("", "null", "none", "na", "n/a")

# Use a single SQL lambda because this is applied to sixty columns. The Column API equivalent would take seconds
# to plan and generate a method too large for the JVM to compile. Most values are already clean and skip the regex.
_IRREGULAR_SPACING = " OR ".join(
    f"contains(cell, '{whitespace}')" for whitespace in ("  ", *"\t\n\v\f\r")
)
_CLEAN_CELL = rf"""cell -> CASE
    WHEN cell IS NULL OR octet_length(cell) <= {max(map(len, NULL_WORDS))} AND lower(cell) IN {NULL_WORDS} THEN NULL
    WHEN {_IRREGULAR_SPACING} THEN trim(regexp_replace(cell, r'\s+', ' '))
    ELSE cell END"""


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space."""
    return regexp_replace(text, r"\s+", " ")


def clean_text(text: Column) -> Column:
    """Trim the text, collapse whitespace, and convert missing-value placeholders to null.

    Placeholders are matched before tabs and line breaks are normalised, so a lone tab becomes an empty string.
    """
    return call_function("transform", array(trim(text)), expr(_CLEAN_CELL))[0]


def remove_space(text: Column) -> Column:
    """Remove all whitespace, which is not valid in URLs."""
    return regexp_replace(text, r"\s+", "")


def tighten_commas(text: Column) -> Column:
    """Remove the space before each comma. Assumes whitespace is already collapsed."""
    return replace(text, lit(" ,"), lit(","))


def replace_line_break_tags(text: Column) -> Column:
    """Replace lowercase `<br>` tags with spaces without introducing consecutive spaces."""
    without_tags = regexp_replace(regexp_replace(text, r"<br\s*/?>", " "), " {2,}", " ")
    return when(text.contains("<br"), without_tags).otherwise(text)


def title_case(text: Column) -> Column:
    """Capitalise each space-separated word: `SEMI-FURNISHED` gives `Semi-furnished`."""
    return initcap(lower(text))


def trimmed_or_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def trimmed_or(text: Column | str, fallback: str) -> Column:
    """Trim leading and trailing spaces, returning `fallback` if the result is null or empty."""
    return coalesce(trimmed_or_null(text), lit(fallback))


def has_text(text: Column | str) -> Column:
    """Check that the text contains a non-space character. Never returns null."""
    return coalesce(trim(text) != "", lit(False))

"""Column functions for string arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    concat,
    from_json,
    lit,
    transform,
    when,
)

from hearthlake.functions.text import clean_text


def parse_text_list(text: Column) -> Column:
    """Parse a JSON array string into cleaned, distinct values. Any other string is treated as a single element."""
    values = coalesce(
        from_json(text, "array<string>"), when(text.isNotNull(), array(text))
    )
    return array_distinct(array_compact(transform(values, clean_text)))


def size_or_zero(values: Column | str) -> Column:
    """Return the array size, or 0 if the array is null."""
    return coalesce(array_size(values), lit(0))


def text_set(*lists: Column | str) -> Column:
    """Return the distinct non-null, non-empty elements across all arrays. The result is never null."""
    return array_except(
        concat(*(coalesce(values, array()) for values in lists)), lit(["", None])
    )

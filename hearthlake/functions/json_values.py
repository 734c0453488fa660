"""Strict JSON validation, rejecting malformed input that Spark's lenient parsers accept."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit

# Parser options that disable Spark's extensions to the JSON grammar.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "end of the JSON text"


def is_valid_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value. Never returns null.

    Spark's parsers stop after the first value, so a sentinel is appended before parsing.
    The sentinel is parsed as the second element only if there is no trailing content.
    """
    values = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        STRICT_JSON,
    )
    return get(values, 1).eqNullSafe(_END_SENTINEL)

"""Compare archived listing payloads against the declared schema.

Pages are parsed in Python because Spark's schemaless parsers round long numbers and reject duplicate keys.
If an object has a duplicate key, the last value is used.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, isnotnull, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from hearthlake.schema import LISTINGS_KEY, PAYLOAD_FIELDS
from hearthlake.sources.landing import PAGE_SUFFIX

_DECLARED_TYPES = {field.key: field.type for field in PAYLOAD_FIELDS}
_INTEGER_LIMITS = {"int": 2**31, "bigint": 2**63}
# Numeric literals are kept as raw bytes to avoid losing precision.
_JSON_TYPES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def schema_drift(archive: DataFrame) -> DataFrame:
    """Return listing counts, file counts, and first and last seen times per payload key and JSON type.

    Fields are pre-aggregated by key and type within each file, so files are counted without shuffling their paths.
    """
    type_counts = _rows_per_page(
        archive,
        _count_field_types,
        "payload_key string, json_type string, listings bigint",
    )
    return type_counts.groupBy("payload_key", "json_type").agg(
        col("payload_key").isin(list(_DECLARED_TYPES)).alias("is_declared"),
        F.sum("listings").alias("occurrences"),
        F.count("*").alias("file_count"),
        F.min("modified_time").alias("first_seen"),
        F.max("modified_time").alias("last_seen"),
    )


def rescued_fields(archive: DataFrame) -> DataFrame:
    """Return every non-null listing field dropped during flattening, as a JSON string, with the reason."""
    schema_ddl = (
        "listing_index int, payload_key string, reason string, value_json string"
    )
    return _rows_per_page(archive, _find_rescued_fields, schema_ddl).drop(
        "modified_time"
    )


def _rows_per_page(
    archive: DataFrame, extract_rows: Callable[[dict], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply `extract_rows` to each JSON file's listings, adding the file path and modification time to each row."""
    return_type = ArrayType(StructType.fromDDL(schema_ddl))

    def process_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(extract_rows(_parse_listings(content.as_py())))
                for content in contents
            ],
            to_arrow_type(return_type),
        )

    pages = archive.where(col("file_path").endswith(PAGE_SUFFIX) & isnotnull("content"))
    extracted_rows = arrow_udf(process_batch, return_type)(make_valid_utf8("content"))
    return pages.select("file_path", "modified_time", inline(extracted_rows))


def _parse_listings(content: str) -> dict[int, dict]:
    """Return a page's listing objects, keyed by array index. Only errors from invalid JSON are suppressed."""
    try:
        page = json.loads(
            content,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return {}
    elements = page.get(LISTINGS_KEY) if isinstance(page, dict) else None
    if not isinstance(elements, list):
        return {}
    return {
        index: element
        for index, element in enumerate(elements)
        if isinstance(element, dict)
    }


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")


def _count_field_types(listings: dict[int, dict]) -> Iterator[tuple]:
    type_counts = Counter()
    for listing in listings.values():
        type_counts.update(zip(listing, map(type, listing.values())))
    return (
        (_escape_surrogates(key), _JSON_TYPES[py_type], count)
        for (key, py_type), count in type_counts.items()
    )


def _find_rescued_fields(listings: dict[int, dict]) -> Iterator[tuple]:
    for index, listing in listings.items():
        for key, value in listing.items():
            declared_type = _DECLARED_TYPES.get(key)
            if (
                declared_type != "string"
                and value is not None
                and not _matches_declared_type(value, declared_type)
            ):
                yield index, _escape_surrogates(key), (
                    "wrong_type" if declared_type else "unknown_key"
                ), _escape_surrogates(_json_text(value))


def _matches_declared_type(value: object, declared_type: str | None) -> bool:
    if limit := _INTEGER_LIMITS.get(declared_type):
        is_short_integer = (
            isinstance(value, bytes)
            and len(value) <= 20
            and value.lstrip(b"-").isdigit()
        )
        return is_short_integer and -limit <= int(value) < limit
    return (declared_type, type(value)) in (("double", bytes), ("array<string>", list))


def _json_text(value: object) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_json_text(key)}:{_json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        value.decode()
        if isinstance(value, bytes)
        else json.dumps(value, ensure_ascii=False)
    )


def _escape_surrogates(text: str) -> str:
    """Re-escape lone surrogates, which JSON allows as escape sequences but UTF-8 cannot encode."""
    return text.encode(errors="backslashreplace").decode()

"""Flattening of raw JSON pages into one row per listing. Supports streaming and batch input, without a shuffle."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, inline_outer, when

from hearthlake.functions.json_values import STRICT_JSON, is_valid_json
from hearthlake.schema import FILE_COLUMNS, LISTINGS_KEY, PAYLOAD_FIELDS, PayloadField

_RAW_TO_FILE_COLUMN = {
    "source_mod_time": "source_file_modification_time",
    "city": "source_city",
}


def parse_pages(
    raw_df: DataFrame, fields: Sequence[PayloadField] = PAYLOAD_FIELDS
) -> DataFrame:
    """Add a `listings` array parsed with the declared schema, or null if the page has no parseable array.

    A type mismatch nulls only the affected field, but the parser flags it as a corrupt record just like
    malformed JSON, which may yield partial results. Flagged pages are therefore rechecked for valid syntax.
    """
    parsed_page = from_json(
        "raw_json",
        f"`{LISTINGS_KEY}` array<{_object_type({field.key: field.type for field in fields})}>, _complaint string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": "_complaint"},
    )
    is_parseable = col("_page._complaint").isNull() | is_valid_json(col("raw_json"))
    listings = when(is_parseable, col("_page")[LISTINGS_KEY])
    return (
        raw_df.withColumn("_page", parsed_page)
        .withColumn("listings", listings)
        .drop("_page")
    )


def flatten_pages(
    raw_df: DataFrame, fields: Sequence[PayloadField] = PAYLOAD_FIELDS
) -> DataFrame:
    """Return one row per listing, with 8 file columns plus `fields`. An empty page yields one row with null fields."""
    pages = parse_pages(raw_df, fields).withColumnsRenamed(_RAW_TO_FILE_COLUMN)
    listings = pages.select(*FILE_COLUMNS, inline_outer("listings"))
    field_exprs = (
        f"`{field.key.replace('.', '`.`')}` AS `{field.column}`" for field in fields
    )
    return listings.selectExpr(*FILE_COLUMNS, *field_exprs)


def _object_type(types_by_path: Mapping[str, str]) -> str:
    """Build the struct DDL for a JSON object from a mapping of dotted field paths to SQL types."""
    members = defaultdict(dict)
    for path, sql_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        members[name][subpath] = sql_type
    field_ddls = (
        f"`{name}`: {children.get('') or _object_type(children)}"
        for name, children in members.items()
    )
    return f"struct<{', '.join(field_ddls)}>"

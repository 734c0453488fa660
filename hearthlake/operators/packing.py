"""Pack many short strings into a single value to reduce shuffle size.

A shuffled row stores an offset and padding for every string and array element. For short strings this overhead
exceeds the content after compression, so concatenating them makes a wide row smaller.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

# Control characters used as the column delimiter, array element delimiter, null marker and empty array marker.
_NEXT_COLUMN, _NEXT_ELEMENT, _NULL, _EMPTY = (
    f"'\\u{code:04x}'" for code in range(0x1C, 0x20)
)
# Regexes read invalid UTF-8 bytes as U+FFFD, and splitting would replace them with that character.
_UNPACKABLE = r"r'[\x1c-\x1f\x{fffd}]'"


def select_rows_with_packing(
    df: DataFrame, select_rows: Callable[[DataFrame], DataFrame], leave: Collection[str]
) -> DataFrame:
    """Return the same result as `select_rows(df)`, packing string and string array columns while it runs.

    Columns in `leave` stay unpacked. `select_rows` must only filter rows and must not read a packed column.
    Rows whose strings would not round-trip are passed through unpacked.
    """
    packed_types = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in ("string", "array<string>") and name not in leave
    }
    if not packed_types:
        return select_rows(df)

    contents = []
    parts = []
    columns = {name: f"`{name}`" for name in df.columns}
    for index, (name, dtype) in enumerate(packed_types.items()):
        column, part = columns[name], f"_parts[{index}]"
        content, packed, unpacked = column, column, part
        if dtype != "string":
            content = f"array_join({column}, ' ', {_NULL})"
            packed = f"if(size({column}) = 0, {_EMPTY}, array_join({column}, {_NEXT_ELEMENT}))"
            unpacked = f"if({part} = {_EMPTY}, array(), split({part}, {_NEXT_ELEMENT}))"
        contents.append(content)
        parts.append(f"coalesce({packed}, {_NULL})")
        columns[name] = (
            f"if({part} <> {_NULL}, {unpacked}, _loose.{column}) AS {column}"
        )

    skip_packing = f"concat_ws(' ', {', '.join(contents)}) RLIKE {_UNPACKABLE}"
    packed_df = df.selectExpr(
        *(column for name, column in columns.items() if name not in packed_types),
        f"if({skip_packing}, NULL, concat_ws({_NEXT_COLUMN}, {', '.join(parts)})) AS _packed",
        f"if({skip_packing}, struct({', '.join(f'`{name}`' for name in packed_types)}), NULL) AS _loose",
    )
    return (
        select_rows(packed_df)
        .selectExpr("*", f"split(_packed, {_NEXT_COLUMN}) AS _parts")
        .selectExpr(*columns.values())
    )

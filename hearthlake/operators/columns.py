"""Apply column functions to groups of columns."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class Conversion(NamedTuple):
    """A column function and the columns it applies to, all of the same type."""

    convert: Callable[[Column], Column]
    columns: tuple[str, ...]


def map_columns(df: DataFrame, conversions: Iterable[Conversion]) -> DataFrame:
    """Apply at most one conversion to each column, skipping columns that are missing from the input.

    Each column gets its own expression, so column pruning lets Spark read and convert only those a query uses.
    """
    input_cols, converted = set(df.columns), {}
    for conversion in conversions:
        present_cols = [name for name in conversion.columns if name in input_cols]
        if duplicates := converted.keys() & present_cols:
            raise ValueError(f"Columns with two conversions: {sorted(duplicates)}")
        converted |= {
            name: conversion.convert(col(f"`{name}`")) for name in present_cols
        }
    return df.withColumns(converted) if converted else df

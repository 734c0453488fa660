"""Single-scan column profiling for scraped and cleaned listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, trim, when

from hearthlake.functions.text import clean_text
from hearthlake.operators.columns import Conversion
from hearthlake.plans import cleaning
from hearthlake.schema import SEEN_AT

_NUMERIC_TYPES = ("int", "bigint", "double")
_DIGEST_LENGTH = 64

# Conversions that can fail on invalid input.
_LOSSY = (
    cleaning.INTEGERS,
    cleaning.TIMESTAMPS,
    cleaning.MONTHS,
    Conversion(cleaning.modified_time, ("modified_date_raw",)),
)


def conversion_loss_stats(
    scraped: DataFrame, conversions: Sequence[Conversion] = _LOSSY
) -> DataFrame:
    """Count nulls, null placeholders, and failed and successful conversions per column, with the top failing value."""
    columns = [name for conversion in conversions for name in conversion.columns]
    unpivoted = scraped.unpivot(SEEN_AT, columns, "column_name", "given")
    text = col("text")
    outcome = when(col("given").isNull(), "null").when(text.isNull(), "null_word")
    for convert, names in conversions:
        outcome = outcome.when(
            col("column_name").isin(*names) & convert(text).isNotNull(), "converted"
        )
    outcome_counts = (
        unpivoted.withColumn("text", clean_text(col("given")))
        .withColumn("outcome", outcome.otherwise("lost"))
        .groupBy(
            "column_name",
            "outcome",
            expr("if(outcome = 'lost', text, NULL)").alias("lost_value"),
        )
        .agg(count("*").alias("rows"))
    )
    return outcome_counts.groupBy("column_name").agg(
        *(
            expr(f"sum(if(outcome = '{outcome}', rows, 0))").alias(f"{outcome}_rows")
            for outcome in ("null", "null_word", "lost", "converted")
        ),
        expr(
            "min_by(lost_value, (-rows, lost_value)) FILTER (WHERE outcome = 'lost')"
        ).alias("top_lost_value"),
        expr("max(if(outcome = 'lost', rows, 0))").alias("top_lost_rows"),
    )


def profile_columns(df: DataFrame, group_by: str, columns: Sequence[str]) -> DataFrame:
    """Return null, blank and exact distinct counts and the numeric range of each column, per `group_by` value.

    Values are pre-aggregated before the shuffle, and long values are shuffled as SHA-256 digests.
    """
    types = dict(df.dtypes)
    text_exprs = ", ".join(_as_text(name, types[name]) for name in columns)
    unpivoted = df.selectExpr(
        group_by, f"posexplode(array({text_exprs})) AS (position, text)"
    )
    text_or_digest = expr(
        f"if(octet_length(text) < {_DIGEST_LENGTH} OR trim(text) = '', text, sha2(text, 256))"
    )
    value_counts = unpivoted.groupBy(
        group_by, "position", text_or_digest.alias("text")
    ).agg(count("*").alias("rows"))

    dtype = lit([types[name] for name in columns])[col("position")]
    is_blank = when(dtype == "string", trim("text") == "").when(
        dtype.startswith("array"), col("text") == "[]"
    )
    numeric_value = when(dtype.isin(*_NUMERIC_TYPES), col("text").cast("double"))
    profile = value_counts.groupBy(group_by, "position").agg(
        F.sum("rows").alias("row_count"),
        expr("sum(if(text IS NULL, rows, 0))").alias("null_rows"),
        F.sum(when(is_blank, col("rows")).otherwise(0)).alias("blank_rows"),
        count("text").alias("distinct_values"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )
    named_profile = profile.withColumn("position", lit(list(columns))[col("position")])
    return named_profile.withColumnRenamed("position", "column_name")


def _as_text(name: str, sql_type: str) -> str:
    """Return SQL that serializes a column so that two strings are equal if and only if the values are."""
    if sql_type == "timestamp":
        return f"string(unix_micros(`{name}`))"
    if sql_type == "double":
        # Adding zero normalizes -0.0 to 0.0.
        return f"string(`{name}` + 0D)"
    if sql_type.startswith(("array", "struct")):
        return f"to_json(`{name}`)"
    return f"string(`{name}`)"

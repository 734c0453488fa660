"""Failure counts, quarantine rates and review samples for cleaned listings that violate the business rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    size,
    unix_date,
    when,
)

from hearthlake.functions.dates import utc_date
from hearthlake.operators.rules import Rule, failed_rules, passes_all
from hearthlake.operators.sampling import stratified_sample
from hearthlake.plans.quality import LISTING_RULES


def rule_failures(
    listings: DataFrame, rules: Sequence[Rule] = LISTING_RULES
) -> DataFrame:
    """Count failing rows, distinct failing listings and rows that fail no other rule, per source and rule."""
    # Null out the ids of passing rows so they aggregate to one count per source before the shuffle.
    outcome_counts = (
        listings.withColumn("failed", failed_rules(rules))
        .groupBy(
            "source_name",
            "failed",
            expr("if(size(failed) > 0, listing_id, NULL)").alias("listing_id"),
        )
        .agg(count("*").alias("rows"))
    )
    checks = outcome_counts.withColumn(
        "rule_name", explode(lit([rule.name for rule in rules]))
    )
    fails_rule = expr("array_contains(failed, rule_name)")
    row_count = col("rows")
    report = checks.groupBy("source_name", "rule_name").agg(
        F.sum(row_count).alias("checked_rows"),
        F.sum(when(fails_rule, row_count).otherwise(0)).alias("failed_rows"),
        F.sum(when(fails_rule & (size("failed") == 1), row_count).otherwise(0)).alias(
            "sole_failure_rows"
        ),
        count_distinct(when(fails_rule, col("listing_id"))).alias("failed_listings"),
    )
    return report.withColumn("failed_share", expr("failed_rows / checked_rows"))


def quarantine_rates(
    listings: DataFrame,
    rules: Sequence[Rule] = LISTING_RULES,
    baseline_days: int = 28,
    min_rows: int = 10,
    alert_factor: int = 2,
) -> DataFrame:
    """Return quarantine rates per source and load date, flagging any above `alert_factor` times the trailing rate."""
    daily_counts = listings.groupBy(
        "source_name", utc_date("ingestion_time").alias("load_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(~passes_all(rules)).alias("quarantined_rows"),
    )
    base_window = (
        Window.partitionBy("source_name")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-baseline_days, -1)
    )
    total = col("row_count")
    failed = col("quarantined_rows")
    base_total = F.sum(total).over(base_window)
    base_failed = F.sum(failed).over(base_window)
    # Cross-multiply as decimals so the comparison is exact and cannot overflow.
    exceeds_threshold = (
        failed.cast("decimal(19)") * base_total
        > total.cast("decimal(19)") * base_failed * alert_factor
    )
    return daily_counts.withColumns(
        {
            "quarantine_rate": failed / total,
            "baseline_rate": base_failed / base_total,
            "is_alert": coalesce((total >= min_rows) & exceeds_threshold, lit(False)),
        }
    )


def review_sample(
    listings: DataFrame,
    rules: Sequence[Rule] = LISTING_RULES,
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of failing rows, stratified by source and rule, with sampling weights."""
    failures = listings.select(
        "source_name",
        explode(failed_rules(rules)).alias("rule_name"),
        "source_file_path",
        "listing_id",
        "enc_id",
    )
    return stratified_sample(
        failures, ["source_name", "rule_name"], sample_size, seed
    ).select(
        "source_name",
        "rule_name",
        "sample_no",
        "source_file_path",
        "listing_id",
        "enc_id",
        "stratum_rows",
        "weight",
    )

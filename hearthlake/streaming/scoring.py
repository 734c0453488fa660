"""Score incoming listings against stored price benchmarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hearthlake.functions.numbers import cents
from hearthlake.operators.rules import Rule, passes_all
from hearthlake.plans.current import LOCALITY_KEYS
from hearthlake.plans.derive import measured_rate, place_names
from hearthlake.plans.quality import LISTING_RULES
from hearthlake.reports.benchmarks import with_benchmark
from hearthlake.storage.batches import BatchFolder
from hearthlake.streaming.flows import for_each_batch


def score_rates(
    rates_df: DataFrame, benchmarks_df: DataFrame, tolerance_percent: int
) -> DataFrame:
    """Classify each row's `price_per_sqft` as `below`, `near` or `above` the benchmark for its location."""
    scaled_rate = cents(col("price_per_sqft")) * 100
    benchmark_cents = cents(col("benchmark_rate"))
    price_category = (
        when(scaled_rate < benchmark_cents * (100 - tolerance_percent), "below")
        .when(scaled_rate > benchmark_cents * (100 + tolerance_percent), "above")
        .when(benchmark_cents.isNotNull(), "near")
    )
    return (
        with_benchmark(rates_df, benchmarks_df)
        .withColumn("verdict", price_category)
        .drop(*LOCALITY_KEYS)
    )


def score_stream(
    cleaned_df: DataFrame,
    folder: str,
    benchmarks_df: DataFrame,
    tolerance_percent: int = 20,
    rules: Sequence[Rule] = LISTING_RULES,
) -> DataFrame:
    """Score new valid rows that have a `price_per_sqft`, append them to a table in `folder`, and return that table.

    The join runs as a batch query per micro-batch so Spark can split skewed localities, which a streaming join cannot.
    """
    valid_df = cleaned_df.filter(passes_all(rules)).withColumns(
        {**place_names(), "price_per_sqft": measured_rate()}
    )
    rates_df = valid_df.select(
        "source_file_path", "listing_id", *LOCALITY_KEYS, "price_per_sqft"
    ).dropna(subset="price_per_sqft")
    sink = BatchFolder(cleaned_df.sparkSession, f"{folder}/scores")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        sink.write(score_rates(batch_df, benchmarks_df, tolerance_percent), batch_label)

    for_each_batch(rates_df, f"{folder}/checkpoint", folder, process_batch)
    return sink.read(score_rates(rates_df, benchmarks_df, tolerance_percent).schema)

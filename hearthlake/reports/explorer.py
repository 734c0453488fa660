"""Listing explorer: search for the best-value listings that match a buyer's criteria."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, count, lit, lower

from hearthlake.operators.latest import top_per_key
from hearthlake.plans.derive import READY_SPELLINGS
from hearthlake.storage.scratch import checkpoint_dataframe


@dataclass(frozen=True)
class BuyerFilter:
    """A buyer's search criteria. A field left at its default applies no filter."""

    bedrooms: tuple[int, ...] = ()
    max_price: int | None = None
    ready_to_move: bool = False
    amenities: tuple[str, ...] = ()

    def matches(self) -> Column:
        """Return a predicate that is true for listings that meet all criteria."""
        condition = lit(True)
        if self.bedrooms:
            condition &= col("bedrooms").isin(*self.bedrooms)
        if self.max_price is not None:
            condition &= col("price") <= self.max_price
        if self.ready_to_move:
            condition &= lower("possession_status").isin(*READY_SPELLINGS)
        for amenity in self.amenities:
            condition &= array_contains("amenities", amenity)
        return condition


def best_value_homes(
    listings_df: DataFrame, buyer_filter: BuyerFilter, limit_per_city: int = 25
) -> DataFrame:
    """Return the lowest-rate matching listings per city, with their rank and the city's total match count."""
    output_columns = [
        "listing_id",
        "locality_name",
        "bedrooms",
        "price",
        "price_per_sqft",
    ]
    with_rate_df = listings_df.filter("rate IS NOT NULL").withColumnRenamed(
        "rate", "price_per_sqft"
    )
    matches_df = checkpoint_dataframe(
        with_rate_df.filter(buyer_filter.matches()).select("city_name", *output_columns)
    )
    top_matches_df = top_per_key(
        matches_df,
        ["city_name"],
        ["price_per_sqft", "listing_id"],
        limit_per_city,
        "result_no",
    )
    match_counts_df = matches_df.groupBy("city_name").agg(
        count("*").alias("match_count")
    )
    return top_matches_df.join(match_counts_df, "city_name").select(
        "city_name", "result_no", *output_columns, "match_count"
    )

"""Detect duplicate listings that advertise the same property under different ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    min_by,
    size,
)

from hearthlake.functions.arrays import text_set
from hearthlake.operators.components import with_component
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.latest import top_per_key
from hearthlake.operators.measures import Measure, count_where, median, summarize
from hearthlake.storage.scratch import materialize_to_parquet

# A photo used by more listings than this is treated as a stock photo.
MAX_LISTINGS_PER_PHOTO = 20


def photo_links(listings: DataFrame, max_listings_per_photo: int) -> DataFrame:
    """Return edges from each listing to the lowest listing id with the same photo, ignoring stock photos.

    One row over the limit is enough to identify a stock photo, so each task emits at most limit + 1 rows per photo.
    """
    listing_photos = listings.select(
        "listing_id", explode(text_set("all_image_paths")).alias("photo")
    )
    capped_photos = top_per_key(
        listing_photos, ["photo"], ["listing_id"], max_listings_per_photo + 1, "use_no"
    )
    photos = capped_photos.groupBy("photo").agg(
        collect_list("listing_id").alias("users")
    )
    shared_photos = photos.filter(size("users").between(2, max_listings_per_photo))
    return shared_photos.select(
        array_min("users").alias("least_user"), explode("users").alias("user")
    )


def property_clusters(
    listings: DataFrame, max_listings_per_photo: int = MAX_LISTINGS_PER_PHOTO
) -> DataFrame:
    """Return each listing's connected component by shared photos, with its size, seller count and lowest price."""
    members = _cluster_members(listings, ["owner_id", "price"], max_listings_per_photo)
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        count_distinct("owner_id").alias("seller_count"),
        F.min("price").alias("lowest_price"),
    )
    return join_on_keys(
        members.select("listing_id", "cluster_id"), clusters, ["cluster_id"]
    )


def unique_supply(
    listings: DataFrame, max_listings_per_photo: int = MAX_LISTINGS_PER_PHOTO
) -> DataFrame:
    """Return property and listing counts per city, with the median price gap of properties listed more than once.

    Each cluster is one property, assigned to the city of its lowest listing id. Its gap is the percentage by which
    its highest asking price exceeds its lowest. The median is used because mistyped prices would skew the mean.
    """
    members = _cluster_members(listings, ["city_name", "price"], max_listings_per_photo)
    properties = members.groupBy("cluster_id").agg(
        min_by("city_name", "listing_id").alias("city_name"),
        count("*").alias("listings"),
        expr("try_divide(100 * (max(price) - min(price)), min(price))").alias(
            "price_gap"
        ),
    )
    measures = {
        "listing_count": Measure("sum(listings)"),
        "property_count": Measure("count(*)"),
        "repeated_property_count": count_where("listings > 1"),
        "duplicate_share": Measure("1 - count(*) / sum(listings)"),
        "median_price_gap_pct": median("if(listings > 1, price_gap, NULL)"),
    }
    return summarize(properties, ["city_name"], measures)


def _cluster_members(
    listings: DataFrame, columns: Sequence[str], max_listings_per_photo: int
) -> DataFrame:
    listings = materialize_to_parquet(
        listings.select("listing_id", *columns, "all_image_paths"), "listing_photos"
    )
    edges = photo_links(listings, max_listings_per_photo)
    return with_component(
        listings.drop("all_image_paths"), "listing_id", edges, "cluster_id"
    )

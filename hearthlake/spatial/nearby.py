"""Nearest-neighbour searches and coordinate validation for listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, posexplode, struct, when

from hearthlake.functions.geo import distance_m, is_usable_position
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.neighbours import POSITION, nearest_neighbours
from hearthlake.operators.ranks import exact_median
from hearthlake.plans.current import HOME_TYPE_KEYS
from hearthlake.plans.derive import has_coordinates
from hearthlake.storage.scratch import checkpoint_dataframe


def find_comparable_homes(
    listings: DataFrame, max_comparables: int = 5, radius_m: int = 2000
) -> DataFrame:
    """Find each listing's nearest neighbours with the same property type and bedroom count.

    Returns one row per listing and comparable. Ties are broken by lowest ID.
    """
    join_keys = [*POSITION, *HOME_TYPE_KEYS]
    geolocated = listings.filter(has_coordinates() & isnotnull("property_type"))
    homes = checkpoint_dataframe(geolocated.select("listing_id", "price", *join_keys))
    # Homes at the same coordinates share a search. Fetch one extra neighbour to allow for a self-match.
    nearest = nearest_neighbours(
        homes, homes, HOME_TYPE_KEYS, "listing_id", max_comparables + 1, radius_m
    )
    comparables = F.slice(
        F.filter(
            "neighbours", lambda neighbour: neighbour.listing_id != col("listing_id")
        ),
        1,
        max_comparables,
    )
    return (
        join_on_keys(homes, nearest, join_keys)
        .select("listing_id", posexplode(comparables).alias("position", "other"))
        .selectExpr(
            "listing_id",
            "position + 1 AS comparable_no",
            "other.listing_id AS comparable_id",
            "other.distance_m",
            "other.price AS comparable_price",
        )
    )


def compute_locality_centres(listings: DataFrame, min_listings: int = 5) -> DataFrame:
    """Compute median latitude and longitude for each `locality_id` with at least `min_listings` geolocated listings."""
    geolocated = listings.filter(has_coordinates() & isnotnull("locality_id"))
    unpivoted = geolocated.unpivot("locality_id", list(POSITION), "axis", "degrees")
    medians = exact_median(
        unpivoted, ["locality_id", "axis"], "degrees", "median", "listings"
    )
    return (
        medians.filter(col("listings") >= min_listings)
        .groupBy("locality_id")
        .agg(
            *(
                F.max(when(col("axis") == axis, col("median"))).alias(axis)
                for axis in POSITION
            )
        )
    )


def find_nearest_localities(
    listings: DataFrame, radius_m: int = 5000, min_listings: int = 5
) -> DataFrame:
    """Match each listing without a `locality_id` to the nearest locality centre within `radius_m`, if any."""
    listings = checkpoint_dataframe(
        listings.select("listing_id", "locality_id", *POSITION)
    )
    missing_locality = listings.filter("locality_id IS NULL")
    centres = compute_locality_centres(listings, min_listings)
    nearest = nearest_neighbours(
        missing_locality.filter(has_coordinates()),
        centres,
        (),
        "locality_id",
        1,
        radius_m,
    )
    return join_on_keys(missing_locality, nearest, POSITION, "left").selectExpr(
        "listing_id",
        "neighbours[0].locality_id AS filled_locality_id",
        "neighbours[0].distance_m AS distance_m",
    )


def repair_positions(
    listings: DataFrame, radius_m: int = 10_000, min_listings: int = 5
) -> DataFrame:
    """Return corrected coordinates for each listing, with a `position_status` describing the original ones.

    Coordinates are `confirmed` if within `radius_m` of the locality centre, or `swapped` if exchanging latitude
    and longitude puts them there. The centre replaces `misplaced` or `missing` coordinates. If there is no
    centre, usable coordinates are kept and marked `unchecked`.
    """
    listings = checkpoint_dataframe(
        listings.select("listing_id", "locality_id", *POSITION)
    )
    centres = compute_locality_centres(listings, min_listings).select(
        "locality_id", struct(*POSITION).alias("centre")
    )
    latitude = col("latitude")
    longitude = col("longitude")
    centre = col("centre")

    def is_near_centre(lat: Column, lon: Column) -> Column:
        is_within_radius = (
            distance_m(lat, lon, centre.latitude, centre.longitude) <= radius_m
        )
        return is_usable_position(lat, lon) & is_within_radius

    def build_result(status: str, lat: Column, lon: Column) -> Column:
        return struct(
            lit(status).alias("position_status"),
            lat.alias("latitude"),
            lon.alias("longitude"),
        )

    repaired = (
        when(
            is_near_centre(latitude, longitude),
            build_result("confirmed", latitude, longitude),
        )
        .when(
            is_near_centre(longitude, latitude),
            build_result("swapped", longitude, latitude),
        )
        .when(
            ~has_coordinates(),
            build_result("missing", centre.latitude, centre.longitude),
        )
        .when(centre.isNull(), build_result("unchecked", latitude, longitude))
        .otherwise(build_result("misplaced", centre.latitude, centre.longitude))
    )
    validated = join_on_keys(listings, centres, ["locality_id"], "left").withColumn(
        "repaired", repaired
    )
    return validated.select("listing_id", "locality_id", "repaired.*")

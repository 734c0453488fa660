"""Aggregate supply and prices on a latitude/longitude grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, floor, lit

from hearthlake.operators.components import with_component
from hearthlake.operators.ranks import exact_median
from hearthlake.plans.derive import has_coordinates
from hearthlake.storage.scratch import checkpoint_dataframe


def build_heatmap(
    listings: DataFrame, zoom_levels: Sequence[int] = (4, 32, 256)
) -> DataFrame:
    """Compute listing count, exact median price and mean rate per cell at each zoom level (cells per degree)."""
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    geolocated = checkpoint_dataframe(
        listings.filter(has_coordinates()).select(
            "latitude", "longitude", "price", "rate"
        )
    )
    gridded = geolocated.withColumn(
        "cells_per_degree", explode(lit(list(zoom_levels)))
    ).selectExpr(
        "*",
        "floor(latitude * cells_per_degree) AS cell_y",
        "floor(longitude * cells_per_degree) AS cell_x",
    )
    mean_rates = gridded.groupBy(*cell_keys).agg(
        avg("rate").alias("avg_price_per_sqft")
    )
    return exact_median(
        gridded, cell_keys, "price", "median_price", "listing_count"
    ).join(mean_rates, cell_keys)


def find_micro_markets(
    listings: DataFrame, cells_per_degree: int = 128, min_listings: int = 3
) -> DataFrame:
    """Find connected components of dense cells that share an edge or corner.

    Each is identified by its anchor: the westernmost cell in its southernmost row.
    """
    # Cell IDs are row-major, so the minimum ID is the anchor. A padding column prevents wraparound between rows.
    min_y = -90 * cells_per_degree
    min_x = -180 * cells_per_degree
    width = 360 * cells_per_degree + 2
    y, x = (floor(col(axis) * cells_per_degree) for axis in ("latitude", "longitude"))
    dense_cells = checkpoint_dataframe(
        listings.filter(has_coordinates())
        .groupBy(((y - min_y) * width + (x - min_x)).alias("cell"))
        .agg(count("*").alias("listings"), F.sum("price").alias("prices"))
        .filter(col("listings") >= min_listings)
    )
    forward_neighbours = array(
        *(col("cell") + offset for offset in (1, width - 1, width, width + 1))
    )
    candidate_edges = dense_cells.select(
        col("cell").alias("origin"), explode(forward_neighbours).alias("cell")
    )
    edges = candidate_edges.join(dense_cells, "cell", "left_semi")
    markets = (
        with_component(dense_cells, "cell", edges, "anchor")
        .groupBy("anchor")
        .agg(
            count("*").alias("cell_count"),
            F.sum("listings").alias("listing_count"),
            (F.sum("prices") / F.sum("listings")).alias("avg_price"),
        )
    )
    return markets.selectExpr(
        f"anchor DIV {width} + {min_y} AS anchor_y",
        f"anchor % {width} + {min_x} AS anchor_x",
        "* EXCEPT (anchor)",
    )

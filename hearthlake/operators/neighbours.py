"""Exact geospatial k-nearest-neighbour search that avoids an all-pairs join in dense areas.

Points are counted on progressively finer grids. The smallest cell containing a query site and at least k targets
bounds the distance to its neighbours, and only that radius is searched, on a grid of matching cell size.

Distances are rounded to whole metres, which limits how far the radius can shrink. Targets packed more densely
than that tie at distance 0 and ties are broken by id, so candidates are pruned by id instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from hearthlake.functions.geo import distance_m, exact_distance_m
from hearthlake.operators.cells import (
    CELL,
    METRES_PER_DEGREE,
    explode_cells_in_radius,
    with_grid_cell,
)
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.latest import top_per_key
from hearthlake.storage.scratch import checkpoint_dataframe

POSITION = ("latitude", "longitude")

_TARGET_POSITION = ("_latitude", "_longitude")
_SMALLEST_CELL_M = 1
_CELL_SIZE_RATIO = 2.5
# All points in a cell of this size are less than half a metre apart, even at the poles.
_DENSE_CELL_M = 0.24
# Maximum amount by which a distance exceeds its rounded value, plus a margin for floating-point error.
_ROUNDING_M = 0.501


def nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    id_col: str,
    k: int,
    radius_m: int,
) -> DataFrame:
    """Find the `k` nearest targets with matching keys within `radius_m` of each distinct site in `queries`.

    Both inputs must have the keys and a valid `latitude` and `longitude`. The result has those columns plus
    `neighbours`, an array of structs with `distance_m` in whole metres and the remaining target columns, ordered
    by distance and then by the unique target id in `id_col`. Sites with no neighbours are omitted.
    """
    site_keys = [*POSITION, *keys]
    target_cols = [
        id_col,
        *(name for name in targets.columns if name not in (*site_keys, id_col)),
    ]
    sites = queries.select(*site_keys).distinct()
    # Among targets with identical coordinates and keys, only the k lowest ids can be selected as neighbours.
    targets = checkpoint_dataframe(
        top_per_key(targets, site_keys, [id_col], k, "_position").drop("_position")
    )

    dense_cells = _find_dense_cells(targets, keys, id_col, k)
    if dense_cells.isEmpty():
        pairs = _pairs_by_distance(sites, targets, keys, k, radius_m)
    else:
        dense_cells = checkpoint_dataframe(dense_cells)
        gridded_sites = with_grid_cell(sites, lit(_DENSE_CELL_M))
        sites = checkpoint_dataframe(
            join_on_keys(
                gridded_sites, dense_cells.drop(*POSITION), [*CELL, *keys], "left"
            ).drop(*CELL)
        )
        sparse_pairs = _pairs_by_distance(
            sites.filter("_crowd IS NULL").drop("_crowd"), targets, keys, k, radius_m
        )
        dense_pairs = _pairs_by_id(
            sites.filter("_crowd IS NOT NULL"), dense_cells, targets, keys, id_col
        )
        pairs = sparse_pairs.unionByName(dense_pairs, allowMissingColumns=True)

    nearest = top_per_key(pairs, site_keys, ["distance_m", id_col], k, "_position")
    sorted_neighbours = sort_array(collect_list(struct("distance_m", *target_cols)))
    return (
        nearest.groupBy(*site_keys)
        .agg(sorted_neighbours.alias("neighbours"))
        .select(*keys, *POSITION, "neighbours")
    )


def _pairs_by_distance(
    sites: DataFrame, targets: DataFrame, keys: Sequence[str], k: int, radius_m: int
) -> DataFrame:
    """Pair each site with the targets in the smallest radius known to contain `k` of them, up to `radius_m`."""
    cell_sizes = [radius_m + _SMALLEST_CELL_M]
    while cell_sizes[-1] / _CELL_SIZE_RATIO >= _SMALLEST_CELL_M:
        cell_sizes.append(int(cell_sizes[-1] / _CELL_SIZE_RATIO))
    gridded_targets = with_grid_cell(targets, explode(lit(cell_sizes)))

    circles = _with_search_radius(
        with_grid_cell(sites, explode(lit(cell_sizes))),
        gridded_targets,
        keys,
        k,
        radius_m,
    )
    probe_cell_size = coalesce(
        *(when(col("_reach") < size, size) for size in sorted(cell_sizes))
    )
    probes = explode_cells_in_radius(
        circles, probe_cell_size, col("_reach") + _ROUNDING_M
    )
    return _with_distance(_join_on_cells(probes, gridded_targets, keys)).filter(
        "distance_m <= _reach"
    )


def _with_search_radius(
    sites: DataFrame, targets: DataFrame, keys: Sequence[str], k: int, radius_m: int
) -> DataFrame:
    """Compute `_reach`, an upper bound on each site's neighbour distances, from sites and targets on all grids."""
    extents = (
        f"{agg}({axis}) AS _{agg}_{axis}" for axis in POSITION for agg in ("min", "max")
    )
    cells = targets.groupBy(*CELL, *keys).agg(
        count("*").alias("_targets"), *map(expr, extents)
    )
    lat_delta, lon_delta = (
        f"greatest({axis} - _min_{axis}, _max_{axis} - {axis})" for axis in POSITION
    )
    # Scale longitude at the latitude nearest the equator, where degrees are longest, so this never underestimates.
    max_distance = expr(
        f"hypot({lat_delta}, {lon_delta} * cos(radians(greatest(abs(latitude) - {lat_delta}, 0))))"
    )
    search_radius = least(
        floor(F.min(max_distance) * METRES_PER_DEGREE + _ROUNDING_M), lit(radius_m)
    )
    with_extents = join_on_keys(
        sites, cells.filter(f"_targets >= {k}"), [*CELL, *keys], "left"
    )
    return with_extents.groupBy(*POSITION, *keys).agg(search_radius.alias("_reach"))


def _find_dense_cells(
    targets: DataFrame, keys: Sequence[str], id_col: str, k: int
) -> DataFrame:
    """For each sub-metre cell with more than `k` targets, return the target ranked k + 1 by id.

    Its id, `_crowd`, identifies the dense cell.
    """
    gridded_targets = with_grid_cell(targets, lit(_DENSE_CELL_M))
    ranked = top_per_key(gridded_targets, [*CELL, *keys], [id_col], k + 1, "_position")
    return ranked.filter(f"_position > {k}").select(
        *CELL, *keys, *POSITION, col(id_col).alias("_crowd")
    )


def _pairs_by_id(
    sites: DataFrame,
    dense_cells: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Pair each site in a dense cell with the targets at distance 0 whose id is below the cell's `_crowd` id.

    The cell itself contains k such targets. Candidates are looked up once per dense cell and shared by its sites.
    """
    cell_size, search_radius = lit(1), lit(1.0)
    probes = explode_cells_in_radius(dense_cells.drop(*CELL), cell_size, search_radius)
    nearby = _join_on_cells(probes, with_grid_cell(targets, cell_size), keys)
    within_radius = (
        exact_distance_m(*map(col, (*POSITION, *_TARGET_POSITION))) <= search_radius
    )
    candidates = nearby.filter((col(id_col) < col("_crowd")) & within_radius).drop(
        *POSITION
    )
    return _with_distance(join_on_keys(sites, candidates, ["_crowd", *keys])).filter(
        "distance_m = 0"
    )


def _join_on_cells(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    renamed = targets.withColumnsRenamed(dict(zip(POSITION, _TARGET_POSITION)))
    # Force a sort-merge join: Spark's size estimates ignore the explodes, so neither side is safe to broadcast.
    return join_on_keys(probes, renamed.hint("merge"), [*CELL, *keys]).drop(*CELL)


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "distance_m", distance_m(*map(col, (*POSITION, *_TARGET_POSITION)))
    )

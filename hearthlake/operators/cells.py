"""Geospatial grids of roughly square cells, arranged in rows of equal latitude.

Each input row has a `latitude` and `longitude`. The cell size in metres, `cell_size_m`, selects its grid.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, pmod

from hearthlake.functions.geo import EARTH_RADIUS_M

# Key columns of a cell. The highest-cardinality column comes first to speed up sorting.
CELL = ("_column", "_row", "_size")

METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def with_grid_cell(points: DataFrame, cell_size_m: Column) -> DataFrame:
    """Add the grid cell that contains each point."""
    df = points.withColumn("_size", cell_size_m).withColumn(
        "_row", expr(_row("latitude"))
    )
    grid_column = expr(f"least({_column('longitude')}, _columns - 1)")
    return _with_column_count(df).withColumn("_column", grid_column).drop("_columns")


def explode_cells_in_radius(
    points: DataFrame, cell_size_m: Column, radius_m: Column
) -> DataFrame:
    """Explode each point into one row per cell that intersects the bounding box of its search radius.

    Handles boxes that cross the antimeridian or the poles.
    """
    circles = points.withColumns(
        {"_size": cell_size_m, "_height": radius_m / METRES_PER_DEGREE}
    )
    south = _row("greatest(latitude - _height, -90)")
    north = _row("least(latitude + _height, 90)")
    grid_rows = _with_column_count(
        circles.withColumn("_row", explode(expr(f"sequence({south}, {north})")))
    )

    lon_delta = (
        "degrees(asin(least(sin(radians(_height)) / cos(radians(latitude)), 1)))"
    )
    half_width = f"if(abs(latitude) + _height < 90, {lon_delta}, 180)"
    west = _column(f"longitude - {half_width}")
    east = _column(f"longitude + {half_width}")
    cells = grid_rows.withColumn(
        "_column",
        explode(expr(f"sequence({west}, least({east}, {west} + _columns - 1))")),
    )
    return cells.withColumn("_column", pmod("_column", "_columns")).drop(
        "_columns", "_height"
    )


def _row(latitude: str) -> str:
    return f"floor(({latitude} + 90) * {METRES_PER_DEGREE}D / _size)"


def _column(longitude: str) -> str:
    return f"floor(({longitude} + 180) / 360 * _columns)"


def _with_column_count(df: DataFrame) -> DataFrame:
    """Add the number of columns in each grid row, which decreases towards the poles."""
    columns_at_equator = f"360 * {METRES_PER_DEGREE}D / _size"
    columns_in_row = (
        f"floor({columns_at_equator} * sin((_row + 0.5D) * _size / {EARTH_RADIUS_M}))"
    )
    return df.withColumn("_columns", expr(f"greatest({columns_in_row}, 1)"))

"""Two-way fixed effects: least-squares fits of a value as the sum of two categorical effects.

The first factor, place, may have any cardinality. Given the effects of the second factor, kind, the place effects
are group means, so they are eliminated from the system. The kind effects are solved by conjugate gradients. They are
the model's coefficients, and only per-kind data is collected to the driver. Each iteration is a single scan of the
materialized places, with no join.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, to_json, xxhash64

from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.tallies import accumulate_array
from hearthlake.storage.scratch import checkpoint_dataframe, materialize_to_parquet

_RELATIVE_RESIDUAL = 1e-12


def with_additive_fit(
    cells: DataFrame,
    model_keys: Sequence[str],
    place_keys: Sequence[str],
    kind_keys: Sequence[str],
    mean_col: str,
    weight_col: str,
    output_col: str,
    max_steps: int = 1000,
) -> DataFrame:
    """Add `output_col`, the sum of a place effect and a kind effect, fitted separately for each model key.

    `cells` has one row per model, place and kind, with the mean (`mean_col`) and count (`weight_col`) of its
    observations. Raises `ArithmeticError` if the fit does not converge within `max_steps` iterations.
    """
    key_groups = {
        "_model": model_keys,
        "_place": [*model_keys, *place_keys],
        "_kind": [*model_keys, *kind_keys],
    }
    hashed_keys = {
        name: xxhash64(to_json(struct(*columns)))
        for name, columns in key_groups.items()
    }
    cells = checkpoint_dataframe(
        cells.withColumns(
            {
                **hashed_keys,
                "_value": col(mean_col),
                "_weight": col(weight_col).cast("double"),
            }
        )
    )

    with_kind_effects = join_on_keys(cells, _kind_effects(cells, max_steps), ["_kind"])
    place_effects = with_kind_effects.groupBy("_place").agg(
        expr("sum(_weight * (_value - _effect)) / sum(_weight)").alias("_place_effect")
    )
    result = join_on_keys(with_kind_effects, place_effects, ["_place"]).withColumn(
        output_col, expr("_place_effect + _effect")
    )
    return result.drop(*key_groups, "_value", "_weight", "_effect", "_place_effect")


def _kind_effects(cells: DataFrame, max_steps: int) -> DataFrame:
    """Solve for the kind effects by conjugate gradients, preconditioned by each kind's weight.

    All models are updated in the same iteration, each with its own step size.
    """
    aggregates = F.sum("_weight").alias("weight"), expr(
        "sum(_weight * _value * _value)"
    ).alias("squares")
    kind_stats = (
        cells.groupBy("_kind", "_model").agg(*aggregates).toArrow().sort_by("_kind")
    )
    kinds = kind_stats["_kind"].to_numpy()
    weights = kind_stats["weight"].to_numpy()
    model_idx = np.unique(kind_stats["_model"].to_numpy(), return_inverse=True)[1]
    by_place = cells.groupBy("_place").agg(
        collect_list(struct("_kind", "_value", "_weight")).alias("cells")
    )
    places = materialize_to_parquet(by_place.select("cells"), "places")

    def sum_weighted_residuals(values: np.ndarray | None) -> np.ndarray:
        return accumulate_array(
            places, kinds.shape, partial(_add_weighted_residuals, kinds, values)
        )

    def sum_by_model(values: np.ndarray) -> np.ndarray:
        return np.bincount(model_idx, values)[model_idx]

    effects = np.zeros(len(kinds))
    residual = sum_weighted_residuals(None)
    direction = residual / weights
    norm_sq = sum_by_model(residual**2 / weights)
    tolerance = sum_by_model(kind_stats["squares"].to_numpy()) * _RELATIVE_RESIDUAL**2
    for _ in range(max_steps + 1):
        unconverged = ~(norm_sq <= tolerance)
        if not unconverged.any():
            return cells.sparkSession.createDataFrame(
                pa.table({"_kind": kinds, "_effect": effects})
            )
        matvec = sum_weighted_residuals(direction)
        step = np.divide(
            norm_sq,
            sum_by_model(direction * matvec),
            out=np.zeros(len(kinds)),
            where=unconverged,
        )
        if not np.isfinite(step).all():
            break
        effects = effects + step * direction
        residual = residual - step * matvec
        prev_norm_sq = norm_sq
        norm_sq = sum_by_model(residual**2 / weights)
        direction = residual / weights + direction * np.divide(
            norm_sq, prev_norm_sq, out=step * 0, where=unconverged
        )
    raise ArithmeticError(
        f"The additive fit did not converge within {max_steps} steps."
    )


def _add_weighted_residuals(
    kinds: np.ndarray,
    by_kind: np.ndarray | None,
    pulls: np.ndarray,
    places: pa.RecordBatch,
) -> None:
    """Accumulate each kind's weighted deviations from the place means into `pulls`.

    Uses the per-kind values in `by_kind`, or the observed values if it is None.
    """
    keys, observed, weights = (
        field.to_numpy() for field in places["cells"].flatten().flatten()
    )
    place_idx = pc.list_parent_indices(places["cells"]).to_numpy()
    kind_idx = np.searchsorted(kinds, keys)
    values = observed if by_kind is None else by_kind[kind_idx]
    means = np.bincount(place_idx, weights * values) / np.bincount(place_idx, weights)
    np.add.at(pulls, kind_idx, weights * (values - means[place_idx]))

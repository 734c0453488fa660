"""Predict fair asking prices and impute missing areas, validating each model on a holdout set."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from hearthlake.models.regression import LogLinearSpec, fit_and_predict, holdout_errors
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.measures import SKETCH_ACCURACY
from hearthlake.plans.derive import carpet_sqft
from hearthlake.storage.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

# A model is accepted if its median error is at most this fraction of the baseline's.
MAX_ERROR_RATIO = 0.7

_LOCALITY = (
    "concat_ws('|', source_city, coalesce(string(locality_id), lower(locality_name)))"
)

PRICE_MODEL = LogLinearSpec(
    target="price",
    numbers=(
        "ln(covered_area_sqft)",
        "if(covered_area_sqft > 0, NULL, ln(carpet_sqft))",
        "bathrooms",
        "log1p(total_floors)",
        "array_size(amenities)",
        "array_size(lux_amenities)",
    ),
    categories=(
        "source_city",
        "(property_type, coalesce(covered_area_sqft, carpet_sqft) > 0)",
        "(bedrooms, coalesce(covered_area_sqft, carpet_sqft) > 0)",
        "furnished_status",
        "transaction_type",
        "age_of_construction",
    ),
    groups=(_LOCALITY, "psm_id"),
)

AREA_MODEL = LogLinearSpec(
    target="covered_area_sqft",
    numbers=(
        "ln(carpet_sqft)",
        "if(carpet_sqft > 0, NULL, bathrooms)",
        "if(carpet_sqft > 0, NULL, balconies)",
    ),
    categories=(
        "source_city",
        "(property_type, carpet_sqft > 0)",
        "(bedrooms, carpet_sqft > 0)",
    ),
    groups=(f"if(carpet_sqft > 0, NULL, {_LOCALITY})",),
)


class Validated(NamedTuple):
    """Predictions for all listings, with median relative errors on the holdout set (None if it is empty)."""

    predictions: DataFrame
    holdout_rows: int
    model_error: float | None
    baseline_error: float | None

    @property
    def accepted(self) -> bool:
        """Whether the model's holdout error is at most `MAX_ERROR_RATIO` times the baseline's."""
        return (
            self.holdout_rows > 0
            and self.model_error <= MAX_ERROR_RATIO * self.baseline_error
        )


def is_holdout() -> Column:
    """Flag a deterministic 20% of listings that are scored but excluded from training."""
    return col("listing_id") % 5 == 0


def value_listings(listings: DataFrame) -> Validated:
    """Predict each listing's fair price from location, size and features. The baseline is its city's median price."""
    df = listings.withColumns(
        {"is_holdout": is_holdout(), "carpet_sqft": carpet_sqft()}
    )
    holdout_filter = col("is_holdout")
    output_cols = ["listing_id", "is_holdout", "price"]
    return _fit_and_validate(
        df,
        PRICE_MODEL,
        ~holdout_filter,
        holdout_filter,
        col("source_city"),
        output_cols,
        "predicted_price",
    )


def estimate_areas(listings: DataFrame) -> Validated:
    """Predict covered areas from rooms, type, carpet area and location. The baseline is the median area."""
    split_label = when(is_holdout(), "holdout").otherwise("train")
    df = listings.withColumns(
        {
            "role": when(col("covered_area_sqft") > 0, split_label).otherwise(
                "missing"
            ),
            "carpet_sqft": carpet_sqft(),
        }
    )
    role = col("role")
    output_cols = ["listing_id", "role", "covered_area_sqft"]
    return _fit_and_validate(
        df,
        AREA_MODEL,
        role == "train",
        role == "holdout",
        lit(0),
        output_cols,
        "predicted_area_sqft",
    )


def _fit_and_validate(
    df: DataFrame,
    spec: LogLinearSpec,
    train_filter: Column,
    holdout_filter: Column,
    baseline_key: Column,
    output_cols: list[str],
    prediction_col: str,
) -> Validated:
    predictions = checkpoint_dataframe(
        fit_and_predict(
            df.withColumn("peers", baseline_key),
            spec,
            train_filter,
            [*output_cols, "peers"],
            prediction_col,
        )
    )
    baseline = percentile_approx(spec.target, 0.5, SKETCH_ACCURACY).alias("baseline")
    medians = predictions.filter(train_filter).groupBy("peers").agg(baseline)
    holdout = join_on_keys(predictions.filter(holdout_filter), medians, ["peers"])
    result = Validated(
        predictions.drop("peers"),
        *holdout_errors(holdout, spec.target, prediction_col, "baseline").first(),
    )
    log.log(
        logging.INFO if result.accepted else logging.WARNING,
        "%s on %s held-out listings: median error %s, baseline %s",
        prediction_col,
        *result[1:],
    )
    return result

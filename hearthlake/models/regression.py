"""Log-linear regression for positive targets with multiplicative effects, such as prices and areas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.measures import SKETCH_ACCURACY
from hearthlake.storage.scratch import checkpoint_dataframe

_RIDGE = 1e-4
# Log residuals at least this large (about a factor of two) are treated as data entry errors.
_OUTLIER_RESIDUAL = 0.7
# Pseudo-count of zero-effect rows added to each group, which shrinks the effects of small groups toward zero.
_PRIOR_ROWS = 3


@dataclass(frozen=True)
class LogLinearSpec:
    """The model's target and features, as SQL expressions.

    `numbers` and `categories` are features in a linear regression on the log target. `groups` are high-cardinality
    keys, such as localities; their effects are fitted sequentially as shrunken means of the remaining residuals.

    All categorical values are hashed into `category_slots` buckets, and collisions share a coefficient. Keep it well
    above the total cardinality. Solver memory is quadratic in the feature count, which is limited to about 4,000.
    """

    target: str
    numbers: Sequence[str]
    categories: Sequence[str]
    groups: Sequence[str]
    category_slots: int = 512


def fit_and_predict(
    df: DataFrame,
    spec: LogLinearSpec,
    is_training: Column,
    keep_columns: Sequence[str],
    prediction_column: str,
) -> DataFrame:
    """Fit the model and return `keep_columns` and a prediction for every row, clamped to the training target range.

    Only training rows with a positive target are used for fitting. If there are none, the prediction is 1.
    """
    label = when(is_training, log(spec.target))
    examples = checkpoint_dataframe(
        df.select(*keep_columns, label.alias("_label"), *_input_columns(spec))
    )
    min_label, max_label = examples.agg(F.min("_label"), F.max("_label")).first()
    if min_label == max_label:
        return examples.select(
            *keep_columns, exp(lit(min_label or 0.0)).alias(prediction_column)
        )

    encoded = _fit_encoder(examples, spec.category_slots).transform(examples)
    train_df = encoded.filter("_label IS NOT NULL")
    # The normal equation solver needs only one pass over the data, regardless of row count.
    regression = LinearRegression(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_estimate",
        solver="normal",
        regParam=_RIDGE,
    )
    initial_predictions = regression.fit(train_df).transform(train_df)
    weight = F.expr(f"if(abs(_label - _estimate) < {_OUTLIER_RESIDUAL}, 1D, 0.01D)")
    model = regression.setWeightCol("_trust").fit(
        initial_predictions.withColumn("_trust", weight).drop("_estimate")
    )

    group_columns = [f"_group_{index}" for index in range(len(spec.groups))]
    predictions = checkpoint_dataframe(
        model.transform(encoded).select(
            *keep_columns, "_label", "_estimate", *group_columns
        )
    )
    for group_column in group_columns:
        predictions = _with_group_effect(predictions, group_column)
    return predictions.select(
        *keep_columns,
        exp(_clamp(col("_estimate"), min_label, max_label)).alias(prediction_column),
    )


def holdout_errors(
    holdout_df: DataFrame,
    target_column: str,
    prediction_column: str,
    baseline_column: str,
) -> DataFrame:
    """Return one row with the holdout row count and the median relative errors of the model and the baseline."""

    def median_relative_error(column: str) -> Column:
        return percentile_approx(
            F.abs(col(column) / col(target_column) - 1), 0.5, SKETCH_ACCURACY
        )

    return holdout_df.filter(col(target_column) > 0).agg(
        count("*").alias("holdout_rows"),
        median_relative_error(prediction_column).alias("model_error"),
        median_relative_error(baseline_column).alias("baseline_error"),
    )


def _input_columns(spec: LogLinearSpec) -> list[Column]:
    expressions = []
    for index, numeric_expr in enumerate(spec.numbers):
        expressions.append(f"coalesce(double({numeric_expr}), 0D) AS _number_{index}")
        expressions.append(
            f"double(({numeric_expr}) IS NULL) AS _number_{index}_missing"
        )
    expressions += [
        f"coalesce(string({expr}), '') AS _category_{index}"
        for index, expr in enumerate(spec.categories)
    ]
    expressions += [f"{key} AS _group_{index}" for index, key in enumerate(spec.groups)]
    return [F.expr(sql) for sql in expressions]


def _fit_encoder(examples: DataFrame, num_buckets: int) -> PipelineModel:
    """Build a fixed-size feature encoder. Hashing needs no vocabulary, so it handles unseen categories."""
    numeric_columns = [name for name in examples.columns if name.startswith("_number")]
    categorical_columns = [
        name for name in examples.columns if name.startswith("_category")
    ]
    hasher = FeatureHasher(
        inputCols=categorical_columns, outputCol="_hashed", numFeatures=num_buckets
    )
    return PipelineModel(
        [
            hasher,
            VectorAssembler(
                inputCols=[*numeric_columns, "_hashed"], outputCol="_features"
            ),
        ]
    )


def _with_group_effect(predictions: DataFrame, group_column: str) -> DataFrame:
    residual = _clamp(
        F.expr("_label - _estimate"), -_OUTLIER_RESIDUAL, _OUTLIER_RESIDUAL
    )
    train_df = predictions.dropna(subset=["_label", group_column])
    shrunk_mean = F.sum(residual) / (count("*") + _PRIOR_ROWS)
    effects = checkpoint_dataframe(
        train_df.groupBy(group_column).agg(shrunk_mean.alias("_effect"))
    )
    joined = join_on_keys(predictions, effects, [group_column], "left")
    return joined.withColumn(
        "_estimate", F.expr("_estimate + coalesce(_effect, 0)")
    ).drop("_effect")


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))

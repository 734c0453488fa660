"""Resample a corpus to target token weights by domain and source, where domain membership is probabilistic.

A document belongs to each domain with its posterior probability, and entirely to its source. Sampling it at a given
rate adds rate * tokens * membership to each group's expected total. The rates are fitted by least squares between
these totals and the targets, using accelerated projected gradient descent to keep them between 0 and a maximum.

Each step updates a rate by the dot product of the document's posteriors and a short vector, plus a per-source term.
The terms are stored in a table with one row per source, which scales to any number of sources. After joining it,
any task can replay the steps for its documents. Neither rates nor sources are collected to the driver, and each
step costs one scan of a narrow table.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from hearthlake.llm.domains import DomainClassifier
from hearthlake.llm.expressions import pack_rows
from hearthlake.llm.texts import text_slices, sanitize_text
from hearthlake.operators.tallies import accumulate_array
from hearthlake.storage.scratch import materialize_to_parquet

_log = logging.getLogger(__name__)

# Damps steps in ill-conditioned directions, where group memberships are nearly collinear.
_DAMPING = 0.01
# Treat the targets as unreachable once the loss improves by less than this fraction over this many steps.
_MIN_IMPROVEMENT = 0.05
_PATIENCE = 5
# In bound-aware steps, the weight of clipped rates decays by this factor after each improvement, down to a minimum.
_CLIPPED_WEIGHT_DECAY = 0.25
_MIN_CLIPPED_WEIGHT = 0.001
_SOURCES_PER_TASK = 50_000
# The first sources to be exhausted do not limit the mix size while their combined weight is below this fraction.
# They are used in full instead. Otherwise, a single source of a few words would shrink the mix to almost nothing.
_MINOR_SOURCE_WEIGHT = 0.01


@dataclass(frozen=True)
class MixTargets:
    """Target composition of the mix. Weights are relative, and those of groups without tokens are redistributed.

    Without `source_weights`, a source's weight is its token count raised to `source_exponent`, which downweights
    dominant sources. Every source then has its own target, and rows with a null source count as one source. In
    `source_weights`, the key None covers all unlisted sources and rows with a null source.
    """

    domain_weights: Mapping[str, float]
    source_weights: Mapping[str | None, float] | None = None
    source_exponent: float = 0.5
    size: float | None = 1.0
    """Token count of the mix as a multiple of the corpus size. None selects the largest mix that meets the weights."""
    max_rate: float = 4.0
    """Maximum number of times a document may be sampled."""

    def __post_init__(self):
        weights = [*self.domain_weights.values(), *(self.source_weights or {}).values()]
        if min([*weights, self.size or 0, self.max_rate]) < 0:
            raise ValueError("Weights, size and max_rate must not be negative.")


@dataclass(frozen=True)
class DescentState:
    """Optimizer state shared by all documents: the initial rate, and each step's momentum and per-domain vector."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()
    scale: float = 1.0

    def rates(self, posteriors: pa.Array, terms: pa.Array) -> pa.Array:
        """Compute rates by replaying all steps, given each document's posteriors and its source's per-step terms."""
        posterior_matrix = _to_matrix(posteriors)
        terms_by_step = _to_matrix(terms).T
        rates = prev_rates = np.full(len(posteriors), self.start, float)
        for (momentum, step), term in zip(self.steps, terms_by_step):
            unclipped = (
                rates + momentum * (rates - prev_rates) + posterior_matrix @ step + term
            )
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return pa.array(np.minimum(rates * self.scale, self.max_rate))


@dataclass(frozen=True)
class SamplingRateModel:
    """Maps a document's posteriors and source to its sampling rate.

    `sources` holds the `terms` for each `group`, which is the source name, or null for sources that share a target.
    """

    descent: DescentState
    group: Column
    sources: DataFrame

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add the `terms` for each row's `source`, defaulting to zeros for sources not seen during fitting."""
        joined = df.join(
            self.sources.select("group", "terms"),
            self.group.eqNullSafe(col("group")),
            "left",
        )
        return joined.withColumn(
            "terms", coalesce("terms", array_repeat(lit(0.0), len(self.descent.steps)))
        )

    def rated(self, profiles: DataFrame) -> DataFrame:
        """Add the `group` and `rate` columns."""
        descent = self.descent

        def compute_rates(posteriors: pa.Array, terms: pa.Array) -> pa.Array:
            return descent.rates(posteriors, terms)

        rates = arrow_udf(compute_rates, "double")("posteriors", "terms")
        return self.with_terms(profiles).withColumn("rate", rates).drop("terms")

    def apply(self, profiles: DataFrame) -> DataFrame:
        """Add `rate` and `copies`, which is the rate stochastically rounded using the document's `draw`."""
        return (
            self.rated(profiles)
            .withColumn("copies", _copies(col("rate"), col("draw")))
            .drop("draw", "group")
        )


@dataclass(frozen=True)
class _Residuals:
    """Residuals between the expected token totals and their targets."""

    closed: bool
    widest: float
    loss: float
    by_domain: np.ndarray
    """Domain residuals, net of the effect of correcting the source residuals."""
    excess: float
    """Fraction by which the targets must shrink to eliminate the residuals, extrapolated from the loss slope."""
    scale: float
    """Factor applied to all rates to bring the mix to its target size."""


def sampling_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `n_tokens` (words), domain `posteriors`, `rate` and `copies` for each input row.

    Null and empty texts have no tokens and do not affect the fit, but still get a rate. Duplicate rows with the
    same id share one random draw. Infeasible weights are approximated, with a warning. The rates are then
    rescaled to match the target size as closely as `max_rate` allows.
    """
    profiles = materialize_to_parquet(
        _profile_documents(documents, classifier, seed), "profiles"
    )
    return fit_rate_model(profiles, classifier.domains, targets).apply(profiles)


def mix(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by the number of `copies` that `sampling_rates` assigns it.

    Texts are classified twice to avoid a shuffle, but are still shuffled if there are too many sources to broadcast.
    """
    model = fit_rate_model(
        materialize_to_parquet(
            _profile_documents(documents, classifier, seed), "profiles"
        ),
        classifier.domains,
        targets,
    )
    descent = model.descent

    def compute_rates(texts: pa.Array, terms: pa.Array) -> pa.Array:
        predictions = pa.concat_arrays(
            [classifier.classify(texts[row_slice]) for row_slice in text_slices(texts)]
        )
        return descent.rates(predictions.field("posteriors"), terms)

    packed_df = pack_rows(
        documents, col("source").cast("string"), _uniform_draw(seed).alias("draw")
    )
    copies = _copies(
        arrow_udf(compute_rates, "double")(sanitize_text("row.text"), "terms"),
        col("draw"),
    )
    copies_df = model.with_terms(packed_df).select("row", copies.alias("copies"))
    return copies_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def fit_rate_model(
    profiles: DataFrame,
    domains: tuple[str, ...],
    targets: MixTargets,
    tolerance: float = 1e-3,
    max_steps: int = 60,
) -> SamplingRateModel:
    """Fit the rates until every expected total is within `tolerance` of its target, or the loss plateaus.

    If `targets.size` is None, start at the largest size that each domain and source supports individually. That may
    not be jointly feasible, so Newton's method reduces it whenever descent stalls. If the posteriors are too flat
    to meet the domain weights at any size, the mix is not shrunk for them, and only the sources limit its size.
    """
    group, weight = _group_and_weight(targets)
    source_sizes = materialize_to_parquet(
        _token_sums(profiles.withColumn("group", group), col("n_tokens"), len(domains)),
        "source_sizes",
    )
    n_sources, total_weight, by_domain = source_sizes.agg(
        count("*"), F.sum(weight), _weighted_vector_sum("by_domain", 1, len(domains))
    ).first()
    tokens = np.array(by_domain)
    shares = _allocate_tokens(
        tokens, [targets.domain_weights.get(name, 0) for name in domains]
    )
    sources = source_sizes.withColumn(
        "share", weight * (tokens.sum() / total_weight if total_weight else 0.0)
    )
    sources = sources.withColumn(
        "most",
        targets.max_rate * col("tokens") if targets.size is None else lit(np.inf),
    )
    preconditioner = _compute_preconditioner(profiles, sources, tokens)

    def run_descent(
        model: SamplingRateModel, size: float, bound_aware: bool = False
    ) -> tuple[SamplingRateModel, _Residuals]:
        history, streak = [], 0
        while not (
            residuals := _compute_residuals(
                model.sources, size, shares, tokens, preconditioner, tolerance
            )
        ).closed:
            history.append(residuals)
            stalled = (
                len(history) >= _PATIENCE
                and residuals.loss > (1 - _MIN_IMPROVEMENT) * history[-_PATIENCE].loss
            )
            if stalled or len(history) > max_steps:
                return model, (
                    min(history, key=lambda entry: entry.loss)
                    if bound_aware
                    else residuals
                )
            # Nesterov momentum, restarted when the loss rises. It is linear, so it applies to totals as well as rates.
            previous = history[-2:][0]
            streak = streak + 1 if residuals.loss < previous.loss else 1
            momentum = 0.0 if bound_aware else (streak - 1) / (streak + 2)
            if bound_aware and streak > 1:
                clipped_weight = max(
                    _CLIPPED_WEIGHT_DECAY ** (streak - 1), _MIN_CLIPPED_WEIGHT
                )
                step, term = _bound_aware_step(
                    model.sources, size, residuals, preconditioner, clipped_weight
                )
            else:
                step = preconditioner @ (
                    residuals.by_domain
                    + momentum * (residuals.by_domain - previous.by_domain)
                )
                source_residual = (
                    _target_tokens(size)
                    - col("total")
                    - momentum * (col("total") - col("before"))
                )
                term = (source_residual - _dot("by_domain", step)) / _damped_tokens()
            model = _apply_step(model, momentum, step, term)
            model = _with_totals(
                model,
                profiles,
                len(domains),
                bound_aware,
                1 + n_sources // _SOURCES_PER_TASK,
            )
        return model, residuals

    def fit(size: float) -> tuple[SamplingRateModel, _Residuals]:
        return run_descent(
            _uniform_rate_model(
                sources, group, min(size, targets.max_rate), targets.max_rate
            ),
            size,
        )

    if targets.size is not None:
        return _finalize_model(*fit(targets.size))

    source_limit = _source_limited_size(sources, tokens.sum())
    size = initial_size = min(
        [
            source_limit,
            *(targets.max_rate * tokens[shares > 0] / shares[shares > 0]).tolist(),
        ]
    )
    model, residuals = initial_fit = fit(size)
    while not residuals.closed:
        size *= 1 - max(residuals.excess, tolerance)
        if size <= tolerance * initial_size or _is_infeasible(
            profiles, model, shares, preconditioner @ residuals.by_domain
        ):
            return _finalize_model(
                *(initial_fit if initial_size == source_limit else fit(source_limit))
            )
        model, residuals = run_descent(model, size, bound_aware=True)
    _log.info("The weights allow a mix of %.3f times the corpus.", size)
    return model


def _uniform_draw(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 24) / 2**40


def _copies(rate: Column, draw: Column) -> Column:
    return floor(rate + draw).cast("int")


def _profile_documents(
    documents: DataFrame, classifier: DomainClassifier, seed: int
) -> DataFrame:
    classified = documents.select(
        "doc_id",
        col("source").cast("string"),
        _uniform_draw(seed).alias("draw"),
        classifier.membership().alias("found"),
    )
    return classified.select("*", "found.*").drop("found")


def _group_and_weight(targets: MixTargets) -> tuple[Column, Column]:
    """Build expressions for the `group` of a `source`, and for a group's weight given its `tokens`."""
    group = col("source")
    weight = F.pow("tokens", lit(targets.source_exponent))
    if targets.source_weights:
        named_weights = {
            name: float(value)
            for name, value in targets.source_weights.items()
            if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        group = when(group.isin(list(named_weights)), group)
        weight = coalesce(
            weight_map[col("group")], lit(float(targets.source_weights.get(None, 0)))
        )
    return group, when(col("tokens") > 0, weight).otherwise(0.0)


def _allocate_tokens(tokens: np.ndarray, weights: list[float]) -> np.ndarray:
    """Allocate the total token count among non-empty groups in proportion to their weights."""
    active_weights = np.where(tokens > 0, weights, 0.0)
    return (
        tokens.sum() * active_weights / active_weights.sum()
        if active_weights.any()
        else active_weights
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def _weighted_vector_sum(vector_col: str, weight: Column | int, dim: int) -> Column:
    return array(
        *(coalesce(F.sum(col(vector_col)[i] * weight), lit(0.0)) for i in range(dim))
    )


def _token_sums(
    profiles: DataFrame, tokens: Column, n_domains: int, *extra_aggs: Column
) -> DataFrame:
    """Sum each group's `tokens`, both in total and `by_domain`."""
    by_domain = _weighted_vector_sum("posteriors", tokens, n_domains).alias("by_domain")
    return profiles.groupBy("group").agg(
        F.sum(tokens).cast("double").alias("tokens"), by_domain, *extra_aggs
    )


def _damped_tokens() -> Column:
    return col("tokens") + _DAMPING * greatest("tokens", lit(1.0))


def _target_tokens(size: float) -> Column:
    return least(size * col("share"), "most")


def _dot(vector_col: str, coefficients: np.ndarray) -> Column:
    return sum(
        col(vector_col)[i] * value for i, value in enumerate(coefficients.tolist())
    )


def _source_limited_size(sources: DataFrame, total_tokens: float) -> float:
    """Return the mix size at which the first source is exhausted, ignoring minor sources."""
    frequency = ceil(col("share") * (2**50 / max(total_tokens, 1)))
    limit = percentile(col("most") / col("share"), _MINOR_SOURCE_WEIGHT, frequency)
    return sources.filter("share > 0").agg(coalesce(limit, lit(1.0))).first()[0]


def _is_infeasible(
    profiles: DataFrame,
    model: SamplingRateModel,
    shares: np.ndarray,
    direction: np.ndarray,
) -> bool:
    """Check if the domain shares are unreachable along `direction`, even using each source's most extreme document."""
    max_projection = F.max(_dot("posteriors", direction)).alias("furthest")
    source_maxima = (
        profiles.filter("n_tokens > 0")
        .groupBy(model.group.alias("searched"))
        .agg(max_projection)
    )
    joined = source_maxima.join(model.sources, col("searched").eqNullSafe(col("group")))
    upper_bound = joined.agg(F.sum(col("furthest") * col("share"))).first()[0] or 0
    return upper_bound < shares @ direction and not np.isclose(
        upper_bound, shares @ direction
    )


def _compute_preconditioner(
    profiles: DataFrame, sources: DataFrame, tokens: np.ndarray
) -> np.ndarray:
    """Return the domain block of the inverse Gram matrix of group memberships, used to precondition the residuals.

    A unit step is then stable, and nearly eliminates the residuals unless rates hit their bounds. Sources are
    disjoint, so they are eliminated independently (a Schur complement), leaving a domain-by-domain matrix.
    """

    def add_batch(gram: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = _to_matrix(batch["vector"])
        gram += (vectors.T * batch["factor"].to_numpy()) @ vectors

    weighted_vectors = profiles.select("posteriors", "n_tokens").union(
        sources.select("by_domain", -1 / _damped_tokens())
    )
    gram = accumulate_array(
        weighted_vectors.toDF("vector", "factor"), (len(tokens), len(tokens)), add_batch
    )
    return np.linalg.inv(gram + np.diag(_DAMPING * np.maximum(tokens, 1)))


def _uniform_rate_model(
    sources: DataFrame, group: Column, rate: float, max_rate: float
) -> SamplingRateModel:
    """Build a uniform-rate model with each source's expected `total`, previous total (`before`) and `domain_totals`."""
    total = rate * col("tokens")
    domain_totals = transform("by_domain", lambda tokens: rate * tokens)
    state = {
        "terms": array().cast("array<double>"),
        "before": total,
        "total": total,
        "domain_totals": domain_totals,
    }
    return SamplingRateModel(
        DescentState(rate, max_rate), group, sources.withColumns(state)
    )


def _compute_residuals(
    sources: DataFrame,
    size: float,
    shares: np.ndarray,
    tokens: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> _Residuals:
    """Compare the expected totals with `size` times the shares, which are the token targets of a corpus-sized mix."""
    source_target = _target_tokens(size)
    source_residual = source_target - col("total")
    source_tolerance = tolerance * greatest(
        when(source_target > 0, source_target).otherwise(col("tokens")), lit(1.0)
    )
    stats = sources.agg(
        count_if(F.abs(source_residual) > source_tolerance).alias("missed"),
        F.max(F.abs(source_residual)).alias("widest"),
        F.sum(source_residual * source_residual / _damped_tokens()).alias("loss"),
        _weighted_vector_sum("domain_totals", 1, len(tokens)).alias("totals"),
        _weighted_vector_sum(
            "by_domain", source_residual / _damped_tokens(), len(tokens)
        ).alias("carried"),
        _weighted_vector_sum(
            "by_domain", source_target / _damped_tokens(), len(tokens)
        ).alias("carried_targets"),
        F.sum(source_residual * source_target / _damped_tokens()).alias("slope"),
        F.sum(size * col("share") - source_target).alias("lacking"),
    ).first()
    domain_targets = (size - (stats.lacking or 0) / max(tokens.sum(), 1)) * shares
    domain_residuals = domain_targets - stats.totals
    net_residuals = domain_residuals - stats.carried
    domain_tolerances = tolerance * np.maximum(
        np.where(domain_targets > 0, domain_targets, tokens), 1
    )
    loss = net_residuals @ preconditioner @ net_residuals + (stats.loss or 0)
    slope = (
        domain_targets - stats.carried_targets
    ) @ preconditioner @ net_residuals + (stats.slope or 0)
    return _Residuals(
        closed=not stats.missed and (abs(domain_residuals) <= domain_tolerances).all(),
        widest=max(abs(domain_residuals).max(), stats.widest or 0),
        loss=loss,
        by_domain=net_residuals,
        excess=float(loss / slope) if slope > loss else 1.0,
        scale=domain_targets.sum() / max(sum(stats.totals), 1),
    )


def _bound_aware_step(
    sources: DataFrame,
    size: float,
    residuals: _Residuals,
    preconditioner: np.ndarray,
    clipped_weight: float,
) -> tuple[np.ndarray, Column]:
    """Compute the domain step and source terms, weighting clipped rates by `clipped_weight` in the Gram matrix.

    In the largest mix nearly all rates are at a bound, and the regular steps update the few free rates far too slowly.
    """
    n_domains = len(preconditioner)

    def add_batch(system: np.ndarray, batch: pa.RecordBatch) -> None:
        free_gram = _to_matrix(batch["free"]).reshape(-1, n_domains, n_domains)
        by_domain = _to_matrix(batch["by_domain"])
        source_residual = batch["gap"].to_numpy()
        damped_tokens = batch["damped"].to_numpy()
        effective_by_domain = (1 - clipped_weight) * free_gram.sum(
            axis=2
        ) + clipped_weight * by_domain
        effective_tokens = (1 - clipped_weight) * free_gram.sum(
            axis=(1, 2)
        ) + clipped_weight * damped_tokens
        system[:, :n_domains] += (1 - clipped_weight) * free_gram.sum(axis=0)
        # Sources were eliminated using their full token counts. Undo that and redo it with the effective counts.
        system += (by_domain.T / damped_tokens) @ np.column_stack(
            [clipped_weight * by_domain, source_residual]
        )
        system -= (effective_by_domain.T / effective_tokens) @ np.column_stack(
            [effective_by_domain, source_residual]
        )

    source_residual = _target_tokens(size) - col("total")
    source_stats = sources.select(
        "free",
        "by_domain",
        source_residual.alias("gap"),
        _damped_tokens().alias("damped"),
    )
    system = accumulate_array(source_stats, (n_domains, n_domains + 1), add_batch)
    step = np.linalg.solve(
        system[:, :n_domains] + clipped_weight * np.linalg.inv(preconditioner),
        system[:, n_domains] + residuals.by_domain,
    )
    token_delta = _dot("free", (1 - clipped_weight) * step.repeat(n_domains)) + _dot(
        "by_domain", clipped_weight * step
    )
    return step, (source_residual - token_delta) / (
        _dot("free", np.full(n_domains**2, 1 - clipped_weight))
        + clipped_weight * _damped_tokens()
    )


def _apply_step(
    model: SamplingRateModel, momentum: float, step: np.ndarray, term: Column
) -> SamplingRateModel:
    """Return the model with one more step. Each source's `term` corrects the residual left by the domain `step`."""
    sources = model.sources.withColumns(
        {"terms": concat("terms", array(term)), "before": col("total")}
    )
    return SamplingRateModel(
        replace(model.descent, steps=(*model.descent.steps, (momentum, step))),
        model.group,
        sources,
    )


def _with_totals(
    model: SamplingRateModel,
    profiles: DataFrame,
    n_domains: int,
    with_free_gram: bool,
    n_partitions: int,
) -> SamplingRateModel:
    """Recompute each source's totals and, optionally, `free`: the domain Gram matrix over rates not at a bound."""
    extra_aggs = []
    if with_free_gram:
        free_tokens = when(
            (col("rate") > 0) & (col("rate") < model.descent.max_rate), col("n_tokens")
        )
        gram_rows = (
            _weighted_vector_sum(
                "posteriors", free_tokens * col("posteriors")[i], n_domains
            )
            for i in range(n_domains)
        )
        extra_aggs.append(concat(*gram_rows).alias("free"))
    sums = _token_sums(
        model.rated(profiles), col("rate") * col("n_tokens"), n_domains, *extra_aggs
    )
    totals = sums.withColumnsRenamed(
        {"group": "summed", "tokens": "total", "by_domain": "domain_totals"}
    )
    sources = model.sources.drop(*totals.columns)
    joined = totals.join(sources, col("summed").eqNullSafe(col("group"))).drop("summed")
    return replace(
        model,
        sources=materialize_to_parquet(joined.coalesce(n_partitions), "source_terms"),
    )


def _finalize_model(
    model: SamplingRateModel, residuals: _Residuals
) -> SamplingRateModel:
    if residuals.closed:
        return model
    _log.warning("The mix misses its targets by up to %.0f tokens.", residuals.widest)
    return replace(model, descent=replace(model.descent, scale=residuals.scale))

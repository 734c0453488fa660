"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks. For each block and shard, a task builds an
inverted index, accumulates weighted postings into dense score arrays, and finds each query's top k by partial sort.
Spark then merges the per-shard results. Nothing is broadcast, so both inputs can be arbitrarily large.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    row_number,
    struct,
    transform,
    xxhash64,
)

from hearthlake.llm.expressions import explode_range, hash_bucket
from hearthlake.llm.ragged import run_start_mask

# Number of scores accumulated per batch, sized to fit in a CPU core's cache.
_SCORE_CELLS = 1 << 17
# Posting lists covering at least this fraction of a shard are densified once, then added as whole rows.
_DENSE_ROW_THRESHOLD = 1 / 8

_HIT_COLUMNS = ("query_id", "query_key", "id", "score")

Postings = dict[int, tuple[np.ndarray | None, np.ndarray]]


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize dense vectors with floor(scale * x) into sparse rows of `id`, `terms` (indices) and nonzero `weights`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors may differ
    in length; missing components are treated as zero. Rows are deduplicated by id and quantized vector.
    """
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    valid_vectors = vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )
    entries = transform(
        "vector",
        lambda x, term: struct(term.alias("term"), floor(x * scale).alias("weight")),
    )
    sparse_vectors = valid_vectors.select(
        "id", F.filter(entries, lambda entry: entry.weight != 0).alias("entries")
    )
    return sparse_vectors.selectExpr(
        "id", "entries.term AS terms", "entries.weight AS weights"
    ).distinct()


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_queries: int = 1024,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank` (1-based), `id` and `score`.

    Both inputs must use the `quantize_vectors` output schema, and are read twice. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Queries that share an id are ranked separately. To avoid
    incorrect rankings, the job fails if the weights are large enough that a score could overflow 64 bits.
    """
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    columns = ("id", "terms", "weights")
    tiled_queries = queries.select(
        hash_bucket(num_blocks, *columns).alias("block"),
        explode_range(num_shards).alias("shard"),
        xxhash64(*columns).alias("key"),
        *columns,
    )
    tiled_candidates = candidates.select(
        explode_range(num_blocks).alias("block"),
        hash_bucket(num_shards, *columns).alias("shard"),
        *columns,
    )
    tiles = tiled_queries.groupBy("block", "shard").cogroup(
        tiled_candidates.toDF(*tiled_candidates.columns).groupBy("block", "shard")
    )
    hits = tiles.applyInArrow(
        partial(_search_tile, k), ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )
    window = Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "id")
    return hits.select(
        "query_id", row_number().over(window).alias("rank"), "id", "score"
    ).filter(col("rank") <= k)


def _search_tile(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by("id")
        candidate_ids = shard["id"].to_numpy()
        dtype = _score_type(queries, shard)
        postings = _densify_postings(
            _build_inverted_index(shard, dtype), len(candidate_ids)
        )
        batch_size = max(1, _SCORE_CELLS // len(candidate_ids))
        for start in range(0, queries.num_rows, batch_size):
            batch = queries.slice(start, batch_size)
            query_ids = batch["id"].to_numpy()
            query_keys = batch["key"].to_numpy()
            scores = np.zeros((batch.num_rows, len(candidate_ids)), dtype)
            _accumulate_scores(scores, _build_inverted_index(batch, dtype), postings)
            rows, columns = _top_k_cells(scores, query_ids[:, None] == candidate_ids, k)
            hits.append(
                np.stack(
                    [
                        query_ids[rows],
                        query_keys[rows],
                        candidate_ids[columns],
                        scores[rows, columns],
                    ]
                )
            )
    return pa.table(list(np.concatenate(hits, axis=1)), names=_HIT_COLUMNS)


def _score_type(*tables: pa.Table) -> type:
    """Return the narrowest integer type that fits every partial score, using the Cauchy-Schwarz bound."""
    bound = 1.0
    for table in tables:
        weights = pc.list_flatten(table["weights"]).to_numpy().astype(float)
        squared_norms = np.bincount(
            pc.list_parent_indices(table["weights"]).to_numpy(), weights**2
        )
        bound *= math.sqrt(squared_norms.max(initial=1))
    if bound >= 2**62:
        raise OverflowError(
            "The weights are too large for 64-bit scores; quantize with a smaller scale."
        )
    return np.int32 if bound < 2**30 else np.int64


def _build_inverted_index(vectors: pa.Table, dtype: type) -> Postings:
    """Map each term to the indices of the rows that contain it and its weights in those rows."""
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    starts = np.flatnonzero(run_start_mask(terms[order]))
    row_indices = np.split(
        pc.list_parent_indices(vectors["terms"]).to_numpy()[order], starts[1:]
    )
    weights = np.split(
        pc.list_flatten(vectors["weights"]).to_numpy()[order].astype(dtype), starts[1:]
    )
    return dict(zip(terms[order[starts]].tolist(), zip(row_indices, weights)))


def _densify_postings(postings: Postings, num_rows: int) -> Postings:
    for term, (row_indices, weights) in postings.items():
        if len(row_indices) >= _DENSE_ROW_THRESHOLD * num_rows:
            dense_weights = np.zeros(num_rows, weights.dtype)
            dense_weights[row_indices] = weights
            postings[term] = None, dense_weights
    return postings


def _accumulate_scores(
    scores: np.ndarray, query_postings: Postings, candidate_postings: Postings
) -> None:
    for term in query_postings.keys() & candidate_postings.keys():
        rows, query_weights = query_postings[term]
        columns, candidate_weights = candidate_postings[term]
        scores[rows if columns is None else np.ix_(rows, columns)] += (
            query_weights[:, None] * candidate_weights
        )


def _top_k_cells(
    scores: np.ndarray, exclude_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top `k` non-excluded scores per row, breaking ties by lowest column index."""
    scores[exclude_mask] = np.iinfo(scores.dtype).min
    cutoff_index = max(0, scores.shape[1] - k)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    above_cutoff = scores > cutoff
    at_cutoff = (scores == cutoff) & ~exclude_mask
    remaining_slots = k - above_cutoff.sum(axis=1, keepdims=True)
    return np.nonzero(
        above_cutoff | (at_cutoff & (at_cutoff.cumsum(axis=1) <= remaining_slots))
    )

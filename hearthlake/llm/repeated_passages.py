"""Remove passages that already occur in an earlier document, using sharded run-length indexes.

Windows are routed to the first document containing their anchor. Each shard builds a run-length index of those
source passages, queries it with passages from later documents, and flags the windows that match in full.

An unmatched window may still be shared by two later documents. These few windows are rerouted with the whole window
as the anchor until none remain. Each pass resolves at least the first document of every anchor, and text is only
removed after a byte-for-byte match in an index, so the result is exact regardless of hash collisions.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hearthlake.llm.anchors import AnchorScheme
from hearthlake.llm.expressions import hash_bucket, let
from hearthlake.llm.passage_routing import PASSAGE_KEY, route_passages
from hearthlake.llm.ragged import (
    binary_array,
    run_start_mask,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from hearthlake.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from hearthlake.session import session_settings
from hearthlake.storage.scratch import materialize_to_parquet

# Approximate bytes of text a task processes at a time. Blocks shrink when anchors exceed one per `_BYTES_PER_ANCHOR`.
BLOCK_BYTES = 4 << 20
_BYTES_PER_ANCHOR = 10
# Routing keys with more documents than this are salted across several shards, each indexing a copy of the source.
DOCS_PER_SHARD = 256

# Each pass materializes its output, after which its large shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MATCH_SCHEMA = (
    "doc_id long, text_key long, start long, end long, repeated boolean, bytes binary"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (`start`, exclusive `end`),
    and the remaining bytes `kept`, which may be cut mid-character. Windows are matched against the original input.
    Null text is treated as empty. Repeats within a document, or between rows with the same id, are preserved.
    Rows with a null id are left unchanged and never cause removals from other rows.
    """
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = documents.select(col("doc_id").cast("long"), content.alias("bytes"))
    texts = texts.withColumn("text_key", xxhash64("bytes"))
    pending = texts.filter(col("doc_id").isNotNull() & (length("bytes") >= window))
    pending = pending.withColumn("start", lit(0).cast("long"))

    scheme = AnchorScheme.sparse(window)
    pass_results = [documents.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    while num_blocks := _block_count(pending, scheme, block_bytes):
        with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            pass_results.append(
                materialize_to_parquet(
                    _match_passages(
                        route_passages(pending, scheme, num_blocks), window, num_blocks
                    ),
                    "matches",
                )
            )
        pending = pass_results[-1].filter("NOT repeated").select(*PASSAGE_KEY, "bytes")
        scheme = AnchorScheme(window, seed=len(pass_results))

    matches = (
        reduce(DataFrame.union, pass_results)
        .filter("repeated")
        .groupBy("doc_id", "text_key")
    )
    spans = matches.agg(
        let(sort_array(collect_list(struct("start", "end"))), _merge_spans).alias(
            "spans"
        )
    )
    with_spans = texts.join(spans, ["doc_id", "text_key"], "left").withColumn(
        "spans", coalesce("spans", array())
    )
    remaining_bytes = let(
        col("bytes"), lambda content: _remove_spans(content, col("spans"))
    )
    return with_spans.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def _block_count(passages: DataFrame, scheme: AnchorScheme, block_bytes: int) -> int:
    total_bytes, num_passages = passages.agg(
        coalesce(F.sum(length("bytes")), lit(0)), count("*")
    ).first()
    estimated_anchors = (
        total_bytes - num_passages * (scheme.window - 1)
    ) * scheme.density
    return math.ceil(
        max(total_bytes, estimated_anchors * _BYTES_PER_ANCHOR) / block_bytes
    )


def _match_passages(routed: DataFrame, window: int, num_shards: int) -> DataFrame:
    """Split the passages of later documents into runs of windows that are all `repeated` or all unmatched."""
    num_salts = ceil(col("holders") / DOCS_PER_SHARD)
    doc_salt = array(hash_bucket(num_salts, "doc_id"))
    salts = when(col("is_source"), sequence(lit(0), num_salts - 1)).otherwise(doc_salt)
    target_shards = array_distinct(
        transform(salts, lambda salt: hash_bucket(num_shards, "home", salt))
    )
    sharded = routed.select(
        *PASSAGE_KEY, "bytes", "is_source", explode(target_shards).alias("shard")
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _match_shard(shard, window), _MATCH_SCHEMA
    )


def _match_shard(shard: pa.Table, window: int) -> pa.Table:
    queries = shard.filter(pc.invert(shard["is_source"]))
    data, offsets = flat_bytes(queries["bytes"])
    repeated = np.zeros(len(data), bool)
    sources = pc.unique(shard["bytes"].filter(shard["is_source"]))
    for batch in slices_by_weight(
        pc.binary_length(sources).to_numpy() + 1, MAX_SYMBOLS - 2
    ):
        index = RunLengthIndex(*flat_bytes(sources[batch]))
        repeated |= index.matching_statistics(data, offsets, window) == window

    stops = offsets[1:] - window + 1
    is_boundary = run_start_mask(repeated)
    is_boundary[offsets[:-1]] = is_boundary[stops] = True
    bounds = np.flatnonzero(is_boundary)
    row_idx = np.searchsorted(offsets, bounds, "right") - 1
    run_idx = np.flatnonzero(bounds < stops[row_idx])
    row_idx = row_idx[run_idx]
    starts = bounds[run_idx]
    sizes = bounds[run_idx + 1] - bounds[run_idx] + window - 1
    doc_offsets = queries["start"].to_numpy()[row_idx] + starts - offsets[row_idx]
    unmatched_sizes = sizes * ~repeated[starts]
    return pa.table(
        {
            "doc_id": queries["doc_id"].to_numpy()[row_idx],
            "text_key": queries["text_key"].to_numpy()[row_idx],
            "start": doc_offsets,
            "end": doc_offsets + sizes,
            "repeated": repeated[starts],
            "bytes": binary_array(
                data[concat_ranges(starts, unmatched_sizes)],
                lengths_to_offsets(unmatched_sizes),
            ),
        }
    )


def _merge_spans(matches: Column) -> Column:
    """Merge overlapping or adjacent spans. `matches` must be sorted, with no span nested inside another."""
    opening = F.filter(
        matches,
        lambda match, i: coalesce(match.start > get(matches, i - 1).end, lit(True)),
    )
    closing = F.filter(
        matches,
        lambda match, i: coalesce(match.end < get(matches, i + 1).start, lit(True)),
    )
    return zip_with(
        opening,
        closing,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. `array_join` requires strings; casting to string and back is lossless."""
    starts = array_prepend(spans.end.cast("array<int>"), 0)
    ends = array_append(spans.start.cast("array<int>"), length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")

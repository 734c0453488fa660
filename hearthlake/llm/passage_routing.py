"""Co-locate byte windows that may match, so that no single index has to hold the whole corpus.

Each window whose anchor occurs in multiple documents gets a routing key (`home`), which identifies the byte range
containing the anchor in the first of those documents. Adjacent windows usually share a routing key and are shuffled
together as one passage. Routing only selects candidates: a hash collision adds a passage, but cannot cause a false
or missed match.

Each block of text sends one summary per distinct anchor to that anchor's bucket, and the buckets respond with the
shared anchors. Both messages use packed arrays, because there are far too many anchors to store one per row.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthlake.llm.anchors import CHUNK_SIZE, AnchorRuns, AnchorScheme
from hearthlake.llm.expressions import hash_bucket
from hearthlake.llm.ragged import (
    binary_array,
    run_start_mask,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    scramble,
)

PASSAGE_KEY = ("doc_id", "text_key", "start")

_BLOCKS_PER_BUCKET = 4
# Long documents get a separate routing key for each range of this many bytes.
_ROUTING_RANGE_BYTES = 1 << 14

_MESSAGE_SCHEMA = "block long, bucket long, anchors binary, firsts binary, stretches binary, holders binary"
_ROUTED_SCHEMA = "doc_id long, text_key long, start long, bytes binary, home long, holders long, is_source boolean"


class _AnchorStats(NamedTuple):
    """Per-anchor arrays: hash within the bucket, first document id, range index in that document, and document count."""

    anchors: np.ndarray
    firsts: np.ndarray
    stretches: np.ndarray
    holders: np.ndarray


_PACKED_TYPES = _AnchorStats(np.uint32, np.int64, np.uint32, np.float32)


def route_passages(
    passages: DataFrame, scheme: AnchorScheme, num_blocks: int
) -> DataFrame:
    """Return the passage segments that may occur in another document, each with its routing key (`home`).

    Input rows need the `PASSAGE_KEY` columns and at least one window of `bytes`. `is_source` flags segments from
    the first document, and `holders` is the number of documents containing the anchor, coarsely rounded up.
    """
    buckets = math.ceil(num_blocks / _BLOCKS_PER_BUCKET)
    partitioned = passages.withColumn(
        "block", hash_bucket(num_blocks, *PASSAGE_KEY)
    ).repartition("block")
    by_block = partitioned.dropDuplicates(["block", *PASSAGE_KEY]).groupBy("block")
    summaries = by_block.applyInArrow(
        lambda block: _summarize_block_anchors(scheme, buckets, block), _MESSAGE_SCHEMA
    )
    shared_anchors = summaries.groupBy("bucket").applyInArrow(
        _resolve_shared_anchors, _MESSAGE_SCHEMA
    )
    return by_block.cogroup(shared_anchors.groupBy("block")).applyInArrow(
        partial(_extract_shared_passages, scheme, buckets), _ROUTED_SCHEMA
    )


def _compute_anchor_runs(
    scheme: AnchorScheme, buckets: int, block: pa.Table
) -> tuple[np.ndarray, AnchorRuns, np.ndarray, np.ndarray]:
    """Return a block's bytes, its anchor runs, and each run's key (bucket plus 32 hash bits) and document offset."""
    data, offsets = flat_bytes(block["bytes"])
    runs = scheme.runs(data, offsets)
    keys = (runs.hashes % np.uint64(buckets << 32)).view(np.int64)
    return (
        data,
        runs,
        keys,
        runs.starts + (block["start"].to_numpy() - offsets[:-1])[runs.owners],
    )


def _summarize_block_anchors(
    scheme: AnchorScheme, buckets: int, block: pa.Table
) -> pa.Table:
    block = _sort_passages(block)
    _, runs, keys, doc_offsets = _compute_anchor_runs(scheme, buckets, block)
    doc_ids = block["doc_id"].to_numpy()[runs.owners]
    by_key = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(keys[by_key]))
    doc_counts = np.zeros(len(keys), np.int64)
    doc_counts[by_key[group_starts]] = np.add.reduceat(
        run_start_mask(keys[by_key], doc_ids[by_key]), group_starts
    )

    # Keep anchors in text order within each message, which makes the other three arrays highly compressible.
    first_occurrences = np.flatnonzero(doc_counts)
    order = (
        np.sort(keys[first_occurrences] >> 32 << 32 | first_occurrences) & 0xFFFFFFFF
    )
    stats = _AnchorStats(
        keys[order],
        doc_ids[order],
        doc_offsets[order] // _ROUTING_RANGE_BYTES,
        doc_counts[order],
    )
    return _packed(
        np.full(len(order), block["block"][0].as_py()), keys[order] >> 32, stats
    )


def _resolve_shared_anchors(reports: pa.Table) -> pa.Table:
    blocks, buckets, stats = _unpack_messages(reports)
    by_anchor = (
        np.sort(stats.anchors.astype(np.int64) << 31 | np.arange(len(blocks)))
    ) & 0x7FFFFFFF
    is_group_start = run_start_mask(stats.anchors[by_anchor])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty(len(blocks), np.int64)
    group_ids[by_anchor] = np.cumsum(is_group_start) - 1

    first_doc_ids = np.minimum.reduceat(stats.firsts[by_anchor], group_starts)
    range_ids = np.maximum.reduceat(
        (stats.stretches * (stats.firsts == first_doc_ids[group_ids]))[by_anchor],
        group_starts,
    )
    doc_counts = np.add.reduceat(stats.holders[by_anchor], group_starts, dtype=float)
    shared_idx = np.flatnonzero(doc_counts[group_ids] > 1)
    group_ids = group_ids[shared_idx]
    shared_stats = _AnchorStats(
        stats.anchors[shared_idx],
        first_doc_ids[group_ids],
        range_ids[group_ids],
        doc_counts[group_ids],
    )
    return _packed(blocks[shared_idx], buckets[shared_idx], shared_stats)


def _extract_shared_passages(
    scheme: AnchorScheme, buckets: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _sort_passages(block)
    data, runs, keys, doc_offsets = _compute_anchor_runs(scheme, buckets, block)
    _, shared_buckets, shared_stats = _unpack_messages(answers)
    anchor_idx = pd.Index(shared_buckets << 32 | shared_stats.anchors).get_indexer(keys)
    run_idx = np.flatnonzero(anchor_idx >= 0)
    anchor_idx = anchor_idx[run_idx]
    row_idx = runs.owners[run_idx]
    starts = runs.starts[run_idx]

    first_doc_ids = shared_stats.firsts[anchor_idx]
    doc_counts = _round_up_doc_counts(shared_stats.holders[anchor_idx])
    routing_keys = (
        scramble(first_doc_ids.view(np.uint64)) + shared_stats.stretches[anchor_idx]
    ).view(np.int64)
    # Merge adjacent runs with the same routing into a single passage.
    first_runs = np.flatnonzero(
        run_start_mask(
            run_idx - np.arange(len(run_idx)),
            row_idx,
            starts // CHUNK_SIZE,
            first_doc_ids,
            routing_keys,
            doc_counts,
        )
    )
    sizes = np.add.reduceat(runs.counts[run_idx], first_runs) + scheme.window - 1
    doc_ids = block["doc_id"].to_numpy()[row_idx[first_runs]]
    return pa.table(
        {
            "doc_id": doc_ids,
            "text_key": block["text_key"].to_numpy()[row_idx[first_runs]],
            "start": doc_offsets[run_idx[first_runs]],
            "bytes": binary_array(
                data[concat_ranges(starts[first_runs], sizes)],
                lengths_to_offsets(sizes),
            ),
            "home": routing_keys[first_runs],
            "holders": doc_counts[first_runs],
            "is_source": doc_ids == first_doc_ids[first_runs],
        }
    )


def _round_up_doc_counts(doc_counts: np.ndarray) -> np.ndarray:
    """Round up to a power of four (at least 256), so that small differences in count do not split passages."""
    return 4 ** np.ceil(np.log2(np.maximum(doc_counts, 256), dtype=float) / 2).astype(
        np.int64
    )


def _sort_passages(block: pa.Table) -> pa.Table:
    return block.sort_by([(name, "ascending") for name in PASSAGE_KEY])


def _packed(blocks: np.ndarray, buckets: np.ndarray, stats: _AnchorStats) -> pa.Table:
    message_starts = np.flatnonzero(run_start_mask(blocks, buckets))
    offsets = np.append(message_starts, len(blocks))
    arrays = [
        binary_array(values.astype(dtype), offsets)
        for values, dtype in zip(stats, _PACKED_TYPES)
    ]
    return pa.table(
        [blocks[message_starts], buckets[message_starts], *arrays],
        names=["block", "bucket", *_AnchorStats._fields],
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, _AnchorStats]:
    arrays = [
        flat_bytes(messages[name])[0].view(dtype)
        for name, dtype in zip(_AnchorStats._fields, _PACKED_TYPES)
    ]
    counts = np.diff(flat_bytes(messages["anchors"])[1]) // arrays[0].itemsize
    blocks, buckets = (
        np.repeat(messages[name].to_numpy(), counts) for name in ("block", "bucket")
    )
    return blocks, buckets, _AnchorStats(*arrays)

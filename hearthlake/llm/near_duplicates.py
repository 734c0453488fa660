"""Near-duplicate clusters: connected components of the edges found by HyperMinHash and verified on full shingle sets.

Every text is sketched once. Documents with identical shingle sets are linked directly, and only one representative
is processed further. Representatives that share an LSH band are compared in tiles. Candidate pairs are never
materialized as rows: a task emits at most one edge per text, and Spark computes the connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, xxhash64
from pyspark.sql.types import StructType

from hearthlake.llm.expressions import first_row_per_key, pack_rows
from hearthlake.llm.near_links import Similarity
from hearthlake.llm.near_tiles import (
    CHUNK_BYTES,
    CHUNK_TEXTS,
    assign_chunk_tiles,
    build_candidate_groups,
    assign_unmatched_tiles,
)
from hearthlake.llm.ragged import run_start_mask
from hearthlake.llm.texts import text_slices, sanitize_text
from hearthlake.operators.components import connected_components
from hearthlake.operators.joins import join_on_keys
from hearthlake.storage.scratch import materialize_to_parquet

_TILE_COLUMNS = ("tile", "member", "centre", "doc_id", "text")


def near_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_texts: int = CHUNK_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest reachable id) and `kept` for each input row.

    A null or blank text has no shingles and no edges. Rows that share an id form one node with the edges of all
    their texts. A row with a null id has no edges, gets a null component and is kept.
    """
    schema = "doc_id long, n_shingles long, fingerprint binary, bands array<long>"
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketches = materialize_to_parquet(
        texts.mapInArrow(partial(_sketch, similarity), schema), "sketches"
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    by_fingerprint = valid_sketches.groupBy("fingerprint")
    representatives = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
    )
    exact_matches = join_on_keys(
        valid_sketches,
        by_fingerprint.agg(F.min("doc_id").alias("root")),
        ["fingerprint"],
    )

    chunks = materialize_to_parquet(
        _compared(
            assign_chunk_tiles(
                build_candidate_groups(representatives, texts, chunk_texts)
            ),
            similarity,
        ),
        "chunks",
    )
    multi_chunk_groups = chunks.filter("chunks > 1 AND (member <> centre OR chunk = 0)")
    unmatched_results = _compared(
        assign_unmatched_tiles(multi_chunk_groups, similarity).select(*_TILE_COLUMNS),
        similarity,
    )
    edges = reduce(
        DataFrame.union,
        (
            df.select("doc_id", "root")
            for df in (exact_matches, chunks, unmatched_results)
        ),
    )
    components = connected_components(edges)
    return sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `near_groups` marks as kept, deduplicated by id and text."""
    duplicate_ids = (
        near_groups(documents, similarity).filter("NOT kept").select("doc_id")
    )
    packed_df = pack_rows(documents, "doc_id", xxhash64("text").alias("text_key"))
    return first_row_per_key(
        packed_df.join(duplicate_ids, "doc_id", "left_anti"), ["doc_id", "text_key"]
    ).select("row.*")


def _sketch(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            _, shingle_sets, _, keys = similarity.sketch(batch["text"][row_slice])
            bands = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )
            columns = [
                batch["doc_id"][row_slice],
                shingle_sets.sizes(),
                shingle_sets.fingerprints(),
                bands,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "fingerprint", "bands"]
            )


def _compared(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Add `root`, the task-local component id, and `stray`, set if that component has no centre in the row's tile."""
    schema = StructType([*tiles.schema]).add("root", "long").add("stray", "boolean")
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_compare, similarity), schema)
    )


def _compare(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _batch_by_tile(batches):
        tiles, members, centres, doc_ids = (
            table[name].to_numpy() for name in _TILE_COLUMNS[:-1]
        )
        roots = similarity.local_components(table["text"].combine_chunks())
        tile_components = np.cumsum(run_start_mask(tiles)) * len(roots) + roots
        is_unmatched = ~np.isin(tile_components, tile_components[members == centres])
        result = table.append_column("root", [doc_ids[roots]]).append_column(
            "stray", [is_unmatched]
        )
        yield from result.combine_chunks().to_batches()


def _batch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables without splitting a tile. Most tiles are just pairs, so many share a table."""
    buffer = []
    n_rows = 0
    n_bytes = 0
    last_tile = None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        starts = np.flatnonzero(run_start_mask(tiles)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(tiles)]):
            if tiles[start] != last_tile and (
                n_rows >= CHUNK_TEXTS or n_bytes >= CHUNK_BYTES
            ):
                yield pa.Table.from_batches(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
            buffer.append(batch[start:stop])
            n_rows = n_rows + stop - start
            n_bytes = n_bytes + buffer[-1].nbytes
            last_tile = tiles[start]
    if buffer:
        yield pa.Table.from_batches(buffer)

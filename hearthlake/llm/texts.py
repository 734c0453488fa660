"""Helpers for processing text with NumPy in size-bounded batches and tokenizing it into words and n-grams."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from hearthlake.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    scramble,
    slices_by_weight,
)

# Maximum bytes of text that a task processes at a time. A fixed per-row overhead also caps the row count.
SLICE_BYTES = 4 << 20
_ROW_BYTES = 512

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for Python workers by replacing nulls with empty strings and invalid UTF-8 with U+FFFD.

    Also sets a small Arrow batch byte limit if the session has none, because both the JVM and each Python
    worker retain their buffers. If memory allows, a limit of `SLICE_BYTES` is slightly faster.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of at most `SLICE_BYTES`, then release unused memory."""
    yield from slices_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, SLICE_BYTES
    )
    # Workers are reused, and the Arrow and libc allocators would otherwise each retain their peak memory.
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(ctypes.pythonapi, "malloc_trim"):
        ctypes.pythonapi.malloc_trim(0)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply `func` to a sanitized text column as an Arrow UDF, one slice of rows at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    return arrow_udf(process_batches, return_type)(sanitize_text(column))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text i has words `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace (space and the control characters from tab to carriage return)."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if non_empty.all() else tokens.filter(non_empty)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.ids]


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


def ngram_columns(
    values: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams as one array per position, along with the n-gram offsets for each text.

    A text with fewer than `ngram_size` words produces one zero-padded n-gram. A text with no words produces none.
    """
    lengths = np.diff(offsets)
    ngram_counts = np.maximum(lengths - ngram_size + 1, np.minimum(lengths, 1))
    starts = concat_ranges(offsets[:-1], ngram_counts)
    ngram_offsets = lengths_to_offsets(ngram_counts)
    columns = [
        values.take(starts + position, mode="clip") for position in range(ngram_size)
    ]
    for position, column in enumerate(columns):
        column[ngram_offsets[:-1][(lengths > 0) & (lengths <= position)]] = 0
    return columns, ngram_offsets


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into a 64-bit hash per n-gram. Also return the n-gram offsets for each text."""
    columns, ngram_offsets = ngram_columns(word_hashes, offsets, ngram_size)
    combined = columns[0]
    for column in columns[1:]:
        combined = scramble(combined) + column
    return combined, ngram_offsets

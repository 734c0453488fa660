"""Main text extraction from web pages, using one wrapper per host inferred from all of the host's pages.

Each task pre-aggregates pages with the same shape. A host's distinct shapes are then aligned in a three-level
tree aggregation, so that a skewed host with a third of all pages is spread over many tasks. Shapes are aligned in
hash order, which makes a wrapper independent of the input partitioning.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, lower, regexp_extract

from hearthlake.llm.article_slots import extract_article_blocks
from hearthlake.llm.html_pages import PageParser, tag_of
from hearthlake.llm.texts import text_slices, sanitize_text
from hearthlake.llm.wrappers import MIN_ARTICLES, Part, generalise, prune_wrapper
from hearthlake.storage.scratch import materialize_to_parquet

# Number of groups per host at each level of the tree aggregation.
_LEVELS = (1024, 32, 1)
# Maximum size, in characters, of the shapes a task buffers before flushing them.
_MAX_BUFFERED_CHARS = 2 << 20
# Estimated size, in characters, of each text constant stored in a shape.
_CONSTANT_CHARS = 4
_ROWS_PER_BATCH = 256

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_SHAPES_SCHEMA = "host string, shape long, wrapper string"


def host_of(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    return lower(regexp_extract(coalesce(url, lit("")), _HOST, 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per `host` in the pages' `url`, with a JSON `wrapper` inferred from that host's `html`."""
    html_df = pages.select(
        host_of(col("url")).alias("host"), sanitize_text("html").alias("html")
    )
    shapes = html_df.filter("host <> ''").mapInArrow(_aggregate_shapes, _SHAPES_SCHEMA)
    for n_groups in _LEVELS:
        grouped = shapes.select(
            "host", (col("shape") % n_groups).alias("group"), "shape", "wrapper"
        )
        sorted_shapes = grouped.repartition("host", "group").sortWithinPartitions(
            "host", "group", "shape"
        )
        shapes = sorted_shapes.mapInArrow(
            partial(_align_groups, whole_hosts=n_groups == 1), _SHAPES_SCHEMA
        )
    return shapes.drop("shape")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's `page_id`, `url` and article `text`, which is empty if it has no article or no `html`.

    Entities are decoded, whitespace within a block is collapsed to one space, and blocks are joined by a blank line.
    Every page is fully aligned with its host's wrapper, so parts missing from the wrapper are preserved. A page with
    no host or wrapper serves as its own wrapper. Pass stored `wrappers` from an earlier crawl to skip inference.
    """
    if wrappers is None:
        wrappers = materialize_to_parquet(infer_wrappers(pages), "wrappers")
    html_df = pages.select(
        "page_id",
        "url",
        host_of(col("url")).alias("host"),
        sanitize_text("html").alias("html"),
    )
    text = arrow_udf(_extract, "string")("html", "wrapper")
    return html_df.join(wrappers, "host", "left").select(
        "page_id", "url", text.alias("text")
    )


def _aggregate_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    buffer = {}
    buffered_chars = 0
    for host, html in _rows(batches, "html"):
        expression = parser.read(html).expression
        shape = str(expression)
        key = host, xxhash.xxh3_64_intdigest(shape.encode()) >> 1
        if key not in buffer:
            buffered_chars += (
                len(shape)
                + 100
                + _CONSTANT_CHARS
                * sum(len(part.constants) for part in expression.walk())
            )
        buffer[key] = (
            generalise(buffer[key], expression) if key in buffer else expression
        )
        if buffered_chars > _MAX_BUFFERED_CHARS:
            yield from _to_record_batches(buffer.items())
            buffer, buffered_chars = {}, 0
    yield from _to_record_batches(buffer.items())


def _align_groups(
    batches: Iterator[pa.RecordBatch], whole_hosts: bool
) -> Iterator[pa.RecordBatch]:
    def align_group(rows: Iterator[tuple]) -> Part:
        by_shape = (
            reduce(generalise, (_loaded(row[3]) for row in shape_rows))
            for _, shape_rows in groupby(rows, itemgetter(2))
        )
        merged = reduce(
            lambda wrapper, shape: prune_wrapper(generalise(wrapper, shape)), by_shape
        )
        return _prune_rare_texts(merged) if whole_hosts else merged

    return _to_record_batches(
        (key, align_group(rows))
        for key, rows in groupby(_rows(batches, "wrapper"), itemgetter(0, 1))
    )


def _prune_rare_texts(part: Part) -> Part:
    """Drop texts too rare to become boilerplate with one more page, as a wrapper is joined to all its host's pages.

    An `h1` keeps its texts, because one other page is enough to identify it as the site name.
    """
    if tag_of(part) == "h1":
        return part
    constants = {
        key: occurrences
        for key, occurrences in part.constants.items()
        if len(occurrences[1]) + 1 >= MIN_ARTICLES
    }
    return part.changed(
        constants=constants,
        children=[_prune_rare_texts(child) for child in part.children],
    )


def _extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    parser = PageParser()
    wrapper_cache = {None: None}
    cached_chars = 0
    for html_pages, wrappers in batches:
        for row_slice in text_slices(html_pages):
            texts = []
            for html, wrapper in zip(
                html_pages[row_slice].to_pylist(), wrappers[row_slice].to_pylist()
            ):
                if wrapper not in wrapper_cache:
                    if cached_chars > _MAX_BUFFERED_CHARS:
                        wrapper_cache, cached_chars = {None: None}, 0
                    wrapper_cache[wrapper], cached_chars = _loaded(
                        wrapper
                    ), cached_chars + len(wrapper)
                expression, blocks = parser.read(html)
                aligned = (
                    generalise(wrapper_cache[wrapper], expression)
                    if wrapper
                    else expression
                )
                texts.append("\n\n".join(extract_article_blocks(aligned, blocks)))
            yield pa.array(texts, pa.string())


def _loaded(wrapper_json: str) -> Part:
    return Part.from_lists(json.loads(wrapper_json))


def _rows(batches: Iterator[pa.RecordBatch], largest_column: str) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in text_slices(batch[largest_column]):
            yield from zip(*(column.to_pylist() for column in batch[row_slice].columns))


def _to_record_batches(
    wrappers: Iterable[tuple[tuple[str, int], Part]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (*key, json.dumps(prune_wrapper(wrapper).as_lists(), separators=(",", ":")))
        for key, wrapper in wrappers
    )
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch)],
            names=["host", "shape", "wrapper"],
        )

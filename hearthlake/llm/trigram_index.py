"""An inverted index from trigrams to documents, built and searched with built-in functions alone.

A posting is a `trigram`, a `word` number that stands for 64 consecutive ids, and the `bits` of those that hold
the trigram. A trigram that is everywhere is thus spread over many small rows, and intersecting postings is a
bitwise AND. Documents that share an id share a bit, as null ids do with 0, which can only add candidates.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    struct,
    try_element_at,
)

from hearthlake.llm.sieve import bitmap_bit_mask, bitmap_word_index
from hearthlake.llm.trigram_query import AllOf, TrigramQuery, trigrams_in


def trigram_postings(
    documents: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """The postings of all lower-cased trigrams of the whole texts, or of the `only` ones that a search will ask for."""
    pattern = (
        "(?s)(?=(...))"
        if only is None
        else f"(?i)(?=({_build_trie_pattern(sorted(only))}))"
    )
    trigrams = array_distinct(regexp_extract_all("text", lit(pattern), 1))
    found = documents.select("doc_id", explode(trigrams).alias("trigram"))
    keys = lower("trigram").alias("trigram"), bitmap_word_index(col("doc_id")).alias(
        "word"
    )
    return found.groupBy(*keys).agg(
        bit_or(bitmap_bit_mask(col("doc_id"))).alias("bits")
    )


def candidate_bitmaps(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """The `word` numbers with any candidate and, under each query's name, the bits of the documents that meet it."""
    asked = sorted(set().union(*map(trigrams_in, queries.values())))
    entries = map_from_entries(collect_list(struct("trigram", "bits")))
    words = (
        postings.filter(col("trigram").isin(asked))
        .groupBy("word")
        .agg(entries.alias("bits"))
    )
    bitmaps = words.select(
        "word", *(_evaluate_query(query).alias(name) for name, query in queries.items())
    )
    return bitmaps.filter(reduce(or_, (col(name) != 0 for name in queries)))


def _evaluate_query(query: TrigramQuery) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("bits", lit(query)), lit(0))
    if isinstance(query, AllOf):
        return reduce(
            lambda left, right: left.bitwiseAND(right),
            map(_evaluate_query, query.parts),
        )
    return reduce(
        lambda left, right: left.bitwiseOR(right), map(_evaluate_query, query.parts)
    )


def _build_trie_pattern(strings: list[str]) -> str:
    """A pattern for sorted strings of one length, shaped as a trie so that it fails early."""
    if not strings[0]:
        return ""
    rests = {
        f"\\x{{{ord(first):x}}}": [text[1:] for text in group]
        for first, group in groupby(strings, itemgetter(0))
    }
    branches = "|".join(
        first + _build_trie_pattern(rest) for first, rest in rests.items()
    )
    return f"(?:{branches})" if len(rests) > 1 else branches

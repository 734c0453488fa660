"""Scan documents for credentials, using a trigram index to prefilter candidates and a regex to verify them.

Rules without required trigrams are evaluated on every document. Everything runs in the JVM. Only postings are
shuffled; the candidates are broadcast back to the document scan as bitmaps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hearthlake.llm.expressions import let
from hearthlake.llm.sieve import with_bitmap_flags
from hearthlake.llm.trigram_index import candidate_bitmaps, trigram_postings
from hearthlake.llm.trigram_query import ANY_TEXT, trigram_query, trigrams_in

_SUMS_PER_BLOCK = 256


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a Java regex that must not match the empty string, and the capture group for the secret.

    Non-overlapping matches are found left to right. Those with a secret shorter than `min_length` are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a published format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<=[a-z])://[^\s/:@]++:([^\s/@]++)@", 3, 1),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and a `findings` array for each input row. The array is empty for null or empty text.

    Each finding has the rule's `kind`, the full match's `start` and exclusive `end` as 0-based code point offsets,
    and the `secret`. Findings are sorted by start, then by rule order. Findings from different rules may overlap.

    To scan the same corpus repeatedly, persist its `trigram_postings` and pass them as `postings`. Otherwise,
    postings are built on the fly for only the trigrams that these rules need.
    """
    texts = documents.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    queries = {
        f"rule_{rule_index}": trigram_query(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    index_queries = {
        name: query for name, query in queries.items() if query != ANY_TEXT
    }
    if index_queries:
        if postings is None:
            postings = trigram_postings(
                texts, set().union(*map(trigrams_in, index_queries.values()))
            )
        texts = with_bitmap_flags(
            texts, col("doc_id"), candidate_bitmaps(postings, index_queries)
        )

    rule_matches = []
    for rule_index, (name, rule) in enumerate(zip(queries, rules)):
        is_candidate = col(name) if name in index_queries else lit(True)
        rule_matches.append(
            when(
                is_candidate & col("text").rlike(rule.pattern),
                _find_rule_matches(col("text"), rule, rule_index),
            )
        )
    sorted_matches = sort_array(flatten(array_compact(array(*rule_matches))))
    fields = ("kind", "start", "end", "secret")
    findings = transform(
        sorted_matches,
        lambda match: struct(*(match[name].alias(name) for name in fields)),
    )
    return texts.select("doc_id", findings.alias("findings"))


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Extract matches from text known to match the rule. End offsets are cumulative sums of gap and match lengths."""
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all(text, lit(rule.pattern), rule.group).alias("secret"),
    )

    def build_finding(part: Column, end: Column) -> Column:
        sort_keys = (end - length(part.whole)).alias("start"), lit(rule_index).alias(
            "rule"
        )
        return struct(
            *sort_keys,
            lit(rule.kind).alias("kind"),
            end.alias("end"),
            part.secret.alias("secret"),
        )

    def build_findings(matched_parts: Column) -> Column:
        lengths = transform(
            matched_parts, lambda part: length(part.gap) + length(part.whole)
        )
        return zip_with(matched_parts, let(lengths, _running_sums), build_finding)

    matches = let(F.filter(parts, lambda part: part.whole.isNotNull()), build_findings)
    return F.filter(matches, lambda match: length(match.secret) >= rule.min_length)


def _running_sums(values: Column) -> Column:
    """Compute cumulative sums in blocks, since each append copies the array and a text may have many matches."""

    def append_sum(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    def append_block(acc: Column, block_start: Column) -> Column:
        block_sums = aggregate(
            F.slice(values, block_start, _SUMS_PER_BLOCK),
            F.slice(acc, -1, 1),
            append_sum,
        )
        return concat(acc, F.slice(block_sums, 2, _SUMS_PER_BLOCK))

    block_starts = sequence(lit(1), size(values), lit(_SUMS_PER_BLOCK))
    return F.slice(
        aggregate(block_starts, array(lit(0)), append_block), 2, size(values)
    )

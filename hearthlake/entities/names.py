"""Resolve locality, project and developer name variants to canonical names."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    overlay,
    regexp_replace,
    replace,
    sequence,
    struct,
    to_json,
    transform,
    translate,
    trim,
    when,
)

from hearthlake.functions.text import trimmed_or_null
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.measures import Measure, distinct_count, median, summarize
from hearthlake.storage.scratch import checkpoint_dataframe

# Legal suffixes that do not help distinguish company names.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "inc",
    "limited",
    "llp",
    "ltd",
    "private",
    "pvt",
)

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"
# Shorter names that differ by one letter, such as Marina and Karina, are more likely distinct names than typos.
_MIN_LENGTH_FOR_TYPOS = 8


class EntityKind(NamedTuple):
    """The listing columns and matching scopes for one entity type.

    `scopes` lists the column groups within which equal names are treated as the same entity, narrowest first.
    """

    label: str
    id_column: str
    name_column: str
    scopes: tuple[tuple[str, ...], ...]


PROJECT = EntityKind(
    "project",
    "psm_id",
    "project_name",
    (("source_city", "locality_id"), ("source_city",)),
)
DEVELOPER = EntityKind("developer", "dev_id", "dev_name", (("source_city",), ()))


def locality_spellings(listings: DataFrame) -> DataFrame:
    """Count listings per `locality_id` and spelling, adding the locality's most common spelling and variant count."""
    mentions = listings.select(
        "locality_id", trimmed_or_null("locality_name").alias("locality_name")
    ).dropna()
    spellings = mentions.groupBy(*mentions.columns).agg(
        count("*").alias("listing_count")
    )
    localities = spellings.groupBy("locality_id").agg(
        expr("min_by(locality_name, (-listing_count, locality_name))").alias(
            "canonical_name"
        ),
        count("*").alias("variant_count"),
    )
    return join_on_keys(spellings, localities, ["locality_id"])


def name_key(name: Column | str) -> Column:
    """Lowercase a name and strip accents, punctuation and legal suffixes. Return null if the result is empty."""
    normalized = translate(
        regexp_replace(lower(name), r"[\u0300-\u036f\p{Cf}]", ""),
        _ACCENTED,
        _UNACCENTED,
    )
    words = trim(
        regexp_replace(
            replace(normalized, lit("&"), lit(" and ")), r"[^\p{L}\p{M}\p{N}]+", " "
        )
    )
    return trimmed_or_null(
        regexp_replace(words, rf"( ({'|'.join(LEGAL_FORMS)}))+\z", "")
    )


def resolve_mentions(listings: DataFrame, kind: EntityKind) -> DataFrame:
    """Add `<label>_key`, shared by all mentions of an entity, and the entity's `canonical_<label>_name`.

    The source id takes precedence because unrelated entities can share a name. A mention without an id inherits
    one if its name matches unambiguously; otherwise it is grouped with mentions of the same name in the
    widest scope. The canonical name is the most common spelling. All matching runs on distinct mentions.

    Names match if their normalized keys are equal. Within the narrowest scope, names of at least eight letters also
    fuzzy-match with one typo, provided their numbers and words of up to three letters are identical.
    """
    scope_columns = dict.fromkeys(name for scope in kind.scopes for name in scope)
    mention_columns = [kind.id_column, kind.name_column, *scope_columns]
    mention_counts = listings.groupBy(*mention_columns).agg(
        count("*").alias("listings")
    )
    mentions = checkpoint_dataframe(
        mention_counts.withColumn("name_key", name_key(kind.name_column))
    )

    key = f"{kind.label}_key"
    canonical_column = f"canonical_{kind.label}_name"
    key_from_id = concat(lit("id:"), coalesce(kind.id_column, "matched_id"))
    key_from_name = when(
        isnotnull("name_key"), concat_ws(":", lit("name"), *kind.scopes[-1], "name_key")
    )
    matched = join_on_keys(
        mentions,
        _match_entity_ids(mentions, mention_columns, kind),
        mention_columns,
        "left",
    )
    entities = checkpoint_dataframe(
        matched.withColumn(key, coalesce(key_from_id, key_from_name))
    )

    spelling = trim(regexp_replace(kind.name_column, r"[\s\p{Z}]+", " ")).alias(
        "spelling"
    )
    spellings = (
        entities.filter("name_key IS NOT NULL")
        .groupBy(key, spelling)
        .agg(F.sum("listings").alias("listings"))
    )
    # Break frequency ties by preferring mixed case over all caps.
    top_name = expr(
        "min_by(spelling, (-listings, spelling = upper(spelling), spelling))"
    ).alias(canonical_column)
    lookup = join_on_keys(
        entities.select(*mention_columns, key),
        spellings.groupBy(key).agg(top_name),
        [key],
        "left",
    )
    return join_on_keys(listings, lookup, mention_columns)


def _match_entity_ids(
    mentions: DataFrame, mention_columns: Sequence[str], kind: EntityKind
) -> DataFrame:
    """Return a `matched_id` for each mention without an id whose closest matches all share the same id.

    Ids are aggregated to a min and max per blocking key before the join, which avoids pairwise comparisons.
    """
    keyed_mentions = mentions.filter("name_key IS NOT NULL").select(
        *mention_columns, inline(_blocking_keys(kind))
    )
    join_keys = ["text", "scope", "closeness"]
    id_ranges = (
        keyed_mentions.filter(isnotnull(kind.id_column))
        .groupBy(*join_keys)
        .agg(
            F.min(kind.id_column).alias("least"),
            F.max(kind.id_column).alias("greatest"),
        )
    )
    # Spark's size estimates ignore the blocking-key fan-out, so force a sort-merge join to prevent a broadcast.
    closest_matches = (
        join_on_keys(
            keyed_mentions.filter(isnull(kind.id_column)),
            id_ranges.hint("merge"),
            join_keys,
        )
        .groupBy(*mention_columns)
        .agg(
            expr("min_by(least, (-closeness, least))").alias("matched_id"),
            expr("max_by(greatest, (closeness, greatest))").alias("greatest"),
        )
    )
    return closest_matches.filter("matched_id = greatest").drop("greatest")


def _blocking_keys(kind: EntityKind) -> Column:
    """Build blocking keys, closest first: the exact name per scope, then its one-letter deletions in the narrowest.

    Names one typo apart share a key. Numbers and short words must match, so `Tower A` and `Tower B` stay distinct.
    """

    def build_key(
        closeness: int, scope: Sequence[Column | str], text: Column
    ) -> Column:
        scope_json = to_json(struct(lit(closeness), *scope))
        return struct(
            lit(closeness).alias("closeness"),
            scope_json.alias("scope"),
            text.alias("text"),
        )

    compact_name = replace("name_key", lit(" "))
    length = F.length(compact_name)
    exact_keys = [
        build_key(len(kind.scopes) - index, scope, compact_name)
        for index, scope in enumerate(kind.scopes)
    ]
    typo_scope = [
        *kind.scopes[0],
        regexp_replace("name_key", r"\p{L}{4,}", "").alias("short_words"),
    ]
    positions = when(
        length >= _MIN_LENGTH_FOR_TYPOS, sequence(lit(1), length + 1)
    ).otherwise(array())
    typo_keys = transform(
        positions,
        lambda pos: build_key(0, typo_scope, overlay(compact_name, lit(""), pos, 1)),
    )
    return concat(array(*exact_keys), typo_keys)


def resolve_projects(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each listing's scraped project and developer with their entity keys and canonical names.

    A listing without a developer inherits its project's developer, if the project has exactly one.
    """
    input_columns = [
        "listing_id",
        "psm_id",
        "project_name",
        "dev_id",
        "dev_name",
        *keep,
    ]
    developer_columns = ["developer_key", "canonical_developer_name"]
    listings = checkpoint_dataframe(
        listings.select(*input_columns, "source_city", "locality_id")
    )
    resolved = checkpoint_dataframe(
        resolve_mentions(resolve_mentions(listings, PROJECT), DEVELOPER)
    )
    project_developers = (
        resolved.dropna(subset=["project_key", "developer_key"])
        .groupBy("project_key")
        .agg(
            F.min(struct(*developer_columns)).alias("builder"),
            F.max("developer_key").alias("last_builder"),
        )
        .filter("builder.developer_key = last_builder")
    )
    return join_on_keys(
        resolved, project_developers, ["project_key"], "left"
    ).selectExpr(
        *input_columns,
        "project_key",
        "canonical_project_name",
        *(
            f"if(developer_key IS NULL, builder.{name}, {name}) AS {name}"
            for name in developer_columns
        ),
    )


def project_totals(listings: DataFrame) -> DataFrame:
    """Aggregate supply and prices per resolved project. `spelling_count` is the number of variants merged.

    The developer name is populated only if the project has exactly one developer.
    """
    resolved = resolve_projects(listings, keep=("owner_id", "price", "rate")).filter(
        "project_key IS NOT NULL"
    )
    sole_developer = "if(min(developer_key) = max(developer_key), max(canonical_developer_name), NULL)"
    measures = {
        "canonical_developer_name": Measure(sole_developer),
        "listing_count": Measure("count(*)"),
        "spelling_count": distinct_count("struct(project_name, dev_id, dev_name)"),
        "seller_count": distinct_count("owner_id"),
        "min_price": Measure("min(price)"),
        "median_price": median("price"),
        "max_price": Measure("max(price)"),
        "median_price_per_sqft": median("rate"),
    }
    return summarize(resolved, ["project_key", "canonical_project_name"], measures)

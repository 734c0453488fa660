"""Corpus pipeline: language filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the data directory.
All but the last preserve their input columns unchanged. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from hearthlake.llm.byte_bpe import ByteBpe
from hearthlake.llm.domains import DOMAIN_WEIGHTS, fit_label_domains
from hearthlake.llm.exact_duplicates import drop_exact_duplicates
from hearthlake.llm.language import drop_unidentified, fit_language_model
from hearthlake.llm.mixing import MixTargets, mix
from hearthlake.llm.near_duplicates import drop_near_duplicates
from hearthlake.llm.near_links import Similarity
from hearthlake.llm.texts import sanitize_text
from hearthlake.llm.vocabulary import read_ranks
from hearthlake.sources.tables import read_table
from hearthlake.storage.scratch import materialize_to_parquet

# Upsampling would undo the deduplication, so use the largest mix that meets the weights without repeating documents.
MIX_TARGETS = MixTargets(DOMAIN_WEIGHTS, size=None, max_rate=1.0)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop texts that are null, have no letters or no clear match.

    Unlabeled rows are classified like the rest. If no row is labeled, no language is known and all rows are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs, read_ranks()))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, 80% similarity) and all texts without words."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to `MIX_TARGETS`, with domains learned from the `labels` table. Null is treated as a separate source."""
    return mix(
        docs, fit_label_domains(docs, read_table(spark, sf_dir, "labels")), MIX_TARGETS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and round-trip check. Null text produces no tokens."""
    tokenized = ByteBpe(read_ranks()).round_trip().alias("coded")
    return docs.select(
        "doc_id", "lang", "source", sanitize_text().alias("text"), tokenized
    ).select(
        "doc_id",
        "lang",
        "source",
        "coded.token_ids",
        size("coded.token_ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == col("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs

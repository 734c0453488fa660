"""Queries that run the text operators with production settings over the full tables in a data directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
)

from hearthlake.llm.byte_bpe import ByteBpe
from hearthlake.llm.domains import DOMAIN_WEIGHTS, fit_label_domains
from hearthlake.llm.exact_duplicates import exact_groups, normalize_text
from hearthlake.llm.expressions import in_fold
from hearthlake.llm.labels import labelled_texts
from hearthlake.llm.language import fit_language_model, identify_languages
from hearthlake.llm.main_text import extract_main_text
from hearthlake.llm.mixing import MixTargets, sampling_rates
from hearthlake.llm.near_duplicates import near_groups
from hearthlake.llm.near_links import Similarity
from hearthlake.llm.quality import fit_quality_model, score_quality
from hearthlake.llm.repeated_passages import remove_repeated_passages
from hearthlake.llm.secret_scan import GENERIC_RULES, find_secrets
from hearthlake.llm.top_k import quantize_vectors, top_k
from hearthlake.llm.vocabulary import read_ranks
from hearthlake.sources.tables import read_table
from hearthlake.storage.scratch import materialize_to_parquet


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find the top 20 other vectors by inner product after quantizing to steps of 1/64."""
    vectors = materialize_to_parquet(
        quantize_vectors(
            read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64
        ),
        "vectors",
    )
    return top_k(vectors.filter("id % 20 = 0"), vectors, 20).withColumnRenamed(
        "id", "vec_id"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, along with its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the credential spans in each document, with counts and a digest of the generic rules' findings."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(col("findings")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = fit_language_model(documents.filter(~held_out), read_ranks())
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates, linking documents whose three-word shingles have Jaccard similarity of at least 0.85."""
    return near_groups(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=3, threshold=0.85),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates for a corpus-sized mix with less low-quality text and no dominant source."""
    documents = read_table(spark, data_dir, "documents")
    classifier = fit_label_domains(documents, read_table(spark, data_dir, "labels"))
    return sampling_rates(documents, classifier, MixTargets(DOMAIN_WEIGHTS))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document; return removal counts and a digest of the rest."""
    removed_bytes = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify the one to keep from each group."""
    return exact_groups(
        read_table(spark, data_dir, "documents"),
        text_sha256=sha2(normalize_text(col("text")), 256),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scores = score_quality(
        documents, fit_quality_model(labelled_texts(documents, labels))
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.3d) AS predicted"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trip_col = ByteBpe(read_ranks()).round_trip().alias("coded")
    encoded = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip_col)
        .select("doc_id", "coded.*")
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Audits of the landing archive for invalid, duplicate, missing and late-arriving files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    unhex,
    unix_seconds,
    when,
)

from hearthlake.functions.dates import utc_week
from hearthlake.functions.json_values import is_valid_json
from hearthlake.operators.joins import join_on_keys
from hearthlake.operators.ranks import exact_percentiles
from hearthlake.schema import LISTINGS_KEY
from hearthlake.sources.landing import PAGE_SUFFIX
from hearthlake.storage.scratch import checkpoint_dataframe

# The scraper's file names for result pages and for its log of failed page fetches.
PAGE_FILE = r"/page_(\d{4})\.json\z"
FAILURE_LOG = "/failed_pages.txt"


def audit_files(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each file's `status`, its listing count and the earlier file it duplicates, if any.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    files = checkpoint_dataframe(_classify_files(archive, registry))
    duplicate_groups = (
        files.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(struct("arrival_time", "file_path"))["file_path"].alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return join_on_keys(files, duplicate_groups, ["digest"], "left").select(
        "file_path",
        "source_name",
        "size_bytes",
        "status",
        "listing_count",
        nullif("original", "file_path").alias("duplicate_of"),
    )


def _classify_files(archive: DataFrame, registry: DataFrame) -> DataFrame:
    content = col("content")

    def parse_listings_as(sql_type: str) -> Column:
        return from_json(content, f"`{LISTINGS_KEY}` {sql_type}")[LISTINGS_KEY]

    listing_count = col("_length")
    status = (
        when(isnull("_registered"), "unregistered")
        .when(~col("file_path").endswith(PAGE_SUFFIX), "not_json")
        .when(content == "", "empty")
        .when(ltrim(content, lit(" \t\r\n")) == "", "blank")
        .when(~is_valid_json(content), "unreadable")
        .when(~ltrim(content, lit(" \t\r\n")).startswith("{"), "wrong_shape")
        .when(listing_count > 0, "ok")
        .when(
            listing_count.isNull() & parse_listings_as("string").isNotNull(),
            "wrong_shape",
        )
        .otherwise("no_listings")
    )
    is_ok = col("status") == "ok"
    registered_sources = registry.select(
        "source_name", lit(True).alias("_registered")
    ).distinct()
    return (
        archive.join(registered_sources, "source_name", "left")
        .withColumn("_length", array_size(parse_listings_as("array<string>")))
        .withColumn("status", status)
        .select(
            "file_path",
            "source_name",
            "arrival_time",
            octet_length(content).cast("bigint").alias("size_bytes"),
            "status",
            when(is_ok, listing_count).otherwise(0).alias("listing_count"),
            when(is_ok, unhex(sha2(content, 256))).alias("digest"),
        )
    )


def find_missing_pages(archive: DataFrame) -> DataFrame:
    """Return each crawl folder's missing pages, up to its highest known page, and whether each was logged as failed.

    Page numbers have four digits, which bounds the size of the two sets collected per folder.
    """
    folder = regexp_replace("file_path", r"/[^/]*\z", "").alias("crawl_folder")
    page_number = regexp_extract("file_path", PAGE_FILE, 1).alias("number")
    landed_pages = archive.select(folder, page_number, lit(True).alias("landed"))
    logged_failures = (
        archive.filter(col("file_path").endswith(FAILURE_LOG))
        .select(folder, explode(split("content", "\n")).alias("line"))
        .select(
            "crawl_folder", regexp_extract("line", r"^\s*(\d{1,4})\s*\z", 1), lit(False)
        )
    )
    crawls = (
        landed_pages.union(logged_failures)
        .withColumn("page", expr("int(nullif(number, ''))"))
        .filter("page > 0")
        .groupBy("crawl_folder")
        .agg(
            F.max("page").alias("last_page"),
            expr("collect_set(page) FILTER (WHERE landed)").alias("landed_pages"),
            expr("collect_set(page) FILTER (WHERE NOT landed)").alias("logged_pages"),
        )
    )
    gaps = crawls.withColumn(
        "page_no", explode(expr("array_except(sequence(1, last_page), landed_pages)"))
    )
    return gaps.selectExpr(
        "crawl_folder", "page_no", "array_contains(logged_pages, page_no) AS was_logged"
    )


def delivery_lags(archive: DataFrame) -> DataFrame:
    """Return percentiles of the write-to-arrival lag of JSON files, per source and arrival week."""
    lags = archive.filter(col("file_path").endswith(PAGE_SUFFIX)).select(
        "source_name",
        utc_week("arrival_time").alias("week_start"),
        (unix_seconds("arrival_time") - unix_seconds("modified_time")).alias("lag"),
    )
    percentiles = {
        "median_lag_seconds": 50,
        "p95_lag_seconds": 95,
        "max_lag_seconds": 100,
    }
    return exact_percentiles(
        lags, ["source_name", "week_start"], "lag", percentiles, "file_count"
    )

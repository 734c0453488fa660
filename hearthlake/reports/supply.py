"""Reports on listing inventory by property category, seller and availability date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    last_day,
    least,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from hearthlake.functions.dates import parse_month_label
from hearthlake.functions.text import trimmed_or_null
from hearthlake.operators.joins import join_on_keys
from hearthlake.plans import derive
from hearthlake.plans.current import LOCALITY_KEYS
from hearthlake.storage.scratch import checkpoint_dataframe

# Pivot column name for each price bucket, in ascending price order.
PRICE_BAND_COLUMNS = (
    "price_under_50l",
    "price_50l_1cr",
    "price_1cr_2cr",
    "price_2cr_5cr",
    "price_5cr_10cr",
    "price_10cr_up",
)


def market_totals(listings_df: DataFrame) -> DataFrame:
    """Aggregate listing counts, seller counts and prices overall, by city, by property type and by both.

    Listings are pre-aggregated by seller, so the cube expands only those aggregates into its four grouping sets.
    """
    seller_totals_df = listings_df.groupBy(
        "city_name", "property_type", "owner_id"
    ).agg(
        count("*").alias("listings"),
        F.sum("price").alias("prices"),
        count("rate").alias("rated"),
        F.sum("rate").alias("rates"),
    )
    totals_df = seller_totals_df.cube("city_name", "property_type").agg(
        lit(["city_type", "city", "type", "total"])[grouping_id()].alias("group_level"),
        F.sum("listings").alias("listing_count"),
        count_distinct("owner_id").alias("seller_count"),
        F.sum("prices").alias("total_price"),
        (F.sum("prices") / F.sum("listings")).alias("avg_price"),
        try_divide(F.sum("rates"), F.sum("rated")).alias("avg_price_per_sqft"),
    )
    return totals_df.selectExpr("group_level", "* EXCEPT (group_level)")


def price_matrix(listings_df: DataFrame) -> DataFrame:
    """Count listings per city and bedroom bucket, pivoted by price bucket, with each row's share of the city total."""
    labels = (derive.LOWEST_PRICE_BAND, *derive.PRICE_BANDS.values())
    bucket_counts = (
        count_if(col("price_bucket") == label).alias(name)
        for name, label in zip(PRICE_BAND_COLUMNS, labels, strict=True)
    )
    bucketed_df = listings_df.withColumns(derive.buckets())
    matrix_df = bucketed_df.groupBy("city_name", "bedroom_bucket").agg(
        count("*").alias("listing_count"), *bucket_counts
    )
    return matrix_df.withColumn(
        "city_share",
        expr("listing_count / sum(listing_count) OVER (PARTITION BY city_name)"),
    )


def developer_ranking(listings_df: DataFrame) -> DataFrame:
    """Rank each city's developers by listing count, with most frequent name, project count, mean rate and market share."""
    group_keys = ["city_name", "dev_id"]
    developer_listings_df = listings_df.filter("dev_id IS NOT NULL").withColumn(
        "dev_name", trimmed_or_null("dev_name")
    )
    # Grouping sets aggregate each developer by name variant and by project in a single pass.
    subtotals_df = developer_listings_df.groupingSets(
        [[*group_keys, "dev_name"], [*group_keys, "psm_id"]],
        *group_keys,
        "dev_name",
        "psm_id",
    ).agg(
        (grouping("dev_name") == 0).alias("by_name"),
        count("*").alias("listings"),
        count("rate").alias("rated"),
        F.sum("rate").alias("rates"),
    )
    developers_df = checkpoint_dataframe(
        subtotals_df.groupBy(*group_keys).agg(
            expr(
                "min_by(dev_name, (-listings, dev_name)) FILTER (WHERE dev_name IS NOT NULL)"
            ).alias("dev_name"),
            expr("sum(listings) FILTER (WHERE by_name)").alias("listing_count"),
            count("psm_id").alias("project_count"),
            expr(
                "try_divide(sum(if(by_name, rates, 0)), sum(if(by_name, rated, 0)))"
            ).alias("avg_price_per_sqft"),
        )
    )
    # Rank distinct listing counts, which limits a window partition to sqrt(2n) rows for n listings.
    city_window = Window.partitionBy("city_name")
    listing_count = col("listing_count")
    tie_count = col("count")
    ranks_df = (
        developers_df.groupBy("city_name", listing_count)
        .count()
        .select(
            "city_name",
            listing_count,
            (listing_count / F.sum(listing_count * tie_count).over(city_window)).alias(
                "market_share"
            ),
            (
                F.sum(tie_count).over(city_window.orderBy(listing_count.desc()))
                - tie_count
                + 1
            )
            .cast("int")
            .alias("supply_rank"),
        )
    )
    return join_on_keys(developers_df, ranks_df, ["city_name", "listing_count"])


def seller_concentration(listings_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Compute the largest seller, the market share of the `top_n` sellers and the Herfindahl index per locality.

    Sellers with equal listing counts are grouped before ranking, which leaves at most sqrt(2n) rows for n listings.
    """
    sellers_df = (
        listings_df.filter("owner_id IS NOT NULL")
        .groupBy(*LOCALITY_KEYS, "owner_id")
        .agg(count("*").alias("supply"))
    )
    histogram_df = sellers_df.groupBy(*LOCALITY_KEYS, "supply").agg(
        count("*").alias("tied"), F.min("owner_id").alias("least_id")
    )
    larger_seller_count = F.sum("tied").over(
        Window.partitionBy(*LOCALITY_KEYS).orderBy(desc("supply"))
    ) - col("tied")
    top_seller_count = greatest(lit(0), least("tied", top_n - larger_seller_count))
    total_listings = expr("sum(supply * tied)")
    return (
        histogram_df.withColumn("leading", top_seller_count)
        .groupBy(*LOCALITY_KEYS)
        .agg(
            total_listings.alias("listing_count"),
            F.sum("tied").alias("seller_count"),
            max_by("least_id", "supply").alias("top_seller_id"),
            (expr("sum(supply * leading)") / total_listings).alias(f"top{top_n}_share"),
            (expr("sum(pow(supply, 2) * tied)") / F.pow(total_listings, 2)).alias(
                "concentration_index"
            ),
        )
    )


def supply_calendar(listings_df: DataFrame, start_date: date) -> DataFrame:
    """Count newly available listings per city and month, with a running total, from `start_date` to the city's last month."""
    available_date = derive.available_from_date()
    monthly_df = (
        listings_df.filter(available_date >= start_date)
        .groupBy("city_name", trunc(available_date, "month").alias("month"))
        .agg(count("*").alias("listings"), F.sum("price").alias("prices"))
    )
    # Fill gaps by expanding each month with listings to include the empty months just before it.
    month_window = Window.partitionBy("city_name").orderBy("month")
    month_ranges_df = monthly_df.withColumns(
        {
            "gap_start": coalesce(
                add_months(lag("month").over(month_window), 1),
                lit(start_date.replace(day=1)),
            ),
            "so_far": F.sum("listings").over(month_window),
        }
    )
    calendar_df = month_ranges_df.withColumn(
        "supply_month", explode(expr("sequence(gap_start, month, INTERVAL 1 MONTH)"))
    )
    return calendar_df.selectExpr(
        "city_name",
        "supply_month",
        "if(supply_month = month, listings, 0) AS listing_count",
        "if(supply_month = month, prices, 0) AS total_price",
        "if(supply_month = month, so_far, so_far - listings) AS cumulative_count",
    )


def permit_risks(listings_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Count each project's under-construction listings whose permit is missing, expired or expires before handover.

    A permit is valid through the end of its month. `exposed_price` sums the asking prices of the last two categories.
    City spellings vary across a project's listings, so the most frequent known spelling is used.
    """
    is_unfinished_project = isnotnull("psm_id") & (
        derive.possession_category() == derive.UNDER_CONSTRUCTION
    )
    unfinished_df = listings_df.filter(is_unfinished_project).withColumns(
        {
            "permit_end": last_day(parse_month_label(col("rera_validity"))),
            "handover": derive.available_from_date(),
        }
    )
    is_expired = col("permit_end") < snapshot_date
    expires_before_handover = ~is_expired & expr("permit_end < handover")
    project_city_df = unfinished_df.groupBy("psm_id", "city_name").agg(
        count("*").alias("unfinished_count"),
        count_if(isnull("permit_end")).alias("no_permit_count"),
        count_if(is_expired).alias("expired_count"),
        count_if(expires_before_handover).alias("expires_early_count"),
        F.sum(
            when(is_expired | expires_before_handover, col("price")).otherwise(0)
        ).alias("exposed_price"),
        F.min("permit_end").alias("first_permit_end"),
        F.max("handover").alias("last_handover"),
    )
    city_sort_key = struct(
        col("city_name") == derive.UNKNOWN_CITY, -col("unfinished_count"), "city_name"
    )
    sum_columns = (
        "unfinished_count",
        "no_permit_count",
        "expired_count",
        "expires_early_count",
        "exposed_price",
    )
    return project_city_df.groupBy("psm_id").agg(
        min_by("city_name", city_sort_key).alias("city_name"),
        *(F.sum(name).alias(name) for name in sum_columns),
        F.min("first_permit_end").alias("first_permit_end"),
        F.max("last_handover").alias("last_handover"),
    )

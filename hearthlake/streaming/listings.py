"""Streaming jobs that track per-listing state from incoming sightings.

Each job takes a stream and a folder for its checkpoint, state and output. It processes new data, stops,
and returns its full stored output. No job sets a watermark, because late rows must not be dropped.
Each pre-aggregates a batch before shuffling, because frequently seen promoted listings cause data skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc, expr, lit, struct

from hearthlake.history.current_table import LISTING_BUCKETS, CurrentTable
from hearthlake.history.spells import MAX_GAP_DAYS, SPELL_COLUMNS, market_spells
from hearthlake.operators.latest import latest_per_key, top_per_key
from hearthlake.operators.timelines import with_earlier_max
from hearthlake.plans.current import RECENCY_COLUMNS, recency
from hearthlake.plans.derive import place_names, seller_flags
from hearthlake.schema import SEEN_AT
from hearthlake.session import session_settings
from hearthlake.storage.batches import BatchFolder
from hearthlake.storage.keyed import KeyedTable
from hearthlake.storage.scratch import materialize_to_parquet
from hearthlake.streaming.flows import LARGE_STATE_SETTINGS, for_each_batch

VERSION_COLUMNS = ("listing_id", "modified_ts", "price")

_CITY_TOTALS_SCHEMA = "city_name string, listing_count bigint, total_price bigint, owner_listing_count bigint"
_ALERTS_SCHEMA = "listing_id bigint, ingestion_time timestamp, old_price bigint, new_price bigint, source_file_path string"


def track_city_inventory(sightings: DataFrame, folder: str) -> DataFrame:
    """Maintain the count, total price and owner-listed count of current listings for each city.

    Totals are updated incrementally: each batch adds its changed listings and retracts their previous values.
    """
    spark = sightings.sparkSession
    listings_df = sightings.select(
        "listing_id",
        *RECENCY_COLUMNS,
        place_names()["city_name"].alias("city_name"),
        "price",
        seller_flags()["is_owner_listing"]
        .eqNullSafe(True)
        .cast("int")
        .alias("by_owner"),
    )
    tracked_columns = ["city_name", "price", "by_owner"]
    current_table = CurrentTable(
        spark,
        f"{folder}/current_listings",
        listings_df.schema,
        remember=tracked_columns,
    )
    totals_table = KeyedTable(
        spark, f"{folder}/city_totals", _CITY_TOTALS_SCHEMA, ["city_name"]
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        changes_df = current_table.merge(batch_df, batch_label)
        additions_df = changes_df.selectExpr("city_name", "1", "price", "by_owner")
        previous_df = changes_df.filter("previous IS NOT NULL").select("previous.*")
        retractions_df = previous_df.selectExpr(
            "city_name", "-1", "-price", "-by_owner"
        )
        combined_df = (
            totals_table.read(before=batch_label)
            .union(additions_df)
            .union(retractions_df)
        )
        totals_df = combined_df.groupBy("city_name").agg(
            *(F.sum(name).alias(name) for name in combined_df.columns[1:])
        )
        totals_table.upsert(totals_df, batch_label, delete_where="listing_count = 0")

    for_each_batch(listings_df, f"{folder}/checkpoint", folder, process_batch)
    return totals_table.read()


def pass_new_versions(sightings: DataFrame, folder: str) -> DataFrame:
    """Deduplicate listing versions, appending each one in the batch where it first appears.

    Uses a stateful aggregation because `dropDuplicates` would shuffle every duplicate of a version to one task.
    The aggregation emits every version updated by a batch; a version is new if no other batch contained it.
    """
    sink = BatchFolder(sightings.sparkSession, f"{folder}/versions")
    timestamped_df = sightings.select(
        *VERSION_COLUMNS, current_timestamp().alias("batch_time")
    )
    versions_df = timestamped_df.groupBy(*VERSION_COLUMNS).agg(
        expr("min(batch_time) = max(batch_time)").alias("is_new")
    )
    new_versions_df = versions_df.filter("is_new").drop("is_new")
    with session_settings(sightings.sparkSession, LARGE_STATE_SETTINGS):
        for_each_batch(
            new_versions_df,
            f"{folder}/checkpoint",
            folder,
            sink.consume,
            output_mode="update",
        )
    return sink.read(new_versions_df.schema)


def alert_on_price_drops(
    sightings: DataFrame, folder: str, min_drop_percent: int = 5
) -> DataFrame:
    """Record an alert for each load that lowers a listing's current price by at least `min_drop_percent`.

    Loads must arrive in `ingestion_time` order. A batch may contain any number of loads, and a load may span
    batches: state holds each listing's last two current rows, so all batches of a load are compared with
    the price before that load. If a later batch of the load invalidates an alert, it is updated or deleted.
    """
    spark = sightings.sparkSession
    prices_df = sightings.select("listing_id", *RECENCY_COLUMNS, "price")
    load_keys = ["listing_id", "ingestion_time"]
    state_table = KeyedTable(
        spark,
        f"{folder}/last_prices",
        prices_df.schema,
        ["listing_id"],
        buckets=LISTING_BUCKETS,
    )
    alerts_table = KeyedTable(
        spark, f"{folder}/alerts", _ALERTS_SCHEMA, load_keys, buckets=LISTING_BUCKETS
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        existing_df = state_table.read(
            before=batch_label, only=batch_df.select("listing_id")
        ).withColumn("is_known", lit(True))
        incoming_df = latest_per_key(batch_df, load_keys, RECENCY_COLUMNS).withColumn(
            "is_known", lit(False)
        )
        price_struct = struct(recency().alias("recency"), "price")
        origin_flags = expr("bool_or(is_known) AS was_begun"), expr(
            "bool_or(NOT is_known) AS has_news"
        )
        loads_df = (
            existing_df.union(incoming_df)
            .groupBy(*load_keys)
            .agg(F.max(price_struct).alias("new"), *origin_flags)
        )
        with_previous_df = with_earlier_max(
            loads_df, ["listing_id"], "ingestion_time", col("new"), "old"
        )
        updates_df = materialize_to_parquet(
            with_previous_df.filter("old IS NULL OR new.recency > old.recency"),
            "takeovers",
        )

        alert_candidates_df = updates_df.filter(
            "has_news AND old IS NOT NULL"
        ).selectExpr(
            *load_keys,
            "old.price AS old_price",
            "new.price AS new_price",
            "new.recency.source_file_path",
            f"(new.price < old.price AND 100 * new.price <= {100 - min_drop_percent} * old.price) IS TRUE AS is_drop",
            "was_begun",
        )
        alerts_table.upsert(
            alert_candidates_df.filter("is_drop OR was_begun"),
            batch_label,
            delete_where="NOT is_drop",
        )
        last_two_df = top_per_key(
            updates_df, ["listing_id"], [desc("ingestion_time")], 2, "place"
        )
        state_table.upsert(
            last_two_df.select("listing_id", "new.recency.*", "new.price"), batch_label
        )

    for_each_batch(prices_df, f"{folder}/checkpoint", folder, process_batch)
    return alerts_table.read()


def track_spells(
    sightings: DataFrame, folder: str, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Sessionize each listing's sightings into on-market spells, splitting at gaps longer than `max_gap_days`.

    Each batch is merged only with the stored spells of the listings it contains. A late row may merge two spells.
    """
    schema = f"listing_id bigint, {SPELL_COLUMNS}"
    spells_table = KeyedTable(
        sightings.sparkSession,
        f"{folder}/spells",
        schema,
        ["listing_id"],
        buckets=LISTING_BUCKETS,
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        existing_df = spells_table.read(
            before=batch_label, only=batch_df.select("listing_id")
        )
        spells_table.upsert(
            market_spells(batch_df, ["listing_id"], max_gap_days, existing_df),
            batch_label,
        )

    for_each_batch(
        sightings.select("listing_id", SEEN_AT, "price"),
        f"{folder}/checkpoint",
        folder,
        process_batch,
    )
    return spells_table.read()

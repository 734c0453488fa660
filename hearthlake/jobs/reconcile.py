"""Row count reconciliation across the stored tables, to verify that no stage dropped or duplicated rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    trim,
)

from hearthlake.functions.text import collapse_whitespace
from hearthlake.jobs.tables import (
    FLATTENED,
    GOLD_TABLES,
    LISTING_TABLES,
    MASTER,
    QUARANTINE,
    VALIDATED,
)
from hearthlake.storage.lakehouse import Lakehouse, Table


def row_counts(lake: Lakehouse, tables: Iterable[Table] = LISTING_TABLES) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return reduce(DataFrame.union, (_table_totals(lake, table) for table in tables))


def master_with_observation_counts(lake: Lakehouse) -> DataFrame:
    """Return the master table with each listing's validated row count as `sighting_count`."""
    counts_df = (
        lake.read(VALIDATED)
        .groupBy("listing_id")
        .agg(count("*").alias("sighting_count"))
    )
    # Force a sort-merge join: the column-pruned master looks small, but broadcasting it would collect every listing.
    return lake.read(MASTER).join(counts_df.hint("merge"), "listing_id")


def gold_totals(lake: Lakehouse) -> DataFrame:
    """Return the row count, listing count and oldest snapshot date of each gold table."""

    def compute_totals(table: Table) -> DataFrame:
        total_sql = "count(*)" if table is MASTER else "coalesce(sum(listing_count), 0)"
        return _table_totals(
            lake,
            table,
            f"{total_sql} AS listing_total",
            "min(snapshot_date) AS oldest_snapshot_date",
        )

    return reduce(DataFrame.union, map(compute_totals, GOLD_TABLES))


def reconcile_files(lake: Lakehouse) -> DataFrame:
    """Return the flattened, validated and quarantined row counts and the distinct failed rules per loaded file."""
    outcome_by_table = {
        FLATTENED: "listing_rows",
        VALIDATED: "validated_rows",
        QUARANTINE: "quarantined_rows",
    }
    outcome_dfs = (
        lake.read(table).select(
            "source_file_path",
            "source_name",
            lit(outcome).alias("outcome"),
            (col("failed_expectations") if table is QUARANTINE else lit(None)).alias(
                "failures"
            ),
        )
        for table, outcome in outcome_by_table.items()
    )
    # Cleaning also normalizes whitespace in paths, so group by the normalized path to match rows across tables.
    normalized_path = trim(collapse_whitespace(col("source_file_path"))).alias(
        "source_file_path"
    )
    by_file = reduce(DataFrame.union, outcome_dfs).groupBy(
        normalized_path, "source_name"
    )
    return by_file.agg(
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in outcome_by_table.values()
        ),
        sort_array(array_distinct(flatten(collect_set("failures")))).alias(
            "failed_rules"
        ),
    )


def _table_totals(lake: Lakehouse, table: Table, *aggregates: str) -> DataFrame:
    return lake.read(table).selectExpr(
        f"'{table.name}' AS table_name", "count(*) AS row_count", *aggregates
    )

"""Gold layer: fully refresh the listing master and the marts from all validated listings."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from hearthlake.jobs.tables import MARTS, MASTER
from hearthlake.plans.master import listing_master
from hearthlake.session import WIDE_SCHEMA_SETTINGS, run_concurrently, session_settings
from hearthlake.storage.lakehouse import Lakehouse, Table

# Listings are over ten times larger in memory than on disk, so sorts would spill at the default partition size.
_MASTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "48m",
    "spark.sql.parquet.compression.codec": "zstd",
}


class GoldRefreshError(RuntimeError):
    """Raised when one or more gold tables fail to refresh.

    Those tables retain the data from their last successful refresh. `statuses` and `errors` are keyed by table name.
    """

    def __init__(self, statuses: dict[str, str], errors: dict[str, Exception]):
        super().__init__(
            ", ".join(
                f"{name} {status}"
                for name, status in statuses.items()
                if status != "refreshed"
            )
        )
        self.statuses = statuses
        self.errors = errors


def refresh_gold(
    lake: Lakehouse,
    validated_df: DataFrame,
    snapshot_date: date,
    marts: Collection[Table] = MARTS,
    mostly_current: bool = False,
) -> dict[str, str]:
    """Overwrite the master table, then rebuild the marts from it concurrently.

    Each table's status is `refreshed`, `failed`, or `skipped` (if the master failed). A failed mart does not
    block the others. Returns the statuses on success; otherwise raises a `GoldRefreshError` containing them.
    See `listing_master` for `mostly_current`.
    """
    statuses = {table.name: "skipped" for table in (MASTER, *marts)}
    errors = {}

    def refresh_table(table: Table, build_df: Callable[[], DataFrame]) -> None:
        try:
            lake.replace(table, build_df())
            statuses[table.name] = "refreshed"
        except Exception as error:
            statuses[table.name], errors[table.name] = "failed", error

    with session_settings(lake.spark, WIDE_SCHEMA_SETTINGS | _MASTER_SETTINGS):
        refresh_table(
            MASTER, partial(listing_master, validated_df, snapshot_date, mostly_current)
        )
    if not errors:
        master = lake.read(MASTER)
        run_concurrently(
            lake.spark,
            [
                partial(refresh_table, table, partial(MARTS[table], master))
                for table in marts
            ],
        )
    if errors:
        raise GoldRefreshError(statuses, errors) from next(iter(errors.values()))
    return statuses

"""End-to-end pipeline: process all files that have landed since the last run and refresh the marts."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from hearthlake.jobs.bronze import (
    ensure_raw_table,
    flatten_raw,
    ingest_pages,
    put_away_loaded_files,
)
from hearthlake.jobs.gold import refresh_gold
from hearthlake.jobs.silver import (
    clean_stream,
    replay_quarantine,
    route_stream,
    update_current_listings,
)
from hearthlake.jobs.tables import CLEANED, FLATTENED, QUARANTINE, VALIDATED
from hearthlake.operators.rules import Rule
from hearthlake.plans.quality import LISTING_RULES
from hearthlake.schema import PAYLOAD_FIELDS, PayloadField
from hearthlake.session import (
    SMALL_SHUFFLE_PARTITION_SETTINGS,
    session_settings,
    get_small_partition_settings,
)
from hearthlake.sources.registry import Source
from hearthlake.storage.lakehouse import Lakehouse


def refresh_lakehouse(
    spark: SparkSession,
    root: str,
    sources: Sequence[Source],
    run_time: datetime | None = None,
    catalog: str | None = None,
    prefix: str = "",
    rules: Sequence[Rule] = LISTING_RULES,
    recheck_quarantine: bool = False,
    incremental: bool = False,
    put_away: bool = False,
    fields: Sequence[PayloadField] = PAYLOAD_FIELDS,
    rebuild: bool = False,
) -> Lakehouse:
    """Create any missing namespaces and tables and run all stages in order. Safe to rerun, even after a failure.

    `run_time` (default: now) sets the timestamps of newly loaded rows and the snapshot date of the marts.
    Naive datetimes are treated as UTC. After changing `rules`, set `recheck_quarantine` to release rows
    that now pass before the marts are built. Do not run concurrent refreshes on the same root.

    An `incremental` run builds gold from a persisted table of current listings. This costs an extra write of
    the new rows, and pays off once most observations are superseded. Incremental and full runs can be mixed.

    With `put_away`, loaded files are archived out of the lakehouse's own landing folders at the end of the run,
    so later runs do not have to list and track them. Sources that are read in place are not affected.

    `fields` defines the payload schema. The first run after changing it must `rebuild` the tables from the raw pages.
    """
    run_time = run_time or datetime.now(timezone.utc)
    run_time = (
        run_time.astimezone(timezone.utc)
        if run_time.tzinfo
        else run_time.replace(tzinfo=timezone.utc)
    )
    lake = Lakehouse(spark, root, catalog, prefix)
    lake.create_namespaces()
    if rebuild:
        rebuild_from_raw(lake, run_time, rules, fields)
    load_new_files(lake, sources, run_time, rules, fields)
    if recheck_quarantine:
        replay_quarantine(lake, rules, run_time)
    observations_df = (
        update_current_listings(lake) if incremental else lake.read(VALIDATED)
    )
    with session_settings(spark, SMALL_SHUFFLE_PARTITION_SETTINGS):
        refresh_gold(lake, observations_df, run_time.date(), mostly_current=incremental)
    if put_away:
        for source in sources:
            if source.root is None:
                put_away_loaded_files(lake, source)
    return lake


def load_new_files(
    lake: Lakehouse,
    sources: Sequence[Source],
    run_time: datetime | None = None,
    rules: Sequence[Rule] = LISTING_RULES,
    fields: Sequence[PayloadField] = PAYLOAD_FIELDS,
) -> None:
    """Run the ingest, flatten, clean and route streams in order, each reading the previous stage's table."""
    ingest_pages(lake, sources, run_time)
    _process_new_pages(lake, run_time, rules, fields)


def rebuild_from_raw(
    lake: Lakehouse,
    run_time: datetime | None = None,
    rules: Sequence[Rule] = LISTING_RULES,
    fields: Sequence[PayloadField] = PAYLOAD_FIELDS,
) -> None:
    """Rebuild the flattened and silver tables from the raw table, after a schema change or a lost checkpoint.

    Landing files are not reread, and rows keep their ingestion time. Readers see the old tables until the new
    ones are complete, and later runs resume from where the rebuild ended.
    """
    staging_lake = lake.begin_build()
    ensure_raw_table(staging_lake)
    _process_new_pages(staging_lake, run_time, rules, fields)
    lake.adopt(staging_lake, FLATTENED, CLEANED, VALIDATED, QUARANTINE)


def _process_new_pages(
    lake: Lakehouse,
    run_time: datetime | None,
    rules: Sequence[Rule],
    fields: Sequence[PayloadField],
) -> None:
    with session_settings(lake.spark, get_small_partition_settings(lake.spark)):
        flatten_raw(lake, fields)
        clean_stream(lake, lake.read_stream(FLATTENED))
        route_stream(lake, lake.read_stream(CLEANED), run_time, rules)

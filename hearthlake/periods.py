"""Reference dates for the named queries, which run on a data folder of crawls from the first half of 2024.

The underlying jobs and plans take their dates as parameters.
"""

from datetime import date, datetime, timezone

FIRST_SNAPSHOT_DATE = date(2024, 1, 2)
ARCHIVE_CUTOFF = datetime(2024, 3, 25, tzinfo=timezone.utc)
INTERIM_RUN_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)
START_OF_MAY = datetime(2024, 5, 1, tzinfo=timezone.utc)
START_OF_JUNE = datetime(2024, 6, 1, tzinfo=timezone.utc)
LAST_LOAD_START = datetime(2024, 6, 28, tzinfo=timezone.utc)
RUN_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)
SNAPSHOT_DATE = RUN_TIME.date()

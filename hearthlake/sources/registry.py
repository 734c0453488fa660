"""The registry of sources that deliver scraped pages."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Source:
    """A source of scraped pages for one city.

    Its files land in the folder `name` under the lakehouse's landing root, or under `root` for a source
    that is read in place, such as an externally managed bucket.
    """

    name: str
    city: str
    type: str
    root: str | None = None

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.name, re.ASCII):
            raise ValueError(
                f"A source name must be a plain folder name: {self.name!r}"
            )


def get_registered_sources(registry: DataFrame) -> list[Source]:
    """Collect the sources to stream from a table of `source_name`, `city`, `source_type` and optional `root`."""
    rows = registry.orderBy("source_name").collect()
    if len({row.source_name for row in rows}) < len(rows):
        raise ValueError("The registry names a source twice.")
    return [
        Source(row.source_name, row.city, row.source_type, row.asDict().get("root"))
        for row in rows
    ]

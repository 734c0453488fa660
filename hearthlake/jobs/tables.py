"""Lakehouse table definitions."""

from hearthlake.plans import marts
from hearthlake.storage.lakehouse import Table

RAW = Table(
    "bronze",
    "bronze_raw",
    "The untouched text of each landed page, with file metadata and source tags.",
)
EXPECTATION_COUNTS = Table(
    "bronze",
    "expectation_counts",
    "Raw rows that met and broke each expectation, per batch.",
)
FLATTENED = Table(
    "bronze", "bronze_flattened", "The listings of all pages, as scraped.", rebuilt=True
)
RESCUED_FIELDS = Table(
    "bronze", "rescued_fields", "Listing fields that the declared schema cannot hold."
)


def _silver(name: str, comment: str, **properties: str) -> Table:
    return Table("silver", name, comment, properties, rebuilt=True)


CLEANED = _silver("silver_cleaned", "Every flattened listing, cleaned and typed.")
VALIDATED = _silver(
    "silver_validated", "Cleaned listings that pass every rule.", layer="validated"
)
QUARANTINE = _silver(
    "silver_quarantine",
    "Cleaned listings held back, with the rules they fail.",
    layer="quarantine",
)
RECHECKS = _silver(
    "quarantine_rechecks", "Each replay's verdict on each row that was in quarantine."
)
WITHDRAWN = _silver(
    "withdrawn_listings",
    "Validated listings that came with loads later found to be bad.",
)


def _gold(name: str, comment: str, **properties: str) -> Table:
    return Table("gold", name, comment, {"layer": "gold", "mart": name, **properties})


MASTER = _gold(
    "listing_master",
    "Each listing's current row, enriched.",
    grain="one_row_per_current_listing_id",
)
CITY_SUMMARY = _gold("city_summary", "Inventory, prices and listing mix per city.")
LOCALITY_SUMMARY = _gold(
    "locality_summary", "Inventory, price quartiles and listing shares per locality."
)
MARKET_INVENTORY = _gold(
    "market_inventory",
    "Supply and prices per locality, property type and bedroom count.",
)
PRICE_BENCHMARK = _gold(
    "price_benchmark",
    "Price spread per locality segment, and its premium over the city.",
)
PROJECT_SUMMARY = _gold(
    "project_summary", "Inventory, prices and sellers per housing project."
)
FRESHNESS_SUMMARY = _gold(
    "freshness_summary", "New, recently edited and stale listings per locality."
)
QUALITY_COVERAGE = _gold(
    "quality_coverage", "How complete the listings of each locality are."
)

# Maps each mart to the function that computes it from the master table.
MARTS = {
    CITY_SUMMARY: marts.city_summary,
    LOCALITY_SUMMARY: marts.locality_summary,
    MARKET_INVENTORY: marts.market_inventory,
    PRICE_BENCHMARK: marts.price_benchmark,
    PROJECT_SUMMARY: marts.project_summary,
    FRESHNESS_SUMMARY: marts.freshness_summary,
    QUALITY_COVERAGE: marts.quality_coverage,
}

GOLD_TABLES = (MASTER, *MARTS)
LISTING_TABLES = (RAW, FLATTENED, CLEANED, VALIDATED, QUARANTINE, *GOLD_TABLES)

"""Entity resolution. All project and company names here are made up for the tests."""

from statistics import median_low

from pyspark.sql.functions import expr

from hearthlake.entities import duplicates, names, queries
from hearthlake.plans.current import current_listings
from hearthlake.sources.tables import read_table
from tests.brute_force import group_by_key
from tests.support import (
    evaluate_column_function,
    query_duckdb,
    collect_dicts,
    collect_tuples,
)

MENTION_SCHEMA = (
    "listing_id long, source_city string, locality_id long, "
    "psm_id long, project_name string, dev_id long, dev_name string"
)


def resolve_mentions(spark, mentions, *columns):
    mentions_df = spark.createDataFrame(
        [(listing_id, *mention) for listing_id, mention in enumerate(mentions)],
        MENTION_SCHEMA,
    )
    return collect_tuples(
        names.resolve_projects(mentions_df).orderBy("listing_id").select(*columns)
    )


def test_name_key_normalization(spark):
    cases = {
        "Orla RÉSIDENCE\u00a0": "orla residence",
        "Orla Re\u0301si\u200bdence": "orla residence",
        "Brek & Sons Pvt. Ltd.": "brek and sons",
        "Limited": "limited",
        " - ": None,
        None: None,
    }
    assert evaluate_column_function(spark, names.name_key, cases) == list(
        cases.values()
    )


def test_resolves_projects_by_id_location_and_name(spark):
    cases = [
        (("A", 1, 10, "Quill Gardens"), ("id:10", "Quill Gardens")),
        (("A", 1, 10, "QUILL GARDENS"), ("id:10", "Quill Gardens")),
        (("A", 1, 10, ""), ("id:10", "Quill Gardens")),
        (("A", 2, 20, "Quill Gardens"), ("id:20", "Quill Gardens")),
        (("A", 2, None, "quill-gardens"), ("id:20", "Quill Gardens")),
        (("A", 1, None, "Quill Gradens"), ("id:10", "Quill Gardens")),
        (("A", 3, None, "Quill Gardens"), ("name:A:quill gardens", "Quill Gardens")),
        (
            ("B", 9, None, "Quill Gardens\u00a0"),
            ("name:B:quill gardens", "Quill Gardens"),
        ),
        (("A", 1, 30, "Fern Tower A"), ("id:30", "Fern Tower A")),
        (("A", None, None, "FERN TOWER A"), ("id:30", "Fern Tower A")),
        (("A", 1, None, "Fern Tower B"), ("name:A:fern tower b", "Fern Tower B")),
        (("A", 1, None, None), (None, None)),
    ]
    mentions = [(*mention, None, None) for mention, _ in cases]
    assert resolve_mentions(
        spark, mentions, "project_key", "canonical_project_name"
    ) == [entity for _, entity in cases]


def test_fuzzy_matching_requires_at_least_eight_letters(spark):
    with_id = [
        ("A", 1, 10, "Marina"),
        ("A", 1, 20, "Belmont"),
        ("A", 1, 30, "Larkspur"),
    ]
    without_id = [
        ("A", 1, None, name) for name in ("Karina", "Delmont", "Larkspir", "MARINA")
    ]
    keys = resolve_mentions(
        spark,
        [(*mention, None, None) for mention in with_id + without_id],
        "project_key",
    )
    assert keys[3:] == [("name:A:karina",), ("name:A:delmont",), ("id:30",), ("id:10",)]


def test_infers_missing_developer_when_project_has_exactly_one(spark):
    cases = [
        ((10, 7, "Brek Homes"), ("id:7", "Brek Homes")),
        ((10, None, "Brek Homes Ltd"), ("id:7", "Brek Homes")),
        ((10, None, None), ("id:7", "Brek Homes")),
        ((20, 7, None), ("id:7", "Brek Homes")),
        ((20, 8, ""), ("id:8", None)),
        ((20, None, None), (None, None)),
    ]
    mentions = [
        ("A", 1, project_id, "Some Court", *developer)
        for (project_id, *developer), _ in cases
    ]
    assert resolve_mentions(
        spark, mentions, "developer_key", "canonical_developer_name"
    ) == [entity for _, entity in cases]


def test_resolution_yields_one_mart_row_per_project(spark, data_dir):
    rows = collect_dicts(queries.resolve_project_names(spark, data_dir))
    assert len(rows) == len({row["listing_id"] for row in rows})
    project_groups = group_by_key(
        [row for row in rows if row["psm_id"]], lambda row: row["psm_id"]
    ).values()

    def get_max_distinct_count(*columns):
        return max(
            len({tuple(row[name] for name in columns) for row in group})
            for group in project_groups
        )

    assert get_max_distinct_count("project_name", "dev_id", "dev_name") > 1
    assert (
        get_max_distinct_count(
            "project_key",
            "canonical_project_name",
            "developer_key",
            "canonical_developer_name",
        )
        == 1
    )


def test_masked_project_ids_are_recovered_from_names(spark, data_dir):
    listings_df = current_listings(read_table(spark, data_dir, "listing_history"))
    ground_truth = dict(
        collect_tuples(
            listings_df.filter("psm_id IS NOT NULL AND project_name <> ''").select(
                "listing_id", "psm_id"
            )
        )
    )
    unmasked_project_ids = {
        project_id for listing_id, project_id in ground_truth.items() if listing_id % 4
    }
    masked_df = listings_df.withColumn(
        "psm_id", expr("if(listing_id % 4 = 0, NULL, psm_id)")
    )
    project_keys = dict(
        collect_tuples(
            names.resolve_projects(masked_df).select("listing_id", "project_key")
        )
    )
    matches = [
        project_keys[listing_id] == f"id:{project_id}"
        for listing_id, project_id in ground_truth.items()
        if listing_id % 4 == 0 and project_id in unmasked_project_ids
    ]
    assert len(matches) > 100 and sum(matches) >= 0.97 * len(matches)


def test_clusters_listings_by_shared_photos_excluding_stock_photos(spark):
    photos = {
        1: ["a", "a", "stock"],
        2: ["a", "b"],
        3: ["b", None, ""],
        4: ["stock", None, ""],
        5: ["stock"],
        6: None,
    }
    rows = [
        (listing_id, listing_id % 2 or None, 10 - listing_id, paths)
        for listing_id, paths in photos.items()
    ]
    listings_df = spark.createDataFrame(
        rows,
        "listing_id long, owner_id long, price long, all_image_paths array<string>",
    )
    actual = sorted(
        collect_tuples(
            duplicates.property_clusters(listings_df, max_listings_per_photo=2)
        )
    )
    assert actual[:3] == [(1, 1, 3, 1, 7), (2, 1, 3, 1, 7), (3, 1, 3, 1, 7)]
    assert actual[3:] == [(4, 4, 1, 0, 6), (5, 5, 1, 1, 5), (6, 6, 1, 0, 4)]


def test_property_is_counted_once_in_city_of_lowest_listing_id(spark):
    rows = [
        (1, "A", 100, ["a"]),
        (2, "B", 150, ["a", "b"]),
        (3, "A", 110, ["b"]),
        (4, "A", 9, []),
        (5, "B", 9, None),
    ]
    listings_df = spark.createDataFrame(
        rows, ["listing_id", "city_name", "price", "all_image_paths"]
    )
    assert sorted(collect_tuples(duplicates.unique_supply(listings_df))) == [
        ("A", 4, 2, 1, 0.5, 50.0),
        ("B", 1, 1, 0, 0.0, None),
    ]


def test_unique_supply_totals_match_cluster_counts(spark, data_dir):
    cluster_ids = [
        row["cluster_id"]
        for row in collect_dicts(queries.duplicate_property_clusters(spark, data_dir))
    ]
    totals_df = queries.unique_supply_by_city(spark, data_dir).selectExpr(
        "sum(listing_count)", "sum(property_count)"
    )
    assert collect_tuples(totals_df) == [(len(cluster_ids), len(set(cluster_ids)))]


def test_project_summary_aggregates_resolved_listings(spark, data_dir):
    listings_by_id = {
        row["listing_id"]: row
        for row in query_duckdb(data_dir, "{{plans/market_listings}}")
    }
    resolved_rows = collect_dicts(
        queries.resolve_project_names(spark, data_dir).filter("project_key IS NOT NULL")
    )
    expected = {}
    for key, rows in group_by_key(
        resolved_rows, lambda row: row["project_key"]
    ).items():
        prices = [listings_by_id[row["listing_id"]]["price"] for row in rows]
        seller_ids = {listings_by_id[row["listing_id"]]["owner_id"] for row in rows} - {
            None
        }
        name_variants = {
            (row["project_name"], row["dev_id"], row["dev_name"]) for row in rows
        }
        expected[key] = (
            len(rows),
            len(name_variants),
            len(seller_ids),
            min(prices),
            median_low(prices),
            max(prices),
        )
    actual = collect_tuples(queries.resolved_project_summary(spark, data_dir))
    assert sorted((row[0], row[3:9]) for row in actual) == sorted(expected.items())

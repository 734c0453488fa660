"""End-to-end job tests on synthetic pages, covering restarts, crashes, new sources and rule changes."""

import json
import os
from pathlib import Path

import pytest

from hearthlake.cli import main
from hearthlake.jobs import bronze, silver, tables
from hearthlake.jobs.reconcile import row_counts
from hearthlake.jobs.refresh import load_new_files, rebuild_from_raw, refresh_lakehouse
from hearthlake.jobs.withdrawal import BadLoads, withdraw_loads, withdrawal_report
from hearthlake.operators.rules import Rule
from hearthlake.plans.quality import LISTING_RULES, relax_rules
from hearthlake.sources import landing
from hearthlake.sources.registry import Source, get_registered_sources
from hearthlake.storage.lakehouse import Lakehouse
from tests.support import (
    crash_on_write,
    instant,
    collect_dicts,
    settings,
    collect_tuples,
)

NORTH_SOURCE = Source("north", "Northby", "upload")
SOUTH_SOURCE = Source("south", "Southby", "push")
STREAMING_TABLES = tables.LISTING_TABLES[:5]
ARCHIVE_SCHEMA = "file_path string, content string, modified_time timestamp"


def home(listing_id, **overrides):
    """A valid listing, made up for the tests."""
    fields = {
        "id": str(listing_id),
        "price": 5_000_000,
        "bedroomD": "2",
        "imgCt": 3,
        "caSqFt": 1000,
    }
    return {
        **fields,
        "propertyTitle": "A flat with a view",
        "url": "http://homes.example",
        "ctName": "Northby",
        **overrides,
    }


def page(*listings):
    return json.dumps({"resultList": listings}, indent=1)


def write_landing_file(root, path, content, modified=None):
    file = Path(str(root).removeprefix("file:"), path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(content, encoding="utf-8", newline="")
    os.utime(file, ((modified or instant(100)).timestamp(),) * 2)


def sizes(lake, target_tables=STREAMING_TABLES):
    counts = dict(collect_tuples(row_counts(lake, target_tables)))
    return [counts[table.name] for table in target_tables]


def ids(lake, table):
    return sorted(
        listing_id
        for (listing_id,) in collect_tuples(lake.read(table).select("listing_id"))
    )


def collect_raw_paths(lake):
    return sorted(
        path
        for (path,) in collect_tuples(lake.read(tables.RAW).select("source_file_path"))
    )


def test_refresh_creates_empty_tables_and_resumes_after_catalog_loss(
    spark, tmp_path, capsys
):
    root = tmp_path / "lake with spaces"
    lake = refresh_lakehouse(
        spark, str(root), [NORTH_SOURCE], instant(101), prefix="resumed_"
    )
    assert (root / "raw/north/listings").is_dir()
    assert sizes(lake, tables.LISTING_TABLES) == [0] * 13

    write_landing_file(
        lake.landing_root,
        "north/listings/a/page.json",
        page(home(1, modifiedDate="Today"), home(2, price=1)),
    )
    load_new_files(lake, [NORTH_SOURCE], instant(102))
    for table in (*tables.LISTING_TABLES, tables.EXPECTATION_COUNTS):
        spark.sql(f"DROP TABLE {lake.name(table)}")

    late_page = page(home(1, modifiedDate="Today", price=9_000_000), home(3))
    write_landing_file(
        lake.landing_root,
        "north/listings/b/page.json",
        late_page,
        modified=instant(-365),
    )
    (tmp_path / "sources.csv").write_text(
        "source_name,city,source_type\nnorth,Northby,upload\n"
    )
    options = {
        "root": root,
        "sources": tmp_path / "sources.csv",
        "prefix": "resumed_",
        "run-time": "2024-07-01",
    }
    main(["refresh", *(f"--{name}={value}" for name, value in options.items())], spark)

    assert "quality_coverage" in capsys.readouterr().out
    assert sizes(lake) == [2, 4, 4, 3, 1]
    (city,) = collect_dicts(lake.read(tables.CITY_SUMMARY))
    assert (
        city["snapshot_date"].isoformat(),
        city["listing_count"],
        city["max_price"],
    ) == ("2024-07-01", 2, 5_000_000)
    for table in tables.LISTING_TABLES:
        assert spark.catalog.getTable(lake.name(table)).description == table.comment
        assert collect_tuples(
            spark.sql(f"SHOW TBLPROPERTIES {lake.name(table)} ('quality')")
        ) == [("quality", table.layer)]


def test_edited_rules_file_releases_quarantined_rows_to_marts(
    spark, lake, tmp_path, capsys
):
    write_landing_file(
        lake.landing_root,
        "north/one.json",
        page(home(1), home(2, imgCt=0), home(3, price=1)),
    )
    load_new_files(lake, [NORTH_SOURCE])
    main(["rules"])
    rules = [
        rule
        for rule in json.loads(capsys.readouterr().out)
        if rule["name"] != "has_images"
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    (tmp_path / "sources.csv").write_text(
        "source_name,city,source_type\nnorth,Northby,upload\n"
    )

    location_args = [
        f"--root={lake.root}",
        f"--prefix={lake.prefix}",
        f"--sources={tmp_path}/sources.csv",
    ]
    main(
        [
            "refresh",
            *location_args,
            f"--rules={tmp_path}/rules.json",
            "--recheck-quarantine",
            "--put-away",
        ],
        spark,
    )
    assert not list(
        Path(lake.landing_root.removeprefix("file:"), "north").rglob("*.json")
    )
    assert (ids(lake, tables.MASTER), ids(lake, tables.QUARANTINE)) == ([1, 2], [3])

    reader = Lakehouse(spark, lake.root, prefix="attached_")
    reader.attach(*tables.LISTING_TABLES)
    assert sizes(reader, tables.LISTING_TABLES) == sizes(lake, tables.LISTING_TABLES)


def test_ingests_only_whole_json_files_from_registered_sources(lake, tmp_path):
    # The blank and malformed file contents are synthetic.
    accepted = {
        "north/listings/x=1/a+b 100%.json": "é\r\n{",
        "north/deep/er/space.json": " ",
        "north/line.json": "\n",
    }
    ignored = {
        "north/empty.json": "",
        "north/page.JSON": "{}",
        "north/page.json.tmp": "{}",
        "northern/page.json": "{}",
    }
    for path, content in (accepted | ignored).items():
        write_landing_file(lake.landing_root, path, content)
    write_landing_file(tmp_path, "bucket/page.json", "{}")
    bronze.ingest_pages(
        lake,
        [
            NORTH_SOURCE,
            SOUTH_SOURCE,
            Source("bucket", "Eastby", "store", root=str(tmp_path)),
        ],
        instant(101),
    )

    raw_rows = collect_dicts(lake.read(tables.RAW))
    assert {
        row["source_file_path"]: row["raw_json"] for row in raw_rows
    } == accepted | {"bucket/page.json": "{}"}
    for row in raw_rows:
        assert row["source_file_name"] == row["source_file_path"].rsplit("/", 1)[1]
        assert row["source_file_size"] == len(row["raw_json"].encode())
        assert (row["source_mod_time"], row["ingestion_time"]) == (
            instant(100),
            instant(101),
        )
    failures_df = lake.read(tables.EXPECTATION_COUNTS).filter("failed_rows > 0")
    assert collect_tuples(failures_df) == [("north", "raw_json_not_empty", 2, 1)]


def test_expectations_are_configurable(spark, lake):
    size_rules = [Rule("small", "source_file_size < 5")]
    write_landing_file(lake.landing_root, "north/page.json", page(home(1)))
    bronze.ingest_pages(lake, [NORTH_SOURCE, SOUTH_SOURCE], expectations=size_rules)
    registry_df = spark.createDataFrame([("north",), ("south",)], "source_name string")
    report_df = bronze.expectation_report(lake, registry_df, size_rules)
    assert sorted(collect_tuples(report_df)) == [
        ("north", "small", 0, 1),
        ("south", "small", 0, 0),
    ]


@pytest.mark.parametrize(
    "table",
    [tables.RAW, tables.EXPECTATION_COUNTS, tables.QUARANTINE],
    ids=lambda table: table.name,
)
def test_rows_are_loaded_exactly_once_after_crash(lake, monkeypatch, table):
    write_landing_file(
        lake.landing_root, "north/one.json", page(home(1), home(2, imgCt=0))
    )
    with crash_on_write(monkeypatch, table.name):
        load_new_files(lake, [NORTH_SOURCE])
    write_landing_file(lake.landing_root, "north/two.json", page(home(3)))
    load_new_files(lake, [NORTH_SOURCE])

    assert (ids(lake, tables.VALIDATED), ids(lake, tables.QUARANTINE)) == ([1, 3], [2])
    assert collect_tuples(
        lake.read(tables.EXPECTATION_COUNTS).selectExpr("sum(passed_rows)")
    ) == [(2 * 5,)]


def test_failed_source_resumes_after_skipping_a_run(lake, monkeypatch):
    write_landing_file(lake.landing_root, "north/one.json", page(home(1)))
    write_landing_file(lake.landing_root, "south/one.json", page(home(2)))
    with crash_on_write(monkeypatch, tables.RAW.name):
        bronze.ingest_pages(lake, [NORTH_SOURCE])
    for sources, expected_ids in (
        ([SOUTH_SOURCE], ["2"]),
        ([NORTH_SOURCE, SOUTH_SOURCE], ["1", "2"]),
    ):
        bronze.ingest_pages(lake, sources)
        bronze.flatten_raw(lake)
        assert ids(lake, tables.FLATTENED) == expected_ids


def test_ingestion_continues_but_downstream_stages_fail_after_checkpoint_loss(
    lake, monkeypatch
):
    write_landing_file(lake.landing_root, "north/a.json", page(home(1)))
    load_new_files(lake, [NORTH_SOURCE])
    write_landing_file(lake.landing_root, "north/b.json", page(home(2)))
    monkeypatch.setattr(
        lake, "checkpoint", lambda flow: f"{lake.root}/other_checkpoints/{flow}"
    )
    for _ in range(2):
        bronze.ingest_pages(lake, [NORTH_SOURCE])
        assert collect_raw_paths(lake) == ["north/a.json", "north/b.json"]
    assert collect_tuples(
        lake.read(tables.EXPECTATION_COUNTS).selectExpr("sum(passed_rows)")
    ) == [(2 * 5,)]

    with pytest.raises(RuntimeError, match="another checkpoint"):
        bronze.flatten_raw(lake)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        silver.route_stream(lake, lake.read_stream(tables.CLEANED))


def test_archives_loaded_files_and_still_ingests_late_arrivals(lake, monkeypatch):
    monkeypatch.setattr(landing, "FILES_PER_BATCH", 1)
    root = Path(lake.landing_root.removeprefix("file:"))
    loaded_paths = ["north/a/1 %.json", "north/a/2.json"]
    for path in loaded_paths:
        write_landing_file(root, path, page(home(1)))
    bronze.ingest_pages(lake, [NORTH_SOURCE])
    write_landing_file(root, "north/a/3.json", page(home(3)))
    bronze.put_away_loaded_files(lake, NORTH_SOURCE)
    actual_paths = sorted(str(path.relative_to(root)) for path in root.rglob("*.json"))
    assert actual_paths == [
        *(f"{landing.LOADED_FOLDER}/{path}" for path in loaded_paths),
        "north/a/3.json",
    ]

    write_landing_file(root, "north/a/4.json", page(home(4)), modified=instant(-365))
    write_landing_file(root, loaded_paths[1], page(home(1)))
    bronze.ingest_pages(lake, [NORTH_SOURCE])
    assert collect_raw_paths(lake) == [
        *loaded_paths,
        "north/a/3.json",
        "north/a/4.json",
    ]
    source_log_files = Path(
        lake.checkpoint("bronze_raw/north+1/sources/0").removeprefix("file:")
    ).glob("[0-9]*")
    assert len(list(source_log_files)) == 3


def test_new_fields_require_rebuild_that_reads_only_raw_table(
    spark, lake, tmp_path, monkeypatch
):
    listings = home(1, tour={"seconds": 30}), home(2, price=1, tour={"seconds": 5})
    write_landing_file(lake.landing_root, "north/one.json", page(*listings))
    load_new_files(lake, [NORTH_SOURCE], instant(101))
    bronze.put_away_loaded_files(lake, NORTH_SOURCE)
    with crash_on_write(monkeypatch, "silver_validated+1"):
        rebuild_from_raw(lake)
    assert ids(Lakehouse(spark, lake.root, prefix=lake.prefix), tables.VALIDATED) == [1]

    (tmp_path / "fields.json").write_text(
        '[{"key": "tour.seconds", "column": "tour_seconds", "type": "bigint"}]'
    )
    (tmp_path / "sources.csv").write_text(
        "source_name,city,source_type\nnorth,Northby,upload\n"
    )
    command = [
        "refresh",
        f"--root={lake.root}",
        f"--prefix={lake.prefix}",
        f"--sources={tmp_path}/sources.csv",
    ]
    command += [
        f"--extra-fields={tmp_path}/fields.json",
        f"--run-time={instant(102).isoformat()}",
    ]
    with pytest.raises(ValueError, match="other columns"):
        main(command, spark)
    write_landing_file(
        lake.landing_root, "north/two.json", page(home(3, tour={"seconds": 60}))
    )
    main([*command, "--rebuild"], spark)

    master_df = lake.read(tables.MASTER).select(
        "listing_id", "tour_seconds", "ingestion_time"
    )
    assert sorted(collect_tuples(master_df)) == [
        (1, 30, instant(101)),
        (3, 60, instant(102)),
    ]
    assert collect_tuples(lake.read(tables.QUARANTINE).select("tour_seconds")) == [(5,)]
    assert sizes(lake) == [2, 3, 3, 2, 1]


def test_withdrawal_resumes_after_crash_and_preserves_later_loads(lake, monkeypatch):
    loads = {
        101: [home(1)],
        102: [home(1, price=600_000), home(2), home(2), home(3)],
        103: [home(3), home(4)],
    }
    for day, listings in loads.items():
        write_landing_file(lake.landing_root, f"north/{day}.json", page(*listings))
        load_new_files(lake, [NORTH_SOURCE], instant(day))
    silver.update_current_listings(lake)
    bad_loads = BadLoads("upload", instant(102), instant(103))
    with crash_on_write(monkeypatch, tables.VALIDATED.name):
        withdraw_loads(lake, bad_loads)

    for _ in range(2):
        withdraw_loads(lake, bad_loads)
        assert sorted(collect_tuples(withdrawal_report(lake).drop("modified_ts"))) == [
            (1, "restored", 1, 1, 600_000, "north/101.json", 5_000_000),
            (2, "deleted", 2, 0, 5_000_000, None, None),
            (3, "kept", 1, 1, 5_000_000, "north/103.json", 5_000_000),
            (4, "untouched", 0, 1, 5_000_000, "north/103.json", 5_000_000),
        ]
    write_landing_file(
        lake.landing_root, "north/104.json", page(home(2, price=700_000))
    )
    load_new_files(lake, [NORTH_SOURCE], instant(104))
    prices = dict(
        collect_tuples(
            silver.update_current_listings(lake).select("listing_id", "price")
        )
    )
    assert prices == {1: 5_000_000, 2: 700_000, 3: 5_000_000, 4: 5_000_000}


def test_interrupted_quarantine_replay_moves_rows_exactly_once(lake, monkeypatch):
    relaxed_rules = relax_rules(LISTING_RULES, drop=["has_images"])
    write_landing_file(
        lake.landing_root,
        "north/one.json",
        page(home(1), home(2, imgCt=0), home(3, imgCt=0, price=1)),
    )
    load_new_files(lake, [NORTH_SOURCE])
    with crash_on_write(monkeypatch, tables.QUARANTINE.name):
        silver.replay_quarantine(lake, relaxed_rules, instant(200))

    write_landing_file(lake.landing_root, "north/two.json", page(home(4, price=1)))
    load_new_files(lake, [NORTH_SOURCE], rules=relaxed_rules)
    assert (ids(lake, tables.VALIDATED), ids(lake, tables.QUARANTINE)) == (
        [1, 2],
        [3, 4],
    )

    assert silver.replay_quarantine(lake, relaxed_rules).filter("is_valid").isEmpty()
    assert (ids(lake, tables.VALIDATED), ids(lake, tables.QUARANTINE)) == (
        [1, 2],
        [3, 4],
    )
    assert (
        collect_tuples(lake.read(tables.QUARANTINE).select("failed_expectations"))
        == [(["price_reasonable"],)] * 2
    )
    released_df = lake.read(tables.VALIDATED).filter("listing_id = 2")
    validation_df = released_df.select(
        "price", "failed_expectations", "validated_timestamp"
    )
    assert collect_tuples(validation_df) == [(5_000_000, [], instant(200))]


def test_current_listings_update_incrementally_and_resume_after_crash(
    lake, monkeypatch
):
    load_new_files(lake, [NORTH_SOURCE])
    assert silver.update_current_listings(lake).isEmpty()

    write_landing_file(
        lake.landing_root, "north/one.json", page(home(1), home(2), home(3, imgCt=0))
    )
    load_new_files(lake, [NORTH_SOURCE], instant(101))
    with crash_on_write(monkeypatch, "current_listings"):
        silver.update_current_listings(lake)
    write_landing_file(
        lake.landing_root, "north/two.json", page(home(1, price=600_000))
    )
    load_new_files(lake, [NORTH_SOURCE], instant(102))
    silver.replay_quarantine(lake, relax_rules(LISTING_RULES, drop=["has_images"]))

    current_df = silver.update_current_listings(lake)
    assert current_df.dtypes == lake.read(tables.VALIDATED).dtypes
    assert sorted(collect_tuples(current_df.select("listing_id", "price"))) == [
        (1, 600_000),
        (2, 5_000_000),
        (3, 5_000_000),
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_restore_preserves_modification_times_on_any_storage(
    spark, lake, monkeypatch, mounted
):
    monkeypatch.setattr(landing, "is_mounted", lambda root: mounted)
    archived = [
        ("north/listings/a/page.json", "{}", instant(3)),
        ("north/listings/b/page.json", "ü", instant(4)),
    ]
    landing.restore_files(
        spark.createDataFrame(archived, ARCHIVE_SCHEMA), lake.landing_root
    )
    bronze.ingest_pages(lake, [NORTH_SOURCE])
    assert (
        sorted(
            collect_tuples(
                lake.read(tables.RAW).select(
                    "source_file_path", "raw_json", "source_mod_time"
                )
            )
        )
        == archived
    )


def test_restore_rejects_path_traversal(spark, lake):
    archive_df = spark.createDataFrame(
        [("north/../../page.json", "{}", instant())], ARCHIVE_SCHEMA
    )
    with pytest.raises(Exception, match="inside the landing root"):
        landing.restore_files(archive_df, lake.landing_root)


def test_registry_rejects_duplicate_and_unsafe_names(spark):
    with pytest.raises(ValueError, match="twice"):
        get_registered_sources(
            spark.createDataFrame(
                [("a", "X", "t"), ("a", "Y", "t")],
                ["source_name", "city", "source_type"],
            )
        )
    with pytest.raises(ValueError, match="plain folder name"):
        Source("../a", "X", "t")


def test_registry_has_no_size_limit(spark):
    registry_df = spark.range(1001).selectExpr(
        "concat('s', id) AS source_name", "'X' AS city", "'t' AS source_type"
    )
    assert len(get_registered_sources(registry_df)) == 1001


def test_multi_file_load_runs_multiple_tasks_per_core(spark, lake):
    num_files = 2 * spark.sparkContext.defaultParallelism
    metadata = (
        1,
        instant(),
        NORTH_SOURCE.city,
        NORTH_SOURCE.name,
        NORTH_SOURCE.type,
        instant(),
    )
    pages = [
        (page(home(index + 1)), "page.json", f"north/{index}/page.json", *metadata)
        for index in range(num_files)
    ]
    bronze.ensure_raw_table(lake)
    with settings(spark, files_maxRecordsPerFile=1):
        lake.append_batch(
            tables.RAW, spark.createDataFrame(pages, landing.RAW_SCHEMA), "pages"
        )
    load_new_files(lake, [])
    assert len(lake.read(tables.CLEANED).inputFiles()) == num_files
    assert ids(lake, tables.VALIDATED) == list(range(1, num_files + 1))

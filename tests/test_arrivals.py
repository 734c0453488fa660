"""Tests that landing files are listed and read on executors, with the same results as Spark's file source."""

from pyspark.sql import DataFrameReader

from hearthlake.jobs import bronze, tables
from hearthlake.jobs.refresh import rebuild_from_raw
from hearthlake.sources import arrivals, landing
from hearthlake.sources.registry import Source
from hearthlake.storage.lakehouse import Lakehouse
from tests.support import (
    assert_same_rows,
    get_stream_tracked_files,
    instant,
    collect_dicts,
    collect_tuples,
)
from tests.test_lakehouse_job import (
    NORTH_SOURCE,
    SOUTH_SOURCE,
    home,
    ids,
    write_landing_file,
    page,
    collect_raw_paths,
)


def test_stream_tracks_one_manifest_per_run_with_new_files(lake):
    paths = [
        f"north/{crawl}/{page_number:02d}.json"
        for crawl in "ab"
        for page_number in range(40)
    ]
    for new_paths, manifest_count in ((paths[:50], 1), (paths[50:], 2), ([], 2)):
        for path in new_paths:
            write_landing_file(lake.landing_root, path, "{}")
        bronze.ingest_pages(lake, [NORTH_SOURCE])
        assert len(get_stream_tracked_files(lake)) == manifest_count
    assert collect_raw_paths(lake) == paths


def test_distributed_listing_matches_file_source(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "FOLDERS_PER_TASK", 1)
    expected_paths = [
        "a.json",
        "b/c/d/e/é #?%20.json",
        "_day=1/f.json",
        "g.json/h.json",
        "large.json",
    ]
    for path in (
        *expected_paths,
        ".i.json",
        "_j.json",
        "_temporary/k.json",
        ".l/m.json",
        "n.txt",
    ):
        content = path * (500_000 if path == "large.json" else 1)
        write_landing_file(
            tmp_path,
            f"bucket/{path}",
            content,
            modified=instant(3, microseconds=123_456),
        )
    sources = [Source("bucket", "Eastby", "store", root=str(tmp_path))]
    bronze.ingest_pages(lake, sources, instant(101))

    monkeypatch.setattr(arrivals, "is_reachable", lambda root, folder: False)
    file_source_lake = Lakehouse.scratch(spark)
    bronze.ingest_pages(file_source_lake, sources, instant(101))
    assert collect_raw_paths(lake) == sorted(
        f"bucket/{path}" for path in expected_paths
    )
    assert_same_rows(
        collect_dicts(lake.read(tables.RAW)),
        collect_dicts(file_source_lake.read(tables.RAW)),
    )


def test_source_can_switch_between_file_source_and_manifests(lake, monkeypatch):
    for page_number, reachable in enumerate([False, True, False]):
        monkeypatch.setattr(
            arrivals, "is_reachable", lambda root, folder, result=reachable: result
        )
        write_landing_file(lake.landing_root, f"north/{page_number}.json", "{}")
        bronze.ingest_pages(lake, [NORTH_SOURCE])
    assert collect_raw_paths(lake) == ["north/0.json", "north/1.json", "north/2.json"]


def test_unsupported_uri_scheme_is_not_reachable():
    assert not arrivals.is_reachable("made-up://store/landing", "north")


def test_streams_do_not_track_page_files_before_or_after_rebuild(lake):
    write_landing_file(lake.landing_root, "north/one.json", page(home(1)))
    bronze.ingest_pages(lake, [NORTH_SOURCE])
    rebuild_from_raw(lake)
    write_landing_file(lake.landing_root, "north/two.json", page(home(2)))
    bronze.ingest_pages(lake, [NORTH_SOURCE])
    bronze.flatten_raw(lake)
    assert ids(lake, tables.FLATTENED) == ["1", "2"]
    assert {path.rsplit(".", 1)[1] for path in get_stream_tracked_files(lake)} == {
        "parquet"
    }


def test_archiving_uses_distributed_listing(spark, lake, monkeypatch):
    for day in (1, 9):
        write_landing_file(
            lake.landing_root, f"north/{day}.json", "{}", modified=instant(day)
        )
    bronze.ingest_pages(lake, [NORTH_SOURCE])
    used_formats = []
    original_format = DataFrameReader.format
    monkeypatch.setattr(
        DataFrameReader,
        "format",
        lambda reader, name: used_formats.append(name) or original_format(reader, name),
    )
    bronze.put_away_loaded_files(lake, NORTH_SOURCE, instant(5))

    assert "binaryFile" not in used_formats
    locations_df = landing.locate_files(
        lake.read(tables.RAW).selectExpr("source_file_path AS file_path"),
        lake.landing_root,
    )
    assert sorted(collect_tuples(locations_df)) == [
        ("north/1.json", "archive", 2),
        ("north/9.json", "landing", 2),
    ]


def test_new_source_backfill_uses_one_manifest(lake):
    paths = [
        "north/0.json",
        *(f"south/{page_number:02d}.json" for page_number in range(40)),
    ]
    for path in paths:
        write_landing_file(lake.landing_root, path, "{}", modified=instant(-365))
    for sources in ([NORTH_SOURCE], [NORTH_SOURCE, SOUTH_SOURCE]):
        bronze.ingest_pages(lake, sources)
    assert collect_raw_paths(lake) == paths
    assert len(get_stream_tracked_files(lake)) == 2

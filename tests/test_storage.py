"""Test write-once batches, keyed tables, catalog tables and scratch storage."""

import pytest

from hearthlake.session import session_settings
from hearthlake.storage import scratch
from hearthlake.storage.batches import BatchFolder
from hearthlake.storage.keyed import KeyedTable
from hearthlake.storage.lakehouse import Lakehouse, Table
from tests.support import crash_on_write, count_scanned_files, settings, collect_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "k int, v string")


def test_batch_writes_are_idempotent_and_atomic(spark, pairs, tmp_path, monkeypatch):
    folder = BatchFolder(spark, f"{tmp_path}/table")
    schema = pairs().schema
    assert collect_tuples(folder.read(schema)) == []
    assert folder.write(pairs((1, "a")), "007")
    assert not folder.write(pairs((1, "again")), "007")
    with crash_on_write(monkeypatch, "table"):
        folder.write(pairs((2, "half")), "008", replace=True)
    assert collect_tuples(folder.read(schema)) == [(1, "a")]

    folder.write(pairs((2, "b")), "008", replace=True)
    folder.write(pairs((3, "c")), "009")
    assert sorted(collect_tuples(folder.read(schema))) == [(2, "b"), (3, "c")]
    assert collect_tuples(folder.read_label("007")) == [(1, "a")]


def test_batch_label_rejects_path_traversal(spark, pairs, tmp_path):
    with pytest.raises(ValueError, match="label"):
        BatchFolder(spark, str(tmp_path)).write(pairs(), "../elsewhere")


@pytest.mark.parametrize("max_batches, buckets", [(2, 1), (2, 3), (24, 3)])
def test_upserts_replace_and_delete_keys(spark, pairs, tmp_path, max_batches, buckets):
    table = KeyedTable(
        spark, str(tmp_path), "k int, v string", ["k"], max_batches, buckets
    )
    table.upsert(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")), "1")
    table.upsert(pairs((1, "e"), (2, "gone")), "2", delete_where="v = 'gone'")
    table.upsert(pairs((1, "repeated label")), "2")
    table.upsert(pairs((2, "back"), (4, None)), "3", delete_where="v = 'gone'")

    assert sorted(collect_tuples(table.read())) == [
        (1, "e"),
        (2, "back"),
        (3, "d"),
        (4, None),
    ]
    assert sorted(collect_tuples(table.read(before="3"))) == [(1, "e"), (3, "d")]
    assert sorted(
        collect_tuples(table.read(before="2", only=pairs((1, "")).select("k")))
    ) == [(1, "a"), (1, "b")]
    assert collect_tuples(table.written_by("2")) == [(1, "e")]
    assert sorted(collect_tuples(table.written_by("3"))) == [(2, "back"), (4, None)]
    input_files = table.read(only=pairs((2, "")).select("k")).inputFiles()
    assert (
        len({path.split("batch_label=")[1][0] for path in input_files}) <= max_batches
    )
    with pytest.raises(ValueError, match="out of order"):
        table.upsert(pairs(), "0")


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, pairs, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "k int, v string", ["k"], max_batches=2, buckets=8
    )
    table.upsert(pairs(*((key, "old") for key in range(200))), "1")
    key_df = pairs((7, "")).select("k")
    assert (
        count_scanned_files(table.read()),
        count_scanned_files(table.read(only=key_df)),
    ) == (8, 1)

    for label in "23":
        table.upsert(pairs((7, label)), label)
    assert len(list(tmp_path.glob("*/batch_label=3/bucket_of_8=*"))) == 1
    assert count_scanned_files(table.read(only=key_df)) == 1
    assert dict(collect_tuples(table.read())) == dict.fromkeys(range(200), "old") | {
        7: "3"
    }
    with pytest.raises(ValueError, match="8 buckets"):
        KeyedTable(spark, str(tmp_path), "k int, v string", ["k"], buckets=4).read()


def test_failed_replace_leaves_table_unchanged(spark, lake, pairs):
    table = Table("gold", "sample", "A sample.", {"mart": "sample"})
    lake.replace(table, pairs((0, "first")))
    lake.replace(table, pairs((1, "a"), (2, "b")))
    failing_df = pairs((3, "c"), (4, "d")).selectExpr(
        "k", "if(k = 4, raise_error('made up for the test'), v) AS v"
    )
    with pytest.raises(Exception, match="made up for the test"):
        lake.replace(table, failing_df)

    reopened_lake = Lakehouse(spark, lake.root, prefix=f"later_{lake.prefix}")
    reopened_lake.attach(table)
    for reader in (lake, reopened_lake):
        assert sorted(collect_tuples(reader.read(table))) == [(1, "a"), (2, "b")]
        assert spark.catalog.getTable(reader.name(table)).description == table.comment
        assert (
            dict(collect_tuples(spark.sql(f"SHOW TBLPROPERTIES {reader.name(table)}")))[
                "mart"
            ]
            == "sample"
        )
    lake.replace(table, pairs((5, "e")))
    assert collect_tuples(lake.read(table)) == [(5, "e")]


def test_replace_preserves_table_metadata(spark, lake, pairs):
    table = Table("gold", "sample", "It's a sample.", {"mart": "sample"})
    lake.replace(table, pairs((1, "a"), (2, "b")))
    spark.sql(f"ALTER TABLE {lake.name(table)} SET TBLPROPERTIES ('team' = 'pricing')")
    lake.replace(table, pairs((3, "c")))

    assert collect_tuples(lake.read(table)) == [(3, "c")]
    assert spark.catalog.getTable(lake.name(table)).description == table.comment
    properties = dict(
        collect_tuples(spark.sql(f"SHOW TBLPROPERTIES {lake.name(table)}"))
    )
    assert properties == {"quality": "gold", "mart": "sample", "team": "pricing"}

    lake.replace(table, pairs((4, "d")).select("v"))
    assert collect_tuples(lake.read(table)) == [("d",)]


def test_replace_rejects_table_registered_under_another_root(
    spark, lake, pairs, tmp_path
):
    table = Table("gold", "sample", "A sample.")
    lake.replace(table, pairs((1, "a")))
    with pytest.raises(ValueError, match="exists outside"):
        Lakehouse(spark, str(tmp_path), prefix=lake.prefix).replace(
            table, pairs((2, "b"))
        )
    assert collect_tuples(lake.read(table)) == [(1, "a")]


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark, pairs):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize_to_parquet(
            pairs((1, "a")), "sample"
        ).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_local_scratch_fallback_is_rejected_on_a_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_local_scratch_folder("yarn")


def test_session_settings_are_restored_and_respect_user_overrides(spark):
    key = "spark.sql.codegen.maxFields"
    with session_settings(spark, {key: "7"}):
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == "100"
    with settings(spark, codegen_maxFields=200), session_settings(spark, {key: "7"}):
        assert spark.conf.get(key) == "200"

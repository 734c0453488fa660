"""The audits on hand-made files and rows. All broken contents here are made up for the tests."""

import json
from collections import Counter

from hearthlake.audits import columns, landing, payload, queries
from tests.support import query_duckdb, instant, collect_dicts, collect_tuples


def archive(spark, contents):
    """Build a DataFrame of files from a path-to-content mapping, with arrival times in reverse input order."""
    rows = [
        (path, path.split("/")[0], instant(i), instant(-i), text)
        for i, (path, text) in enumerate(contents.items())
    ]
    return spark.createDataFrame(
        rows, ["file_path", "source_name", "modified_time", "arrival_time", "content"]
    )


def test_file_statuses_and_duplicate_uploads(spark):
    cases = {
        "s/copy.json": ('{"resultList":[{},null]}', "ok", 2, "s/original.json"),
        "s/original.json": ('{"resultList":[{},null]}', "ok", 2, None),
        "other/a.json": ('{"resultList":[{},null]}', "unregistered", 0, None),
        "s/a.JSON": ("", "not_json", 0, None),
        "s/empty.json": ("", "empty", 0, None),
        "s/blank.json": (" \t\r\n", "blank", 0, None),
        "s/form_feed.json": ("\f", "unreadable", 0, None),
        "s/cut.json": ('{"resultList":[{}', "unreadable", 0, None),
        "s/tail.json": ('{"resultList":[{}]} more', "unreadable", 0, None),
        "s/array.json": ('[{"resultList":[{}]}]', "wrong_shape", 0, None),
        "s/null_root.json": ("null", "wrong_shape", 0, None),
        "s/text.json": ('{"resultList":"[1]"}', "wrong_shape", 0, None),
        "s/no_text.json": ('{"resultList":""}', "wrong_shape", 0, None),
        "s/object.json": ('{"resultList":{}}', "wrong_shape", 0, None),
        "s/missing.json": ("\n{}", "no_listings", 0, None),
        "s/null.json": ('{"resultList":null}', "no_listings", 0, None),
        "s/none.json": ('{"resultList":[]}', "no_listings", 0, None),
        "s/none_again.json": ('{"resultList":[]}', "no_listings", 0, None),
        "s/mixed.json": ('{"resultList":[1,"a",[],{"a":1,"a":2}]}', "ok", 4, None),
    }
    registry_df = spark.range(1001).selectExpr(
        "if(id = 1000, 's', concat('s', id)) AS source_name"
    )
    audit_df = landing.audit_files(
        archive(spark, {path: case[0] for path, case in cases.items()}), registry_df
    )
    actual = collect_tuples(
        audit_df.select("file_path", "status", "listing_count", "duplicate_of")
    )
    assert {row[0]: row[1:] for row in actual} == {
        path: case[1:] for path, case in cases.items()
    }


def test_finds_missing_pages(spark):
    contents = dict.fromkeys(
        [
            "s/a/page_0002.json",
            "s/a/page_0009_copy.json",
            "s/a/page_8.json",
            "s/b/page_0000.json",
        ],
        "",
    )
    contents |= {
        "s/a/failed_pages.txt": " 4\r\n0004\n2\nsix\n12345\n-5\n",
        "s/c/failed_pages.txt": "1",
    }
    actual = sorted(
        collect_tuples(landing.find_missing_pages(archive(spark, contents)))
    )
    assert actual == [
        ("s/a", 1, False),
        ("s/a", 3, False),
        ("s/a", 4, True),
        ("s/c", 1, True),
    ]


EDGE_CASE_PAGES = {
    "s/a.json": '{"resultList":[null,3,"{\\"id\\":1}",{"Price":[1],"price":5.0,"imgCt":3000000000,"x:y":null}]}',
    "s/b.json": '{"resultList":[{"price":1,"id":{},"pmtLat":3},{"price":1e3,"pmtLat":"3","allImgPath":"z"}]}',
    "s/cut.json": '{"resultList":[{"lost":1}]',
    "s/b.tmp": '{"resultList":[{"lost":1}]}',
}


def test_schema_drift_counts_listings_and_files(spark):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(payload.schema_drift(archive(spark, EDGE_CASE_PAGES)))
    }
    assert actual.pop(("price", "number")) == (True, 3, 2, instant(0), instant(1))
    assert {
        key_and_type
        for key_and_type, (is_declared, *_) in actual.items()
        if not is_declared
    } == {("Price", "array"), ("x:y", "null")}
    assert len(actual) == 7


def test_schema_drift_reports_json_types(spark):
    cases = {
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    cases |= {"[1.5]": "array", '{"a(":1}': "object", "{}": "object"}
    listing = ",".join(f'"{i}":{value}' for i, value in enumerate(cases))
    drift_df = payload.schema_drift(
        archive(spark, {"s/a.json": f'{{"resultList":[{{{listing}}}]}}'})
    )
    assert dict(
        collect_tuples(drift_df.selectExpr("int(payload_key)", "json_type"))
    ) == dict(enumerate(cases.values()))


def test_rescues_unknown_keys_and_type_mismatches(spark):
    actual = {
        row[:3]: (row[3], json.loads(row[4]))
        for row in collect_tuples(
            payload.rescued_fields(archive(spark, EDGE_CASE_PAGES))
        )
    }
    assert actual == {
        ("s/a.json", 3, "Price"): ("unknown_key", [1]),
        ("s/a.json", 3, "price"): ("wrong_type", 5),
        ("s/a.json", 3, "imgCt"): ("wrong_type", 3_000_000_000),
        ("s/b.json", 1, "price"): ("wrong_type", 1000),
        ("s/b.json", 1, "pmtLat"): ("wrong_type", "3"),
        ("s/b.json", 1, "allImgPath"): ("wrong_type", "z"),
    }


LONG_NUMBER = "123456789" * 5
PATHOLOGICAL_PAGES = {
    "s/nested.json": '{"resultList":[{"extra":1},{"other":{"a":1,"a":2}}]}',
    "s/repeated.json": '{"resultList":[{"k":"first","k":2}]}',
    "s/numbers.json": f'{{"resultList":[{{"price":{LONG_NUMBER},"loc":1e400,"k":[0.10000000000000000001]}}]}}',
    "s/limits.json": '{"resultList":[{"price":-9223372036854775808,"imgCt":2147483648,"caSqFt":1e400}]}',
    "s/escape.json": '{"resultList":[{"note":"é\\ud800"}]}',
    "s/invalid.json": '{"resultList":[{"lost":NaN}]}',
    "s/none.json": None,
}


def test_rescued_fields_preserve_precision_and_deduplicate_keys(spark):
    rescued_df = payload.rescued_fields(archive(spark, PATHOLOGICAL_PAGES))
    assert sorted(
        collect_tuples(rescued_df.select("file_path", "payload_key", "value_json"))
    ) == [
        ("s/escape.json", "note", '"é\\ud800"'),
        ("s/limits.json", "imgCt", "2147483648"),
        ("s/nested.json", "extra", "1"),
        ("s/nested.json", "other", '{"a":2}'),
        ("s/numbers.json", "k", "[0.10000000000000000001]"),
        ("s/numbers.json", "loc", "1e400"),
        ("s/numbers.json", "price", LONG_NUMBER),
        ("s/repeated.json", "k", "2"),
    ]


def test_schema_drift_covers_all_valid_pages_and_counts_duplicate_keys_once(spark):
    drift_df = payload.schema_drift(archive(spark, PATHOLOGICAL_PAGES))
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(
            drift_df.select("payload_key", "json_type", "occurrences")
        )
    }
    numeric_counts = dict.fromkeys(
        [(key, "number") for key in ("extra", "k", "loc", "imgCt", "caSqFt")], 1
    )
    assert actual == numeric_counts | {
        ("price", "number"): 2,
        ("other", "object"): 1,
        ("k", "array"): 1,
        ("note", "string"): 1,
    }


def test_column_profile_distinguishes_similar_values(spark):
    rows = [
        ("s", " " * 99, ["a, b"], 0.0),
        ("s", "x" * 99, ["a", "b"], -0.0),
        ("s", "x" * 98 + "y", [None], 1e-300),
    ]
    rows += [("s", "", ["null"], None), ("s", None, [], None)]
    df = spark.createDataFrame(
        rows, "source string, text string, list array<string>, number double"
    )
    assert sorted(
        collect_tuples(
            columns.profile_columns(df, "source", ["text", "list", "number"])
        )
    ) == [
        ("s", "list", 5, 0, 1, 5, None, None),
        ("s", "number", 5, 2, 0, 2, 0.0, 1e-300),
        ("s", "text", 5, 1, 2, 4, None, None),
    ]


def test_review_sample_is_stratified_over_failing_rows(spark, data_dir):
    sql = """
        SELECT source_name, unnest(failed_expectations) AS rule_name, source_file_path, listing_id, enc_id
        FROM ({{plans/evaluated_rows}})
    """
    population = query_duckdb(data_dir, sql)
    stratum_sizes = Counter(
        (row["source_name"], row["rule_name"]) for row in population
    )
    sample = collect_dicts(queries.quarantine_review_sample(spark, data_dir))

    sample_counts = Counter(
        tuple(row[name] for name in population[0]) for row in sample
    )
    assert sample_counts <= Counter(tuple(row.values()) for row in population)
    expected = [
        (*key, sample_no, size, size / min(size, 20))
        for key, size in stratum_sizes.items()
        for sample_no in range(1, min(size, 20) + 1)
    ]
    sampling_columns = (
        "source_name",
        "rule_name",
        "sample_no",
        "stratum_rows",
        "weight",
    )
    assert sorted(
        tuple(row[name] for name in sampling_columns) for row in sample
    ) == sorted(expected)


def test_delivery_lags_are_grouped_by_arrival_week(spark):
    rows = [
        (f"s/{lag}.json", "s", instant(6.9, seconds=-lag), instant(6.9))
        for lag in range(1, 21)
    ]
    rows += [
        ("s/monday.json", "s", instant(6), instant(7)),
        ("s/stray.tmp", "s", instant(0), instant(7)),
    ]
    files_df = spark.createDataFrame(
        rows, ["file_path", "source_name", "modified_time", "arrival_time"]
    )
    lags_df = landing.delivery_lags(files_df).orderBy("week_start")
    assert collect_tuples(
        lags_df.select(
            "file_count", "median_lag_seconds", "p95_lag_seconds", "max_lag_seconds"
        )
    ) == [
        (20, 10, 19, 20),
        (1, 86_400, 86_400, 86_400),
    ]

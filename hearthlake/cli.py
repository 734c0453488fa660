"""The command line: refresh a lakehouse, or list and run the named queries."""

import argparse
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from hearthlake.catalogue import QUERY_PACKAGES, Query, discover_queries
from hearthlake.jobs.reconcile import row_counts
from hearthlake.jobs.refresh import refresh_lakehouse
from hearthlake.operators.rules import Rule
from hearthlake.plans.quality import LISTING_RULES
from hearthlake.schema import PAYLOAD_FIELDS, PayloadField
from hearthlake.session import build_session
from hearthlake.sources.registry import get_registered_sources


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    packages: Sequence[str] = QUERY_PACKAGES,
) -> None:
    """Run a CLI command, creating a Spark session if needed. Named queries are discovered from `packages`."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    queries = discover_queries(packages)
    options = _parser(queries).parse_args(argv)
    if options.command == "list":
        for name, query in queries.items():
            print(f"{name:34}{query.__doc__}")
    elif options.command == "rules":
        print(json.dumps([asdict(rule) for rule in LISTING_RULES], indent=2))
    else:
        options.run(spark or build_session(options.master, dict(options.conf)), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    is_csv = options.sources.endswith(".csv")
    registry = (
        spark.read.csv(options.sources, header=True)
        if is_csv
        else spark.read.parquet(options.sources)
    )
    lake = refresh_lakehouse(
        spark,
        options.root,
        get_registered_sources(registry),
        run_time=options.run_time,
        catalog=options.catalog,
        prefix=options.prefix,
        rules=options.rules,
        recheck_quarantine=options.recheck_quarantine,
        incremental=options.incremental,
        put_away=options.put_away,
        fields=[*PAYLOAD_FIELDS, *options.extra_fields],
        rebuild=options.rebuild,
    )
    row_counts(lake).show(truncate=False)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = options.query(spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _load_json_list(kind: type, path: str) -> list:
    try:
        return [
            kind(**fields)
            for fields in json.loads(Path(path).read_text(encoding="utf-8"))
        ]
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _get_query(queries: Mapping[str, Query], name: str) -> Query:
    if name not in queries:
        raise argparse.ArgumentTypeError(
            f"no query is called {name!r}; the command 'list' shows all names"
        )
    return queries[name]


def _parser(queries: Mapping[str, Query]) -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    session.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )

    parser = argparse.ArgumentParser(prog="hearthlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show the named queries")
    commands.add_parser(
        "rules",
        help="print the standard business rules as JSON, to start a rules file from",
    )

    refresh = commands.add_parser(
        "refresh",
        parents=[session],
        help="load newly landed files and rebuild the marts",
    )
    refresh.add_argument(
        "--root",
        required=True,
        help="the folder of landing folders, tables and checkpoints",
    )
    refresh.add_argument(
        "--sources",
        required=True,
        help="CSV or Parquet: source_name, city, source_type[, root]",
    )
    refresh.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the run (default: now)",
    )
    refresh.add_argument(
        "--catalog", help="the catalog of the tables (default: the session's)"
    )
    refresh.add_argument(
        "--prefix", default="", help="put before each namespace name, such as dev_"
    )
    refresh.add_argument(
        "--rules",
        type=partial(_load_json_list, Rule),
        default=LISTING_RULES,
        help="a JSON file like the output of 'rules'",
    )
    refresh.add_argument(
        "--recheck-quarantine",
        action="store_true",
        help="release held rows that now pass",
    )
    refresh.add_argument(
        "--incremental",
        action="store_true",
        help="do not read superseded sightings again",
    )
    refresh.add_argument(
        "--put-away",
        action="store_true",
        help="move loaded files out of the landing folders",
    )
    refresh.add_argument(
        "--extra-fields",
        type=partial(_load_json_list, PayloadField),
        default=[],
        help="a JSON list of key, column and type",
    )
    refresh.add_argument(
        "--rebuild",
        action="store_true",
        help="first make all tables anew from the raw pages",
    )
    refresh.set_defaults(run=_refresh)

    query = commands.add_parser(
        "query", parents=[session], help="run a named query on a data folder"
    )
    query.add_argument("query", metavar="name", type=partial(_get_query, queries))
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of showing it",
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query.set_defaults(run=_query)
    return parser

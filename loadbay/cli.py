"""Load files into tables, export tables to files, and run the ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadbay import connector
from loadbay.errors import LoadbayError
from loadbay.functions.lines import STRICT_JSON
from loadbay.jobs.index import all_jobs
from loadbay.operators.load import validate_load
from loadbay.plans.options import LoadOptions, ReadOptions
from loadbay.sources import csv_files
from loadbay.sources.exports import Export, IncrementalExtract
from loadbay.sources.json_files import infer_json_schema
from loadbay.streaming.replay import read_file_stream
from loadbay.streaming.sinks import append_once, run_available_now

MAX_DISPLAY_ROWS = 20

# A file that cannot be read as declared stops the load, instead of becoming rows of nulls.
_JSON_FAILFAST_OPTIONS = {**STRICT_JSON, "mode": "FAILFAST"}

Command = Callable[[argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. A refused or failed load is reported without a traceback, with exit status 1."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.command(args)
    except (LoadbayError, AnalysisException) as error:
        print(f"loadbay: {error}", file=sys.stderr)
        return 1
    return 0


def load(args: argparse.Namespace) -> None:
    """Load CSV, JSON or Parquet files into a table."""
    result = connector.save(
        _read_files(args), args.mode, _build_connector_options(args)
    )
    print(f"{result.action}: {result.rows_written} rows")


def check(args: argparse.Namespace) -> None:
    """Say what `load` would do, or why it would be refused, without changing anything."""
    table, settings = connector.open_table(
        _get_spark_session(), _build_connector_options(args), LoadOptions
    )
    plan = validate_load(
        _read_files(args), table, args.mode, LoadOptions.parse(settings)
    )
    print(f"{plan.action}: {', '.join(column.name for column in plan.sent_columns)}")


def stream(args: argparse.Namespace) -> None:
    """Append the files that have arrived since the last run to an existing table, each of them once."""
    table, settings = connector.open_table(
        _get_spark_session(), _build_connector_options(args), LoadOptions
    )
    schema = table.existing_definition().sent_schema(LoadOptions.parse(settings))
    files = read_file_stream(
        table.spark, args.path, args.format, schema, batches=1, **_JSON_FAILFAST_OPTIONS
    )
    run_available_now(
        files,
        append_once(table, **{"ignoreNullability": True, **settings}),
        args.progress,
    )
    print(f"{table.name} holds {table.count()} rows")


def export(args: argparse.Namespace) -> None:
    """Replace the full copy of a table in PATH/current, and print that folder."""
    rows = connector.read(_get_spark_session(), _build_connector_options(args))
    print(
        Export(rows.sparkSession, args.path).replace(rows, args.format, args.split_by)
    )


def extract(args: argparse.Namespace) -> None:
    """Copy the rows that a table has gained since the last run to Parquet folders under PATH."""
    table, settings = connector.open_table(
        _get_spark_session(), _build_connector_options(args), ReadOptions
    )
    IncrementalExtract(table, args.column, args.path, **settings).run()


def show(args: argparse.Namespace) -> None:
    """Print the first rows of a table, or of a query in brackets with an alias."""
    connector.read(_get_spark_session(), _build_connector_options(args)).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def unused(args: argparse.Namespace) -> None:
    """List the folders that a folder table does not use. They can be removed while no load of it runs."""
    table, _ = connector.open_table(
        _get_spark_session(), _build_connector_options(args), ReadOptions
    )
    for path in table.unused_folders():
        print(path)


def jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name}: {_get_docstring_summary(job)}")


def run(args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables, and print or save its result."""
    job = all_jobs().get(args.job)
    if job is None:
        raise LoadbayError(f"there is no job {args.job}; `loadbay jobs` lists them")
    result = job(_get_spark_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    epilog = "An argument @FILE stands for the lines of that file, which keeps passwords off the command line."
    parser = argparse.ArgumentParser(
        "loadbay", description=__doc__, epilog=epilog, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("--url", help="a JDBC url, or a folder on shared storage")
    target.add_argument("--table", required=True, help="a name of one to three parts")
    target.add_argument(
        "-o", "--option", action="append", default=[], type=_pair, metavar="KEY=VALUE"
    )

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(command)
        own = commands.add_parser(
            command.__name__, parents=parents, help=summary, description=summary
        )
        own.set_defaults(command=command)
        return own

    for own in (add(load, target), add(check, target)):
        own.add_argument("path", metavar="PATH")
        own.add_argument(
            "--format", choices=("parquet", "json", "csv"), default="parquet"
        )
        own.add_argument(
            "--mode", help="append, overwrite, ignore or, by default, errorifexists"
        )

    own = add(stream, target)
    own.add_argument("path", metavar="PATH")
    own.add_argument("--format", choices=("parquet", "json"), default="parquet")
    own.add_argument(
        "--progress",
        required=True,
        help="a folder on shared storage for the stream's progress",
    )

    own = add(export, target)
    own.add_argument("path", metavar="PATH")
    own.add_argument("--format", choices=("parquet", "json"), default="parquet")
    own.add_argument(
        "--split-by", metavar="COLUMN", help="make a subfolder for each of its values"
    )

    own = add(extract, target)
    own.add_argument("path", metavar="PATH")
    own.add_argument(
        "--column", required=True, help="a number or time that grows as rows are added"
    )

    add(show, target)
    add(unused, target)
    add(jobs)
    own = add(run)
    own.add_argument("job", metavar="JOB")
    own.add_argument("data_dir", metavar="DATA_DIR")
    own.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _pair(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("an option is written KEY=VALUE")
    return key, value


def _build_connector_options(args: argparse.Namespace) -> dict[str, str | None]:
    return {"url": args.url, "dbtable": args.table, **dict(args.option)}


def _get_spark_session() -> SparkSession:
    """The commands run unattended, so they serve no web page."""
    return SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()


def _read_files(args: argparse.Namespace) -> DataFrame:
    """The types of CSV and JSON files are inferred from all their records."""
    spark = _get_spark_session()
    if args.format == "csv":
        schema = csv_files.infer_csv_schema(spark, args.path)
        return csv_files.with_clean_names(csv_files.read_csv(spark, args.path, schema))
    if args.format == "json":
        return spark.read.options(**_JSON_FAILFAST_OPTIONS).json(
            args.path, infer_json_schema(spark, args.path)
        )
    return spark.read.parquet(args.path)

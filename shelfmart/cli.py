"""Run the mart's jobs from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfmart.catalog import discover_jobs
from shelfmart.functions.text import UNKNOWN
from shelfmart.operators.cube import UnknownName, drill_across
from shelfmart.plans.mart.recovery import recover_rejected_sales
from shelfmart.plans.mart.refresh import refresh, refreshed_dates
from shelfmart.plans.olap.cubes import DATE_ROLES, build_cubes
from shelfmart.plans.olap.processing import store_lifecycle_cells, store_sales_cells
from shelfmart.plans.olap.stars import LiveStar, StoredStar
from shelfmart.plans.shop import AS_OF
from shelfmart.session import build_session
from shelfmart.sources.database import SourceDatabase, extract_database
from shelfmart.sources.extracts import Extracts
from shelfmart.sources.landing import Landing
from shelfmart.sources.warehouse import Warehouse
from shelfmart.sources.watermarks import Watermarks


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmart", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many threads")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_cmd = subparsers.add_parser("run", help="run one job")
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="job")
    run_cmd.add_argument(
        "--source", required=True, help="folder of the source extracts"
    )
    run_cmd.add_argument(
        "--target", dest="target_dir", help="folder for the job's stored tables"
    )

    extract_cmd = subparsers.add_parser(
        "extract", help="land an extract of the operational database"
    )
    extract_cmd.add_argument(
        "--database", required=True, help="JSON file of SourceDatabase fields"
    )
    extract_cmd.add_argument(
        "--landing", required=True, help="folder of the landing area"
    )
    extract_cmd.add_argument(
        "--date", required=True, type=date.fromisoformat, help="today's date"
    )
    extract_cmd.add_argument(
        "--mart", help="take only orders and lines past this mart's watermark"
    )

    refresh_cmd = subparsers.add_parser(
        "refresh", help="load every extract that the mart lacks"
    )
    refresh_cmd.add_argument(
        "--source", required=True, help="folder of the source extracts"
    )
    refresh_cmd.add_argument("--mart", required=True, help="folder of the mart")
    refresh_cmd.add_argument(
        "--date", required=True, type=date.fromisoformat, help="up to this date"
    )
    refresh_cmd.add_argument(
        "--screen", action="store_true", help="quarantine unfit master rows"
    )
    refresh_cmd.add_argument(
        "--holidays", help="CSV file with calendar_date and holiday_name"
    )
    refresh_cmd.add_argument(
        "--recover", action="store_true", help="then retry rejected order lines"
    )

    process_cmd = subparsers.add_parser(
        "process", help="store the cube cells of a loaded mart"
    )
    process_cmd.add_argument("--mart", required=True, help="folder of the mart")

    query_cmd = subparsers.add_parser("query", help="query the cubes")
    source_group = query_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--mart", help="read a loaded mart")
    source_group.add_argument("--source", help="read the source extracts")
    query_cmd.add_argument(
        "--measures", nargs="+", help="without this, list what the cubes offer"
    )
    query_cmd.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    query_cmd.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "VALUE"),
    )
    query_cmd.add_argument("--totals", choices=["rollup", "cube"])
    query_cmd.add_argument("--date-role", choices=DATE_ROLES, default="received")

    for command in (run_cmd, query_cmd):
        command.add_argument(
            "--as-of", type=datetime.fromisoformat, help="the time taken as now"
        )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    kwargs = {
        name: value
        for name in ("target_dir", "as_of")
        if (value := getattr(options, name))
    }
    if unsupported := kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    return job(spark, options.source, **kwargs)


def _open_published_mart(spark: SparkSession, mart_dir: str) -> Warehouse:
    mart = Warehouse(spark, mart_dir)
    if not mart.labels():
        raise SystemExit(f"no mart is published in {mart_dir}")
    return mart


def _process(spark: SparkSession, options: argparse.Namespace) -> None:
    mart = _open_published_mart(spark, options.mart)
    store_sales_cells(mart)
    store_lifecycle_cells(mart)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    if options.mart:
        star_schema = StoredStar(_open_published_mart(spark, options.mart))
    else:
        star_schema = LiveStar.at(spark, options.source, options.as_of or AS_OF)
    cubes = build_cubes(star_schema, options.date_role)
    if not options.measures:
        for name, cube in cubes.items():
            print("measures:", *[f"{name}.{measure}" for measure in cube.measures])
            print("by:", *cube.attribute_names(), end="\n\n")
        return None
    filters = {attribute: values or None for attribute, *values in options.where}
    try:
        cells_df = drill_across(
            cubes, options.measures, options.by, filters, options.totals, UNKNOWN
        )
    except UnknownName as error:
        raise SystemExit(str(error)) from None
    return cells_df if options.output else cells_df.orderBy(*cells_df.columns)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    database = SourceDatabase(**json.loads(Path(options.database).read_text()))
    watermarks = (
        Watermarks(Warehouse(spark, options.mart)).read() if options.mart else None
    )
    extract_database(
        database, Landing(spark, options.landing), options.date, watermarks
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    holidays = options.holidays and spark.read.csv(
        options.holidays,
        "calendar_date date, holiday_name string",
        header=True,
        mode="FAILFAST",
    )
    source_dir = options.source
    mart = Warehouse(spark, options.mart)
    refresh(
        spark,
        source_dir,
        options.mart,
        options.date,
        screen=options.screen,
        holidays=holidays,
    )
    if options.recover:
        recover_rejected_sales(
            Extracts.at(spark, source_dir), mart, refreshed_dates(mart)[-1]
        )


_COMMANDS = {
    "run": _run_job,
    "extract": _extract,
    "refresh": _refresh,
    "process": _process,
    "query": _query,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(local_cores=options.cores)
    result_df = _COMMANDS[options.command](spark, options)
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=False)

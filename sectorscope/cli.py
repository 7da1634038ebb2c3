"""Command-line interface. Run `python -m sectorscope --help` for usage."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from sectorscope.functions.periods import is_before
from sectorscope.ingest import lake, sheets
from sectorscope.ingest.feeds import REGISTER_FEED, TAX_FEED, UNZIPPED_REGISTER_FEED
from sectorscope.ingest.records import ReadPlan, read_csv_folder, read_files
from sectorscope.jobs import JOBS
from sectorscope.operators.frames import create_literal_df
from sectorscope.scratch import tidying_up
from sectorscope.session import build_session
from sectorscope.sources.downloads import discover_files
from sectorscope.sources.inputs import read_delivery, read_input
from sectorscope.sql import query_warehouse
from sectorscope.star import maintenance
from sectorscope.star.publication import publish_star
from sectorscope.star.quarterly import run_quarter
from sectorscope.star.refresh import COMPLETED_RUNS, Mode
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import FACT_TURNOVER
from sectorscope.warehouse.previews import show_previews


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("sectorscope").setLevel(logging.INFO)
    spark = build_session()
    with tidying_up(spark):
        result = options.action(spark, options)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.show, truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_kwargs = options.parameters | (
        {"warehouse_dir": options.warehouse} if options.warehouse else {}
    )
    accepted = inspect.getfullargspec(job).kwonlyargs
    if unknown := sorted(job_kwargs.keys() - accepted):
        raise SystemExit(
            f"{options.job} doesn't take {', '.join(unknown)}; it takes {', '.join(accepted) or 'none'}"
        )
    return job(spark, options.data_dir, **job_kwargs)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.unzipped:
        read_plans = [
            read_csv_folder(spark, options.folder, feed)
            for feed in (TAX_FEED, UNZIPPED_REGISTER_FEED)
        ]
    else:
        globs = {TAX_FEED: "*.csv", REGISTER_FEED: "*.zip"}
        read_plans = [
            read_files(discover_files(spark, options.folder, glob), feed)
            for feed, glob in globs.items()
        ]
    return _refresh(Warehouse(spark, options.warehouse), read_plans, options.mode)


def _load_lake(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    read_plans = [
        read_files(lake.read_lake(warehouse, feed), feed)
        for feed in (TAX_FEED, REGISTER_FEED)
    ]
    return _refresh(warehouse, read_plans, options.mode)


def _refresh(
    warehouse: Warehouse, read_plans: Sequence[ReadPlan], mode: Mode
) -> DataFrame:
    run_quarter(warehouse, read_plans, mode, on_preview=show_previews)
    return warehouse.read(COMPLETED_RUNS).orderBy("run_no", ascending=False)


def _load_sheet(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    sheets.load_workbook(warehouse, options.workbook, options.table, options.sheet)
    return sheets.read_sheet_table(warehouse, options.table)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return query_warehouse(
        Warehouse(spark, options.warehouse), options.statement, options.parameters
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    if options.operation == "merge-declarations":
        tax = read_input(spark, options.data_dir, "tax_quarters")
        return maintenance.merge_declarations(warehouse, tax, options.delivery_id)
    delivery = read_delivery(spark, options.data_dir)
    if options.operation == "merge-facts":
        return maintenance.merge_facts(warehouse, delivery, options.delivery_id)
    maintenance.append_rows(warehouse, delivery, options.delivery_id)
    return _count_facts_by_run(warehouse)


def _rebuild_years(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    full_delivery = read_delivery(spark, options.data_dir)
    maintenance.rebuild_years(
        warehouse, full_delivery, full_delivery.where(~is_before(options.since))
    )
    return _count_facts_by_run(warehouse)


def _delete_stale(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.delete_stale_facts(warehouse)
    return _count_facts_by_run(warehouse)


def _count_facts_by_run(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(FACT_TURNOVER)
        .groupBy("run_no")
        .count()
        .orderBy("run_no", ascending=False)
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = publish_star(Warehouse(spark, options.warehouse), options.folder)
    return create_literal_df(
        spark, [[folder] for folder in folders], {"published": "string"}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sectorscope", description="Company revenue by economic activity."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` knows")

    def add_command(name: str, action: Any, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if there is no --output"
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run_job, "run a job on a folder of input tables")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--warehouse", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="the job's keyword arguments, as JSON",
    )

    lake_parser = add_command(
        "load-lake", _load_lake, "load the files in the data lake and refresh the star"
    )
    lake_parser.add_argument("warehouse")
    lake_parser.add_argument("--mode", choices=get_args(Mode), default="append")

    load_parser = add_command(
        "load",
        _load,
        "load a folder of downloaded ZIP and CSV files and refresh the star",
    )
    load_parser.add_argument("folder")
    load_parser.add_argument("warehouse")
    load_parser.add_argument("--mode", choices=get_args(Mode), default="append")
    load_parser.add_argument(
        "--unzipped", action="store_true", help="all files are plain CSV, of any size"
    )

    sheet_parser = add_command(
        "load-sheet",
        _load_sheet,
        "load one sheet of an Excel workbook, unless the table exists",
    )
    sheet_parser.add_argument("workbook")
    sheet_parser.add_argument("warehouse")
    sheet_parser.add_argument("table")
    sheet_parser.add_argument("--sheet", default=sheets.DEFAULT_SHEET)

    deliver_parser = add_command(
        "deliver",
        _deliver,
        "add one delivery of typed rows to the tables of a warehouse",
    )
    deliver_parser.add_argument(
        "operation", choices=("append-rows", "merge-facts", "merge-declarations")
    )
    deliver_parser.add_argument("data_dir")
    deliver_parser.add_argument("warehouse")
    deliver_parser.add_argument(
        "delivery_id",
        help="a name for this delivery; one that has been added is not added again",
    )

    rebuild_parser = add_command(
        "rebuild-years",
        _rebuild_years,
        "rebuild the report years that recently loaded rows touch",
    )
    rebuild_parser.add_argument("data_dir")
    rebuild_parser.add_argument("warehouse")
    rebuild_parser.add_argument(
        "since", help="the first load date that the star doesn't reflect yet"
    )

    delete_parser = add_command(
        "delete-stale",
        _delete_stale,
        "delete the facts whose tax turnover is out of date",
    )
    delete_parser.add_argument("warehouse")

    publish_parser = add_command(
        "publish", _publish, "copy the star to plain Parquet folders for other tools"
    )
    publish_parser.add_argument("warehouse")
    publish_parser.add_argument("folder")

    sql_parser = add_command(
        "sql", _run_sql, "query the star, the tax rows and the loaded sheets"
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameters",
        type=json.loads,
        help="a JSON object for :name markers, or a list for ?",
    )
    return parser

"""Command-line interface: ``python -m cindergrid COMMAND``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cindergrid.config import Study
from cindergrid.jobs import curation
from cindergrid.jobs.analysis import report_on_database, write_report
from cindergrid.jobs.end_to_end import Run, StepFailed
from cindergrid.jobs.fetching import windows_to_fetch
from cindergrid.jobs.loading import joined_table
from cindergrid.jobs.snapshot import write_input_tables
from cindergrid.operators.summaries import rows_by_region
from cindergrid.queries import all_queries
from cindergrid.session import build_session
from cindergrid.sources.landing import LandingFolder

MAX_DISPLAY_ROWS = 100


class Incomplete(RuntimeError):
    """Raised when a command finishes with only partial success."""


def missing(spark: SparkSession, study: Study) -> None:
    """Count the detection windows that the next run would fetch."""
    folder = LandingFolder(spark, study.landing)
    windows = windows_to_fetch(
        folder, study.region_table(spark), study.observation_period()
    )
    _show_sorted(windows.groupBy("region", "status").count(), "region", "status")


def run(spark: SparkSession, study: Study) -> None:
    """Fetch what is missing, land it, rebuild the joined table and publish it to the database."""
    job = _build_run(spark, study)
    job.from_services(
        study.service("detections"),
        study.service("weather"),
        study.observation_period(),
    )
    _show_sorted(rows_by_region((job.database or job.table).read()), "region")
    if job.unreachable:
        raise Incomplete(
            f"{job.unreachable} requests could not be reached; the next run asks for them again"
        )


def load(spark: SparkSession, study: Study) -> None:
    """Rebuild and publish the joined table from the files that have landed, without fetching."""
    job = _build_run(spark, study)
    job.from_landed_files()
    _show_sorted(rows_by_region((job.database or job.table).read()), "region")


def audit(spark: SparkSession, study: Study) -> None:
    """Classify every file in the landing folder, and write the accepted keys and a quarantine."""
    accepted, quarantined = curation.audit_folder(
        LandingFolder(spark, study.landing), f"{study.report}/audit"
    )
    _show_sorted(
        accepted.unionByName(quarantined).groupBy("kind", "status").count(),
        "kind",
        "status",
    )


def analyse(spark: SparkSession, study: Study) -> None:
    """Write correlations, regional comparison and feature importances, from the Parquet table or else the database."""
    if study.database and not (
        study.table and joined_table(spark, study.table).version().number
    ):
        report = report_on_database(
            study.database_table(spark), study.report, study.forest_settings()
        )
    else:
        report = write_report(
            joined_table(spark, study.table).read(),
            study.report,
            study.forest_settings(),
        )
    _show_sorted(report.summary, "rows")
    _show_sorted(report.regions, "region")
    _show_sorted(report.importances, "rank")


def snapshot(spark: SparkSession, study: Study) -> None:
    """Write the landed files and the joined table as the input tables of the ready-made queries."""
    folder = LandingFolder(spark, study.landing)
    joined = joined_table(spark, study.table).read()
    tables = write_input_tables(
        folder, study.region_table(spark), joined, study.snapshot
    )
    _show_sorted(rows_by_region(tables.detections()), "region")


STUDY_COMMANDS = {
    command.__name__: command
    for command in (missing, run, load, audit, analyse, snapshot)
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cindergrid").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
    elif args.command == "query":
        result = all_queries()[args.name](build_session(args.master), args.tables)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=60)
    else:
        study = Study.read(args.study)
        try:
            STUDY_COMMANDS[args.command](
                build_session(args.master, study.spark_settings()), study
            )
        except (StepFailed, Incomplete) as error:
            print(error, file=sys.stderr)
            return 1
    return 0


def _build_run(spark: SparkSession, study: Study) -> Run:
    folder = LandingFolder(spark, study.landing)
    table = joined_table(spark, study.table)
    return Run(
        folder,
        study.region_table(spark),
        table,
        study.database_table(spark),
        study.incremental,
    )


def _show_sorted(df: DataFrame, *sort_columns: str) -> None:
    df.orderBy(*sort_columns).show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cindergrid", description="Join fire detections with weather, and analyse them."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in STUDY_COMMANDS.items():
        subparsers.add_parser(name, help=command.__doc__).add_argument(
            "study", help="the study's TOML file"
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of input tables."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("tables", help="the folder with the input tables")
    query_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder, and print nothing",
    )
    return parser

"""Command-line interface for the five pipeline stages, SQL over their output, and built-in jobs."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from requestlake.errors import RequestLakeError
from requestlake.operators.quality import compute_quality_totals
from requestlake.plans.end_to_end import Lake
from requestlake.plans.ingest import SAMPLE_SIZE
from requestlake.queries.catalog import discover_queries
from requestlake.schemas import PORTAL_SCHEMA
from requestlake.session import build_session
from requestlake.sources.portal import Portal, TablePortal
from requestlake.sources.web_portal import WebPortal

TOKEN_ENV_VAR = "REQUESTLAKE_PORTAL_TOKEN"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its results and return the exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.lake is None and arguments.run is not _job:
        parser.error("this command needs --lake")
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    try:
        for title, result in arguments.run(
            Lake(spark, arguments.lake), arguments
        ).items():
            if isinstance(result, DataFrame):
                print(f"{title}:")
                result.show(arguments.rows, truncate=False)
            else:
                print(f"{title}: {result}")
    except (RequestLakeError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _sample(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Ingest a sample of the latest requests to check portal connectivity."""
    return {
        "sample": lake.sample(_create_portal(lake, arguments), arguments.size).orderBy(
            "sample_rank"
        )
    }


def _ingest(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Ingest the missing months of the trailing year."""
    ingest_log_df = lake.ingest(
        _create_portal(lake, arguments), arguments.now, arguments.months_per_write
    )
    return {"months": ingest_log_df.orderBy("file_month")}


def _validate(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Rebuild the clean layer for the ingested months and write the quality report."""
    result = lake.validate(arguments.now, arguments.json_folder)
    return {
        "totals": compute_quality_totals(result.file_stats),
        "report": result.report_path,
    }


def _enrich(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Train, evaluate and save the agency classifier."""
    result = lake.enrich()
    return {"model": result.summary, "report": result.report_path}


def _serve(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Publish the requests and the latest model's predictions."""
    return vars(lake.serve())


def _monitor(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Check freshness, volume, quality and drift."""
    result = lake.monitor(arguments.now)
    return {"checks": result.items(), "report": result.report_path}


def _all(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Run the five stages in order."""
    months_df = lake.run_all(
        _create_portal(lake, arguments), arguments.now, arguments.months_per_write
    )
    return {"months": months_df.orderBy("file_month")}


def _tidy(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Compact the clean layer's small files and summarize its data directory."""
    return {"months": lake.tidy().orderBy("file_month")}


def _query(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Run SQL against requests, predictions and requests_enriched."""
    return lake.query(arguments.sql)


def _job(lake: Lake, arguments: argparse.Namespace) -> dict:
    """Run a built-in query or job on a directory of tables."""
    result_df = discover_queries()[arguments.name](lake.spark, arguments.tables)
    if arguments.output is None:
        return {arguments.name: result_df}
    result_df.write.parquet(arguments.output)
    return {"written": arguments.output}


def _create_portal(lake: Lake, arguments: argparse.Namespace) -> Portal:
    if arguments.endpoint:
        return WebPortal(
            lake.spark, arguments.endpoint, token=os.environ.get(TOKEN_ENV_VAR)
        )
    return TablePortal(
        lake.spark.read.schema(PORTAL_SCHEMA).parquet(arguments.portal_table)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="requestlake", description=__doc__)
    parser.add_argument("--lake", help="folder that holds all layers")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--rows", type=int, default=200, help="most rows to print of a result"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the city's local time (default: this machine's)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    command_parsers = {}
    for handler in (
        _sample,
        _ingest,
        _validate,
        _enrich,
        _serve,
        _monitor,
        _all,
        _tidy,
        _query,
        _job,
    ):
        command_parsers[handler] = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        command_parsers[handler].set_defaults(run=handler)
    for handler in (_sample, _ingest, _all):
        source_group = command_parsers[handler].add_mutually_exclusive_group(
            required=True
        )
        source_group.add_argument(
            "--endpoint", help=f"dataset URL; token from {TOKEN_ENV_VAR}"
        )
        source_group.add_argument("--portal-table", help="Parquet export of the portal")
    command_parsers[_sample].add_argument("--size", type=int, default=SAMPLE_SIZE)
    for handler in (_ingest, _all):
        command_parsers[handler].add_argument(
            "--months-per-write", type=int, help="default: web 1, table all"
        )
    command_parsers[_validate].add_argument(
        "--json-folder", help="validate these JSON array files"
    )
    command_parsers[_query].add_argument(
        "sql", nargs="?", help="default: the standard questions"
    )
    job_subparsers = command_parsers[_job].add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query in discover_queries().items():
        job_parser = job_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        job_parser.add_argument("tables", help="folder of Parquet tables")
        job_parser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
    return parser

"""Run a job from a settings file, or a query on a folder of tables."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import signal
import threading
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickwake.jobs.click_app import ClickApp
from clickwake.jobs.maintenance import run_copy, run_repair
from clickwake.jobs.replication import start_replication
from clickwake.jobs.settings import Settings, SettingsError
from clickwake.session import build_session
from clickwake.streaming.progress import await_all


def _await_termination(*queries: StreamingQuery) -> None:
    """Wait for the streaming queries to terminate, stopping them gracefully on Ctrl-C."""

    def stop_queries() -> None:
        for query in queries:
            query.stop()

    # The signal handler interrupts an in-flight JVM call, so further JVM calls must run on a separate thread.
    previous_handler = signal.signal(
        signal.SIGINT, lambda *_: threading.Thread(target=stop_queries).start()
    )
    try:
        await_all(*queries)
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def clicks(spark: SparkSession, settings: Settings) -> None:
    """store a click stream and count it per user"""
    _await_termination(*ClickApp(spark, settings).start())


def replicate(spark: SparkSession, settings: Settings) -> None:
    """follow a table's snapshot and log into a keyed copy, or print them"""
    _await_termination(start_replication(spark, settings))


def copy(spark: SparkSession, settings: Settings) -> None:
    """read a table once and upsert it into a keyed copy"""
    run_copy(spark, settings)


def repair(spark: SparkSession, settings: Settings) -> None:
    """make a keyed copy equal to its source"""
    run_repair(spark, settings).groupBy("op").count().show()


def _run_job(args: argparse.Namespace) -> None:
    settings = tomllib.loads(args.settings.read_text(encoding="utf-8"))
    args.job(
        build_session(f"clickwake {args.job.__name__}", settings.get("spark")), settings
    )


def _run_query(args: argparse.Namespace) -> None:
    result_df = args.name(build_session(f"clickwake {args.name.__name__}"), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _query_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        module_name, function_name = name.split(".")
        return pkgutil.resolve_name(f"clickwake.queries.{module_name}:{function_name}")
    except (ValueError, ImportError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"there is no query {name}; see docs/queries.md"
        ) from None


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickwake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (clicks, replicate, copy, repair):
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "settings", type=Path, help="a TOML file; see docs/settings.md"
        )
        subparser.set_defaults(run=_run_job, job=job)
    subparser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    subparser.add_argument(
        "name", type=_query_named, help="such as table_log.row_history"
    )
    subparser.add_argument("tables", help="the folder that holds the shop's tables")
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result; by default its first rows are shown",
    )
    subparser.set_defaults(run=_run_query)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickwake").setLevel(logging.INFO)
    try:
        args.run(args)
    except SettingsError as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()

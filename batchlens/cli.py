"""Command-line interface. See ``python -m batchlens --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from batchlens.catalog import QUERIES, QUERIES_BY_SUBJECT
from batchlens.plans.application import run_application
from batchlens.plans.batches.summary import AGGREGATES, write_summary_report
from batchlens.plans.database.ingest import load_folder_into_database
from batchlens.plans.database.reports import write_reports_from_database
from batchlens.plans.ingest.loader import IGNORED, load_folder
from batchlens.plans.ingest.screening import LOADED, QUARANTINED_FILES
from batchlens.plans.learning.outcomes import PROBE_FAULT_MODEL, YIELD_MODEL
from batchlens.plans.twins.differences import write_difference_charts
from batchlens.plans.twins.images import difference_chart_images
from batchlens.runtime import create_session
from batchlens.schemas import READING_FEED
from batchlens.sources.deliveries import (
    DEFAULT_UNIT_ID,
    watch_deliveries,
    write_deliveries,
)
from batchlens.sources.formats import SENSOR_FILE
from batchlens.sources.store import TableStore, read_table
from batchlens.streaming import alerts, files, live_summary, pairs, status, windows
from batchlens.streaming.runner import read_stream

STREAMING_JOBS = {
    "sensor_status": status.start_sensor_status,
    "batch_summary": live_summary.start_batch_summary,
    "sensor_difference": pairs.start_sensor_difference,
    "sliding_statistics": windows.start_sliding_statistics,
    "logging_sessions": windows.start_logging_sessions,
    "disagreement_alerts": alerts.start_disagreement_alerts,
}
MODELS = {model.name: model for model in (PROBE_FAULT_MODEL, YIELD_MODEL)}

_FOLDER_HELP = {
    "input": "the folder of delivered files",
    "tables": "the table location",
    "results": "the folder for reports, charts and models",
    "source": "the folder in which reading_feed.parquet/ grows",
    "output": "the folder to write to",
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.handler is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("batchlens").setLevel(logging.INFO)
    arguments.handler(create_session(dict(arguments.conf)), arguments)


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Load input files, then write the summary report and the chart series."""
    run_application(
        spark, arguments.input, arguments.tables, arguments.results, arguments.unit
    )


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load input files into the tables."""
    log_df = load_folder(
        spark, arguments.input, arguments.tables, unit_id=arguments.unit
    )
    log_df.groupBy("target", "status").count().orderBy("target", "status").show(
        truncate=False
    )


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Write the batch summary report."""
    write_summary_report(
        spark, arguments.tables, arguments.results, arguments.statistics
    )


def _load_database(spark: SparkSession, arguments: Arguments) -> None:
    """Load input files into a database and list the rejected files."""
    log_df = load_folder_into_database(
        spark, arguments.input, arguments.url, arguments.unit
    )
    _show_or_write(log_df.where(~log_df.status.isin(LOADED, IGNORED)), arguments.save)


def _report_database(spark: SparkSession, arguments: Arguments) -> None:
    """Write the summary reports and the chart series from database tables."""
    write_reports_from_database(
        spark, arguments.url, arguments.results, arguments.statistics
    )


def _charts(spark: SparkSession, arguments: Arguments) -> None:
    """Write each production batch's difference series."""
    write_difference_charts(spark, arguments.tables, arguments.results)


def _draw(spark: SparkSession, arguments: Arguments) -> None:
    """Render each production batch's difference chart as an image."""
    difference_chart_images(spark, arguments.tables, arguments.results)


def _list() -> None:
    """List the available queries."""
    for subject, queries in QUERIES_BY_SUBJECT.items():
        print(f"\n{subject}")
        for query in queries:
            print(f"  {query.__name__:30} {inspect.getdoc(query).splitlines()[0]}")


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a query by name."""
    query = QUERIES[arguments.name]
    _, _, *optional_params = inspect.signature(query).parameters.values()
    param_types = {
        p.name: str if p.default is None else type(p.default) for p in optional_params
    }
    if unknown := dict(arguments.set).keys() - param_types.keys():
        raise SystemExit(
            f"{arguments.name} takes {sorted(param_types)}, not {sorted(unknown)}"
        )
    options = {name: param_types[name](value) for name, value in arguments.set}
    _show_or_write(query(spark, arguments.tables, **options), arguments.save)


def _score(spark: SparkSession, arguments: Arguments) -> None:
    """Score all production batches with a saved model."""
    store = TableStore(spark, arguments.tables)
    _show_or_write(
        MODELS[arguments.name].score(store, arguments.results), arguments.save
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on the live feed, writing to and resuming from the output folder."""
    feed_df = read_stream(spark, arguments.source, READING_FEED)
    store = TableStore(spark, arguments.tables).writing_to(arguments.output)
    STREAMING_JOBS[arguments.name](feed_df, store, arguments.every).awaitTermination()


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest sensor files as they arrive; later exports overwrite earlier ones."""
    files_df = watch_deliveries(
        spark, arguments.input, SENSOR_FILE.pattern, arguments.unit
    )
    store = TableStore(spark, arguments.tables)
    files.start_file_ingest(files_df, store, arguments.every).awaitTermination()


def _export_quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Export quarantined files so they can be fixed and reloaded."""
    quarantined_df = read_table(spark, arguments.tables, QUARANTINED_FILES)
    write_deliveries(quarantined_df, arguments.output, manifest=False)


def _show_or_write(df: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output_dir)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "batchlens", description="Sensor analytics for batch plants."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    kv_opts = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for folder in folders:
            sub.add_argument(
                f"--{folder}", required=True, metavar="DIR", help=_FOLDER_HELP[folder]
            )
        sub.add_argument("--conf", help="a Spark setting", **kv_opts)
        return sub

    run = add_command("run", _run, "input", "tables", "results")
    load = add_command("load", _load, "input", "tables")
    watch = add_command("watch", _watch, "input", "tables")
    load_database = add_command("load-database", _load_database, "input")
    for sub in (run, load, watch, load_database):
        unit_help = "the unit of files whose path names none"
        sub.add_argument("--unit", type=int, default=DEFAULT_UNIT_ID, help=unit_help)
    report = add_command("report", _report, "tables", "results")
    report_database = add_command("report-database", _report_database, "results")
    for sub in (report, report_database):
        sub.add_argument("--statistics", nargs="+", choices=AGGREGATES, default=["avg"])
    for sub in (load_database, report_database):
        sub.add_argument("--url", required=True, help="the database's JDBC URL")
    add_command("charts", _charts, "tables", "results")
    add_command("draw", _draw, "tables", "results")
    add_command("list", _list)
    query = add_command("query", _query, "tables")
    query.add_argument("name", choices=QUERIES, metavar="QUERY")
    query.add_argument("--set", help="a parameter of the query", **kv_opts)
    score = add_command("score", _score, "tables", "results")
    score.add_argument("name", choices=MODELS)
    for sub in (query, score, load_database):
        sub.add_argument(
            "--save", metavar="DIR", help="write Parquet here instead of showing rows"
        )
    stream = add_command("stream", _stream, "source", "tables", "output")
    stream.add_argument("name", choices=STREAMING_JOBS)
    for sub in (watch, stream):
        sub.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    add_command("export-quarantine", _export_quarantine, "tables", "output")
    return parser

"""End-to-end pipeline that loads delivered files into tables and writes both reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from batchlens.plans.batches.summary import write_summary_report
from batchlens.plans.ingest.loader import load_folder
from batchlens.plans.twins.differences import write_difference_charts
from batchlens.sources.deliveries import DEFAULT_UNIT_ID
from batchlens.sources.results import read_report, with_chart_sizes

logger = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Subsequent stages are not run."""


def run_application(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    results_dir: str,
    unit_id: int = DEFAULT_UNIT_ID,
) -> None:
    """Load the files, then write the summary report, then the chart series.

    A rejected file is quarantined and doesn't fail its stage.
    """
    stages = {
        "load": lambda: load_folder(spark, input_dir, table_dir, unit_id=unit_id),
        "summary": lambda: write_summary_report(spark, table_dir, results_dir),
        "charts": lambda: write_difference_charts(spark, table_dir, results_dir),
    }
    for name, stage in stages.items():
        logger.info("starting stage %s", name)
        try:
            stage()
        except Exception as error:
            raise StageFailed(f"stage {name!r} failed") from error


def results_overview(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read the summary report and add the number of chart series rows written for each batch."""
    return with_chart_sizes(read_report(spark, results_dir), results_dir)

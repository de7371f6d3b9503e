"""Registry of queries that can be run by name. Each takes a SparkSession and a table location."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from batchlens.plans.batches import (
    clipping,
    golden,
    means,
    phases,
    refresh,
    repair,
    summary,
    timeline,
    warping,
)
from batchlens.plans.database import exchange, reports
from batchlens.plans.history import compression, context, resampling, sketches
from batchlens.plans.ingest import diagnostics, loader, merges
from batchlens.plans.learning import detector, estimates, outcomes, regimes
from batchlens.plans.quality import feed, series
from batchlens.plans.steps import joining, reading, selecting, writing
from batchlens.plans.twins import (
    alignment,
    calibration,
    change_points,
    differences,
    disagreement,
    fusion,
    images,
    trends,
)
from batchlens.streaming import alerts, files, live_summary, pairs, status, windows

Query = Callable[..., DataFrame]

QUERIES_BY_SUBJECT: dict[str, tuple[Query, ...]] = {
    "ingest": (
        diagnostics.offending_file_lines,
        diagnostics.duplicate_reading_keys,
        loader.ingest_batch_info,
        loader.ingest_batch_phases,
        loader.ingest_resume_after_stop,
        merges.salvage_sensor_files,
        merges.upsert_feed_readings,
        merges.upsert_batch_info,
    ),
    "batches": (
        clipping.sigma_clipped_means,
        golden.golden_batch_profile,
        golden.golden_batch_deviation,
        means.time_weighted_batch_means,
        means.product_unit_rollup,
        means.batch_control_chart,
        phases.phase_sensor_statistics,
        phases.cultivation_coverage,
        phases.limit_excursions,
        refresh.refresh_batch_summary,
        repair.repair_batch_timeline,
        summary.production_batch_ids,
        summary.batch_summary,
        summary.batch_sensor_aggregates,
        summary.batch_summary_report,
        summary.batches_missing_from_summary,
        timeline.batch_phase_assignment,
        timeline.batch_timeline_audit,
        timeline.unit_daily_utilization,
        warping.batch_warping_distance,
    ),
    "twins": (
        alignment.nearest_reading_difference,
        alignment.minute_alignment_comparison,
        alignment.sensor_lag_correlation,
        calibration.robust_pair_calibration,
        change_points.difference_change_points,
        differences.sensor_difference,
        differences.merged_sensor_difference,
        differences.named_batch_difference,
        differences.difference_chart_series,
        disagreement.batch_disagreement_ranking,
        disagreement.disagreement_episodes,
        disagreement.difference_drift_per_phase,
        fusion.fuse_twin_sensors,
        images.difference_chart_images,
        trends.rolling_difference,
        trends.difference_chart_downsample,
        trends.difference_drift_monitor,
    ),
    "database": (
        exchange.database_load,
        exchange.database_batch_windows,
        reports.database_to_reports,
    ),
    "quality": (
        feed.feed_delivery_report,
        series.logging_gaps,
        series.stuck_sensor_runs,
        series.reading_spikes,
    ),
    "history": (
        compression.compress_readings,
        context.readings_in_context,
        resampling.minute_wide_table,
        resampling.reading_rollups,
        resampling.minute_grid_interpolation,
        sketches.approx_sensor_quantiles,
        sketches.approx_difference_quantiles,
        sketches.approx_logged_minutes,
    ),
    "learning": (
        detector.cultivation_detector,
        estimates.soft_sensor_backfill,
        estimates.reading_forecast,
        outcomes.probe_fault_classifier,
        outcomes.batch_yield_regression,
        regimes.similar_batches,
        regimes.batch_clusters,
        regimes.batch_anomaly_scores,
    ),
    "streaming": (
        alerts.stream_disagreement_alerts,
        files.stream_ingest_sensor_files,
        live_summary.stream_batch_summary,
        pairs.stream_sensor_difference,
        status.stream_sensor_status,
        windows.stream_sliding_statistics,
        windows.stream_logging_sessions,
    ),
    "steps": (
        joining.join_batch_phase,
        joining.join_phase_readings,
        joining.avg_per_batch,
        joining.join_sensor_averages,
        joining.join_nearest_minute,
        joining.value_difference,
        joining.semi_join_production,
        joining.join_difference_series,
        joining.sort_by_date,
        reading.sensor_from_filename,
        reading.scan_sensor_tsv,
        reading.scan_batch_info,
        reading.scan_batch_phase,
        reading.normalize_missing,
        reading.coerce_types,
        reading.check_not_null,
        reading.check_batch_id_length,
        reading.check_unique_timestamp,
        reading.assign_row_ids,
        reading.union_sensor_files,
        selecting.project_rename,
        selecting.select_sensor,
        selecting.filter_phase,
        selecting.filter_named_batches,
        selecting.filter_test_batches,
        selecting.filter_batch_id,
        selecting.phase_duration,
        selecting.format_duration,
        selecting.shift_timestamp,
        selecting.truncate_minute,
        selecting.nearest_minute,
        writing.create_tables,
        writing.append_tables,
        writing.jdbc_sink,
        writing.jdbc_source,
        writing.csv_report_sink,
        writing.per_batch_sink,
    ),
}

QUERIES = {
    query.__name__: query
    for queries in QUERIES_BY_SUBJECT.values()
    for query in queries
}

"""Test that twin sensor fusion and timeline repair recover ground truth after fault injection."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import numpy as np

from batchlens.plans.batches.repair import propose_repairs, repair_batch_timeline
from batchlens.plans.twins.fusion import fuse_twin_sensors, fuse_twins
from batchlens.schemas import BATCH_INFO, BATCH_PHASE, READINGS
from tests.support import (
    to_pandas,
    assert_same_rows,
    parse_time,
    run_sql_definition,
    make_df,
    minute,
    rows_of,
)

STEPS = np.arange(900)
TRUE_VALUES = 33 + STEPS / 200


def between(first: int, last: int) -> np.ndarray:
    return (STEPS >= first) & (STEPS <= last)


def test_fusion_flags_faulty_sensor_and_uses_healthy_twin(spark):
    faults = {
        "spike": TRUE_VALUES + 5 * between(360, 360),
        "jumped": TRUE_VALUES + 1 * between(100, 800),
        "frozen": np.where(between(200, 500), TRUE_VALUES[200], TRUE_VALUES),
        "noisy": TRUE_VALUES
        + between(100, 200) * np.random.default_rng(5).normal(size=len(STEPS)),
        "out_of_range": TRUE_VALUES + np.maximum(STEPS - 860, 0) / 10,
        "undecided": TRUE_VALUES - STEPS / 600,
    }
    readings = [
        (unit, f"temp{twin}", minute(step), value)
        for unit, faulty_values in enumerate(faults.values())
        for twin, values in ((1 + unit % 2, faulty_values), (2 - unit % 2, TRUE_VALUES))
        for step, value in enumerate(values)
    ]
    phases = [
        (unit, unit, minute(0), minute(900), "cultivation")
        for unit in range(len(faults))
    ]
    fused_df = fuse_twins(
        make_df(spark, readings, READINGS.ddl), make_df(spark, phases, BATCH_PHASE.ddl)
    )
    by_unit = to_pandas(fused_df).sort_values("date").groupby("unit_id")

    for (unit, rows), (fault_type, faulty_values) in zip(
        by_unit, faults.items(), strict=True
    ):
        has_suspect = rows.suspect.notna().to_numpy()
        assert (
            Counter(rows.verdict[rows.verdict != "agree"]).most_common(1)[0][0]
            == fault_type
        )
        assert set(rows.suspect[has_suspect]) <= {f"temp{1 + unit % 2}"}
        assert np.allclose(
            rows.best_estimate,
            np.where(has_suspect, TRUE_VALUES, (TRUE_VALUES + faulty_values) / 2),
        )


def test_fusion_imputes_single_sensor_dropout(spark):
    readings = [
        (1, "ph2", minute(step), 0.0 if step == 5 else 7.0) for step in range(10)
    ]
    fused_df = fuse_twins(
        make_df(spark, readings, READINGS.ddl), make_df(spark, [], BATCH_PHASE.ddl)
    )
    expected = [("single", None, 7.0)] * 9 + [("lone_spike", "ph2", 7.0)]
    assert_same_rows(fused_df.select("verdict", "suspect", "best_estimate"), expected)


def test_each_logged_minute_has_one_estimate_between_twin_values(
    strained_spark, awkward_dir
):
    fused_df = fuse_twin_sensors(strained_spark, awkward_dir)
    in_range_expr = (
        "best_estimate BETWEEN least(value1, value2) AND greatest(value1, value2)"
    )
    valid_df = fused_df.where(f"{in_range_expr} OR verdict = 'lone_spike'")
    assert_same_rows(
        valid_df.select(fused_df.columns[:5]),
        run_sql_definition(awkward_dir, "twin_means"),
    )


def test_proposes_repairs_for_corrupted_timeline(spark):
    # A 180-minute batch starts every 200 minutes: 20 minutes of warm-up, then cultivation.
    readings = [
        (1, "temp1", minute(step), 37.0 if 20 <= step % 200 <= 180 else 22.0)
        for step in range(1381)
    ]
    batches, phases = {}, {}
    for i, start in enumerate(range(0, 1400, 200)):
        batches[2 * i] = (minute(start), minute(start + 180), f"KV{i}")
        batches[2 * i + 1] = (minute(start + 180), minute(start + 200), None)
        phases[2 * i] = (minute(start), minute(start + 20), "preparation")
        phases[2 * i + 1] = (minute(start + 20), minute(start + 180), "cultivation")
    del batches[13]

    def collect_proposals() -> list[tuple]:
        tables = [
            make_df(
                spark, [(row_id, 1, *row) for row_id, row in rows.items()], table.ddl
            )
            for rows, table in ((batches, BATCH_INFO), (phases, BATCH_PHASE))
        ]
        proposals_df = propose_repairs(make_df(spark, readings, READINGS.ddl), *tables)
        return rows_of(proposals_df.drop("unit_id", "start_date", "end_date"))

    assert collect_proposals() == []

    batches[0] = (minute(180), minute(0), "KV0")
    batches[2] = (None, minute(380), "KV1")
    batches[4] = (minute(400), minute(590), "KV2")
    batches[12] = (minute(1200), datetime(2099, 12, 31), "KV6")
    batches[20], batches[21] = batches[6], (None, None, "KV9")
    phases[1] = (minute(20), None, "cultivation")
    del batches[8], batches[11], phases[7]
    assert_same_rows(
        collect_proposals(),
        [
            ("batch_info", 0, "KV0", "reversed", minute(0), minute(180), "own_record"),
            (
                "batch_info",
                2,
                "KV1",
                "missing_start",
                minute(200),
                minute(380),
                "neighbour",
            ),
            ("batch_info", 4, "KV2", "overlap", minute(400), minute(580), "neighbour"),
            (
                "batch_info",
                12,
                "KV6",
                "open_end",
                minute(1200),
                minute(1380),
                "readings",
            ),
            ("batch_info", 20, "KV3", "duplicate", None, None, "own_record"),
            ("batch_info", 21, "KV9", "undated", None, None, "own_record"),
            ("batch_info", None, None, "lost", minute(801), minute(979), "readings"),
            ("batch_info", None, "NaN", "lost", minute(1181), minute(1199), "readings"),
            (
                "batch_phase",
                1,
                "cultivation",
                "open_end",
                minute(20),
                minute(180),
                "neighbour",
            ),
            (
                "batch_phase",
                None,
                "cultivation",
                "lost",
                minute(621),
                minute(780),
                "readings",
            ),
        ],
    )


def test_infers_batch_end_from_logging_end_and_start_from_logging_start(spark):
    readings = [
        (unit, "ph1", minute(m + 0.75), 7.0)
        for unit in (1, 2)
        for m in range(480, 1080)
    ]
    batches = [
        (1, 1, parse_time("08:00:40"), datetime(2099, 12, 31), "KV1"),
        (2, 2, None, parse_time("18:00:20"), "KV2"),
    ]
    proposals_df = propose_repairs(
        make_df(spark, readings, READINGS.ddl),
        make_df(spark, batches, BATCH_INFO.ddl),
        make_df(spark, [], BATCH_PHASE.ddl),
    )
    assert_same_rows(
        proposals_df.select("id", "finding", "proposed_start", "proposed_end"),
        [
            (1, "open_end", parse_time("08:00:40"), parse_time("18:00")),
            (2, "missing_start", parse_time("08:01"), parse_time("18:00:20")),
        ],
    )


def test_each_invalid_batch_row_gets_one_valid_proposal(strained_spark, awkward_dir):
    proposals = to_pandas(repair_batch_timeline(strained_spark, awkward_dir))
    audit = run_sql_definition(awkward_dir, "batch_timeline_audit").to_pandas()
    invalid_ids = audit.id[audit.finding.isin(["null_bound", "reversed", "duplicate"])]
    addressed_ids = proposals.id[proposals.table_name == "batch_info"].dropna()

    assert addressed_ids.is_unique and set(invalid_ids) <= set(addressed_ids)
    assert not (proposals.proposed_start > proposals.proposed_end).any()

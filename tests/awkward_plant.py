"""Generate a small plant dataset covering edge cases.

All data, including the corrupted files, is synthetic.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from batchlens.plant import SENSORS

# The time series cross midnight and span a DST gap, a year boundary, and the Unix epoch.
UNIT_STARTS = {
    1: datetime(2024, 3, 30, 22, 10),
    2: datetime(2023, 12, 31, 21, 0),
    -3: datetime(1969, 12, 31, 22, 30),
}
UNIT_WITHOUT_READINGS = 4
MINUTES = 540
BOM = "\N{BYTE ORDER MARK}"
PROBE_STATES = ["normal"] * 3 + ["silent", "stuck", "high", "low", "off"]

EDGE_CASE_BATCH_IDS = [
    *(None, "NaN", "TEST", "nan", "", " ", "007", "KV00000001"),
    *("a/b=c", 'K,"V\\', "Ø\n%41"),
]
EDGE_CASE_PHASE_NAMES = [None, "hold", "Cultivation", "cultivation ", "remark " * 50]
EDGE_CASE_TIMES = [
    "",
    "NA",
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
    "2024-01-01",
    " 2024-01-01 00:00:00",
    "2024-01-01 00:00:00Z",
    "2024-01-01 00:00:00.1234567",
    "0000-01-01 00:00:00",
    "2024-02-29T02:30:00.5",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59.999999",
]
EDGE_CASE_NUMBERS = [
    *("", "#N/A N/A", "-nan"),
    *("None", "1,5", "inf", "1d", " 1", "٣", "."),
    *("+.5", "5.", "1E-2", "1e999", "-0"),
]
EDGE_CASE_FILE_NAMES = [
    "400E_ph1.csv",
    "400E",
    "400E_PH1.csv.bak",
    "400E.v2_PH1",
    "400E_a/b:c_PH2.gz",
    "400E 100%_Temp1.",
    "400e_PH1.csv",
    "_400E_PH1.csv",
    "Batch_Info.csv",
    "..",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    readings = _generate_readings(rng)
    batches, phases = _generate_intervals(rng)
    tables = {
        "readings": readings,
        "batch_info": batches,
        "batch_phase": phases,
        "inbox_files": _files(rng, readings, batches, phases),
        "reading_feed": _generate_feed(rng, readings),
        "batch_labels": _generate_labels(rng, batches),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_readings(rng: Random) -> list[tuple]:
    values = {}
    for unit, start in UNIT_STARTS.items():
        for sensor in (*SENSORS, "flow1"):
            baseline, scale = (33.0, 1.0) if sensor.startswith("temp") else (6.5, 1 / 8)
            state, value = "normal", baseline
            for step in range(MINUTES if sensor in SENSORS else 40):
                if rng.random() < 0.04:
                    state = rng.choice(PROBE_STATES)
                if state == "silent" or rng.random() < 0.05:
                    continue
                offset = {"high": 9, "low": -6, "off": 0.5}.get(state, 0)
                for _ in range(rng.choice([1] * 8 + [2, 3])):
                    if state != "stuck":
                        value = baseline + scale * (offset + rng.randint(-40, 40) / 256)
                    second = rng.choice([0] * 6 + [2, 7.25, 29.999999, 30, 31, 59.5])
                    ts = start + timedelta(minutes=step, seconds=second)
                    edge_value = rng.choice(
                        [0.0] * 12 + [math.nan, math.inf, -math.inf]
                    )
                    values[unit, sensor, ts] = (
                        edge_value if rng.random() < 0.02 else value
                    )
            # Add a sparse tail whose consecutive readings span time slices, up to years apart.
            for step in range(1, 15):
                ts = start + timedelta(hours=10 + 5 * step**3)
                values[unit, sensor, ts] = 0.0 if step == 7 else baseline
    return [(*key, value) for key, value in values.items()]


def _generate_intervals(rng: Random) -> tuple[list[tuple], list[tuple]]:
    batches, phases = [], []
    edge_ids = iter(EDGE_CASE_BATCH_IDS * 9)
    for unit in (*UNIT_STARTS, UNIT_WITHOUT_READINGS):
        unit_start = start = UNIT_STARTS.get(unit, UNIT_STARTS[1])
        for index in range(11):
            end = start + timedelta(minutes=rng.randint(25, 70))
            batch_id = (
                next(edge_ids) if index % 3 == 1 else f"{rng.choice('KM')}V{index % 9}"
            )
            batches += _maybe_corrupt_interval(rng, (unit, start, end, batch_id))
            cultivation_start = start + timedelta(
                seconds=rng.choice([0, 300, 300.5, 330])
            )
            phase_name = rng.choice(["cultivation"] * 30 + EDGE_CASE_PHASE_NAMES)
            phases += _maybe_corrupt_interval(
                rng, (unit, start, cultivation_start, "preparation")
            )
            phases += _maybe_corrupt_interval(
                rng, (unit, cultivation_start, end, phase_name)
            )
            start = end + timedelta(minutes=rng.choice([0] * 6 + [-4, 9]))
        far_future = datetime(9999 if unit == 1 else 2099, 12, 30)
        batches.append((unit, start - timedelta(hours=1), far_future, "KVOPEN"))
        phases.append(
            (unit, unit_start + timedelta(minutes=20), far_future, "cultivation")
        )
    batches += [(1, None, None, "KVNONE"), (1, None, None, "KVNONE")]
    rng.shuffle(batches)
    rng.shuffle(phases)
    return tuple(
        [(3 * i + 1, *row) for i, row in enumerate(rows)] for rows in (batches, phases)
    )


def _maybe_corrupt_interval(rng: Random, row: tuple) -> list[tuple]:
    unit, start, end, label = row
    midpoint = start + (end - start) / 2
    variants = [
        [(start, end), (start, end)],
        [(None, end)],
        [(start, None)],
        [(end, start)],
        [(start, start)],
        [(start, midpoint), (midpoint, end)],
        [(start, end), (midpoint, midpoint + timedelta(minutes=3))],
        [(start, end + timedelta(minutes=12))],
    ]
    return [
        (unit, *bounds, label)
        for bounds in rng.choice([[(start, end)]] * 16 + variants)
    ]


def _generate_feed(rng: Random, readings: list[tuple]) -> list[tuple]:
    messages = []
    for unit, sensor, ts, value in readings:
        if unit == 2 and ts.hour != 23:
            continue
        ts += timedelta(seconds=rng.choice([0] * 9 + [11]))
        for _ in range(rng.choice([0] + [1] * 9 + [2, 3])):
            delay = rng.choice(
                [2] * 16 + [0, 900, 3600, 3600.000001, -0.000001, 200_000]
            )
            fields = [unit, sensor, ts, rng.choice([value] * 9 + [value + 1])]
            if rng.random() < 0.03:
                fields[rng.randrange(4)] = None
            messages.append((*fields, ts + timedelta(seconds=delay)))
    rng.shuffle(messages)
    rows = [(message_id, *message) for message_id, message in enumerate(messages)]
    return rows + rng.choices(rows, k=200)


def _generate_labels(rng: Random, batches: list[tuple]) -> list[tuple]:
    keys = [(unit, batch_id) for _, unit, _, _, batch_id in batches] + [
        (None, "KV1"),
        (1, "typo"),
    ]
    faults = [True, False, False, None]
    yields = [20.0, 31.5, 44.0, -3.0, None, math.nan, math.inf]
    return [
        (index, *key, rng.choice(faults), rng.choice(yields), index % 4 == 0)
        for index, key in enumerate(keys)
    ]


def _files(rng: Random, readings: list, batches: list, phases: list) -> list[tuple]:
    files = []
    for unit, start in UNIT_STARTS.items():
        for suffix in ("Temp1", "Temp2", "PH1", "PH2"):
            existing_times = [
                ts
                for u, sensor, ts, _ in readings
                if (u, sensor) == (unit, suffix.lower())
            ]
            for _ in range(12):
                offset = rng.randrange(100)
                times = [
                    start + timedelta(minutes=offset + i, seconds=4) for i in range(15)
                ]
                times += rng.choice(
                    [[]] * 10 + [times[:1], rng.sample(existing_times, 1)]
                )
                lines = [
                    [_format_timestamp(rng, ts), str(rng.randint(0, 99) / 4)]
                    for ts in times
                ]
                text = _generate_file_text(rng, ["timestamp", "value"], lines)
                files.append((unit, f"400E_{offset % 5}_{suffix}.csv", text))
        for name, label, rows in (
            ("info", "BatchID", batches),
            ("phase", "BatchPhase", phases),
        ):
            unit_rows = [
                row for row in rows if row[1] == unit and "\n" not in (row[4] or "")
            ]
            for _ in range(4):
                lines = [
                    [
                        _format_timestamp(rng, start),
                        _format_timestamp(rng, end),
                        text or "",
                    ]
                    for _, _, start, end, text in rng.sample(unit_rows, 9)
                ]
                lines += rng.choice([[]] * 4 + [[["", "", "😀" * n]] for n in (10, 11)])
                lines += rng.choice([[]] * 6 + [[["soon", "", "x" * 11]]])
                text = _generate_file_text(rng, ["StartDate", "EndDate", label], lines)
                files.append((unit, f"batch_{name}.csv", text))
    header = "timestamp\tvalue\n"
    time = "2020-01-01 00:00:00"
    texts = [f"{header}{cell}\t1\n" for cell in EDGE_CASE_TIMES]
    texts += [f"{header}{time}\t{cell}\n" for cell in EDGE_CASE_NUMBERS]
    texts += [
        "",
        "\n",
        BOM,
        header,
        "timestamp,value\n",
        f"\n{header}",
        "timestamp\tvalue\r",
    ]
    texts += [
        f"{header}{time}",
        f"{header}\t\n",
        f"{header}{time}\t1\r",
        f'{header}{time}\t"1"',
    ]
    files += [(100 + i, "400E_PH1.csv", text) for i, text in enumerate(texts)]
    files += [(99, name, f"{header}{time}\t1\n") for name in EDGE_CASE_FILE_NAMES]
    files += [
        (99, "batch_info.csv", ""),
        (99, "batch_phase.csv", "StartDate\tEndDate\tbatchphase"),
    ]
    rng.shuffle(files)
    arrival_times = [datetime(2025, 1, 1) + timedelta(hours=hour) for hour in range(20)]
    return [
        (file_id, unit, unit, name, rng.choice(arrival_times), text)
        for file_id, (unit, name, text) in enumerate(files)
    ]


def _format_timestamp(rng: Random, ts: datetime | None) -> str:
    if ts is None:
        return rng.choice(["", "NULL"])
    return ts.isoformat(rng.choice(" T"), rng.choice(["auto", "microseconds"]))


def _generate_file_text(rng: Random, header: list[str], lines: list[list[str]]) -> str:
    column_order = rng.sample(range(len(header)), len(header))
    rows = [[row[index] for index in column_order] for row in (header, *lines)]
    if rng.random() < 0.3:
        rows = [
            ["", *rows[0], header[0]],
            *(['a "note', *row, "x", "more"] for row in rows[1:]),
        ]
    if rng.random() < 0.3:
        rows.insert(2, [])
    line_end = rng.choice(["\n", "\r\n"])
    text = line_end.join("\t".join(row) for row in rows)
    return rng.choice(["", BOM]) + text + rng.choice(["", line_end])

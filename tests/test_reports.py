"""Test the summary and twin difference reports on a timeline with hand-computed results."""

from __future__ import annotations

import csv
import math
from xml.etree import ElementTree

import pytest
from batchlens.plans.twins.images import difference_chart_images
from batchlens.plant import SENSORS
from tests.support import parse_time, rows_of, write_tables

BATCHES = [
    ("00:00", "01:00", "A"),
    ("01:00", "02:00", None),
    ("02:00", "03:00", "TEST_1"),
    ("04:00", "05:00", "no_ph2"),
    ("06:00", "07:00", "two_sizes"),
    ("08:00", "09:00", "before"),
    ("09:00", "10:00", "after"),
    ("11:00", "12:00", "NaN"),
    ("13:00", "14:00", "halves"),
    ("15:00", "16:00", "<blank>"),
]
CULTIVATIONS = [
    ("00:10", "00:20"),
    ("01:10", "01:20"),
    ("02:10", "02:20"),
    ("04:10", "04:20"),
    ("06:10", "06:20"),
    ("06:30", "06:50"),
    ("09:00", "10:30"),
    ("11:10", "11:20"),
    ("13:10", "13:20"),
    ("13:30", "13:40"),
    ("15:10", "15:20"),
]
SINGLE_READINGS = {
    "temp1": {
        "00:09:59": 10,
        "00:10:30": 20,
        "00:11:29": 22,
        "00:20:00": 30,
        "04:15:29": 1,
    },
    "temp2": {
        "00:10:00": 11,
        "00:11:00": 25,
        "00:20:00": 33,
        "00:20:01": 99,
        "04:15:31": 1,
    },
    "ph1": {"00:10:00": 6, "00:11:00": 7, "04:15:00": 1, "15:16:00": math.nan},
    "ph2": {"00:10:05": 6.5, "00:10:45": 7.25, "00:11:15": 8.75},
}
ALL_SENSOR_READINGS = {
    **{"01:15": 1, "02:15": 1, "06:15": 1, "06:40": 2, "10:15": 5},
    **{"11:15": 1, "13:15": 2, "13:35": 4, "15:15": 8},
}


@pytest.fixture(scope="module")
def plant(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("plant"),
        batch_info=[
            (i, 1, parse_time(start), parse_time(end), name)
            for i, (start, end, name) in enumerate(BATCHES)
        ],
        batch_phase=[
            (i, 1, parse_time(start), parse_time(end), "cultivation")
            for i, (start, end) in enumerate(CULTIVATIONS)
        ]
        + [(99, 1, parse_time("00:00"), parse_time("00:10"), "preparation")],
        readings=[
            (1, sensor, parse_time(time_str), float(value))
            for sensor in SENSORS
            for time_str, value in {
                **SINGLE_READINGS[sensor],
                **ALL_SENSOR_READINGS,
            }.items()
        ],
    )


def test_images_are_well_formed_and_scale_the_series(spark, plant, tmp_path):
    manifest = rows_of(difference_chart_images(spark, plant, str(tmp_path)))
    images = {
        name: ElementTree.parse(tmp_path / "images" / path)
        for _, name, path in manifest
    }

    assert len(images) == 7 and not images["no_ph2"].findall(".//{*}polyline")
    labels = {label.text for label in images["no_ph2"].iterfind(".//{*}text")}
    assert {"Time", "Difference in pH", "Difference in °C"} <= labels
    assert images["<blank>"].find("{*}text").text.endswith("batch <blank>")
    _, temperature_line = images["A"].iterfind(".//{*}polyline")
    # The differences are 1, 3 and 5, plotted on a y-axis from 0 (bottom) to 5 (top).
    assert set(temperature_line.get("points").split()) == {"0,256", "575,128", "575,0"}

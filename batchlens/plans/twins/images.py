"""Render each production batch's difference chart as an SVG image in Spark.

Each series is first downsampled to four points per pixel column (M4), which preserves the rendered
line. This bounds the image size, even for a phase that was never closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    greatest,
    least,
    lit,
    regexp_replace,
    rint,
    sort_array,
    struct,
    try_divide,
)

from batchlens.functions.columns import is_finite
from batchlens.operators.cultivation import filter_production_batches
from batchlens.operators.downsampling import downsample_m4
from batchlens.plans.twins.differences import CHART_PANELS, production_chart_series
from batchlens.runtime import materialize, output_folder
from batchlens.schemas import BATCH_INFO, BATCH_KEY
from batchlens.sources.folders import with_file_writes
from batchlens.sources.results import chart_name
from batchlens.sources.store import TableStore

IMAGES_PATH = "images"

WIDTH, HEIGHT = 1300, 900
_PLOT_WIDTH, _PLOT_HEIGHT = 1150, 320
_LEFT_MARGIN = 100
_TOP_MARGIN = 100
_PANEL_PITCH = 410

_IMAGE_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" width="{WIDTH}" height="{HEIGHT}" \
font-family="sans-serif" font-size="14">
<rect width="{WIDTH}" height="{HEIGHT}" fill="white"/>
<text x="{_LEFT_MARGIN}" y="45" font-size="22">Twin sensors of unit %d in batch %s</text>
%s%s</svg>
"""
_FRAME_TEMPLATE = f"""<g transform="translate({_LEFT_MARGIN} {{top}})">
<text y="-12" font-weight="bold">{{series}}</text>
<rect width="{_PLOT_WIDTH}" height="{_PLOT_HEIGHT}" fill="none" stroke="lightgray"/>
<text x="{_PLOT_WIDTH // 2}" y="{_PLOT_HEIGHT + 40}" text-anchor="middle">Time</text>
<text transform="translate(-70 {_PLOT_HEIGHT // 2}) rotate(-90)" \
text-anchor="middle">{{title}}</text>
</g>
"""
_CURVE_TEMPLATE = f"""<g transform="translate({_LEFT_MARGIN} %d)">
<path d="M0 %dH{_PLOT_WIDTH}" stroke="gray"/>
<text x="-8" y="10" text-anchor="end">%.3g</text>
<text x="-8" y="{_PLOT_HEIGHT}" text-anchor="end">%.3g</text>
<text y="{_PLOT_HEIGHT + 22}">%s</text>
<text x="{_PLOT_WIDTH}" y="{_PLOT_HEIGHT + 22}" text-anchor="end">%s</text>
<polyline points="%s" fill="none" stroke="steelblue" stroke-width="2" stroke-linejoin="round"/>
</g>
"""
_AXIS_TITLES = {"ph": "Difference in pH", "temp": "Difference in °C"}


def draw_charts(batches: DataFrame, series: DataFrame) -> DataFrame:
    """Return one row per batch with the image ``path`` and ``svg`` markup.

    Each panel's y-axis includes zero, marked by a grey line. Panels with no finite values are empty.
    """
    panel_key = [*BATCH_KEY, "panel"]
    panel_window = Window.partitionBy(*panel_key)
    y_bounds = {
        "top": greatest(F.max("max_value").over(panel_window), lit(0.0)),
        "bottom": least(F.min("min_value").over(panel_window), lit(0.0)),
    }
    m4_points = [
        concat_ws(",", "pixel", _to_pixel_y(col(f"{stat}_value")))
        for stat in ("first", "min", "max", "last")
    ]
    curve = format_string(
        _CURVE_TEMPLATE,
        _TOP_MARGIN + (col("panel") - 1) * _PANEL_PITCH,
        _to_pixel_y(lit(0.0)),
        "top",
        "bottom",
        F.min("first_date").cast("string"),
        F.max("last_date").cast("string"),
        _concat_in_order("pixel", concat_ws(" ", *m4_points), " "),
    )
    curves = (
        downsample_m4(series.where(is_finite("value")), panel_key, "value", _PLOT_WIDTH)
        .repartition(*BATCH_KEY)
        .withColumns(y_bounds)
        .groupBy(*panel_key, *y_bounds)
        .agg(curve.alias("curve"))
        .groupBy(*BATCH_KEY)
        .agg(_concat_in_order("panel", col("curve"), "").alias("curves"))
    )
    frames = "".join(
        _FRAME_TEMPLATE.format(
            top=_TOP_MARGIN + index * _PANEL_PITCH,
            series=label,
            title=_AXIS_TITLES[sensor_type],
        )
        for index, (sensor_type, label) in enumerate(CHART_PANELS)
    )
    image = format_string(
        _IMAGE_TEMPLATE,
        "unit_id",
        _escape_xml("batch_id"),
        lit(frames),
        coalesce("curves", lit("")),
    )
    path = format_string("unit_id=%d/%s.svg", "unit_id", chart_name())
    charts = batches.select(BATCH_KEY).distinct().join(curves, BATCH_KEY, "left")
    return charts.select(*BATCH_KEY, path.alias("path"), image.alias("svg"))


def _to_pixel_y(value: Column) -> Column:
    fraction = try_divide(col("top") - value, col("top") - col("bottom"))
    return rint(coalesce(fraction, lit(0.5)) * _PLOT_HEIGHT).try_cast("int")


def _concat_in_order(order_by: str, text: Column, separator: str) -> Column:
    parts = sort_array(collect_list(struct(order_by, text.alias("text"))))
    return array_join(parts.text, separator)


def _escape_xml(column: str) -> Column:
    text = regexp_replace(column, r"\p{Cntrl}", " ")
    return regexp_replace(regexp_replace(text, "&", "&amp;"), "<", "&lt;")


def difference_chart_images(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a chart for each production batch under ``images/`` and return the file listing."""
    store = TableStore(spark, table_dir)
    charts = draw_charts(
        filter_production_batches(store.read(BATCH_INFO)),
        production_chart_series(store),
    )
    images_dir = f"{output_folder(spark, output_dir)}/{IMAGES_PATH}"
    return materialize(with_file_writes(charts, images_dir, "svg").drop("svg"))

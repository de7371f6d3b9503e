"""Supervised models of batch outcomes: probe faults and yield.

Both train on the labels that aren't held out. Features use only a label's batch key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    lit,
    percentile_approx,
    signum,
    when,
)

from batchlens.functions.clock import MINUTE, period_index, add_seconds
from batchlens.functions.columns import correlation, finite_or_null
from batchlens.functions.naming import (
    lookup_by_sensor_type,
    extract_product_code,
    get_sensor_type,
)
from batchlens.operators.cultivation import (
    owned_readings,
    filter_phases_by_name,
    get_production_readings,
)
from batchlens.operators.ordered import IS_OWN_SLICE, slice_window, slice_with_overlap
from batchlens.operators.twins import minute_differences
from batchlens.plans.learning.forests import Forest, load_latest_model
from batchlens.plant import SENSOR_TYPES, TWIN_TOLERANCE
from batchlens.runtime import materialize, output_folder
from batchlens.schemas import (
    BATCH_INFO,
    BATCH_KEY,
    BATCH_LABELS,
    BATCH_PHASE,
    BATCH_SENSOR_KEY,
    READINGS,
)
from batchlens.sources.store import TableStore

_BATCH_TYPE_KEY = [*BATCH_KEY, "sensor_type"]
_FAULT_FEATURES = ("offset", "wander", "trend", "jitter", "frozen", "lag")
_YIELD_FEATURES = ("level", "high", "swing", "core_swing", "size")


def fault_features(owned: DataFrame) -> DataFrame:
    """Compute per-batch features for probe drift, step changes, noise, stuck values and lag.

    Magnitudes are normalised by the twin tolerance, so the maximum can be taken over sensor types.
    """
    window = slice_window(_BATCH_TYPE_KEY, "date")
    is_consecutive = lag("date").over(window) == add_seconds("date", -MINUTE)
    steps = {
        step_col: when(is_consecutive, col(value_col) - lag(value_col).over(window))
        for step_col, value_col in (("step1", "value1"), ("step2", "value2"))
    }
    step1 = col("step1")
    step2 = col("step2")
    tolerance = lookup_by_sensor_type(TWIN_TOLERANCE)
    difference = col("difference") / tolerance
    quantiles = percentile_approx(difference, [0.1, 0.5, 0.9])
    features_by_type = (
        slice_with_overlap(
            minute_differences(owned, by=BATCH_KEY), "date", before=MINUTE
        )
        .withColumns(steps)
        .where(IS_OWN_SLICE)
        .groupBy(*_BATCH_TYPE_KEY)
        .agg(
            F.abs(quantiles[1]).alias("offset"),
            (quantiles[2] - quantiles[0]).alias("wander"),
            F.abs(correlation(difference, period_index("date", MINUTE))).alias("trend"),
            percentile_approx(F.abs(step2 - step1) / tolerance, 0.8).alias("jitter"),
            F.abs(avg((step1 == 0).cast("int") - (step2 == 0).cast("int"))).alias(
                "frozen"
            ),
            F.abs(correlation(signum(difference), signum(step1 + step2))).alias("lag"),
        )
    )
    max_aggs = [F.max(name).alias(f"worst_{name}") for name in _FAULT_FEATURES]
    return features_by_type.groupBy(*BATCH_KEY).agg(
        *_avg_by_sensor_type(_FAULT_FEATURES), *max_aggs
    )


def yield_features(owned: DataFrame) -> DataFrame:
    """Compute the level and spread of temperature and pH per batch; growth lowers the pH."""
    quantiles = percentile_approx("value", [0.05, 0.25, 0.5, 0.75, 0.95])
    sensor_stats = owned.groupBy(*BATCH_SENSOR_KEY).agg(
        get_sensor_type().alias("sensor_type"),
        quantiles[2].alias("level"),
        quantiles[4].alias("high"),
        (quantiles[4] - quantiles[0]).alias("swing"),
        (quantiles[3] - quantiles[1]).alias("core_swing"),
        count("*").alias("size"),
    )
    return sensor_stats.groupBy(*BATCH_KEY).agg(*_avg_by_sensor_type(_YIELD_FEATURES))


def _avg_by_sensor_type(feature_names: Sequence[str]) -> list[Column]:
    return [
        avg(when(col("sensor_type") == kind, col(name))).alias(f"{kind}_{name}")
        for kind in SENSOR_TYPES
        for name in feature_names
    ]


@dataclass(frozen=True)
class BatchModel:
    """A random forest with its feature extraction function and target column."""

    name: str
    target: str
    describe: Callable[[DataFrame], DataFrame]
    forest: Forest

    def train(self, store: TableStore, output_dir: str) -> DataFrame:
        """Fit the model, save it under ``models/``, and return all labels with a ``prediction``."""
        labels = store.read(BATCH_LABELS)
        batches = store.read(BATCH_INFO).join(labels, BATCH_KEY, "left_semi")
        batch_readings = owned_readings(
            store.read(READINGS),
            batches,
            filter_phases_by_name(store.read(BATCH_PHASE)),
        )
        examples = materialize(
            labels.join(self.describe(batch_readings), BATCH_KEY, "left").withColumn(
                "product", extract_product_code()
            )
        )
        train_df = (
            examples.where(~col("held_out"))
            .withColumn("label", finite_or_null(col(self.target).cast("double")))
            .withColumn("weight", lit(1.0))
            .dropna(subset="label")
        )
        model_dir = self._path(output_dir)
        return self.forest.train_and_predict(
            train_df, examples, ["label_id"], model_dir
        )

    def score(self, store: TableStore, output_dir: str) -> DataFrame:
        """Apply the saved model to all production batches with readings, labelled or not."""
        features = self.describe(get_production_readings(store)).withColumn(
            "product", extract_product_code()
        )
        model = load_latest_model(store.spark, self._path(output_dir))
        return self.forest.predict(model, features).select(*BATCH_KEY, "prediction")

    def _path(self, output_dir: str) -> str:
        return f"{output_dir}/models/{self.name}"


PROBE_FAULT_MODEL = BatchModel(
    "probe_fault",
    "probe_fault",
    fault_features,
    Forest(
        [
            f"{kind}_{name}"
            for kind in (*SENSOR_TYPES, "worst")
            for name in _FAULT_FEATURES
        ]
    ),
)
YIELD_MODEL = BatchModel(
    "batch_yield",
    "yield_g_l",
    yield_features,
    Forest(
        [f"{kind}_{name}" for kind in SENSOR_TYPES for name in _YIELD_FEATURES],
        ["product"],
    ),
)


def probe_fault_classifier(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that detects probe faults by comparing twin sensors.

    Returns a probability for every label, so the model can be evaluated on the holdout set.
    """
    scored = PROBE_FAULT_MODEL.train(
        TableStore(spark, table_dir), output_folder(spark, output_dir)
    )
    return scored.select(
        "label_id",
        "held_out",
        col("prediction").alias("fault_probability"),
        (col("prediction") >= 0.5).alias("predicted_fault"),
    )


def batch_yield_regression(
    spark: SparkSession, table_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that predicts a batch's yield before the laboratory reports it.

    Returns a prediction for every label. For batches without readings, only the product is used.
    """
    scored = YIELD_MODEL.train(
        TableStore(spark, table_dir), output_folder(spark, output_dir)
    )
    predicted_yield = greatest("prediction", lit(0.0)).alias("predicted_yield")
    return scored.select("label_id", "held_out", predicted_yield)

"""Batch means after sigma clipping, which iteratively drops outliers until none remain."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    least,
    lit,
    pandas_udf,
    stddev_pop,
)

from batchlens.functions.columns import has_multiple_values
from batchlens.operators.cultivation import get_production_readings
from batchlens.operators.groups import split_large_groups
from batchlens.runtime import broadcast_if_small, materialize
from batchlens.schemas import BATCH_SENSOR_KEY
from batchlens.sources.store import TableStore

CLIP_SIGMAS = 3.0

# Keep values exactly on the threshold despite floating-point rounding error.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-10

_RESULT_TYPES = {
    "kept_count": "bigint",
    "dropped_count": "bigint",
    "clipped_mean": "double",
    "rounds": "int",
}


def clipped_means(
    df: DataFrame, keys: Sequence[str], sigmas: float = CLIP_SIGMAS
) -> DataFrame:
    """Compute each group's mean after clipping at ``sigmas`` standard deviations.

    Small groups converge within a single task. Large ones take one distributed pass per iteration.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation can drop every value")
    threshold = sigmas * _ROUNDING_TOLERANCE_FACTOR
    small_df, large_df = split_large_groups(df.select(*keys, "value"), keys)
    result_df = _clip_small_groups(small_df, keys, threshold)
    return (
        result_df
        if large_df is None
        else result_df.union(_clip_large_groups(large_df, keys, threshold))
    )


def _sigma_clip(values: np.ndarray, threshold: float) -> tuple[int, int, float, int]:
    inliers, iterations = values, 0
    while (
        not (
            mask := np.abs(inliers - inliers.mean()) <= threshold * inliers.std()
        ).all()
        and mask.any()
    ):
        inliers = inliers[mask]
        iterations = iterations + 1
    return len(inliers), len(values) - len(inliers), inliers.mean(), iterations


def _clip_small_groups(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    @pandas_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()))
    def clip(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, threshold) for values in groups],
            columns=list(_RESULT_TYPES),
        )

    grouped_df = df.groupBy(*keys).agg(collect_list("value").alias("values"))
    return grouped_df.withColumn("result", clip("values")).select(*keys, "result.*")


def _clip_large_groups(
    df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Clip in distributed passes. Inliers form a range, so only its bounds are carried forward."""
    mean = avg("value")
    margin = threshold * stddev_pop("value")
    has_outliers = (F.min("value") < mean - margin) | (F.max("value") > mean + margin)
    inliers_df = df.withColumns({"low": lit(float("-inf")), "high": lit(float("inf"))})
    converged_dfs = []
    for iteration in count():
        stats_df = materialize(
            inliers_df.groupBy(*keys).agg(
                F.count("*").alias("kept_count"),
                (F.max("group_size") - F.count("*")).alias("dropped_count"),
                mean.alias("clipped_mean"),
                lit(iteration).alias("rounds"),
                greatest(F.max("low"), mean - margin).alias("low"),
                least(F.min("high"), mean + margin).alias("high"),
                (has_multiple_values("value") & has_outliers).alias("drops_some"),
            )
        )
        converged_dfs.append(
            stats_df.where(~col("drops_some")).select(*keys, *_RESULT_TYPES)
        )
        bounds_df = stats_df.where("drops_some").select(*keys, "low", "high")
        if bounds_df.isEmpty():
            break
        inliers_df = df.join(broadcast_if_small(bounds_df), list(keys))
        inliers_df = inliers_df.where(col("value").between(col("low"), col("high")))
    return reduce(DataFrame.union, converged_dfs)


def sigma_clipped_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute cultivation means that are robust to spikes and dropouts.

    Per batch and sensor, values more than three standard deviations from the mean are dropped until
    none remain. ``rounds`` is the number of iterations that dropped at least one value.
    """
    return clipped_means(
        get_production_readings(TableStore(spark, table_dir)), BATCH_SENSOR_KEY
    )

"""Train, save and apply the random forests used by the supervised jobs.

A regressor is also used for binary targets: the mean of 0/1 labels is a probability, and it
handles training sets that contain only one class.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, rint, zeroifnull

from batchlens.functions.columns import finite_or_null
from batchlens.runtime import materialize
from batchlens.sources.folders import Folder

_TRAINING_ROWS_PER_TASK = 25_000
_MAX_TRAINING_TASKS = 20_000
_FEATURE_DECIMALS = 6


@dataclass(frozen=True)
class Forest:
    """Feature columns and hyperparameters. ``prior`` is predicted if there is no training data."""

    numbers: Sequence[str]
    categories: Sequence[str] = ()
    prior: float = 0.0
    trees: int = 50
    depth: int = 6
    min_leaf_rows: int = 3

    def train_and_predict(
        self,
        train_df: DataFrame,
        df: DataFrame,
        key_cols: Sequence[str],
        model_dir: str,
    ) -> DataFrame:
        """Fit, save a new model version in ``model_dir``, and add ``prediction`` to ``df``."""
        model = self.train(train_df, key_cols)
        if model is None:
            return df.withColumn("prediction", lit(self.prior))
        save_model(df.sparkSession, model, model_dir)
        return self.predict(model, df)

    def train(
        self, train_df: DataFrame, key_cols: Sequence[str]
    ) -> PipelineModel | None:
        """Fit a model using the ``label`` and ``weight`` columns, or return None for empty input.

        Bagging depends on row order, so rows are first repartitioned and sorted by ``key_cols``.
        This makes training deterministic regardless of the input partitioning.
        """
        row_count = train_df.count()
        if row_count == 0:
            return None
        num_partitions = min(
            math.ceil(row_count / _TRAINING_ROWS_PER_TASK), _MAX_TRAINING_TASKS
        )
        sorted_df = (
            self._with_inputs(train_df)
            .repartition(num_partitions, *key_cols)
            .sortWithinPartitions(*key_cols)
        )
        input_cols = [f"_{name}" for name in (*self.numbers, *self.categories)]
        return self._pipeline().fit(
            materialize(sorted_df.select(*input_cols, "label", "weight"))
        )

    def predict(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        return model.transform(self._with_inputs(df)).select(*df.columns, "prediction")

    def _with_inputs(self, df: DataFrame) -> DataFrame:
        """Add model inputs, zero-filling missing numbers and rounding off summation-order noise."""
        numeric = {
            f"_{name}": zeroifnull(
                finite_or_null(rint(col(name) * 10**_FEATURE_DECIMALS))
            )
            for name in self.numbers
        }
        categorical = {
            f"_{name}": concat_ws("=", lit(name), name) for name in self.categories
        }
        return df.withColumns({**numeric, **categorical})

    def _pipeline(self) -> Pipeline:
        stages = []
        input_cols = [f"_{name}" for name in self.numbers]
        for name in self.categories:
            index = f"_{name}_index"
            one_hot = f"_{name}_flags"
            stages.append(
                StringIndexer(
                    inputCol=f"_{name}", outputCol=index, handleInvalid="keep"
                )
            )
            stages.append(OneHotEncoder(inputCol=index, outputCol=one_hot))
            input_cols.append(one_hot)
        forest = RandomForestRegressor(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            seed=1,
        )
        return Pipeline(
            stages=[
                *stages,
                VectorAssembler(inputCols=input_cols, outputCol="features"),
                forest,
            ]
        )


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save the model to a staging path, then atomically publish it as the next version."""
    folder = Folder(spark, model_dir)
    staging_path = f"staging/{uuid.uuid4().hex}"
    model.save(f"{folder.location}/{staging_path}")
    folder.rename(staging_path, f"version={folder.count('version=*') + 1}")


def load_latest_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    folder = Folder(spark, model_dir)
    if not (latest_version := folder.count("version=*")):
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return PipelineModel.load(f"{folder.location}/version={latest_version}")

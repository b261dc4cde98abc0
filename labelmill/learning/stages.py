"""Spark ML stages for the hinge-loss classifier, supporting ``Pipeline``, ``CrossValidator`` and ML persistence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import ArrayType

from labelmill.learning.hinge import HingeSettings, OneVsOneModel, as_matrix, fit_hinge
from labelmill.session import create_local_df


class _KernelParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasTol):
    cost = Param(
        Params._dummy(),
        "cost",
        "the weight C of the summed hinge loss",
        TypeConverters.toFloat,
    )
    gamma = Param(
        Params._dummy(),
        "gamma",
        "the kernel is exp(-gamma * squared distance)",
        TypeConverters.toFloat,
    )
    landmarks = Param(
        Params._dummy(),
        "landmarks",
        "the most points that span the kernel",
        TypeConverters.toInt,
    )
    landmarkPool = Param(
        Params._dummy(),
        "landmarkPool",
        "the rows to pick landmarks among",
        TypeConverters.toInt,
    )
    sampleRows = Param(
        Params._dummy(),
        "sampleRows",
        "the most rows of a label in one task",
        TypeConverters.toInt,
    )

    def __init__(self) -> None:
        super().__init__()
        defaults = HingeSettings()
        self._setDefault(
            cost=defaults.cost,
            gamma=defaults.gamma,
            maxIter=defaults.max_steps,
            tol=defaults.tolerance,
        )
        self._setDefault(
            landmarks=defaults.landmarks,
            landmarkPool=defaults.landmark_pool,
            sampleRows=defaults.sample_rows,
        )

    def _points(self, df: DataFrame) -> Column:
        features_col = self.getFeaturesCol()
        is_array = isinstance(df.schema[features_col].dataType, ArrayType)
        return (
            F.col(features_col).cast("array<double>")
            if is_array
            else vector_to_array(F.col(features_col))
        )


class KernelSVC(Estimator, _KernelParams, DefaultParamsReadable, DefaultParamsWritable):
    """One-vs-one support vector classifier with a Gaussian (RBF) kernel.

    Parameters are keyword-only. Features must be vectors or arrays without nulls. Labels can be strings or numbers,
    and predictions have the same type, so no ``StringIndexer`` is needed.
    """

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> KernelSVCModel:
        params = (
            self.cost,
            self.gamma,
            self.landmarks,
            self.landmarkPool,
            self.sampleRows,
            self.maxIter,
            self.tol,
        )
        if invalid_params := [
            param.name for param in params if self.getOrDefault(param) <= 0
        ]:
            raise ValueError(f"{' and '.join(invalid_params)} must be positive")
        train_df = dataset.select(
            F.col(self.getLabelCol()).alias("label"),
            self._points(dataset).alias("point"),
        )
        ovo_model = fit_hinge(train_df, HingeSettings(*map(self.getOrDefault, params)))
        return self._copyValues(
            KernelSVCModel(ovo_model, to_arrow_type(train_df.schema["label"].dataType))
        )


class KernelSVCModel(
    Model, _KernelParams, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted ``KernelSVC`` for batch and streaming DataFrames. Predicts null if fitted on an empty dataset."""

    def __init__(
        self,
        machines: OneVsOneModel | None = None,
        label_type: pa.DataType | None = None,
    ):
        super().__init__()
        self.machines = machines
        self.label_type = label_type

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ovo_model = self.machines
        labels = pa.array(self.machines.labels, self.label_type)

        @F.arrow_udf(from_arrow_type(labels.type))
        def predict(points: pa.Array) -> pa.Array:
            if not len(labels):
                return pa.nulls(len(points), labels.type)
            return labels.take(ovo_model.winners(as_matrix(points)))

        return dataset.withColumn(
            self.getPredictionCol(), predict(self._points(dataset))
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class Accuracy(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluator for the fraction of correct predictions. Unlike Spark's evaluators, it supports string labels."""

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float | None:
        is_correct = F.col(self.getLabelCol()) == F.col(self.getPredictionCol())
        return dataset.agg(F.try_divide(F.count_if(is_correct), F.count("*"))).first()[
            0
        ]


class _ModelWriter(DefaultParamsWriter):
    """Writes params to ``metadata`` and the fitted model to ``data`` as Parquet, like Spark's built-in models."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        ovo_model = self.instance.machines
        label_type = from_arrow_type(self.instance.label_type).simpleString()
        row = (
            ovo_model.labels,
            ovo_model.gamma,
            list(ovo_model.landmarks),
            list(ovo_model.coefficients),
        )
        matrix_type = "array<array<double>>"
        schema = f"labels array<{label_type}>, gamma double, landmarks {matrix_type}, coefficients {matrix_type}"
        create_local_df(self.sparkSession, [row], schema).write.parquet(f"{path}/data")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> KernelSVCModel:
        model = super().load(path)
        labels, gamma, *matrices = (
            column[0]
            for column in self.sparkSession.read.parquet(f"{path}/data").toArrow()
        )
        landmarks, coefficients = (as_matrix(matrix.values) for matrix in matrices)
        pair_coefficients = np.reshape(
            coefficients, (len(coefficients), len(landmarks) + 1)
        )
        model.machines = OneVsOneModel(
            labels.as_py(), gamma.as_py(), landmarks, pair_coefficients
        )
        model.label_type = labels.values.type
        return model

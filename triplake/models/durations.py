"""Predict trip duration from distance, pickup zone and time of week."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.models.features import bin_index, log_miles, one_hot, pickup_zone
from triplake.operators.joins import join_lookup
from triplake.storage import checkpoint

_CATEGORIES = ("zone", "time_of_week")
_POLYNOMIAL_COLUMNS = ("log_miles", "log_miles_squared", "log_miles_cubed")


class DurationModel:
    """Ridge regression on log duration, which makes feature effects multiplicative.

    The log transform also limits the influence of outliers, such as a meter left running for a day.
    """

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel | None":
        """Fit the model on clean trips, or return None if the input is empty."""
        label = F.ln("trip_duration")
        training_data = checkpoint(
            trips.withColumns(_categorical_features())
            .groupBy(*_CATEGORIES, bin_index(log_miles(), 0.25))
            .agg(
                F.count("*").alias("weight"),
                F.avg(label).alias("label"),
                F.avg(log_miles()).alias("x"),
            )
            .withColumns(_polynomial_features(F.col("x")))
        )
        if training_data.isEmpty():
            return None
        stages = [
            one_hot(_CATEGORIES, "kinds", slots=512),
            VectorAssembler(
                inputCols=[*_POLYNOMIAL_COLUMNS, "kinds"], outputCol="features"
            ),
            LinearRegression(weightCol="weight", regParam=1e-3, solver="normal"),
        ]
        return cls(Pipeline(stages=stages).fit(training_data))

    @classmethod
    def load(cls, path: str) -> "DurationModel":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, using only the pickup time, pickup zone and distance.

        The model is additive in log space, so the pipeline scores each distinct (zone, time) pair
        once, at one mile, and the distance effect is added per trip as a column expression.
        """
        featurized = trips.withColumns(_categorical_features())
        distinct_features = (
            featurized.select(*_CATEGORIES)
            .distinct()
            .withColumns(_polynomial_features(F.lit(0.0)))
        )
        base_predictions = self.pipeline.transform(distinct_features).select(
            *_CATEGORIES, "prediction"
        )
        coefs = self.pipeline.stages[-1].coefficients.toArray().tolist()
        distance_effect = sum(
            term * coef
            for term, coef in zip(_polynomial_features(log_miles()).values(), coefs)
        )
        minutes = F.exp(F.col("prediction") + distance_effect)
        scored = join_lookup(featurized, base_predictions, _CATEGORIES)
        return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def _categorical_features() -> dict[str, Column]:
    is_weekend = (F.weekday("pickup_datetime") >= 5).cast("int")
    return {
        "zone": pickup_zone(),
        "time_of_week": is_weekend * 24 + F.hour("pickup_datetime"),
    }


def _polynomial_features(x: Column) -> dict[str, Column]:
    return dict(zip(_POLYNOMIAL_COLUMNS, (x, x * x, x * x * x)))

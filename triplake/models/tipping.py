"""Predict whether a trip paid by card is tipped, from its pickup zone, pickup time and distance."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.models.features import bin_index, log_miles, one_hot, pickup_zone
from triplake.operators.joins import join_lookup
from triplake.storage import checkpoint

# Card is the only payment type for which tips are recorded.
CARD_PAYMENT_TYPE = 1

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 2000

_AREA_COLUMNS = ("borough", "service_zone")
_FEATURE_COLUMNS = ("zone", "part_of_day", "distance_band")


def card_trips(trips: DataFrame) -> DataFrame:
    """Filter clean trips to card payments with a known tip, and add the ``tipped`` label."""
    tip = F.col("tip_amount")
    eligible_trips = trips.filter(
        (F.col("payment_type") == CARD_PAYMENT_TYPE) & tip.isNotNull() & ~F.isnan(tip)
    )
    return eligible_trips.withColumn("tipped", tip > 0)


class TippingModel:
    """Logistic regression for tipping. A zone with few trips falls back on its borough and service zone."""

    def __init__(self, pipeline: PipelineModel | None, zones: DataFrame):
        self.pipeline = pipeline
        self.zones = zones

    @classmethod
    def fit(
        cls, trips: DataFrame, zones: DataFrame, max_iterations: int = _MAX_ITERATIONS
    ) -> "TippingModel":
        """Fit the model on the output of `card_trips`. Raises ``RuntimeError`` if it does not converge."""
        label = F.col("tipped").cast("double").alias("label")
        training_data = (
            trips.withColumns(_categorical_features())
            .groupBy(*_FEATURE_COLUMNS, label)
            .agg(F.count("*").alias("weight"))
        )
        training_data = checkpoint(_with_areas(training_data, zones))
        trip_count = training_data.select(F.sum("weight")).first()[0]
        if not trip_count:
            return cls(None, zones)

        # The L2 penalty corresponds to a fixed prior on each coefficient, so it weakens as the trip count grows.
        regression = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=5 / trip_count,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=max_iterations,
        )
        stages = [
            one_hot((*_FEATURE_COLUMNS, *_AREA_COLUMNS), "features", slots=4096),
            regression,
        ]
        pipeline = Pipeline(stages=stages).fit(training_data)
        if pipeline.stages[-1].summary.totalIterations >= max_iterations:
            raise RuntimeError(
                f"The tipping model did not converge in {max_iterations} iterations"
            )
        return cls(pipeline, zones)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``tip_probability``, which defaults to 0.5 if there was no training data.

        The pipeline scores each distinct feature combination once, and the scores are joined back to the trips.
        """
        if self.pipeline is None:
            return trips.withColumn("tip_probability", F.lit(0.5))
        featurized = trips.withColumns(_categorical_features())
        distinct_features = _with_areas(
            featurized.select(*_FEATURE_COLUMNS).distinct(), self.zones
        )
        probability = vector_to_array("probability")[1].alias("tip_probability")
        predictions = self.pipeline.transform(distinct_features).select(
            *_FEATURE_COLUMNS, probability
        )
        return join_lookup(featurized, predictions, _FEATURE_COLUMNS).select(
            *trips.columns, "tip_probability"
        )


def _categorical_features() -> dict[str, Column]:
    return dict(
        zip(
            _FEATURE_COLUMNS,
            (
                pickup_zone(),
                bin_index(F.hour("pickup_datetime"), 3),
                bin_index(log_miles(), 0.7),
            ),
        )
    )


def _with_areas(features: DataFrame, zones: DataFrame) -> DataFrame:
    return features.join(
        zones.select(F.col("location_id").alias("zone"), *_AREA_COLUMNS), "zone", "left"
    )

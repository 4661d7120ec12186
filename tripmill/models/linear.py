"""Linear models over the features available at the start of a trip.

Zones and hours are categorical features; distance is a quadratic in log miles. Before fitting with
MLlib, trips are aggregated into one weighted row per feature combination. The number of zones
bounds the row count, so the cost of a solver iteration doesn't grow with the number of trips.
Scoring applies the fitted coefficients as a single column expression, which is much faster than
assembling a feature vector for every trip.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    log,
    weekday,
    when,
)

from tripmill.functions.numbers import clamp
from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize

# Range in which the fitted distance curve is reliable. Distances outside it are clamped.
CURVE_MILES_RANGE = (0.05, 500.0)
BINS_PER_LOG_MILE = 4

ZONE_INDEX_COLUMNS = {"pickup_slot": "PULocationID", "dropoff_slot": "DOLocationID"}
HOUR_CARDINALITIES = {"hour": 24, "weekend_hour": 25}
DISTANCE_FEATURES = ["log_miles", "log_miles_squared"]


@dataclass(frozen=True)
class TripModel:
    """A linear model with an intercept, categorical effects and a slope per distance feature.

    Zone effects follow the order of `zones`, with an extra last entry for null and unseen IDs.
    """

    intercept: float
    zones: Sequence[int] = field(default_factory=list)
    effects: Mapping[str, Sequence[float]] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    def with_score(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add the model's score for each trip as `output_col`."""
        features = {
            index_col: col(index_col) for index_col in ZONE_INDEX_COLUMNS
        } | _time_and_distance_features()
        score = lit(self.intercept)
        for feature, effects in self.effects.items():
            literals = ", ".join(f"{effect}D" for effect in effects)
            score += get(expr(f"array({literals})"), features[feature].cast("int"))
        for feature, slope in self.slopes.items():
            score += slope * features[feature]
        return (
            _with_zone_indices(trips, self.zones)
            .withColumn(output_col, score)
            .drop(*ZONE_INDEX_COLUMNS)
        )

    def to_json(self) -> str:
        """Serialize the model to JSON, so later batches can be scored without retraining."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "TripModel":
        """Deserialize a model from the output of `to_json`."""
        return cls(**json.loads(text))


def aggregate_training_data(
    trips: DataFrame, label: Column, *extra_keys: Column
) -> DataFrame:
    """Group trips by feature values and materialize the mean `label` and trip count (`weight`)."""
    categorical_cols = [*ZONE_INDEX_COLUMNS.values(), *HOUR_CARDINALITIES]
    distance_bin = floor(col("log_miles") * BINS_PER_LOG_MILE)
    means = [avg(feature).alias(feature) for feature in DISTANCE_FEATURES]
    aggregated = (
        trips.withColumns(_time_and_distance_features())
        .groupBy(*categorical_cols, distance_bin, *extra_keys)
        .agg(*means, avg(label).alias("label"), count("*").alias("weight"))
    )
    return materialize(
        aggregated.select(*categorical_cols, *DISTANCE_FEATURES, "label", "weight")
    )


def get_count_and_mean_label(training_df: DataFrame) -> tuple[int, float | None]:
    """Return the trip count and weighted mean label of aggregated training data."""
    trip_count, label_sum = training_df.agg(
        F.sum("weight"), F.sum(col("weight") * col("label"))
    ).first()
    return (trip_count, label_sum / trip_count) if trip_count else (0, None)


def fit(training_df: DataFrame, estimator: Estimator) -> TripModel:
    """Fit an MLlib linear estimator to aggregated training data, with an effect per zone in it."""
    distinct_zones = (
        training_df.select(explode(array(*ZONE_INDEX_COLUMNS.values())))
        .dropna()
        .distinct()
    )
    zones = sorted(zone for (zone,) in distinct_zones.collect())
    cardinalities = (
        dict.fromkeys(ZONE_INDEX_COLUMNS, len(zones) + 1) | HOUR_CARDINALITIES
    )
    # Declaring the cardinality in metadata saves the encoder a scan and allows for unseen zones.
    categorical_cols = [
        col(name).alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": size}}
        )
        for name, size in cardinalities.items()
    ]
    indexed = _with_zone_indices(training_df, zones).select(
        *categorical_cols, *DISTANCE_FEATURES, "label", "weight"
    )
    encoded_cols = [f"{name}_flags" for name in cardinalities]
    encoder = OneHotEncoder(
        inputCols=list(cardinalities), outputCols=encoded_cols, dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=[*encoded_cols, *DISTANCE_FEATURES], outputCol="features"
    )
    model = Pipeline(stages=[encoder, assembler, estimator]).fit(indexed).stages[-1]
    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        name: list(islice(coefficients, size)) for name, size in cardinalities.items()
    }
    return TripModel(
        model.intercept, zones, effects, dict(zip(DISTANCE_FEATURES, coefficients))
    )


def _time_and_distance_features() -> dict[str, Column]:
    """Return an expression for each feature in `HOUR_CARDINALITIES` and `DISTANCE_FEATURES`."""
    hour = F.hour("pickup_datetime")
    # Centred on about three miles, so that the two distance features are nearly uncorrelated.
    log_miles = log(clamp(col("trip_miles"), *CURVE_MILES_RANGE)) - 1
    return {
        "hour": hour,
        "weekend_hour": when(weekday("pickup_datetime") >= 5, hour).otherwise(24),
        "log_miles": log_miles,
        "log_miles_squared": log_miles * log_miles,
    }


def _with_zone_indices(trips: DataFrame, zones: Sequence[int]) -> DataFrame:
    """Add `ZONE_INDEX_COLUMNS`: each zone ID's index in `zones`, or `len(zones)` if not found."""
    index_table = pa.table(
        {
            "zone": pa.array(zones, pa.int64()),
            "slot": pa.array(range(len(zones)), pa.int32()),
        }
    )
    index_df = trips.sparkSession.createDataFrame(index_table)
    for index_col, zone_col in ZONE_INDEX_COLUMNS.items():
        trips = lookup_join(
            trips, index_df.toDF(zone_col, index_col), [zone_col]
        ).fillna(len(zones), index_col)
    return trips

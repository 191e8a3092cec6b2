"""Trip duration prediction. Requires `miles`, `pickup_at`, `pickup_zone` and `seconds` columns."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    zeroifnull,
)

from tripwell.functions.regression import (
    SMALL_RIDGE_PENALTY,
    fit_linear_regression,
    predict,
)
from tripwell.operators.joins import broadcast_if_small
from tripwell.session import materialize

# Shrinkage strength: an hour or zone with this many trips gets half of its observed effect.
_PRIOR_TRIPS = 5


@dataclass(frozen=True)
class DurationModel:
    """A regression of duration on distance, with multiplicative hour and zone effects.

    The model is fitted in log space, so it predicts a typical duration rather than a mean inflated
    by a few very slow trips. `seconds_per_mile` is the overall pace of the training data. The
    effects are DataFrames with one row per observed hour or zone id, including null.
    """

    seconds_per_mile: float
    shortest: float
    longest: float
    curve: Mapping[str, float]
    hour_effects: DataFrame
    zone_effects: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> Self | None:
        """Fit in two aggregation passes over trips with positive measures; return None if empty."""
        log_seconds = log("seconds")
        seconds_per_mile, min_seconds, max_seconds, curve = trips.agg(
            F.sum("seconds") / F.sum("miles"),
            F.min("seconds"),
            F.max("seconds"),
            fit_linear_regression(log_seconds, *distance_terms(), SMALL_RIDGE_PENALTY),
        ).first()
        if seconds_per_mile is None:
            return None

        residual = log_seconds - predict(curve, *distance_terms())
        hour_zone_stats = materialize(
            trips.groupBy(
                hour("pickup_at").alias("_hour"), col("pickup_zone").alias("_zone")
            ).agg(count("*").alias("trips"), F.sum(residual).alias("residual"))
        )
        shrunk_mean = F.sum("residual") / (F.sum("trips") + _PRIOR_TRIPS)
        hour_effects = hour_zone_stats.groupBy("_hour").agg(
            shrunk_mean.alias("_hour_effect")
        )
        zone_effects = (
            hour_zone_stats.join(broadcast(hour_effects), "_hour")
            .withColumn(
                "residual", col("residual") - col("trips") * col("_hour_effect")
            )
            .groupBy("_zone")
            .agg(shrunk_mean.alias("_zone_effect"))
        )
        return cls(
            seconds_per_mile,
            min_seconds,
            max_seconds,
            curve.asDict(),
            hour_effects,
            materialize(zone_effects),
        )

    def with_predictions(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, clamped to the range of durations in the training data.

        Hours and zones not seen in training contribute no effect.
        """
        effects = zeroifnull("_hour_effect") + zeroifnull("_zone_effect")
        seconds = exp(predict(self.curve, *distance_terms()) + effects)
        clamped_seconds = least(
            greatest(seconds, lit(self.shortest)), lit(self.longest)
        )
        same_zone = col("pickup_zone").eqNullSafe(col("_zone"))
        same_hour = hour("pickup_at") == col("_hour")
        return (
            trips.join(broadcast(self.hour_effects), same_hour, "left")
            .join(broadcast_if_small(self.zone_effects), same_zone, "left")
            .select(*trips.columns, clamped_seconds.alias("predicted_seconds"))
        )


def distance_terms() -> tuple[Column, Column]:
    """Return two distance features that let short trips be slower per mile than long ones."""
    return log("miles"), log1p("miles")

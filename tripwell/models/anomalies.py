"""Detect trips whose distance, duration and fare are individually valid but mutually inconsistent.

For each category and tariff, duration is regressed on distance, and fare on both, in log space.
The regressions are refitted without outliers so that bad records do not distort the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    hypot,
    least,
    lit,
    log,
    log1p,
    when,
)

from tripwell.functions.numbers import finite_or_null, is_finite
from tripwell.functions.regression import (
    SMALL_RIDGE_PENALTY,
    fit_linear_regression,
    predict,
)
from tripwell.models.durations import distance_terms
from tripwell.session import create_small_dataframe

# Maps each z-score column name to its regression's target column and two feature columns.
RegressionSpecs = dict[str, tuple[str, str, str]]
_SCORING_REGRESSIONS: RegressionSpecs = {
    "duration_z": ("log_seconds", "log_miles", "log1p_miles"),
    "fare_z": ("log_fare", "log1p_miles", "log_seconds"),
}
_ATTRIBUTION_REGRESSIONS: RegressionSpecs = {
    "fare_by_distance_z": ("log_fare", "log_miles", "log1p_miles"),
    "fare_by_duration_z": ("log_fare", "log_seconds", "log1p_quarter_hours"),
}
# Rate codes with their own fare rules. All other trips are compared with the standard tariff.
_SPECIAL_RATES = (2, 3, 4, 5)
_INLIER_SCORE = 3.5
# Flat fares barely vary. Without a floor on the RMSE, a few cents would give an extreme z-score.
_MIN_LOG_SPREAD = 0.05


def score_anomalies(trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score and classify trips using `category`, `ratecodeid`, `miles`, `seconds` and `fare`.

    Adds `duration_z` and `fare_z`, the standardized residuals of the two regressions, and
    `anomaly_score`, their Euclidean norm. `verdict` is `normal` up to `threshold`. Above it, it is
    `odd_fare`, `odd_duration` or `odd_distance`, naming the measure whose exclusion leaves the
    other two most consistent. A trip without positive, finite measures is `unmeasured` and has a
    null score.
    """
    rate_code = col("ratecodeid")
    miles, seconds, fare = map(col, ("miles", "seconds", "fare"))
    log_miles, log1p_miles = distance_terms()
    features = trips.withColumns(
        {
            "tariff": when(rate_code.isin(*_SPECIAL_RATES), rate_code)
            .otherwise(1)
            .cast("int"),
            "log_miles": log_miles,
            "log1p_miles": log1p_miles,
            "log_seconds": log(seconds),
            "log1p_quarter_hours": log1p(seconds / 900),
            "log_fare": log(fare),
        }
    )
    is_valid = (
        (miles > 0) & is_finite(miles) & (seconds > 0) & (fare > 0) & is_finite(fare)
    )
    valid_trips = features.where(is_valid)
    score = col("anomaly_score")

    def filter_inliers(baselines: DataFrame) -> DataFrame:
        return _with_z_scores(valid_trips, baselines, _SCORING_REGRESSIONS).where(
            score <= _INLIER_SCORE
        )

    initial_baselines = _fit_baselines(valid_trips, _SCORING_REGRESSIONS)
    refined_baselines = _fit_baselines(
        filter_inliers(initial_baselines), _SCORING_REGRESSIONS
    )
    all_specs = _SCORING_REGRESSIONS | _ATTRIBUTION_REGRESSIONS
    scored = _with_z_scores(
        features,
        _fit_baselines(filter_inliers(refined_baselines), all_specs),
        all_specs,
    )

    z_without_fare, z_without_duration, z_without_distance = map(
        F.abs, ("duration_z", *_ATTRIBUTION_REGRESSIONS)
    )
    verdict = (
        when(score.isNull(), "unmeasured")
        .when(score <= threshold, "normal")
        .when(
            z_without_fare <= least(z_without_duration, z_without_distance), "odd_fare"
        )
        .when(z_without_duration <= z_without_distance, "odd_duration")
        .otherwise("odd_distance")
    )
    return scored.select(
        *trips.columns, *_SCORING_REGRESSIONS, score, verdict.alias("verdict")
    )


def _fit_baselines(trips: DataFrame, specs: RegressionSpecs) -> DataFrame:
    """Eagerly fit the regressions per category and tariff (at most five tariffs per category)."""
    baselines = trips.groupBy("category", "tariff").agg(
        *(
            fit_linear_regression(*columns, SMALL_RIDGE_PENALTY).alias(f"{name}_norm")
            for name, columns in specs.items()
        )
    )
    fitted_rows = (row.asDict(recursive=True).values() for row in baselines.collect())
    return create_small_dataframe(
        trips.sparkSession, fitted_rows, baselines.schema.simpleString()
    )


def _with_z_scores(
    trips: DataFrame, baselines: DataFrame, specs: RegressionSpecs
) -> DataFrame:
    def compute_z_score(name: str) -> Column:
        baseline, (target, *features) = col(f"{name}_norm"), map(col, specs[name])
        stddev = greatest(baseline["rmse"], lit(_MIN_LOG_SPREAD))
        return finite_or_null((target - predict(baseline, *features)) / stddev)

    return (
        trips.join(broadcast(baselines), ["category", "tariff"], "left")
        .withColumns({name: compute_z_score(name) for name in specs})
        .withColumn("anomaly_score", hypot(*_SCORING_REGRESSIONS))
    )

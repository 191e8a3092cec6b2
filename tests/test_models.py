import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.odd_archive import write_table
from tests.sql_checks import assert_matches_sql, query_archive
from tests.support import collect_sorted_rows
from tripwell.feed import TAXI_FEED, YELLOW
from tripwell.jobs.expected import with_shared_definitions
from tripwell.jobs.models import (
    trip_anomaly_scores,
    trip_duration_model,
    zone_demand_clusters,
)
from tripwell.models import clustering
from tripwell.models.durations import DurationModel
from tripwell.session import create_small_dataframe
from tripwell.sources.archive import raw_columns

BASELINE_SQL = """
WITH usable AS (
    SELECT *, date_diff('microsecond', pickup_at, dropoff_at) / 1e6 AS actual_seconds
    FROM all_trips
    WHERE category = 'yellow' AND miles > 0 AND miles <= 100 AND actual_seconds BETWEEN 60 AND 10800
)
SELECT row_id, actual_seconds,
       miles * (SELECT sum(actual_seconds) / sum(miles) FROM usable WHERE file_month < '2025-01-01')
           AS baseline_seconds
FROM usable WHERE file_month >= '2025-01-01'
"""


def make_trip(miles=2.0, minutes=10.0, fare=12.0, zone=1, hour=8, year=2024) -> dict:
    pickup = datetime(year, 1, 5, hour)
    return {
        "file_month": date(year, 1, 1),
        YELLOW.pickup: pickup,
        YELLOW.dropoff: pickup + timedelta(minutes=minutes),
        "trip_distance": miles,
        "fare_amount": fare,
        "pulocationid": zone,
    }


def write_yellow_archive(folder, yellow_trips: list[dict]) -> str:
    rows_with_ids = [
        row | {"row_id": row_id} for row_id, row in enumerate(yellow_trips)
    ]
    for category in TAXI_FEED.categories:
        rows = rows_with_ids if category is YELLOW else []
        write_table(folder, f"{category.name}_trips", raw_columns(category), rows)
    write_table(
        folder,
        "zones",
        {"location_id": "bigint"},
        [{"location_id": n} for n in range(9)],
    )
    return str(folder)


def test_duration_model_returns_baseline_and_valid_predictions(spark, archive):
    result = trip_duration_model(spark, str(archive))
    expected_sql = with_shared_definitions(BASELINE_SQL)
    assert_matches_sql(result.drop("predicted_seconds"), archive, expected_sql)
    assert all(
        0 < seconds < float("inf")
        for (seconds,) in collect_sorted_rows(result, "predicted_seconds")
    )


def test_duration_model_beats_constant_speed_baseline_on_holdout(spark, sample_archive):
    result = trip_duration_model(spark, str(sample_archive))
    _, actual, baseline, predicted = np.array(collect_sorted_rows(result)).T
    assert np.abs(predicted - actual).mean() < 0.55 * np.abs(baseline - actual).mean()


def test_actual_duration_and_fare_do_not_leak_into_prediction(spark, tmp_path):
    holdout_trips = [
        make_trip(year=2025, zone=None),
        make_trip(year=2025, zone=None, minutes=90, fare=99),
    ]
    result = trip_duration_model(
        spark, write_yellow_archive(tmp_path, [make_trip(), *holdout_trips])
    )
    assert (
        collect_sorted_rows(result, "predicted_seconds") == [(pytest.approx(600),)] * 2
    )


def test_predictions_are_null_without_training_data(spark, tmp_path):
    result = trip_duration_model(
        spark, write_yellow_archive(tmp_path, [make_trip(year=2025)])
    )
    assert collect_sorted_rows(result) == [(0, 600.0, None, None)]


def test_detects_multivariate_anomalies_with_individually_valid_fields(spark, tmp_path):
    rng = random.Random(1)

    def make_random_trip(
        distance_factor=1.0, duration_factor=1.0, fare_factor=1.0
    ) -> dict:
        """Generate a realistic trip, then scale its distance, duration and fare independently."""
        miles = rng.lognormvariate(0.7, 0.7)
        minutes = (3 + 3 * miles) * rng.lognormvariate(0, 0.2)
        return make_trip(
            miles * distance_factor,
            minutes * duration_factor,
            (3 + 2 * miles + 0.4 * minutes) * fare_factor,
        )

    trips_by_label = {
        "odd_distance": [make_random_trip(distance_factor=100) for _ in range(20)],
        "odd_duration": [
            make_random_trip(duration_factor=rng.choice([0.05, 100])) for _ in range(40)
        ],
        "odd_fare": [
            make_random_trip(fare_factor=rng.choice([0.3, 3, 1000])) for _ in range(60)
        ],
        "unmeasured": [
            make_trip(miles=0.0),
            make_trip(fare=float("nan")),
            make_trip(minutes=-1),
            make_trip(fare=None),
        ],
        "normal": [make_random_trip() for _ in range(2000)],
    }
    labels = [label for label, trips in trips_by_label.items() for _ in trips]
    folder = write_yellow_archive(
        tmp_path, [row for trips in trips_by_label.values() for row in trips]
    )
    predicted_labels = dict(
        collect_sorted_rows(trip_anomaly_scores(spark, folder), "row_id", "verdict")
    )
    for label, trips in trips_by_label.items():
        true_positives = sum(
            predicted_labels[row_id] == expected == label
            for row_id, expected in enumerate(labels)
        )
        assert true_positives >= 0.98 * len(trips), label


def test_each_record_has_one_anomaly_label(spark, archive):
    result = trip_anomaly_scores(spark, str(archive))
    expected_sql = with_shared_definitions(
        "SELECT category, row_id FROM all_trips WHERE category <> 'fhv'"
    )
    assert_matches_sql(result.select("category", "row_id"), archive, expected_sql)
    for label, score in collect_sorted_rows(result, "verdict", "anomaly_score"):
        assert score is None if label == "unmeasured" else 0 <= score < float("inf")


def test_each_zone_is_assigned_to_nearest_centroid(spark, archive):
    pickup_hours_sql = with_shared_definitions(
        """SELECT location_id, list(hour(pickup_at))
           FROM all_trips JOIN zones ON location_id = pickup_zone
           WHERE pickup_at IS NOT NULL GROUP BY ALL"""
    )
    hours_by_zone = sorted(query_archive(archive, pickup_hours_sql).fetchall())
    hourly_counts = {
        zone: np.bincount(hours, minlength=24) for zone, hours in hours_by_zone
    }
    result = sorted(collect_sorted_rows(zone_demand_clusters(spark, str(archive))))
    assert [row[:3] for row in result] == [
        (zone, counts.sum(), counts.argmax()) for zone, counts in hourly_counts.items()
    ]

    labels = np.array([row[3] for row in result])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    profiles = np.array([counts / counts.sum() for counts in hourly_counts.values()])
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.all(
        distances[np.arange(len(labels)), labels - 1] <= distances.min(axis=1) + 1e-6
    )


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    trips = [
        make_trip(zone=zone, hour=hour)
        for zone, hour in ((5, 8), (2, 20), (7, 20), (7, 20))
    ]
    result = zone_demand_clusters(spark, write_yellow_archive(tmp_path, trips))
    assert collect_sorted_rows(result) == [(2, 1, 20, 1), (5, 1, 8, 2), (7, 2, 20, 1)]


def test_duration_model_fits_separate_effect_per_zone(spark):
    def create_trips_df(*rows):
        schema = (
            "pickup_zone bigint, seconds double, miles double, pickup_at timestamp_ntz"
        )
        return create_small_dataframe(
            spark, [(*row, datetime(2023, 1, 1, 9)) for row in rows], schema
        )

    pace_by_zone = {1: 100.0, 1025: 400.0, None: 200.0}
    training_rows = [
        (zone, pace * miles, miles)
        for zone, pace in pace_by_zone.items()
        for miles in (1, 2, 4)
    ]
    model = DurationModel.fit(create_trips_df(*training_rows * 200))
    predictions_df = model.with_predictions(
        create_trips_df(*((zone, None, 2.0) for zone in (*pace_by_zone, 2049)))
    )
    predicted = dict(
        predictions_df.select("pickup_zone", "predicted_seconds").collect()
    )
    assert predicted == pytest.approx(
        {1: 200, 1025: 800, None: 400, 2049: 400}, rel=0.03
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_STEPS", 1)
    monkeypatch.setattr(clustering, "_SEEDS", [0])
    df = spark.range(100).selectExpr("id", "array(sqrt(id)) AS point")
    with pytest.raises(RuntimeError, match="never converged"):
        clustering.with_cluster_numbers(df, "point", "id", 4)

"""Check that approximate jobs match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from tests.sql_checks import query_archive
from tests.support import collect_sorted_rows
from tripwell.jobs.expected import with_shared_definitions
from tripwell.jobs.key_audits import approx_distinct_keys
from tripwell.jobs.quality import QUANTILES, approx_amount_quantiles
from tripwell.jobs.routes import approx_frequent_routes


def query_exact_results(archive, sql: str) -> list[tuple]:
    return query_archive(archive, with_shared_definitions(sql)).fetchall()


def test_distinct_key_estimates_are_within_five_percent(spark, archive):
    keys_per_file = query_exact_results(
        archive,
        """SELECT category, file_month,
                  coalesce(list((vendor_id, pickup_at, dropoff_at)) FILTER (has_key), [])
           FROM all_trips WHERE is_metered GROUP BY ALL""",
    )
    estimates = sorted(collect_sorted_rows(approx_distinct_keys(spark, str(archive))))
    seen_keys = {"yellow": set(), "green": set()}
    for (category, month, keys), estimate in zip(
        sorted(keys_per_file), estimates, strict=True
    ):
        seen_keys[category].update(keys)
        assert estimate[:3] == (category, month, len(keys))
        for approx_count, exact_count in zip(
            estimate[3:], (len(set(keys)), len(seen_keys[category]))
        ):
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_quantiles_are_input_values_within_rank_tolerance(spark, archive):
    groups = query_exact_results(
        archive,
        """SELECT category, file_month, measure, list(amount ORDER BY amount)
           FROM (SELECT category, file_month, fare, miles FROM all_trips)
           UNPIVOT (amount FOR measure IN (fare, miles))
           WHERE isfinite(amount) GROUP BY ALL""",
    )
    estimates = sorted(
        collect_sorted_rows(approx_amount_quantiles(spark, str(archive)))
    )
    for (*group_key, values), estimate in zip(sorted(groups), estimates, strict=True):
        count = len(values)
        tolerance = 0.001 * len(values) + 1
        assert estimate[:4] == (*group_key, count)
        for q, value in zip(QUANTILES.values(), estimate[4:], strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= q * count <= max_rank + tolerance


def test_frequent_routes_match_exact_routes_meeting_min_support(spark, archive):
    expected_routes = query_exact_results(
        archive,
        """SELECT category, pickup_zone, dropoff_zone,
                  sum(count(*)) OVER (PARTITION BY category) AS routed, count(*) AS trips
           FROM all_trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
           GROUP BY category, pickup_zone, dropoff_zone
           QUALIFY trips >= 0.0015::DOUBLE * routed""",
    )
    assert expected_routes
    assert sorted(
        collect_sorted_rows(approx_frequent_routes(spark, str(archive)))
    ) == sorted(expected_routes)

import math
import random
from datetime import date
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, floor, lit
from pyspark.sql.types import DataType

from tests.support import plan_of, collect_sorted_rows, settings
from tripwell import RecordModel, Rule
from tripwell.errors import InvalidRequestError, SchemaConflictError
from tripwell.operators.dedup import dedup_by_key, drop_repeats, anti_join_null_safe
from tripwell.operators.joins import broadcast_if_small
from tripwell.operators.limits import limit_per_partition
from tripwell.operators.ranking import (
    exact_quantiles,
    integer_blocks,
    running_total,
    values_at_ranks,
)
from tripwell.operators.schemas import common_type, normalize_columns, union_partitions
from tripwell.operators.validation import conform_schema, split_valid, validate_records
from tripwell.session import create_small_dataframe

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize(
    ("left", "right", "widened"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "float", "double"),
        ("void", "string", "string"),
        ("decimal(10,2)", "decimal(5,4)", "decimal(12,4)"),
        ("array<int>", "array<int>", "array<int>"),
    ],
)
def test_type_widening_is_commutative(spark, left, right, widened):
    left = DataType.fromDDL(left)
    right = DataType.fromDDL(right)
    assert common_type("c", left, right).simpleString() == widened
    assert common_type("c", right, left).simpleString() == widened


def test_union_matches_columns_by_name_and_widens_types(spark):
    january_df = create_small_dataframe(spark, [(1, 2)], "id int, riders bigint")
    february_df = create_small_dataframe(
        spark, [(1.5, 2**40, "x")], "riders double, id bigint, note string"
    )
    union_df = union_partitions([january_df, february_df])
    assert union_df.dtypes == [
        ("id", "bigint"),
        ("riders", "double"),
        ("note", "string"),
    ]
    assert collect_sorted_rows(union_df) == [(1, 2.0, None), (2**40, 1.5, "x")]


def test_schema_conflict_error_includes_column_name(spark):
    dfs = [
        create_small_dataframe(spark, [], f"flag {dtype}")
        for dtype in ("int", "string")
    ]
    with pytest.raises(SchemaConflictError, match="flag"):
        union_partitions(dfs)
    with pytest.raises(SchemaConflictError, match="vendor_id"):
        normalize_columns(
            create_small_dataframe(spark, [], "VendorID int, vendor_id int")
        )


def test_validation_handles_numeric_edge_cases(spark):
    model = RecordModel({"Whole": Rule.POSITIVE_INTEGER, "Any": Rule.POSITIVE_NUMBER})
    expected_violations = {1.0: "", 1e300: "", 1.5: "Whole", INF: "Whole"}
    expected_violations |= dict.fromkeys((0.0, -1.0, None, NAN), "Any,Whole")
    df = create_small_dataframe(
        spark,
        [(value, value) for value in expected_violations],
        "whole double, any double",
    )
    assert [row.violations for row in validate_records(df, model).collect()] == list(
        expected_violations.values()
    )
    valid_df, invalid_df = split_valid(df, model)
    assert (valid_df.columns, valid_df.count(), invalid_df.count()) == (
        df.columns,
        2,
        6,
    )


def test_validation_parses_strings_and_flags_missing_fields(spark):
    model = RecordModel(
        {"at": Rule.TIME, "count": Rule.POSITIVE_INTEGER, "fee": Rule.POSITIVE_NUMBER}
    )
    rows = [("2023-01-01 10:00", "2"), ("soon", "N")]
    df = create_small_dataframe(spark, rows, "at string, count string")
    assert collect_sorted_rows(validate_records(df, model), "violations") == [
        ("at,count,fee",),
        ("fee",),
    ]
    conformed_df = conform_schema(df, model)
    assert conformed_df.dtypes == [
        ("at", "timestamp_ntz"),
        ("count", "bigint"),
        ("fee", "double"),
    ]
    assert collect_sorted_rows(conformed_df, "count", "fee") == [
        (2, None),
        (None, None),
    ]
    with pytest.raises(InvalidRequestError, match="tip"):
        model.only(["at", "tip"])


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedup_keeps_entire_latest_row_per_key(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (
            rng.choice([0, rng.randrange(40)]),
            rng.randrange(3),
            position,
            rng.choice([None, "a"]),
        )
        for position in range(500)
    ]
    df = create_small_dataframe(spark, rows, "k int, file int, position int, v string")
    latest_by_key = {row[0]: row for row in sorted(rows, key=lambda row: row[1:3])}
    result = dedup_by_key(df.repartition(partitions), ["k"], ["file", "position"])
    assert sorted(collect_sorted_rows(result)) == sorted(latest_by_key.values())


def test_drop_duplicates_matches_nulls_and_nans_and_preserves_first_row(spark):
    rows = [
        (3, None, NAN),
        (1, None, NAN),
        (2, "a", -0.0),
        (4, "a", 0.0),
        (5, "A", 0.0),
    ]
    df = create_small_dataframe(spark, rows, "id int, text string, number double")
    deduped_by_id = {
        row.id: row for row in drop_repeats(df, ["id"], count("*").alias("n")).collect()
    }
    assert {row_id: row.n for row_id, row in deduped_by_id.items()} == {
        1: 2,
        2: 2,
        5: 1,
    }
    assert math.copysign(1, deduped_by_id[2].number) == -1


def test_anti_join_matches_null_keys(spark):
    df = create_small_dataframe(spark, [(None,), (1,), (2,)], "k int")
    assert collect_sorted_rows(
        anti_join_null_safe(df, df.where("k IS DISTINCT FROM 2"), ["k"])
    ) == [(2,)]


@pytest.mark.parametrize("limit", [1, 40, 300, 2**70])
def test_limit_keeps_lowest_positions_regardless_of_gaps(spark, limit):
    rng = random.Random(4)
    positions_by_month = {
        date(2023, 1, 1): rng.sample(range(1000), 400),
        date(2023, 2, 1): [rng.randrange(-(2**63), 2**63) for _ in range(300)]
        + [-(2**63)],
        date(2023, 3, 1): [*range(50), 2**63 - 1],
        date(2023, 4, 1): [5],
    }
    rows = [
        (month, position)
        for month, positions in positions_by_month.items()
        for position in positions
    ]
    limited_df = limit_per_partition(
        create_small_dataframe(spark, rows, "m date, p bigint"), "m", "p", limit
    )
    expected = [
        (month, p)
        for month, positions in positions_by_month.items()
        for p in sorted(positions)[:limit]
    ]
    assert sorted(collect_sorted_rows(limited_df)) == expected


def test_values_at_ranks_handles_gaps_and_block_boundaries(spark):
    values = range(-16_384, 100_000, 4)
    ranks = [1, 4096, 4097, 4097, 29_096, 29_097]
    df = spark.range(values.start, values.stop, values.step).withColumn("g", lit(1))
    ranks_df = create_small_dataframe(
        spark, [(2, 1), *((1, rank) for rank in ranks)], "g int, n bigint"
    )
    result = values_at_ranks(df, ["g"], "id", ranks_df, "n")
    assert sorted(collect_sorted_rows(result)) == [
        (1, n, values[n - 1]) for n in (1, 4096, 4097, 29_096)
    ]


def test_running_total_carries_across_blocks(spark):
    rng = random.Random(5)
    groups = {"hot": rng.sample(range(-500, 500), 300), "small": [3]}
    rows = [
        (name, pos, pos % 7 - 2)
        for name, positions in groups.items()
        for pos in positions
    ]
    df = create_small_dataframe(spark, rows, "g string, at int, amount int")
    result = running_total(
        df, ["g"], ["at"], floor(col("at") / 64), col("amount"), "sum"
    )
    expected = [
        (name, pos, total)
        for name, positions in groups.items()
        for pos, total in zip(
            sorted(positions), accumulate(pos % 7 - 2 for pos in sorted(positions))
        )
    ]
    assert sorted(collect_sorted_rows(result, "g", "at", "sum")) == expected


@pytest.mark.parametrize("gap", [1, 2**40])
def test_block_count_is_bounded_for_dense_and_sparse_ids(spark, gap):
    ids_df = spark.range(0, 1_000_000 * gap, gap).union(spark.range(2**62, 2**62 + 1))
    assert 50 < ids_df.select(integer_blocks(ids_df, "id")).distinct().count() < 70_000


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(6)
    groups = {
        size: [rng.choice([7.0, rng.uniform(0, 99)]) for _ in range(size)]
        for size in range(1, 32)
    }
    quantiles = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    rows = [(size, value) for size, values in groups.items() for value in values]
    result = exact_quantiles(
        create_small_dataframe(spark, rows, "g int, v double"),
        ["g"],
        "v",
        quantiles,
        10,
    )
    assert sorted(collect_sorted_rows(result, "g", "count", *quantiles)) == [
        (
            size,
            size,
            *(sorted(values)[math.ceil(q * size) - 1] for q in quantiles.values()),
        )
        for size, values in groups.items()
    ]


def test_broadcasts_only_within_size_threshold(spark):
    lookup_df = spark.range(100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_plan = plan_of(
            spark.range(1000).join(broadcast_if_small(lookup_df), "id")
        )
        shuffle_plan = plan_of(
            spark.range(1000).join(broadcast_if_small(lookup_df, max_bytes=50), "id")
        )
    assert "BroadcastHashJoin" in broadcast_plan
    assert "Broadcast" not in shuffle_plan

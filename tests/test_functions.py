import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType

from tests.support import collect_sorted_rows
from tripwell.functions.names import quote_sql_string, snake_case, snake_case_values
from tripwell.functions.numbers import cast_or_null, to_cents, sum_money
from tripwell.functions.regression import fit_linear_regression
from tripwell.functions.times import in_months, seconds_between
from tripwell.session import create_small_dataframe

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize(
    ("spelling", "name"),
    [
        ("VendorID", "vendor_id"),
        ("PULocationID", "pu_location_id"),
        ("PUlocationID", "p_ulocation_id"),
        ("dropOff_datetime", "drop_off_datetime"),
        ("SR_Flag", "sr_flag"),
        (" 2nd  Fee$ ", "_2nd_fee_"),
        ("café__X1Y", "caf_x1_y"),
    ],
)
def test_snake_case(spelling, name):
    assert snake_case(spelling) == name


@given(st.text())
def test_snake_case_is_idempotent(raw_name):
    assert snake_case(snake_case(raw_name)) == snake_case(raw_name)


def test_snake_case_matches_between_spark_and_python(spark):
    rng = random.Random(1)
    names = [
        "".join(rng.choices("aAbBC19_ -éİ\n😀", k=rng.randrange(9)))
        for _ in range(2000)
    ]
    df = create_small_dataframe(spark, [(name,) for name in names], "name string")
    for name, normalized in df.select("name", snake_case_values(col("name"))).collect():
        assert normalized == snake_case(name)


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.master}", "two\nlines", "%_"]
)
def test_quoted_sql_strings_round_trip(spark, text):
    assert spark.sql(f"SELECT {quote_sql_string(text)}").first()[0] == text


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "double",
            "bigint",
            {2.0: 2, -3.0: -3, 1.5: None, NAN: None, INF: None, 2.0**63: None},
        ),
        (
            "decimal(30,1)",
            "bigint",
            {Decimal(2**62): 2**62, 2**62 + Decimal("0.5"): None},
        ),
        ("bigint", "int", {7: 7, 2**31: None}),
        (
            "string",
            "bigint",
            {" +2 ": 2, "2.00": 2, "2.5": None, "N": None, "9" * 20: None},
        ),
        (
            "string",
            "double",
            {" -2.5": -2.5, "1e3": None, "NaN": None, "1\n": None, "": None},
        ),
    ],
)
def test_invalid_or_lossy_casts_return_null(spark, source, target, cases):
    df = create_small_dataframe(spark, [(value,) for value in cases], f"value {source}")
    cast_expr = cast_or_null(
        col("value"), DataType.fromDDL(source), DataType.fromDDL(target)
    )
    assert [result for (result,) in df.select(cast_expr).collect()] == list(
        cases.values()
    )


def test_to_cents_matches_decimal_half_up_rounding(spark):
    rng = random.Random(2)
    amounts = [1.005, -2.675, 0.125, -0.0, 9e15, 1e16, -1e300, NAN, INF]
    amounts += [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in [*range(1, 16)] * 300
    ]
    df = create_small_dataframe(
        spark, [(amount,) for amount in amounts], "amount double"
    )
    for amount, result in df.select("amount", to_cents("amount")).collect():
        if math.isfinite(amount) and abs(amount) < 1e16:
            assert result == (Decimal(repr(amount)) * 100).to_integral_value(
                ROUND_HALF_UP
            )
        else:
            assert result is None


def test_sum_money_avoids_int64_overflow_and_returns_zero_for_empty_input(spark):
    large_amounts_df = spark.range(100).select(
        when(col("id") > 0, 9e15).otherwise(-0.01).alias("amount")
    )
    assert large_amounts_df.agg(sum_money("amount")).first()[0] == Decimal(
        "890999999999999999.99"
    )
    assert large_amounts_df.where("false").agg(sum_money("amount")).first()[0] == 0


def test_durations_ignore_daylight_saving(spark):
    trip_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 01:59:59.75' AS a, TIMESTAMP_NTZ '2024-03-10 03:00' AS b"
    )
    assert trip_df.select(seconds_between("a", "b")).first()[0] == 3600.25


def test_month_filter_handles_null_and_empty_list(spark):
    january = date(2023, 1, 1)
    march = date(2023, 3, 1)
    df = create_small_dataframe(spark, [(january,), (march,), (None,)], "month date")
    assert collect_sorted_rows(df.where(in_months("month", [None, march]))) == [
        (None,),
        (march,),
    ]
    assert df.where(in_months("month", [])).isEmpty()


def test_linear_regression_fits_only_when_solution_is_unique(spark):
    rng = random.Random(3)
    points = [(rng.uniform(1e6, 1e6 + 9), rng.uniform(0, 9)) for _ in range(50)]
    rows = [("exact", 3 + 2 * a - b / 2, a, b) for a, b in points]
    rows += [("collinear", a, b, 3 * b + 0.1) for a, b in points]
    rows += [("constant", a, 0.1, b) for a, b in points]
    df = create_small_dataframe(
        spark, rows, "name string, y double, a double, b double"
    ).repartition(4)
    fits = dict(df.groupBy("name").agg(fit_linear_regression("y", "a", "b")).collect())
    assert tuple(fits["exact"]) == pytest.approx((3, 2, -0.5, 0), abs=1e-3)
    assert fits["collinear"] is None
    assert fits["constant"] is None

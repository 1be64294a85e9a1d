"""Tests for column expressions and periods."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count

from curbcast import Intervention, Period, Study, TripFile
from curbcast.functions import numeric, times, vectors
from curbcast.functions.amounts import exact_sums, rounded_mean
from curbcast.session import create_small_dataframe
from tests.support import hour, rows


def evaluate_expression(spark, data_type, values, expression):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in rows(df.select(expression(col("x"))))]


def compute_rounded_means(spark, groups):
    records = [(index, float(x)) for index, group in enumerate(groups) for x in group]
    sums_df = (
        create_small_dataframe(spark, records, "g int, x double")
        .groupBy("g")
        .agg(count("*").alias("n"), *exact_sums(col("x"), "x"))
    )
    return [
        mean
        for _, mean in sorted(rows(sums_df.select("g", rounded_mean("x", col("n")))))
    ]


amount_strategy = st.one_of(
    st.decimals("0.01", "1000000000", places=2),
    st.decimals("0.000001", "100", places=6),
)


@given(
    st.lists(
        st.lists(amount_strategy, min_size=1, max_size=4), min_size=30, max_size=60
    )
)
@example(
    [[Decimal("1.00"), Decimal("1.01")], [Decimal("1.005")], [Decimal("1.004999999")]]
)
def test_rounded_mean_matches_decimal_arithmetic(spark, groups):
    expected = [
        (sum(g) / len(g)).quantize(Decimal("0.01"), ROUND_HALF_UP) for g in groups
    ]
    assert compute_rounded_means(spark, groups) == [float(mean) for mean in expected]


def test_extreme_amounts_do_not_overflow(spark):
    groups = [[1e300, 1.0], [1e17, 3e17], [1e307], [1.5e308] * 3]
    assert compute_rounded_means(spark, groups) == pytest.approx(
        [5e299, 2e17, 1e307, 1.5e308]
    )


def test_hour_truncation_and_addition_ignore_dst(spark):
    dst_gap = datetime(2019, 3, 10, 2, 30)
    dst_overlap = datetime(2019, 11, 3, 1, 59, 59, 999999)
    timestamps = [dst_gap, dst_overlap, datetime(1969, 12, 31, 23, 30)]
    hour_numbers = evaluate_expression(
        spark, "timestamp_ntz", timestamps, times.hour_number
    )
    hour_starts = evaluate_expression(spark, "bigint", hour_numbers, times.hour_start)
    assert hour_starts == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    before_gap = [datetime(2019, 3, 10, 1, 30)]
    shifted = evaluate_expression(
        spark, "timestamp_ntz", before_gap, lambda x: times.add_hours(x, 1)
    )
    assert shifted == [dst_gap]


def test_parse_timestamp_requires_exact_format(spark):
    raw_values = [
        "2020-02-29 23:59:59",
        "2019-02-29 00:00:00",
        "2019-01-01",
        "0000-01-01 00:00:00",
    ]
    parsed = evaluate_expression(spark, "string", raw_values, times.parse_timestamp)
    assert parsed == [datetime(2020, 2, 29, 23, 59, 59), None, None, None]


def test_nan_and_infinity_are_neither_finite_nor_positive(spark):
    values = [1.5, 0.0, -2.0, nan, inf, -inf, None]
    assert evaluate_expression(spark, "double", values, numeric.finite_or_null) == [
        1.5,
        0,
        -2,
        *[None] * 4,
    ]
    assert evaluate_expression(spark, "double", values, numeric.is_positive) == [
        True,
        *[False] * 5,
        None,
    ]


def test_collect_dense_zero_fills_gaps_and_ignores_invalid_indices(spark):
    records = [
        ("a", 3, 7.0),
        ("a", 1, 5.0),
        ("a", 5, 9.0),
        ("a", -1, 9.0),
        ("b", None, 1.0),
    ]
    df = create_small_dataframe(spark, records, "g string, slot int, x double")
    dense_df = df.groupBy("g").agg(vectors.collect_dense(col("slot"), col("x"), 5))
    assert dict(rows(dense_df)) == {"a": [0, 5, 0, 7, 0], "b": [0] * 5}


def test_vector_expressions(spark):
    values = [[1.0, 2.0, 3.0, 10.0], [4.0]]
    medians = evaluate_expression(
        spark, "array<double>", values, lambda x: vectors.sorted_quantile(x, 0.5)
    )
    assert medians == [2.5, 4]
    cycles = evaluate_expression(
        spark, "array<double>", values, lambda x: vectors.repeat_last_season(x, 2, 3)
    )
    assert cycles == [[3, 10, 3], []]
    transposed = evaluate_expression(
        spark, "array<array<int>>", [[[1, 2], [3]]], vectors.transpose
    )
    assert transposed == [[[1, 3], [2, None]]]


def test_period_arithmetic():
    december = Period.month(2018, 12)
    assert (december.end, december.hours, december.days[-1]) == (
        hour(0),
        744,
        date(2018, 12, 31),
    )
    assert december.last(24) == Period(hour(-24), hour(0))
    assert december.last(10_000) == december
    assert not december.overlaps(december.following(1))


@pytest.mark.parametrize(
    "build",
    [
        lambda: Period(hour(1), hour(0)),
        lambda: Period(
            datetime(2019, 1, 1, tzinfo=UTC), datetime(2019, 2, 1, tzinfo=UTC)
        ),
        lambda: Period(hour(1), hour(48)).days,
        lambda: Intervention(control="Manhattan"),
        lambda: Intervention(cutoff=hour(12)),
        lambda: Study(horizon=0),
        lambda: Study(trip_files=(TripFile("a", Period.month(2019, 1)),) * 2),
    ],
)
def test_rejects_invalid_config(build):
    with pytest.raises(ValueError):
        build()

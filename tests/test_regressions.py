"""Check regressions and causal estimates against known values and in-memory reference solutions."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, expr, log, rand, sin

from curbcast import Intervention
from curbcast.models.fixed_effects import two_way_fixed_effects
from curbcast.models.regression import least_squares
from curbcast.models.student_t import critical_value, two_sided_p
from curbcast.operators import did
from curbcast.plans.causal import effect, prices, robustness
from curbcast.plans.feed.evaluation import linear_lag_model_fit
from curbcast.plans.feed.sql import TRAINING_MATRIX_SQL
from curbcast.plans.sql import BOROUGH_DAYS, STUDY_BOROUGH_TRIPS, positive
from curbcast.session import create_small_dataframe
from curbcast.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    hour,
    rows,
    fetch_sql_rows,
    fit_reference_ols,
)

THIRD_DAY_INTERVENTION = Intervention(cutoff=hour(48))
DAILY_GAPS_SQL = f"""(
    SELECT ride_date, post, sum(if(treated = 1, 1, -1) * ln(trips)) AS gap
    FROM {BOROUGH_DAYS} GROUP BY ALL HAVING count(*) = 2)"""


def make_daily_panel_df(spark, control, treated):
    records = [
        (hour(24 * day), borough, trips)
        for borough, counts in (("Brooklyn", control), ("Manhattan", treated))
        for day, trips in enumerate(counts)
        if trips
    ]
    schema = "ride_date timestamp_ntz, borough string, total_trips bigint"
    return create_small_dataframe(spark, records, schema)


def assert_matches_reference_ols(coefficients_df, terms, observations):
    """Assert that the coefficient table matches a reference OLS fit.

    Each row of ``observations`` holds the outcome followed by every term except the intercept.
    """
    matrix = np.array(observations, dtype=float)
    design_matrix = np.column_stack([np.ones(len(matrix)), matrix[:, 1:]])
    estimates, std_errors = fit_reference_ols(design_matrix, matrix[:, 0])
    expected = zip(
        ["intercept", *terms], estimates, std_errors, [len(matrix)] * len(std_errors)
    )
    assert_same_rows(
        rows(coefficients_df, "term", "estimate", "std_error", "n_obs"), expected
    )


@pytest.mark.parametrize(
    ("df", "quantile"),
    [
        (1, 12.706205),
        (2, 4.302653),
        (3, 3.182446),
        (4, 2.776445),
        (29, 2.04523),
        (10**7, 1.959964),
    ],
)
def test_student_t_matches_published_critical_values(df, quantile):
    assert critical_value(0.05, df) == pytest.approx(quantile, abs=1e-6)
    assert two_sided_p(-quantile, df) == pytest.approx(0.05, abs=1e-6)


def test_did_recovers_synthetic_ten_percent_drop(spark, warehouse):
    daily_df = make_daily_panel_df(
        spark, [100, 110, 120, 130], [1000, 1100, 1080, 1170]
    )
    actual = {
        term: stats
        for term, *stats in rows(
            effect.run_causal_stage(daily_df, warehouse, THIRD_DAY_INTERVENTION)
        )
    }
    expected = {
        "intercept": [4.652825, 0.044004, 105.736248, 0.0, 4.530650, 4.775000, None],
        "treated": [2.302585, 0.062231, 37.000521, 0.000003, 2.129804, 2.475366, None],
        "post": [0.174688, 0.062231, 2.807080, 0.048461, 0.001906, 0.347469, None],
        "interaction": [
            -0.105361,
            0.088008,
            -1.197168,
            0.297338,
            -0.349710,
            0.138989,
            -10,
        ],
    }
    assert actual == {
        term: pytest.approx(values, abs=1e-6) for term, values in expected.items()
    }
    cutoff_df = warehouse.read("intervention_trend").filter("is_cutoff")
    assert rows(cutoff_df, "ride_date") == [(hour(48),)] * 2


def test_perfect_fit_returns_null_t_and_p_values(spark, warehouse):
    daily_df = make_daily_panel_df(spark, [7, 7, 9, 9], [30, 30, 11, 11])
    coefficients_df = effect.run_causal_stage(
        daily_df, warehouse, THIRD_DAY_INTERVENTION
    )
    assert (
        rows(coefficients_df, "std_error", "t_value", "p_value")
        == [(0, None, None)] * 4
    )


@pytest.mark.parametrize(
    ("control", "treated"), [([1, 2, 3, 4], [5, 6, 0, 0]), ([1, 0, 3, 0], [5, 0, 7, 0])]
)
def test_degenerate_design_is_reported_as_not_fitted(
    spark, warehouse, control, treated
):
    daily_df = make_daily_panel_df(spark, control, treated)
    assert (
        rows(effect.run_causal_stage(daily_df, warehouse, THIRD_DAY_INTERVENTION)) == []
    )
    assert warehouse.read_report("causal_report")["fitted"] is False
    assert (
        rows(
            did.estimate_effect(
                did.build_design_matrix(daily_df, THIRD_DAY_INTERVENTION)
            )
        )
        == []
    )


def test_cell_means_and_ols_estimates_match_mllib(spark, sample_data):
    design_df = effect.build_borough_design_matrix(Inputs(spark, sample_data))
    interaction_row = (
        effect.causal_report(spark, sample_data).filter("term = 'interaction'").first()
    )
    assembled_df = VectorAssembler(
        inputCols=list(did.TERMS), outputCol="features"
    ).transform(design_df)
    model = LinearRegression(labelCol="log_trips", solver="normal").fit(assembled_df)
    expected = (model.coefficients[2], model.summary.coefficientStandardErrors[2])
    assert (interaction_row.estimate, interaction_row.std_error) == pytest.approx(
        expected
    )
    assert did.estimate_effect(design_df).first()[:2] == pytest.approx(expected)
    assert interaction_row.p_value == pytest.approx(model.summary.pValues[2], abs=1e-6)


@pytest.mark.parametrize("term", ["0.1", "0", "0.3 * id + 0.7"])
def test_least_squares_returns_none_for_collinear_terms(spark, term):
    terms = {"id": col("id"), "other": expr(term)}
    assert (
        least_squares(spark.range(0, 1000, numPartitions=7), sin("id"), terms) is None
    )


def test_trip_regression_matches_reference_ols(spark, data_dir):
    trips_sql = f"""
        SELECT ln(total_amount), treated, post, treated * post, ln(trip_distance)
        FROM {STUDY_BOROUGH_TRIPS} WHERE {positive("trip_distance")} AND {positive("total_amount")}"""
    observations = fetch_sql_rows(data_dir, trips_sql)
    coefficients_df = prices.trip_price_regression(spark, data_dir)
    assert_matches_reference_ols(
        coefficients_df, [*did.TERMS, "log_distance"], observations
    )
    custom_coefficients_df = prices.trip_price_regression(
        spark, data_dir, outcome=log("trip_distance"), terms={"after": col("post")}
    )
    assert_matches_reference_ols(
        custom_coefficients_df, ["after"], [(row[4], row[2]) for row in observations]
    )


def test_linear_lag_model_matches_reference_ols(spark, data_dir):
    observations = [row[2:] for row in fetch_sql_rows(data_dir, TRAINING_MATRIX_SQL)]
    terms = ["lag_1", "lag_24", "lag_168", "hour_of_day", "day_of_week"]
    assert_matches_reference_ols(
        linear_lag_model_fit(spark, data_dir), terms, observations
    )


def test_parallel_trends_check_matches_reference_ols(spark, data_dir):
    pre_period_sql = f"SELECT gap, ride_date::DATE - DATE '2019-02-02' FROM {DAILY_GAPS_SQL} WHERE post = 0"
    coefficients_df = robustness.did_parallel_trends(spark, data_dir)
    assert_matches_reference_ols(
        coefficients_df, ["daily_drift"], fetch_sql_rows(data_dir, pre_period_sql)
    )


def test_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    zone_days_sql = f"""
        SELECT pulocationid, dayofyear(ride_date), treated * post, ln(count(*))
        FROM {STUDY_BOROUGH_TRIPS} GROUP BY 1, 2, 3"""
    zone, day, treatment, outcome = np.array(
        fetch_sql_rows(data_dir, zone_days_sql), dtype=float
    ).T
    zones, days = np.unique(zone), np.unique(day)
    design_matrix = np.column_stack(
        [treatment, zone[:, None] == zones, day[:, None] == days]
    )
    coefficients = np.linalg.lstsq(design_matrix, outcome)[0]
    residual_ss = np.square(outcome - design_matrix @ coefficients).sum()
    assert_same_rows(
        rows(robustness.did_zone_fixed_effects(spark, data_dir)),
        [
            (
                coefficients[0],
                100 * np.expm1(coefficients[0]),
                residual_ss,
                len(day),
                len(zones),
                len(days),
            )
        ],
    )


@pytest.mark.parametrize(
    "cells",
    [
        [(1, 0, 0), (1, 1, 1), (2, 0, 0), (2, 1, 1)],
        [(1, 0, 0), (1, 1, 1), (2, 0, 0), (3, 1, 0)],
        [(1, 1, 1), (2, 0, 0), (2, 1, 0)],
    ],
    ids=["no control", "no control spans the change", "treated only afterwards"],
)
def test_fixed_effects_return_none_for_unidentified_effect(spark, cells):
    panel_df = create_small_dataframe(
        spark, cells, "unit int, day int, treated int"
    ).withColumn("y", rand(1))
    assert (
        two_way_fixed_effects(panel_df, "unit", col("day"), 2, "treated", "y") is None
    )


def test_bootstrap_is_close_to_normal_approximation(spark, data_dir):
    gaps_by_period_sql = (
        f"SELECT list(gap) FROM {DAILY_GAPS_SQL} GROUP BY post ORDER BY post"
    )
    pre_gaps, post_gaps = (
        np.array(gaps) for (gaps,) in fetch_sql_rows(data_dir, gaps_by_period_sql)
    )
    estimate = post_gaps.mean() - pre_gaps.mean()
    std_error = np.sqrt(
        pre_gaps.var() / len(pre_gaps) + post_gaps.var() / len(post_gaps)
    )
    (result,) = rows(robustness.did_bootstrap_interval(spark, data_dir))
    assert result[:2] == (pytest.approx(estimate), len(pre_gaps) + len(post_gaps))
    assert result[2] == pytest.approx(std_error, rel=0.1)
    confidence_interval = (estimate - 1.96 * std_error, estimate + 1.96 * std_error)
    assert result[3:] == pytest.approx(confidence_interval, abs=0.6 * std_error)


def test_newey_west_errors_match_sandwich_estimator(spark):
    treated = [50, 61, 0, 66, 58, 41, 0, 0, 47, 52, 39, 44]
    design_df = did.build_design_matrix(
        make_daily_panel_df(spark, [10] * 12, treated), Intervention(cutoff=hour(120))
    )
    day = np.flatnonzero(treated)
    gap = np.log(np.take(treated, day) / 10)
    x = np.column_stack([np.ones(len(day)), day >= 5])
    x_pinv = np.linalg.pinv(x)
    influence = x_pinv[1] * (gap - x @ x_pinv @ gap)
    kernels = (
        np.clip(1 - np.abs(day - day[:, None]) / (lag + 1), 0, 1) for lag in range(4)
    )
    expected = [
        (x_pinv[1] @ gap, len(day), lag, np.sqrt(influence @ kernel @ influence))
        for lag, kernel in enumerate(kernels)
    ]
    assert_same_rows(
        rows(did.estimate_newey_west_effect(design_df, max_lag=3)), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        robustness.did_serial_robust_errors,
        robustness.did_bootstrap_interval,
        robustness.did_zone_fixed_effects,
        prices.trip_price_regression,
        linear_lag_model_fit,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_data, job):
    assert rows(job(spark, empty_data)) == []

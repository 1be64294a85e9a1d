"""Check that every job expressible in plain SQL matches its reference query."""

import pytest

from curbcast.plans import drills
from curbcast.plans.backtests import all_zones, top_zones
from curbcast.plans.backtests import sql as backtest_sql
from curbcast.plans.causal import effect, prices, robustness
from curbcast.plans.causal import sql as causal_sql
from curbcast.plans.demand import analyst, quality, tables
from curbcast.plans.demand import sql as demand_sql
from curbcast.plans.feed import evaluation, forecasts, prepare
from curbcast.plans.feed import sql as feed_sql
from curbcast.plans.results import publish, scoring
from curbcast.plans.results import sql as results_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    tables.build_hourly_demand: demand_sql.HOURLY_DEMAND_SQL,
    tables.build_daily_borough_demand: demand_sql.DAILY_BOROUGH_DEMAND_SQL,
    tables.demand_hierarchy: demand_sql.DEMAND_HIERARCHY_SQL,
    tables.demand_layers_reconcile: demand_sql.LAYER_DIFFERENCES_SQL,
    tables.zone_weekly_profile: demand_sql.WEEKLY_PROFILE_SQL,
    analyst.demand_tables_sql: demand_sql.STORED_ROWS_BY_DAY_SQL,
    quality.trip_quarantine: demand_sql.TRIP_STATUS_SQL,
    quality.zone_join_audit: demand_sql.ZONE_JOIN_AUDIT_SQL,
    drills.backfill_recovery_drill: demand_sql.DAILY_ZONE_DEMAND_SQL,
    top_zones.top_zone_panel: backtest_sql.TOP_ZONE_PANEL_SQL,
    top_zones.gap_fill_sensitivity: backtest_sql.GAP_FILL_SENSITIVITY_SQL,
    all_zones.all_zones_backtest: backtest_sql.ALL_ZONES_SCORES_SQL,
    all_zones.hierarchy_backtest: backtest_sql.HIERARCHY_SCORES_SQL,
    prepare.series_validation: feed_sql.SERIES_VALIDATION_SQL,
    prepare.top_series: feed_sql.TOP_SERIES_SQL,
    prepare.panel_fill_gaps: feed_sql.FILLED_PANEL_SQL,
    prepare.holdout_split: feed_sql.HOLDOUT_SPLIT_SQL,
    prepare.training_matrix: feed_sql.TRAINING_MATRIX_SQL,
    prepare.series_context: feed_sql.SERIES_CONTEXT_SQL,
    prepare.lag_correlations: feed_sql.LAG_CORRELATIONS_SQL,
    forecasts.seasonal_naive_forecast: feed_sql.SEASONAL_NAIVE_FORECAST_SQL,
    forecasts.multi_model_forecast: feed_sql.MULTI_MODEL_FORECAST_SQL,
    forecasts.recursive_forecast: feed_sql.RECURSIVE_FORECAST_SQL,
    forecasts.best_model_forecast: feed_sql.BEST_MODEL_FORECAST_SQL,
    evaluation.rolling_origin_backtest: feed_sql.ROLLING_ORIGIN_SQL,
    publish.results_csv_roundtrip: results_sql.TYPED_RESULTS_SQL,
    publish.sample_quantile_forecast: results_sql.SAMPLE_QUANTILES_SQL,
    publish.merge_model_forecasts: results_sql.MERGED_RESULTS_SQL,
    publish.dashboard_feed: results_sql.DASHBOARD_FEED_SQL,
    publish.dashboard_series_view: results_sql.FIRST_SERIES_VIEW_SQL,
    scoring.model_leaderboard: results_sql.LEADERBOARD_SQL,
    scoring.wape_by_series: results_sql.WAPE_BY_SERIES_SQL,
    scoring.wape_by_horizon: results_sql.WAPE_BY_HORIZON_SQL,
    scoring.largest_forecast_errors: results_sql.LARGEST_ERRORS_SQL,
    scoring.sample_band_coverage: results_sql.BAND_COVERAGE_SQL,
    scoring.sample_quantile_loss: results_sql.QUANTILE_LOSS_SQL,
    scoring.dashboard_headline: results_sql.HEADLINE_SCORES_SQL,
    effect.intervention_trend: causal_sql.INTERVENTION_TREND_SQL,
    effect.did_by_zone: causal_sql.EFFECT_BY_ZONE_SQL,
    effect.did_by_hour_of_day: causal_sql.EFFECT_BY_HOUR_SQL,
    effect.counterfactual_demand: causal_sql.COUNTERFACTUAL_DEMAND_SQL,
    robustness.did_placebo_cutoffs: causal_sql.PLACEBO_EFFECTS_SQL,
    robustness.did_control_sensitivity: causal_sql.EFFECT_BY_CONTROL_SQL,
    robustness.did_event_study: causal_sql.EVENT_STUDY_SQL,
    prices.price_elasticity: causal_sql.PRICE_ELASTICITY_SQL,
}


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])

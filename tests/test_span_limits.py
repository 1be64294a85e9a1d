"""Each job gives rows from exactly the span of hours that it needs, and none an hour sooner."""

import pytest

from curbcast import Study
from curbcast.plans.backtests import all_zones, top_zones
from curbcast.plans.feed import evaluation, forecasts
from tests.awkward import write_tables
from tests.support import hour

# The shortest span, and the rows that one series then gives.
SPAN_LIMITS_BY_JOB = {
    forecasts.seasonal_naive_forecast: (24, 168),
    forecasts.sample_path_inference: (24, 20),
    forecasts.zero_shot_forecast: (24, 168),
    forecasts.multi_model_forecast: (168, 168),
    forecasts.recursive_forecast: (168, 168),
    all_zones.all_zones_backtest: (192, 1),
    evaluation.auto_arima_forecast: (192, 168),
    evaluation.arima_prediction_intervals: (192, 168),
    forecasts.best_model_forecast: (336, 168),
    top_zones.boosted_backtest: (337, 168),
    top_zones.four_model_benchmark: (337, 4),
    evaluation.boosted_all_series_backtest: (337, 168),
    evaluation.boosted_model_scoring: (337, 168),
}


@pytest.mark.parametrize("job", SPAN_LIMITS_BY_JOB, ids=lambda job: job.__name__)
def test_shortest_span(spark, tmp_path, job):
    def rows_from(span):
        hours = [hour(5), hour(9), hour(5 + span - 1)]
        tables = {
            "demand_series": [("a", ds, 2.0) for ds in hours],
            "trips_jan": [(ds, 4, 5.0, 1.0) for ds in hours],
        }
        return job(
            spark, write_tables(tmp_path / str(span), tables), study=Study(trees=1)
        ).count()

    span, n_rows = SPAN_LIMITS_BY_JOB[job]
    assert (rows_from(span - 1), rows_from(span)) == (0, n_rows)

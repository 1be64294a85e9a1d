"""Tests for forecast reconciliation against NumPy medians and a dense least-squares solution."""

import numpy as np
import pytest

from curbcast.plans.backtests.all_zones import hierarchy_reconciled_forecast
from curbcast.plans.sql import PAID_TRIPS_WITH_DISTANCE
from tests.support import hour, rows, fetch_sql_rows

TOTAL_HOURS = 59 * 24


def test_reconciliation_matches_weighted_least_squares(spark, data_dir):
    hourly_sql = f"""
        SELECT borough, locationid, date_diff('hour', DATE '2019-01-01', pickup_hour), count(*)
        FROM {PAID_TRIPS_WITH_DISTANCE} JOIN taxi_zones ON pulocationid = locationid GROUP BY ALL"""
    zone_series = {}
    for borough, zone, t, n_trips in fetch_sql_rows(data_dir, hourly_sql):
        zone_series.setdefault((borough, zone), np.zeros(TOTAL_HOURS))[t] = n_trips
    node_masks = {("city", None, None): [True] * len(zone_series)}
    for borough, zone in zone_series:
        node_masks["borough", borough, None] = [
            other == borough for other, _ in zone_series
        ]
        node_masks["zone", borough, zone] = [other == zone for _, other in zone_series]

    summing_matrix = np.array(list(node_masks.values()), float)
    counts = summing_matrix @ np.array(list(zone_series.values()))
    future_hours = range(TOTAL_HOURS, TOTAL_HOURS + 168)
    base = np.column_stack(
        [np.median(counts[:, t % 168 :: 168], axis=1) for t in future_hours]
    )
    scale = counts.sum(axis=1, keepdims=True) ** -0.5
    reconciled = (
        summing_matrix @ np.linalg.lstsq(scale * summing_matrix, scale * base)[0]
    )

    result = rows(hierarchy_reconciled_forecast(spark, data_dir))
    by_key = {row[:4]: row[4:] for row in result}
    actual = np.array(
        [[by_key[(*node, hour(t))] for t in future_hours] for node in node_masks]
    )
    assert len(result) == base.size and (actual[..., 0] == base).all()
    assert actual[..., 1] == pytest.approx(reconciled, abs=1e-8)


def test_empty_input_returns_no_rows(spark, empty_data):
    assert rows(hierarchy_reconciled_forecast(spark, empty_data)) == []

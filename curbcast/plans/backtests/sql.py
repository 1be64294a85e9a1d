"""Reference SQL for the zone backtests that need no model fitting or sampling."""

from curbcast.plans.sql import (
    JANUARY_SPAN,
    SEASONAL_NAIVE_BACKTEST,
    ZONE_PANEL,
    filled,
    wape,
)

_TOP_ZONES = filled(f"""
    SELECT * FROM ({ZONE_PANEL})
    WHERE unique_id IN (SELECT unique_id FROM ({ZONE_PANEL}) GROUP BY unique_id
                        ORDER BY sum(y) DESC, unique_id::BIGINT LIMIT 20)""")
_SCORES = f"""coalesce(sum(y), 0) AS sum_actual, coalesce(sum(abs(y - forecast)), 0) AS abs_error,
    {wape()} AS wape"""

TOP_ZONE_PANEL_SQL = f"""
WITH {_TOP_ZONES} SELECT unique_id, ds, y, is_filled, age < 168 AS is_test FROM grid"""

UNFILLED_BASELINE_SQL = f"""
WITH {_TOP_ZONES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS back
             FROM panel),
last_day AS (SELECT unique_id, max(ds) AS last_ds, list(y ORDER BY ds) AS counts
             FROM numbered WHERE back BETWEEN 169 AND 192 GROUP BY ALL HAVING count(*) = 24),
forecasts AS (SELECT unique_id, last_ds + to_hours(ahead + 1) AS ds,
                     counts[ahead % 24 + 1] AS seasonal_naive
              FROM (SELECT *, unnest(range(168)) AS ahead FROM last_day))
SELECT unique_id, ds, seasonal_naive, y FROM forecasts LEFT JOIN panel USING (unique_id, ds)"""

GAP_FILL_SENSITIVITY_SQL = f"""
WITH {_TOP_ZONES}
SELECT true AS filled, count(DISTINCT unique_id) AS n_series, count(y) AS n_scored, {_SCORES}
FROM {SEASONAL_NAIVE_BACKTEST}
UNION ALL
SELECT false, count(DISTINCT unique_id), count(y), {_SCORES}
FROM (SELECT *, seasonal_naive AS forecast FROM ({UNFILLED_BASELINE_SQL}))"""

ALL_ZONES_SCORES_SQL = f"""
WITH {filled(ZONE_PANEL)} SELECT unique_id, {_SCORES} FROM {SEASONAL_NAIVE_BACKTEST} GROUP BY unique_id"""

HIERARCHY_SCORES_SQL = f"""
WITH {filled(ZONE_PANEL, JANUARY_SPAN)},
zones AS (SELECT * FROM {SEASONAL_NAIVE_BACKTEST} JOIN taxi_zones ON locationid::VARCHAR = unique_id),
nodes AS (
    SELECT 'zone' AS level, [unique_id] AS node, y, forecast FROM zones
    UNION ALL SELECT 'borough', [borough], sum(y), sum(forecast) FROM zones GROUP BY borough, ds
    UNION ALL SELECT 'city', [], sum(y), sum(forecast) FROM zones GROUP BY ds)
SELECT level, count(DISTINCT node) AS n_series, {_SCORES} FROM nodes GROUP BY level"""

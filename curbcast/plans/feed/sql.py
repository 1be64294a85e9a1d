"""Reference SQL queries for the feed jobs' output."""

from curbcast.plans.sql import FEED_PANEL, JANUARY_REPORTS, JANUARY_SPAN, filled, wape

_GRID = filled(FEED_PANEL)
_FUTURE = """
    future AS (SELECT unique_id, n_hours, step::INT AS step, last_ds + to_hours(step) AS ds
               FROM (SELECT *, unnest(range(1, 169)) AS step FROM grid WHERE age = 0))"""

SERIES_VALIDATION_SQL = f"""
WITH counts AS (
    SELECT unique_id, count(*) AS raw_rows, count(*) FILTER (NOT inside) AS stray_rows,
           count(*) FILTER (inside AND NOT coalesce(isfinite(y), false)) AS missing_rows
    FROM (SELECT *, ds >= '2019-01-01' AND ds < '2019-02-01' AS inside FROM demand_series)
    GROUP BY ALL),
gaps AS (
    SELECT *, date_diff('hour', lag(ds) OVER (PARTITION BY unique_id ORDER BY ds), ds) - 1 AS gap
    FROM ({FEED_PANEL}))
SELECT counts.*, count(ds) AS n_hours,
       raw_rows - stray_rows - missing_rows - count(ds) AS surplus_rows,
       min(ds) AS first_ds, max(ds) AS last_ds, coalesce(sum(gap), 0)::BIGINT AS gap_hours,
       coalesce(max(gap), 0) AS longest_gap, count(ds) >= 192 AS can_backtest
FROM counts LEFT JOIN gaps USING (unique_id)
GROUP BY counts.unique_id, raw_rows, stray_rows, missing_rows"""

TOP_SERIES_SQL = f"""
SELECT unique_id, row_number() OVER (ORDER BY round(total, 9) DESC, unique_id)::INT AS ranking,
       total, n_hours, total / nullif(sum(total) OVER (), 0) AS share
FROM (SELECT unique_id, sum(y) AS total, count(*) AS n_hours FROM ({FEED_PANEL}) GROUP BY ALL)
QUALIFY ranking <= 20"""

FILLED_PANEL_SQL = f"""
WITH {filled(f"SELECT unique_id, ds, max(y) AS y FROM {JANUARY_REPORTS} GROUP BY ALL")}
SELECT unique_id, ds, y, is_filled FROM grid"""

HOLDOUT_SPLIT_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds)::INT AS row_index,
       if(row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) <= 168, 'test', 'train')
       AS split
FROM ({FEED_PANEL})"""

TRAINING_MATRIX_SQL = f"""
WITH {_GRID}
SELECT unique_id, ds, y, lag(y, 1) OVER series AS lag_1, lag(y, 24) OVER series AS lag_24,
       lag(y, 168) OVER series AS lag_168, hour(ds)::INT AS hour_of_day,
       (isodow(ds) - 1)::INT AS day_of_week
FROM grid WHERE age >= 168
WINDOW series AS (PARTITION BY unique_id ORDER BY ds) QUALIFY lag_168 IS NOT NULL"""

SERIES_CONTEXT_SQL = f"""
WITH {_GRID}
SELECT unique_id, min(ds) AS context_start, max(ds) AS context_end, count(*)::INT AS n_values,
       list(y ORDER BY ds) AS context
FROM grid WHERE age >= 168 GROUP BY ALL"""

LAG_CORRELATIONS_SQL = f"""
WITH {_GRID},
pairs AS (SELECT *, lag(y, lag_hours) OVER (PARTITION BY unique_id, lag_hours ORDER BY ds) AS x
          FROM (SELECT *, unnest([1, 24, 168]) AS lag_hours FROM grid))
SELECT unique_id, lag_hours, count(x) AS n_pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(y, x) END AS correlation
FROM pairs GROUP BY ALL"""

SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {_GRID}, {_FUTURE}
SELECT f.unique_id, f.ds, step, y AS seasonal_naive
FROM future f JOIN grid g ON g.unique_id = f.unique_id AND hour(g.ds) = hour(f.ds) AND age < 24
WHERE f.n_hours >= 24"""

MULTI_MODEL_FORECAST_SQL = f"""
WITH {_GRID}, {_FUTURE}
SELECT f.unique_id, f.ds, max(y) FILTER (age < 24) AS seasonal_naive,
       max(y) FILTER (age = 168 - step) AS weekly_naive, median(y) AS hour_median
FROM future f JOIN grid g ON g.unique_id = f.unique_id AND hour(g.ds) = hour(f.ds)
WHERE f.n_hours >= 168 GROUP BY ALL"""

RECURSIVE_FORECAST_SQL = f"""
WITH RECURSIVE {_GRID},
rolled AS (
    SELECT unique_id, last_ds AS ds, 0 AS step, list(y ORDER BY age) AS past
    FROM grid WHERE age < 168 AND n_hours >= 168 GROUP BY unique_id, last_ds
    UNION ALL
    SELECT unique_id, ds + INTERVAL 1 HOUR, step + 1,
           [0.2 * past[1] + 0.3 * past[24] + 0.5 * past[168]] || past[1:167]
    FROM rolled WHERE step < 168)
SELECT unique_id, ds, step, past[1] AS forecast FROM rolled WHERE step > 0"""

BEST_MODEL_FORECAST_SQL = f"""
WITH {_GRID}, {_FUTURE},
winners AS (
    SELECT a.unique_id, season_length, sum(abs(a.y - s.y)) AS holdout_error
    FROM (SELECT *, unnest([24, 168]) AS season_length FROM grid WHERE age < 168) a
    JOIN grid s ON s.unique_id = a.unique_id AND s.age = 168 + a.age % season_length
    WHERE a.n_hours >= 336 GROUP BY a.unique_id, season_length
    QUALIFY row_number() OVER (PARTITION BY a.unique_id ORDER BY holdout_error, season_length) = 1)
SELECT f.unique_id, f.ds, season_length, holdout_error, y AS forecast
FROM future f JOIN winners USING (unique_id)
JOIN grid g ON g.unique_id = f.unique_id AND age = (168 - step) % season_length"""

ROLLING_ORIGIN_SQL = f"""
WITH {filled(FEED_PANEL, JANUARY_SPAN)},
targets AS (
    SELECT *, ds - to_hours(ahead) AS origin, unnest([24, 168]) AS season_length
    FROM (SELECT *, unnest(range(hour(ds), 168, 24)) AS ahead FROM grid))
SELECT origin, season_length, count(*) AS n_scored, sum(t.y) AS sum_actual,
       sum(abs(t.y - s.y)) AS abs_error, {wape()} AS wape
FROM targets t JOIN grid s
  ON s.unique_id = t.unique_id AND s.ds = origin + to_hours(ahead % season_length - season_length)
WHERE origin BETWEEN '2019-01-08' AND '2019-01-25' GROUP BY origin, season_length"""

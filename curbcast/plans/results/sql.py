"""Reference SQL defining the expected output of the results jobs."""

from curbcast.plans.sql import finite, wape

_PARSED_TIMESTAMP = "try_strptime(ds, '%Y-%m-%d %H:%M:%S')"

TYPED_RESULTS_SQL = f"""
SELECT unique_id,
       CASE WHEN isfinite({_PARSED_TIMESTAMP}) AND {_PARSED_TIMESTAMP}::VARCHAR = ds THEN {_PARSED_TIMESTAMP} END AS ds,
       {finite('seasonal_naive')} AS seasonal_naive, {finite('auto_arima')} AS auto_arima,
       {finite('boosted')} AS boosted, {finite('y')} AS y
FROM forecast_archive"""

MODEL_ERRORS_SQL = f"""
SELECT unique_id, ds, y, unnest(['seasonal_naive', 'auto_arima', 'boosted']) AS model,
       unnest([seasonal_naive, auto_arima, boosted]) - y AS miss
FROM ({TYPED_RESULTS_SQL})"""

_SAMPLE_VALUES = """(
    SELECT unique_id, context_end + to_hours(step) AS ds, x
    FROM (SELECT unique_id, context_end, unnest(sample_path) AS x,
                 generate_subscripts(sample_path, 1) AS step
          FROM model_samples)
    WHERE isfinite(x))"""
_DECILES = [decile / 10 for decile in range(1, 10)]

SAMPLE_QUANTILES_SQL = f"""
SELECT unique_id, ds, count(*) AS n_samples, quantile_cont(x, 0.1) AS q10,
       quantile_cont(x, 0.5) AS zero_shot, quantile_cont(x, 0.9) AS q90
FROM {_SAMPLE_VALUES} GROUP BY ALL"""

MERGED_RESULTS_SQL = f"""
SELECT results.*, zero_shot
FROM ({TYPED_RESULTS_SQL}) results LEFT JOIN ({SAMPLE_QUANTILES_SQL}) USING (unique_id, ds)"""

DASHBOARD_FEED_SQL = f"""
SELECT unique_id, ds, unnest(['Actual Demand', 'Boosted Forecast', 'Zero-Shot Forecast']) AS line,
       unnest([y, boosted, zero_shot]) AS demand
FROM ({MERGED_RESULTS_SQL}) WHERE ds IS NOT NULL"""

FIRST_SERIES_VIEW_SQL = f"""
SELECT unique_id, ds, y AS actual_demand, boosted AS boosted_forecast,
       zero_shot AS zero_shot_forecast
FROM ({MERGED_RESULTS_SQL}) WHERE ds IS NOT NULL QUALIFY unique_id = min(unique_id) OVER ()"""

_SCORES = f"""count(miss) AS n_scored, coalesce(sum(abs(miss)), 0) AS abs_error,
    coalesce(sum(y), 0) AS sum_actual, {wape()} AS wape"""

LEADERBOARD_SQL = f"""
WITH scores AS (
    SELECT model, {_SCORES}, {wape(sum_actual="sum(y) FILTER (miss IS NOT NULL)")} AS paired_wape
    FROM (SELECT unnest(['seasonal_naive', 'auto_arima', 'boosted']) AS model)
    LEFT JOIN ({MODEL_ERRORS_SQL}) USING (model) GROUP BY model)
SELECT *,
       100 * (wape / (SELECT nullif(wape, 0) FROM scores WHERE model = 'seasonal_naive') - 1)
       AS change_pct,
       row_number() OVER (ORDER BY wape, model)::INT AS ranking
FROM scores"""

WAPE_BY_SERIES_SQL = f"""
SELECT unique_id, model, count(*) AS n_rows, {_SCORES}
FROM ({MODEL_ERRORS_SQL}) GROUP BY unique_id, model"""

WAPE_BY_HORIZON_SQL = f"""
SELECT model, step, count(*) AS n_scored, sum(y) AS sum_actual, {wape("sum(abs(miss))")} AS wape,
       avg(miss) AS bias
FROM (SELECT *, date_sub('hour', min(ds) OVER (PARTITION BY unique_id), ds) + 1 AS step
      FROM ({MODEL_ERRORS_SQL}) WHERE ds IS NOT NULL)
WHERE miss IS NOT NULL GROUP BY model, step"""

LARGEST_ERRORS_SQL = f"""
SELECT model,
       row_number() OVER (PARTITION BY model ORDER BY abs_error DESC, unique_id, ds)::INT
       AS ranking, unique_id, ds, abs_error
FROM (SELECT model, unique_id, ds, max(abs(miss)) AS abs_error
      FROM ({MODEL_ERRORS_SQL}) WHERE ds IS NOT NULL AND miss IS NOT NULL GROUP BY ALL)
QUALIFY ranking <= 20"""

BAND_COVERAGE_SQL = f"""
SELECT unique_id, count(*) AS n_scored, count(*) FILTER (q10 - y > 0.000001) AS n_below,
       count(*) FILTER (y - q90 > 0.000001) AS n_above,
       1 - (n_below + n_above) / n_scored AS coverage, avg(q90 - q10) AS mean_width
FROM ({TYPED_RESULTS_SQL}) JOIN ({SAMPLE_QUANTILES_SQL}) USING (unique_id, ds)
WHERE y IS NOT NULL GROUP BY unique_id"""

QUANTILE_LOSS_SQL = f"""
WITH deciles AS (
    SELECT unique_id, ds, unnest({_DECILES}::DOUBLE[]) AS level,
           unnest(quantile_cont(x, {_DECILES})) AS value
    FROM {_SAMPLE_VALUES} GROUP BY unique_id, ds)
SELECT level, count(*) AS n_scored,
       {wape("2 * sum(abs(y - value) * if(y > value, level, 1 - level))", "sum(y)")}
       AS weighted_loss,
       avg((y - value <= 0.000001)::INT) AS share_at_or_below
FROM ({TYPED_RESULTS_SQL}) JOIN deciles USING (unique_id, ds) WHERE y IS NOT NULL GROUP BY level"""

HEADLINE_SCORES_SQL = f"""
WITH scores AS (
    SELECT unnest(['seasonal_naive', 'auto_arima', 'boosted', 'zero_shot']) AS model,
           count(*) AS n_scored, sum(y) AS sum_actual, sum(abs(seasonal_naive - y)) AS baseline,
           unnest([sum(abs(seasonal_naive - y)), sum(abs(auto_arima - y)), sum(abs(boosted - y)),
                   sum(abs(zero_shot - y))]) AS abs_error
    FROM ({MERGED_RESULTS_SQL}) WHERE COLUMNS(*) IS NOT NULL)
SELECT model, n_scored, {wape()} AS wape,
       100 * (wape / nullif({wape("baseline")}, 0) - 1) AS change_pct,
       row_number() OVER (ORDER BY wape, model)::INT AS ranking
FROM scores"""

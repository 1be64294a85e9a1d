"""Shared fragments of the reference SQL that defines each job's output under the default study.

The SQL uses the DuckDB dialect and queries views named after the input files. It is written for
clarity rather than scale, and the tests validate the Spark jobs against it.
"""

OBSERVED_SPAN = "SELECT min(ds) AS first_ds, max(ds) AS last_ds FROM panel"
JANUARY_SPAN = (
    "SELECT TIMESTAMP '2019-01-01' AS first_ds, TIMESTAMP '2019-01-31 23:00' AS last_ds"
)


def finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def positive(column: str) -> str:
    return f"coalesce(isfinite({column}) AND {column} > 0, false)"


def rounded_mean(column: str) -> str:
    """Build a fixed-point (scale 9) mean, rounded half up to two decimals by integer division."""
    scaled_sum = f"sum(({column}::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT)"
    return (
        f"(({scaled_sum} + 5000000 * count(*)) // (10000000 * count(*)))::DOUBLE / 100"
    )


def wape(abs_error: str = "abs_error", sum_actual: str = "sum_actual") -> str:
    return f"coalesce(100 * {abs_error} / nullif({sum_actual}, 0), 0)"


def filled(panel_sql: str, span_sql: str = OBSERVED_SPAN) -> str:
    """Build the CTEs for ``panel`` and its gap-filled hourly ``grid``.

    In ``grid``, ``age`` counts the hours until the span's end and ``n_hours`` is the span's length.
    """
    return f"""
    panel AS ({panel_sql}),
    hours AS (SELECT *, unnest(generate_series(first_ds, last_ds, INTERVAL 1 HOUR)) AS ds
              FROM (SELECT DISTINCT unique_id, (SELECT first_ds FROM ({span_sql})) AS first_ds,
                           (SELECT last_ds FROM ({span_sql})) AS last_ds FROM panel)),
    grid AS (SELECT unique_id, ds, last_ds, date_diff('hour', ds, last_ds) AS age,
                    date_diff('hour', first_ds, last_ds) + 1 AS n_hours,
                    present IS NULL AS is_filled, CASE WHEN present THEN y ELSE 0 END AS y
             FROM hours LEFT JOIN (SELECT *, true AS present FROM panel) USING (unique_id, ds))"""


def did_estimates(observations_sql: str, by: str) -> str:
    """Build a query that estimates the difference-in-differences interaction term per group.

    The observations must have ``treated``, ``post`` and ``trips`` columns.
    """
    return f"""
    SELECT {by}, sum(CASE WHEN treated = post THEN mean ELSE -mean END) AS estimate,
           sqrt(sum(n * variance) / (sum(n) - 4) * sum(1 / n)) AS std_error,
           100 * (exp(estimate) - 1) AS percent_effect, sum(n)::BIGINT AS n_obs
    FROM (SELECT {by}, treated, post, count(*) AS n, avg(ln(trips)) AS mean,
                 var_pop(ln(trips)) AS variance
          FROM ({observations_sql}) GROUP BY ALL)
    GROUP BY {by} HAVING count(*) = 4 AND sum(n) > 4"""


RAW_TRIPS = """(
    SELECT *, date_trunc('hour', tpep_pickup_datetime)::TIMESTAMP AS pickup_hour,
           date_trunc('day', tpep_pickup_datetime)::TIMESTAMP AS ride_date,
           strftime(tpep_pickup_datetime, '%Y-%m') = own_month AS in_month
    FROM (SELECT *, 'trips_jan' AS source_table, '2019-01' AS own_month FROM trips_jan
          UNION ALL BY NAME
          SELECT *, 'trips_feb' AS source_table, '2019-02' AS own_month FROM trips_feb))"""
ALL_TRIPS = f"(SELECT * FROM {RAW_TRIPS} WHERE in_month)"
PAID_TRIPS = f"(SELECT * FROM {ALL_TRIPS} WHERE {positive('fare_amount')})"
PAID_TRIPS_WITH_DISTANCE = (
    f"(SELECT * FROM {PAID_TRIPS} WHERE {positive('trip_distance')})"
)
JANUARY_PAID_TRIPS_WITH_DISTANCE = (
    f"(SELECT * FROM {PAID_TRIPS_WITH_DISTANCE} WHERE source_table = 'trips_jan')"
)
TRIPS_WITH_BOROUGH = f"""(
    SELECT *, (borough = 'Manhattan')::INT AS treated, (ride_date >= '2019-02-02')::INT AS post
    FROM {PAID_TRIPS} JOIN taxi_zones ON pulocationid = locationid)"""
STUDY_BOROUGH_TRIPS = (
    f"(SELECT * FROM {TRIPS_WITH_BOROUGH} WHERE borough IN ('Manhattan', 'Brooklyn'))"
)
BOROUGH_DAYS = f"""(
    SELECT ride_date, borough, treated, post, count(*) AS trips
    FROM {STUDY_BOROUGH_TRIPS} GROUP BY ALL)"""
ZONE_PANEL = f"""
    SELECT pulocationid::VARCHAR AS unique_id, pickup_hour AS ds, count(*)::DOUBLE AS y
    FROM {JANUARY_PAID_TRIPS_WITH_DISTANCE} WHERE pulocationid IS NOT NULL GROUP BY ALL"""

JANUARY_REPORTS = f"""(
    SELECT unique_id, date_trunc('hour', ds)::TIMESTAMP AS ds, {finite('y')} AS y
    FROM demand_series WHERE ds >= '2019-01-01' AND ds < '2019-02-01')"""
VALID_REPORTS = f"(SELECT * FROM {JANUARY_REPORTS} WHERE y IS NOT NULL)"
FEED_PANEL = f"SELECT unique_id, ds, max(y) AS y FROM {VALID_REPORTS} GROUP BY ALL"

# The holdout week of ``grid``, with a seasonal naive forecast that repeats the last training day.
SEASONAL_NAIVE_BACKTEST = """(
    SELECT actual.unique_id, actual.ds, actual.y, source.y AS forecast
    FROM grid actual JOIN grid source
      ON source.unique_id = actual.unique_id AND source.age = 168 + actual.age % 24
    WHERE actual.age < 168 AND actual.n_hours >= 192)"""

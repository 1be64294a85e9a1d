"""Reference SQL for the causal jobs that do not require solving a linear system."""

from curbcast.plans.sql import (
    BOROUGH_DAYS,
    TRIPS_WITH_BOROUGH,
    STUDY_BOROUGH_TRIPS,
    did_estimates,
    positive,
)

INTERVENTION_TREND_SQL = f"""
SELECT ride_date, borough, trips AS total_trips, ln(trips) AS log_trips, treated AS is_manhattan,
       post AS is_post_hike, treated * post AS interaction, ride_date = '2019-02-02' AS is_cutoff
FROM {BOROUGH_DAYS}"""

EFFECT_BY_ZONE_SQL = did_estimates(
    f"""
    SELECT pulocationid AS zone_id, ride_date, treated, post, count(*) AS trips
    FROM {STUDY_BOROUGH_TRIPS} WHERE treated = 1 GROUP BY ALL
    UNION ALL
    SELECT unnest((SELECT list(locationid) FROM taxi_zones)), ride_date, treated, post, trips
    FROM {BOROUGH_DAYS} WHERE treated = 0""",
    by="zone_id",
)

EFFECT_BY_HOUR_SQL = did_estimates(
    f"""
    SELECT hour(pickup_hour)::INT AS hour_of_day, ride_date, treated, post, count(*) AS trips
    FROM {STUDY_BOROUGH_TRIPS} GROUP BY ALL""",
    by="hour_of_day",
)

PLACEBO_EFFECTS_SQL = did_estimates(
    f"""
    SELECT cutoff, treated, (ride_date >= cutoff)::INT AS post, trips
    FROM (SELECT *, unnest(generate_series(TIMESTAMP '2019-01-08', TIMESTAMP '2019-01-26',
                                           INTERVAL 1 DAY)) AS cutoff
          FROM {BOROUGH_DAYS} WHERE post = 0)""",
    by="cutoff",
)

EFFECT_BY_CONTROL_SQL = did_estimates(
    f"""
    SELECT borough AS control, ride_date, treated, post, count(*) AS trips
    FROM {TRIPS_WITH_BOROUGH} WHERE treated = 0 GROUP BY ALL
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT borough) FROM taxi_zones)), ride_date, treated, post, trips
    FROM {BOROUGH_DAYS} WHERE treated = 1""",
    by="control",
)

EVENT_STUDY_SQL = f"""
WITH weeks AS (
    SELECT floor(date_diff('day', DATE '2019-02-02', ride_date) / 7)::INT AS relative_week,
           count(*) FILTER (treated = 1) AS treated_days,
           count(*) FILTER (treated = 0) AS control_days,
           avg(ln(trips)) FILTER (treated = 1) - avg(ln(trips)) FILTER (treated = 0) AS log_gap
    FROM {BOROUGH_DAYS} GROUP BY relative_week HAVING log_gap IS NOT NULL)
SELECT *, 100 * (exp(estimate) - 1) AS percent_effect
FROM (SELECT *, log_gap - (SELECT log_gap FROM weeks WHERE relative_week = -1) AS estimate
      FROM weeks)"""

COUNTERFACTUAL_DEMAND_SQL = f"""
WITH days AS (
    SELECT *, unnest(range(TIMESTAMP '2019-01-01', TIMESTAMP '2019-03-01', INTERVAL 1 DAY))
           AS ride_date
    FROM (SELECT DISTINCT pulocationid, borough FROM {TRIPS_WITH_BOROUGH})),
counts AS (SELECT pulocationid, ride_date, count(*) AS n FROM {TRIPS_WITH_BOROUGH} GROUP BY ALL),
forecasts AS (
    SELECT *, avg(coalesce(n, 0)) FILTER (ride_date < '2019-02-02')
              OVER (PARTITION BY pulocationid, isodow(ride_date)) AS forecast
    FROM days LEFT JOIN counts USING (pulocationid, ride_date))
SELECT pulocationid AS zone_id, borough, sum(forecast) AS expected_trips,
       coalesce(sum(n), 0)::BIGINT AS actual_trips,
       100 * (actual_trips / nullif(expected_trips, 0) - 1) AS percent_gap
FROM forecasts WHERE ride_date >= '2019-02-02' GROUP BY pulocationid, borough"""

PRICE_ELASTICITY_SQL = f"""
WITH days AS (
    SELECT ride_date, treated, post, ln(count(*)) AS demand,
           ln(avg(fare_amount + if({positive('congestion_surcharge')}, congestion_surcharge, 0)))
           AS price
    FROM {STUDY_BOROUGH_TRIPS} GROUP BY ALL),
cells AS (SELECT if(treated = post, 1, -1) AS sign, avg(demand) AS demand, avg(price) AS price
          FROM days GROUP BY treated, post)
SELECT sum(sign * demand) AS demand_effect, sum(sign * price) AS price_effect,
       demand_effect / nullif(round(price_effect, 12), 0) AS elasticity
FROM cells HAVING count(*) = 4"""

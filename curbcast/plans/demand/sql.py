"""Reference SQL queries for the demand jobs' output."""

from curbcast.plans.sql import (
    JANUARY_PAID_TRIPS_WITH_DISTANCE,
    PAID_TRIPS_WITH_DISTANCE,
    PAID_TRIPS,
    TRIPS_WITH_BOROUGH,
    RAW_TRIPS,
    STUDY_BOROUGH_TRIPS,
    positive,
    rounded_mean,
)

_TRIPS_AND_FARE = f"count(*) AS total_trips, {rounded_mean('fare_amount')} AS avg_fare"


def hourly_demand_sql(trips_relation: str) -> str:
    return f"""
    SELECT pickup_hour, pulocationid AS pickup_zone_id, {_TRIPS_AND_FARE},
           {rounded_mean('trip_distance')} AS avg_distance
    FROM {trips_relation} GROUP BY ALL"""


HOURLY_DEMAND_SQL = hourly_demand_sql(JANUARY_PAID_TRIPS_WITH_DISTANCE)

DAILY_BOROUGH_DEMAND_SQL = f"""
SELECT ride_date, borough, {_TRIPS_AND_FARE} FROM {STUDY_BOROUGH_TRIPS} GROUP BY ALL"""

STORED_ROWS_BY_DAY_SQL = f"""
SELECT table_name, ride_date, count(*) AS n_rows, sum(trips)::BIGINT AS total_trips,
       max(trips) AS peak_trips
FROM (SELECT 'daily_borough_demand', ride_date, total_trips FROM ({DAILY_BOROUGH_DEMAND_SQL})
      UNION ALL
      SELECT 'hourly_zone_demand', pickup_hour::DATE::TIMESTAMP, total_trips
      FROM ({HOURLY_DEMAND_SQL})) stored(table_name, ride_date, trips)
GROUP BY ALL"""

DAILY_ZONE_DEMAND_SQL = f"""
SELECT ride_date, pulocationid AS zone_id, borough, {_TRIPS_AND_FARE}
FROM {TRIPS_WITH_BOROUGH} GROUP BY ALL"""

DEMAND_HIERARCHY_SQL = f"""
WITH trips AS (SELECT * FROM {PAID_TRIPS_WITH_DISTANCE} LEFT JOIN taxi_zones ON pulocationid = locationid)
SELECT 'zone' AS level, pickup_hour, borough, pulocationid AS zone_id, {_TRIPS_AND_FARE}
FROM trips GROUP BY ALL
UNION ALL SELECT 'borough', pickup_hour, borough, NULL, {_TRIPS_AND_FARE} FROM trips GROUP BY ALL
UNION ALL SELECT 'city', pickup_hour, NULL, NULL, {_TRIPS_AND_FARE} FROM trips GROUP BY ALL"""

LAYER_DIFFERENCES_SQL = f"""
SELECT ride_date, borough, count(*) AS daily_trips, count(*) FILTER (driven) AS hourly_trips,
       count(DISTINCT (pickup_hour, pulocationid)) FILTER (driven) AS hourly_rows,
       daily_trips - hourly_trips AS difference
FROM (SELECT *, {positive('trip_distance')} AS driven FROM {STUDY_BOROUGH_TRIPS})
GROUP BY ride_date, borough"""

WEEKLY_PROFILE_SQL = f"""
WITH counts AS (
    SELECT pulocationid AS zone_id, (isodow(pickup_hour) - 1) * 24 + hour(pickup_hour) AS slot,
           count(*) AS n
    FROM {PAID_TRIPS_WITH_DISTANCE} WHERE pulocationid IS NOT NULL GROUP BY ALL),
slots AS (SELECT zone_id, unnest(range(168)) AS slot FROM (SELECT DISTINCT zone_id FROM counts)),
weekdays AS (
    SELECT isodow(d) - 1 AS weekday, count(*) AS n_days
    FROM range(DATE '2019-01-01', DATE '2019-03-01', INTERVAL 1 DAY) t(d) GROUP BY ALL)
SELECT zone_id, weekday::INT AS day_of_week, (slot % 24)::INT AS hour_of_day,
       coalesce(n, 0) AS trips, trips / n_days AS mean_trips
FROM slots LEFT JOIN counts USING (zone_id, slot) JOIN weekdays ON weekday = slot // 24"""

TRIP_STATUS_SQL = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY source_table) AS share
FROM (SELECT source_table,
             CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_time'
                  WHEN NOT in_month THEN 'outside_month'
                  WHEN NOT {positive('fare_amount')} THEN 'bad_fare'
                  WHEN NOT {positive('trip_distance')} THEN 'bad_distance'
                  ELSE 'valid' END AS status,
             count(*) AS trips
      FROM {RAW_TRIPS} GROUP BY ALL)"""

ZONE_JOIN_AUDIT_SQL = f"""
SELECT coalesce(pulocationid, locationid) AS zone_id, borough, coalesce(n, 0) AS trips,
       CASE WHEN zone_id IS NULL THEN 'no_id' WHEN locationid IS NULL THEN 'unmatched'
            WHEN n IS NULL THEN 'unused' WHEN borough IN ('Manhattan', 'Brooklyn') THEN 'studied'
            ELSE 'other' END AS status
FROM (SELECT pulocationid, count(*) AS n FROM {PAID_TRIPS} GROUP BY ALL)
FULL JOIN taxi_zones ON pulocationid = locationid"""

"""Ad hoc SQL queries that reference the stored demand tables by name."""

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans.demand import tables
from curbcast.plans.demand.tables import DAILY_TABLE, HOURLY_TABLE
from curbcast.sources.inputs import Inputs
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

ROWS_AND_TRIPS_BY_DAY = f"""
SELECT table_name, ride_date, count(*) AS n_rows, sum(total_trips) AS total_trips,
       max(total_trips) AS peak_trips
FROM (SELECT '{DAILY_TABLE}' AS table_name, ride_date, total_trips FROM {DAILY_TABLE}
      UNION ALL
      SELECT '{HOURLY_TABLE}', pickup_hour::DATE::TIMESTAMP_NTZ, total_trips FROM {HOURLY_TABLE})
GROUP BY table_name, ride_date"""


def demand_tables_sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    sql: str = ROWS_AND_TRIPS_BY_DAY,
) -> DataFrame:
    """Write the hourly and daily demand tables, then run a SQL query that references them by name.

    The default query returns each table's row and trip counts per day.
    """
    inputs = Inputs(spark, data_dir, study)
    warehouse = Warehouse(spark, out_dir)
    tables.store_hourly_demand(inputs.first_month_trips(), warehouse)
    tables.store_daily_demand(inputs, warehouse)
    return query_demand_tables(spark, warehouse.root, sql)


def query_demand_tables(
    spark: SparkSession, data_dir: str, sql: str = ROWS_AND_TRIPS_BY_DAY
) -> DataFrame:
    """Run a SQL query against the demand tables written to ``data_dir`` by any earlier session.

    They stay registered as ``hourly_zone_demand`` and ``daily_borough_demand`` in this session.
    """
    for name in (HOURLY_TABLE, DAILY_TABLE):
        Warehouse(spark, data_dir).register(name)
    return spark.sql(sql)

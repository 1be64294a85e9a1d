"""Estimates of the intervention's effect on prices and the price elasticity of demand."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, try_divide, when

from curbcast.functions.numeric import is_positive
from curbcast.functions.times import day_start
from curbcast.models.regression import coefficient_table, least_squares
from curbcast.operators import demand, did
from curbcast.operators.demand import DAILY_KEY
from curbcast.sources.inputs import Inputs
from curbcast.sources.schemas import (
    DISTANCE,
    FARE,
    PICKUP_TIME,
    PICKUP_ZONE,
    SURCHARGE,
    TOTAL_PAID,
)
from curbcast.study import DEFAULT_STUDY, Study

# Log price changes within this tolerance are floating-point noise, not real price changes.
_PRICE_CHANGE_TOLERANCE = 1e-12


def trip_price_regression(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    outcome: Column | None = None,
    terms: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Regress each trip's log total paid on the treatment indicators, controlling for distance.

    ``outcome`` and ``terms`` override the default model. They may use any trip column as well as
    ``treated``, ``post`` and ``interaction``.
    """
    inputs = Inputs(spark, data_dir, study)
    intervention = study.intervention
    if outcome is None:
        outcome = log(TOTAL_PAID)
    if terms is None:
        terms = {term: col(term) for term in did.TERMS} | {
            "log_distance": log(DISTANCE)
        }
    paid_trips = demand.filter_paid_trips_with_distance(inputs.trips()).filter(
        is_positive(col(TOTAL_PAID))
    )
    study_trips = demand.filter_by_boroughs(
        paid_trips, inputs.zones(), PICKUP_ZONE, intervention.boroughs
    )
    fit = least_squares(
        did.with_indicators(study_trips, intervention, PICKUP_TIME), outcome, terms
    )
    return coefficient_table(spark, fit).select(
        "term", "estimate", "std_error", "n_obs"
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the price elasticity of demand, where price is the fare plus the surcharge.

    The demand and price effects are difference-in-differences estimates on daily log values. The
    elasticity is null if the price did not change.
    """
    inputs = Inputs(spark, data_dir, study)
    intervention = study.intervention
    surcharge = when(is_positive(col(SURCHARGE)), col(SURCHARGE)).otherwise(0)
    zone_days = (
        demand.filter_paid_trips(inputs.trips())
        .groupBy(day_start(col(PICKUP_TIME)).alias("ride_date"), PICKUP_ZONE)
        .agg(
            count("*").alias("total_trips"), F.sum(col(FARE) + surcharge).alias("paid")
        )
    )
    daily = (
        demand.filter_by_boroughs(
            zone_days, inputs.zones(), PICKUP_ZONE, intervention.boroughs
        )
        .groupBy(*DAILY_KEY)
        .agg(F.sum("total_trips").alias("total_trips"), F.sum("paid").alias("paid"))
    )
    effects = did.build_design_matrix(daily, intervention).agg(
        did.did_aggregate(col("log_trips")).alias("demand_effect"),
        did.did_aggregate(log(col("paid") / col("total_trips"))).alias("price_effect"),
    )
    price_changed = F.abs("price_effect") > _PRICE_CHANGE_TOLERANCE
    return effects.dropna().withColumn(
        "elasticity", when(price_changed, try_divide("demand_effect", "price_effect"))
    )

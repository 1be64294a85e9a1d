"""The main difference-in-differences estimate, with breakdowns by zone and by hour."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, hour, lit, when

from curbcast.functions.numeric import percent_change, percent_effect, sum_or_zero
from curbcast.functions.times import wall_clock
from curbcast.models.regression import coefficient_table, least_squares
from curbcast.operators import demand, did
from curbcast.operators.demand import DAILY_KEY
from curbcast.plans.demand.tables import store_daily_demand
from curbcast.sources.inputs import Inputs
from curbcast.sources.schemas import PICKUP_TIME
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Intervention, Study

COEFFICIENT_TABLE = "causal_coefficients"
TREND_TABLE = "intervention_trend"


def build_borough_design_matrix(inputs: Inputs) -> DataFrame:
    """Build the design matrix: one row per day for each of the treated and control boroughs."""
    intervention = inputs.study.intervention
    daily = demand.aggregate_daily_borough_totals(
        inputs.trips(), inputs.zones(), intervention.boroughs
    )
    return did.build_design_matrix(daily, intervention)


def to_trend_table(design: DataFrame, intervention: Intervention) -> DataFrame:
    """Convert a borough design matrix to the schema used by the trend chart."""
    return design.select(
        *DAILY_KEY,
        "total_trips",
        "log_trips",
        col("treated").alias("is_manhattan"),
        col("post").alias("is_post_hike"),
        "interaction",
        (col("ride_date") == wall_clock(intervention.cutoff)).alias("is_cutoff"),
    )


def run_causal_stage(
    daily: DataFrame, warehouse: Warehouse, intervention: Intervention
) -> DataFrame:
    """Fit the regression on a stored daily panel and write the coefficient and trend tables."""
    design = did.build_design_matrix(daily, intervention)
    warehouse.replace(TREND_TABLE, to_trend_table(design, intervention))
    fit = least_squares(
        design, col("log_trips"), {term: col(term) for term in did.TERMS}
    )
    if fit is None:
        reason = "each borough needs days before and after the cutoff, and five in all"
        warehouse.report("causal_report", fitted=False, reason=reason)
    else:
        estimate = fit.estimates["interaction"]
        warehouse.report(
            "causal_report", fitted=True, n_obs=fit.n_obs, estimate=estimate
        )
    effect = when(col("term") == "interaction", percent_effect(col("estimate")))
    coefficients = coefficient_table(warehouse.spark, fit).drop("n_obs")
    return warehouse.replace(
        COEFFICIENT_TABLE, coefficients.withColumn("percent_effect", effect)
    )


def causal_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate the price change's effect on the treated borough and return the coefficient table.

    Regresses log daily trips on ``treated``, ``post`` and their ``interaction``, whose
    ``percent_effect`` is the treatment effect. A failed fit is reported and returns no rows.
    """
    warehouse = Warehouse(spark, out_dir)
    daily = store_daily_demand(Inputs(spark, data_dir, study), warehouse)
    return run_causal_stage(daily, warehouse, study.intervention)


def intervention_trend(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return both boroughs' daily trips as used in the estimate, with the cutoff date flagged."""
    return to_trend_table(
        build_borough_design_matrix(Inputs(spark, data_dir, study)), study.intervention
    )


def did_by_zone(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the effect on each treated zone against the whole control borough.

    Days without trips are excluded, so only zones with both pre- and post-period trips are returned.
    """
    inputs = Inputs(spark, data_dir, study)
    intervention = study.intervention
    zone_days = demand.aggregate_daily_zone_totals(inputs.trips(), inputs.zones())
    treated, control = (
        zone_days.filter(col("borough") == name) for name in intervention.boroughs
    )
    return did.estimate_effect_with_shared_group(
        did.build_design_matrix(treated, intervention),
        by="zone_id",
        shared=did.build_design_matrix(
            demand.add_totals(control, DAILY_KEY), intervention
        ),
        side="control",
    )


def did_by_hour_of_day(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the effect for each hour of the day from that hour's daily trip counts."""
    inputs = Inputs(spark, data_dir, study)
    trips = inputs.trips().withColumn("hour_of_day", hour(PICKUP_TIME))
    daily = demand.aggregate_daily_borough_totals(
        trips, inputs.zones(), study.intervention.boroughs, by=["hour_of_day"]
    )
    return did.estimate_effect(
        did.build_design_matrix(daily, study.intervention), by=["hour_of_day"]
    )


def counterfactual_demand(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each zone's post-period trips with its pre-period means for the same weekdays.

    No control group is needed, so the gap in untreated zones reflects citywide changes.
    """
    inputs = Inputs(spark, data_dir, study)
    cutoff = study.intervention.cutoff
    days = [day for file in study.trip_files for day in file.period.days]
    pre_counts = Counter(day.weekday() for day in days if day < cutoff.date())
    post_counts = Counter(day.weekday() for day in days if day >= cutoff.date())
    # Weighting pre-period trips this way equals summing each weekday's mean over the post-period.
    weights = [
        post_counts[weekday] / pre_counts[weekday] if pre_counts[weekday] else 0.0
        for weekday in range(7)
    ]
    weighted_trips = col("total_trips") * get(lit(weights), F.weekday("ride_date"))
    is_post = col("ride_date") >= wall_clock(cutoff)
    return (
        demand.aggregate_daily_zone_totals(inputs.trips(), inputs.zones())
        .groupBy("zone_id", "borough")
        .agg(
            sum_or_zero(when(~is_post, weighted_trips)).alias("expected_trips"),
            sum_or_zero(when(is_post, col("total_trips"))).alias("actual_trips"),
        )
        .withColumn(
            "percent_gap", percent_change(col("actual_trips"), col("expected_trips"))
        )
    )

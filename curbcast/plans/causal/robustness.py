"""Robustness checks: placebo dates, alternative controls, fixed effects and bootstrapping."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from curbcast.functions.numeric import percent_effect
from curbcast.functions.times import wall_clock
from curbcast.models.fixed_effects import two_way_fixed_effects
from curbcast.models.regression import coefficient_table, least_squares
from curbcast.operators import demand, did
from curbcast.period import DAY
from curbcast.plans.causal.effect import build_borough_design_matrix
from curbcast.session import create_small_dataframe
from curbcast.sources.inputs import Inputs
from curbcast.study import DEFAULT_STUDY, Study

# Keep a full week on each side of a placebo cutoff, so both periods include every weekday.
_PLACEBO_MARGIN_DAYS = 7
_BOOTSTRAP_REPLICATES = 2000


def did_placebo_cutoffs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Run placebo tests with cutoffs in the pre-period, where no effect is expected."""
    start = study.trip_period.start
    n_pre_days = (study.intervention.cutoff - start).days
    offsets = range(_PLACEBO_MARGIN_DAYS, n_pre_days - _PLACEBO_MARGIN_DAYS + 1)
    design = build_borough_design_matrix(Inputs(spark, data_dir, study))
    return did.estimate_placebo_effects(
        design, [start + offset * DAY for offset in offsets]
    )


def did_control_sensitivity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Re-estimate the effect using each untreated borough name in the lookup as the control."""
    inputs = Inputs(spark, data_dir, study)
    daily = demand.aggregate_daily_borough_totals(inputs.trips(), inputs.zones())
    design = did.build_design_matrix(daily, study.intervention)
    controls = design.filter(col("treated") == 0).withColumnRenamed(
        "borough", "control"
    )
    treated = design.filter(col("treated") == 1)
    return did.estimate_effect_with_shared_group(
        controls, "control", treated, "treated"
    )


def did_event_study(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the weekly treated-control gap. Parallel trends imply a flat pre-period gap."""
    design = build_borough_design_matrix(Inputs(spark, data_dir, study))
    return did.estimate_event_study(design, study.intervention.cutoff)


def did_parallel_trends(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Test the parallel trends assumption on the pre-period.

    Regresses the daily treated-control gap in log trips on time. A ``daily_drift`` significantly
    different from 0 would continue past the cutoff and be mistaken for a treatment effect.
    """
    design = build_borough_design_matrix(Inputs(spark, data_dir, study))
    pre_period_gaps = did.compute_daily_differences(design).filter(col("post") == 0)
    days_from_cutoff = datediff("ride_date", wall_clock(study.intervention.cutoff))
    fit = least_squares(pre_period_gaps, col("gap"), {"daily_drift": days_from_cutoff})
    return coefficient_table(spark, fit)


def did_zone_fixed_effects(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the effect on the zone-by-day panel with zone and day fixed effects."""
    inputs = Inputs(spark, data_dir, study)
    period = study.trip_period
    zone_days = demand.aggregate_daily_zone_totals(inputs.trips(), inputs.zones())
    study_zone_days = zone_days.filter(col("borough").isin(study.intervention.boroughs))
    fit = two_way_fixed_effects(
        did.build_design_matrix(study_zone_days, study.intervention),
        unit="zone_id",
        day=datediff("ride_date", wall_clock(period.start)),
        n_days=len(period.days),
        treatment="interaction",
        outcome="log_trips",
    )
    schema = "estimate double, residual_ss double, n_obs bigint, n_zones bigint, n_days bigint"
    result = create_small_dataframe(spark, [astuple(fit)] if fit else [], schema)
    return result.select(
        "estimate",
        percent_effect(col("estimate")).alias("percent_effect"),
        *result.columns[1:]
    )


def did_bootstrap_interval(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Bootstrap a confidence interval, resampling whole days to account for common shocks."""
    design = build_borough_design_matrix(Inputs(spark, data_dir, study))
    return did.bootstrap_interval(design, _BOOTSTRAP_REPLICATES, study.seed)


def did_serial_robust_errors(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the estimate's Newey-West standard errors for lags of zero to seven days.

    The regression assumes independent days. A standard error that grows with ``lag_days``
    indicates serial correlation, meaning the regression overstates its precision.
    """
    return did.estimate_newey_west_effect(
        build_borough_design_matrix(Inputs(spark, data_dir, study)), max_lag=7
    )

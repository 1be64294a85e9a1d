"""Recovery drills: interrupt a resumable job, then resume it using only its persisted state.

Run these on a new cluster or file system before relying on recovery there. Each drill returns the
same result as an uninterrupted run.
"""

from pyspark.sql import DataFrame, SparkSession

from curbcast.plans.demand.incremental import daily_zone_demand_backfill
from curbcast.plans.full_study import StudyRun, full_study_run
from curbcast.sources.inputs import Inputs
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study


def backfill_recovery_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Stop the daily backfill after its first batch of days, then resume it."""
    warehouse_root = Warehouse(spark, out_dir).root
    daily_zone_demand_backfill(spark, data_dir, warehouse_root, study, max_slices=1)
    return daily_zone_demand_backfill(spark, data_dir, warehouse_root, study)


def study_recovery_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Stop the full study after the ``baselines`` stage, then resume it."""
    warehouse = Warehouse(spark, out_dir)
    StudyRun(Inputs(spark, data_dir, study), warehouse).advance(through="baselines")
    return full_study_run(spark, data_dir, warehouse.root, study)

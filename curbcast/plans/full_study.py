"""End-to-end study pipeline, from raw trip files to forecast scores and the causal effect."""

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.models.zero_shot import PredictorLoader, load_seasonal_draws
from curbcast.operators.accuracy import merge_forecast
from curbcast.plans.backtests import stages
from curbcast.plans.backtests.stages import BOOSTED_RESULTS
from curbcast.plans.causal.effect import (
    COEFFICIENT_TABLE,
    TREND_TABLE,
    run_causal_stage,
)
from curbcast.plans.demand import tables
from curbcast.plans.demand.tables import DAILY_TABLE, HOURLY_TABLE
from curbcast.session import create_small_dataframe
from curbcast.sources.files import get_file_fingerprint, require_paths
from curbcast.sources.inputs import Inputs
from curbcast.sources.results import BASELINE_RESULTS, FINAL_RESULTS, read_results
from curbcast.sources.schemas import to_ddl
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    load_predictor: PredictorLoader = load_seasonal_draws,
) -> DataFrame:
    """Run every stage not already completed in ``out_dir`` and return a one-row summary."""
    run = StudyRun(
        Inputs(spark, data_dir, study), Warehouse(spark, out_dir), load_predictor
    )
    run.advance()
    return run.summary()


class StudyRun:
    """A resumable study pipeline in which each stage reads the outputs of upstream stages.

    After writing its outputs, a stage writes a completion marker under ``receipts/`` that records
    the previous stage's marker ID. The first marker records a hash of the settings and input file
    fingerprints instead. A stage is skipped only if all markers up to its own match and its
    outputs are complete. An interruption, a corrupt output or a changed input therefore reruns
    only the affected stage and those downstream of it.
    """

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        load_predictor: PredictorLoader = load_seasonal_draws,
    ) -> None:
        self.inputs = inputs
        self.warehouse = warehouse
        self.study = inputs.study
        self.load_predictor = load_predictor

    def advance(self, through: str | None = None) -> list[str]:
        """Run pending stages up to and including ``through``, and return their names."""
        plan: dict[str, tuple[Callable[[], None], list[str]]] = {
            "hourly_demand": (self._hourly_demand, [HOURLY_TABLE]),
            "baselines": (self._baselines, [BASELINE_RESULTS]),
            "boosted": (self._boosted, [BOOSTED_RESULTS]),
            "daily_demand": (self._daily_demand, [DAILY_TABLE]),
            "causal_effect": (self._causal_effect, [COEFFICIENT_TABLE, TREND_TABLE]),
            "zero_shot": (self._zero_shot, [FINAL_RESULTS]),
        }
        if through is not None and through not in plan:
            raise ValueError(
                f"no stage named {through!r}; the stages are {', '.join(plan)}"
            )
        folder = self.warehouse.folder
        upstream_id = self._check_inputs()
        executed_stages = []
        for name, (run_stage, outputs) in plan.items():
            marker_file = f"receipts/{name}.json"
            marker = folder.find_json(marker_file) or {}
            if marker.get("basis") == upstream_id and all(
                map(self.warehouse.is_complete, outputs)
            ):
                log.info("stage %s is already finished", name)
            else:
                log.info("running stage %s", name)
                # Invalidate the old marker so partially overwritten outputs cannot look complete.
                folder.write_json(marker_file, {})
                run_stage()
                marker = {"basis": upstream_id, "id": uuid.uuid4().hex}
                folder.write_json(marker_file, marker)
                executed_stages.append(name)
            if name == through:
                break
            upstream_id = marker["id"]
        return executed_stages

    def summary(self) -> DataFrame:
        """Return row counts, each model's WAPE on its own stage's rows, and the percent effect.

        The zero-shot model is scored on the baseline rows, where a missing forecast counts as
        zero error. For sparse zones, see the paired WAPE in its report.
        """
        warehouse = self.warehouse
        counts = {
            "hourly_rows": warehouse.read_report(HOURLY_TABLE)["rows"],
            "daily_rows": warehouse.read(DAILY_TABLE).count(),
            "result_rows": self._results(FINAL_RESULTS).count(),
        }
        job_by_metric = {
            "seasonal_naive_wape": "baseline_backtest",
            "auto_arima_wape": "baseline_backtest",
            "boosted_wape": "boosted_backtest",
            "zero_shot_wape": "zero_shot_backtest",
        }
        metrics = {
            name: warehouse.read_report(job)[name]
            for name, job in job_by_metric.items()
        }
        effect = warehouse.read(COEFFICIENT_TABLE).agg(F.max("percent_effect"))
        metrics["percent_effect"] = effect.first()[0]
        schema = to_ddl(
            dict.fromkeys(counts, "bigint") | dict.fromkeys(metrics, "double")
        )
        return create_small_dataframe(
            warehouse.spark, [(*counts.values(), *metrics.values())], schema
        )

    def _check_inputs(self) -> str:
        """Fail fast on invalid inputs, then return a hash of the settings and file fingerprints."""
        inputs = self.inputs
        paths = [
            *(file.path for file in inputs.trip_files),
            inputs.locate(self.study.zone_file),
        ]
        require_paths(inputs.spark, *paths)
        # Loading an input validates its schema.
        inputs.trips()
        inputs.zones()
        fingerprints = [
            (path, get_file_fingerprint(inputs.spark, path)) for path in paths
        ]
        predictor_id = getattr(self.load_predictor, "__qualname__", self.load_predictor)
        return hashlib.sha256(
            repr((self.study, fingerprints, predictor_id)).encode()
        ).hexdigest()

    def _zones(self) -> DataFrame:
        return stages.build_top_zone_panel(
            self.warehouse.read(HOURLY_TABLE), self.study
        )

    def _results(self, name: str) -> DataFrame:
        return read_results(self.warehouse.spark, self.warehouse.path(name))

    def _hourly_demand(self) -> None:
        hourly = tables.store_hourly_demand(
            self.inputs.first_month_trips(), self.warehouse
        )
        tables.report_hourly_demand(hourly, self.warehouse)

    def _baselines(self) -> None:
        stages.run_baseline_stage(self._zones(), self.warehouse, self.study)

    def _boosted(self) -> None:
        stages.run_boosted_stage(self._zones(), self.warehouse, self.study)

    def _daily_demand(self) -> None:
        tables.store_daily_demand(self.inputs, self.warehouse)

    def _causal_effect(self) -> None:
        run_causal_stage(
            self.warehouse.read(DAILY_TABLE), self.warehouse, self.study.intervention
        )

    def _zero_shot(self) -> None:
        boosted = self.warehouse.read(BOOSTED_RESULTS)
        upstream_results = merge_forecast(
            self._results(BASELINE_RESULTS), boosted, "boosted"
        )
        stages.zero_shot_stage(
            self._zones(),
            upstream_results,
            self.warehouse,
            self.study,
            self.load_predictor,
        )

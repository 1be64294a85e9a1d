"""Command-line interface: ``curbcast JOB --data FOLDER [--out FOLDER] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.onnx_network import onnx_loader
from curbcast.period import Period
from curbcast.plans import drills, full_study
from curbcast.plans.backtests import all_zones, top_zones
from curbcast.plans.causal import effect, prices, robustness
from curbcast.plans.demand import analyst, incremental, ingest, quality, tables
from curbcast.plans.feed import evaluation, forecasts, prepare, transfer, tuning
from curbcast.plans.results import publish, scoring
from curbcast.sources.schemas import InputError
from curbcast.sources.warehouse import Warehouse
from curbcast.streaming import demand as live_demand
from curbcast.streaming import forecasts as live_forecasts
from curbcast.streaming.runtime import StreamSettings
from curbcast.study import DEFAULT_STUDY, Intervention, Study, TripFile

_JOB_MODULES = (
    *(tables, ingest, quality, incremental, analyst),
    *(top_zones, all_zones),
    *(prepare, forecasts, evaluation, transfer, tuning),
    *(publish, scoring),
    *(effect, robustness, prices),
    *(full_study, drills),
    *(live_demand, live_forecasts),
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}


def _hours(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


_PERIOD_ARG_OPTIONS = {"nargs": 2, "metavar": ("START", "END")}
# CLI options keyed by job parameter. A job exposes them only if it accepts that parameter.
_JOB_OPTIONS = {
    "table": {"--table": {"help": "name of the output table"}},
    "days": {"--days": {**_PERIOD_ARG_OPTIONS, "help": "days to fill, END excluded"}},
    "slice_days": {"--slice-days": {"type": int, "help": "days per commit"}},
    "max_slices": {
        "--max-slices": {"type": int, "help": "stop after this many commits"}
    },
    "sql": {
        "--sql": {"help": "a query on hourly_zone_demand and daily_borough_demand"}
    },
    "series": {"--series": {"help": "id of the series to show"}},
    "seasons": {
        "--seasons": {"type": _hours, "help": "season lengths to try, such as 24,168"}
    },
    "lag_lists": {
        "--lag-lists": {"type": _hours, "nargs": "+", "help": "such as 1,24 1,24,168"}
    },
    "load_predictor": {
        "--network": {"help": "pretrained ONNX network for zero-shot forecasts"}
    },
    "settings": {
        "--interval": {
            "help": "keep running, with a batch at this interval, such as '1 minute'"
        },
        "--files-per-batch": {
            "type": int,
            "help": "most files per folder in one batch",
        },
        "--state-partitions": {
            "type": int,
            "help": "partitions of a new stream's state",
        },
    },
}
_MODEL_SETTINGS = {
    "horizon": "hours to forecast and to hold out",
    "season": "hours after which the baseline and ARIMA expect demand to repeat",
    "top_k": "number of busiest zones, largest series or worst errors",
    "trees": "number of boosted trees",
    "tree_depth": "depth of each tree",
    "n_samples": "sample paths per series",
    "seed": "seed for trees, samples and resampling",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    options = {name: value for name, value in args.items() if value is not None}
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    try:
        study = _build_study(options)
    except ValueError as error:
        parser.error(str(error))
    builder = SparkSession.builder.appName(f"curbcast {options['job']}")
    try:
        _run_job(builder.getOrCreate(), study, options).show(truncate=40)
    except (InputError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_job(spark: SparkSession, study: Study, options: dict) -> DataFrame:
    """Run the selected job and return its result.

    If ``--out`` is set and the job does not write its own output, save the result to a table
    named after the job.
    """
    job = JOBS[options["job"]]
    if "search_dir" in options:
        study = tuning.with_chosen_settings(spark, options["search_dir"], study)
    job_params = inspect.signature(job).parameters
    kwargs = options | {
        "study": study,
        "settings": StreamSettings(**_select_options_for(StreamSettings, options)),
    }
    if "days" in options:
        kwargs["days"] = _parse_period(*options["days"])
    if "network" in options:
        kwargs["load_predictor"] = onnx_loader(spark, options["network"])
    result = job(
        spark, **{name: value for name, value in kwargs.items() if name in job_params}
    )
    if "out_dir" in options and "out_dir" not in job_params:
        return Warehouse(spark, options["out_dir"]).replace(options["job"], result)
    return result


def _build_study(options: dict) -> Study:
    settings = _select_options_for(Study, options) | {
        "intervention": Intervention(**_select_options_for(Intervention, options))
    }
    if "trip_files" in options:
        files = options["trip_files"]
        settings["trip_files"] = tuple(
            TripFile(path, _parse_period(*bounds)) for path, *bounds in files
        )
    if "feed_period" in options:
        settings["feed_period"] = _parse_period(*options["feed_period"])
    return Study(**settings)


def _select_options_for(settings_class: type, options: dict) -> dict:
    """Return the options that match fields of the ``settings_class`` dataclass."""
    return {
        name: options[name]
        for name in options.keys() & {f.name for f in fields(settings_class)}
    }


def _parse_period(start: str, end: str) -> Period:
    return Period(datetime.fromisoformat(start), datetime.fromisoformat(end))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    study_parser = _build_study_parser()
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_params = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, parents=[study_parser]
        )
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the inputs"
        )
        requires_out = (
            "out_dir" in job_params and job_params["out_dir"].default is not None
        )
        subparser.add_argument(
            "--out", dest="out_dir", required=requires_out, help="folder for outputs"
        )
        for parameter in filter(_JOB_OPTIONS.get, job_params):
            for flag, kwargs in _JOB_OPTIONS[parameter].items():
                subparser.add_argument(flag, **kwargs)
    return parser


def _build_study_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    input_group = parser.add_argument_group("input files, relative to --data")
    input_group.add_argument(
        "--trips",
        dest="trip_files",
        action="append",
        nargs=3,
        metavar=("FILE", "START", "END"),
        help="a trip file and its period, END excluded; repeat in time order",
    )
    input_group.add_argument(
        "--zones", dest="zone_file", help="zone lookup, CSV or Parquet"
    )
    input_group.add_argument(
        "--feed", dest="feed_file", help="hourly reports of other series"
    )
    input_group.add_argument(
        "--feed-period", **_PERIOD_ARG_OPTIONS, help="the time that the feed covers"
    )
    input_group.add_argument(
        "--results", dest="results_file", help="forecast results, CSV or Parquet"
    )
    input_group.add_argument(
        "--single-line-results",
        action="store_true",
        help="no id in the results CSV holds a line break, so many tasks can share one file",
    )
    input_group.add_argument(
        "--samples", dest="samples_file", help="an outside model's sample paths"
    )
    intervention_group = parser.add_argument_group("the price change")
    intervention_group.add_argument("--treated", help="borough where the price changed")
    intervention_group.add_argument("--control", help="borough where it did not")
    intervention_group.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="first day of the new price"
    )
    model_group = parser.add_argument_group("models")
    for name, help_text in _MODEL_SETTINGS.items():
        default = getattr(DEFAULT_STUDY, name)
        model_group.add_argument(
            f"--{name.replace('_', '-')}", type=int, help=f"{help_text} ({default})"
        )
    model_group.add_argument(
        "--lags", type=_hours, help="hours back that trees look (1,24,168)"
    )
    model_group.add_argument(
        "--settings-from",
        dest="search_dir",
        help="take the season and lags that a search stored",
    )
    return parser

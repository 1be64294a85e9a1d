"""Study configuration: input files, the price change under study and model settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time
from itertools import pairwise
from pathlib import PurePosixPath

from curbcast.period import DAY_HOURS, WEEK_HOURS, Period

LAGS = (1, DAY_HOURS, WEEK_HOURS)


@dataclass(frozen=True)
class TripFile:
    """A Parquet file or directory of trips and the period it covers.

    Every file contains out-of-period trips caused by faulty meter clocks; these are filtered out.
    Streaming reads use the declared ``schema``, which defaults to only the required columns.
    """

    path: str
    period: Period
    schema: str | None = None

    @property
    def name(self) -> str:
        return PurePosixPath(self.path).name.removesuffix(".parquet")


@dataclass(frozen=True)
class Intervention:
    """A price change in the ``treated`` borough starting at ``cutoff``; ``control`` was exempt."""

    treated: str = "Manhattan"
    control: str = "Brooklyn"
    cutoff: datetime = datetime(2019, 2, 2)

    def __post_init__(self) -> None:
        if self.treated == self.control:
            raise ValueError("the treated borough cannot be its own control")
        if self.cutoff.time() != time():
            raise ValueError(
                "demand is compared by day, so the cutoff must be a midnight"
            )

    @property
    def boroughs(self) -> list[str]:
        return [self.treated, self.control]


@dataclass(frozen=True)
class Study:
    """Settings shared by all jobs. The defaults describe the 2019 congestion surcharge.

    Relative paths are resolved against a job's data directory. Zone backtests use the first trip
    file; demand and causal jobs use all of them. ``season`` is the seasonal period of the baseline
    and of ARIMA, and ``lags`` are the offsets, in hours, of the global models' lag features.
    """

    trip_files: tuple[TripFile, ...] = (
        TripFile("trips_jan.parquet", Period.month(2019, 1)),
        TripFile("trips_feb.parquet", Period.month(2019, 2)),
    )
    zone_file: str = "taxi_zones.parquet"
    feed_file: str = "demand_series.parquet"
    feed_period: Period = Period.month(2019, 1)
    results_file: str = "forecast_archive.parquet"
    single_line_results: bool = False
    samples_file: str = "model_samples.parquet"
    intervention: Intervention = Intervention()
    horizon: int = WEEK_HOURS
    season: int = DAY_HOURS
    lags: tuple[int, ...] = LAGS
    top_k: int = 20
    trees: int = 100
    tree_depth: int = 4
    n_samples: int = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.trip_files:
            raise ValueError("a study needs at least one trip file")
        for earlier, later in pairwise(self.trip_files):
            if later.period.start < earlier.period.end:
                raise ValueError(
                    f"{later.path} must cover a period after that of {earlier.path}"
                )
        for setting in ("horizon", "top_k", "trees", "tree_depth", "n_samples"):
            if getattr(self, setting) < 1:
                raise ValueError(f"{setting} must be at least 1")
        if self.season < 2:
            raise ValueError("season must be at least 2")
        if not self.lags or min(self.lags) < 1 or len(set(self.lags)) < len(self.lags):
            raise ValueError(
                "lags must be one or more distinct positive numbers of hours"
            )

    @property
    def min_training_hours(self) -> int:
        """Minimum hours of history needed for one training row with all lag features."""
        return max(self.lags) + 1

    @property
    def trip_period(self) -> Period:
        return Period(self.trip_files[0].period.start, self.trip_files[-1].period.end)

    @property
    def trip_days(self) -> list[date]:
        return [day for file in self.trip_files for day in file.period.days]


DEFAULT_STUDY = Study()

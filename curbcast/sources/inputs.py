"""A study's input datasets, resolved against a data directory."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from curbcast.sources.files import resolve_path
from curbcast.sources.results import read_results
from curbcast.sources.schemas import (
    FEED_COLUMNS,
    SAMPLE_COLUMNS,
    read_validated_parquet,
)
from curbcast.sources.trips import read_trips
from curbcast.sources.zones import read_zones
from curbcast.study import DEFAULT_STUDY, Study, TripFile


@dataclass(frozen=True)
class Inputs:
    """Loads each input lazily, so a job requires only the files that it reads."""

    spark: SparkSession
    data_dir: str
    study: Study = DEFAULT_STUDY

    def locate(self, path: str) -> str:
        return resolve_path(self.data_dir, path)

    @property
    def trip_files(self) -> list[TripFile]:
        return [
            replace(file, path=self.locate(file.path)) for file in self.study.trip_files
        ]

    def trips(self) -> DataFrame:
        """Read and union all trip files, each filtered to its own period."""
        return read_trips(self.spark, self.trip_files)

    def first_month_trips(self) -> DataFrame:
        return read_trips(self.spark, self.trip_files[:1])

    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.locate(self.study.zone_file))

    def feed(self) -> DataFrame:
        """Read raw hourly reports from other markets.

        The feed includes duplicates, corrections and invalid timestamps.
        """
        return self._parquet(self.study.feed_file, FEED_COLUMNS)

    def results(self, missing_ok: bool = False) -> DataFrame | None:
        path = self.locate(self.study.results_file)
        return read_results(
            self.spark, path, missing_ok, self.study.single_line_results
        )

    def sample_paths(self) -> DataFrame:
        """Read an external model's sample paths.

        Element ``k`` (1-based) is the forecast for ``context_end`` + ``k`` hours.
        """
        return self._parquet(self.study.samples_file, SAMPLE_COLUMNS)

    def _parquet(self, path: str, columns: dict[str, str]) -> DataFrame:
        return read_validated_parquet(self.spark, self.locate(path), columns).select(
            *columns
        )

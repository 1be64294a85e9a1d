"""Small input tables covering edge cases. All data is synthetic, including the malformed text."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import hour

_TIME = pa.timestamp("us")
_ID = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_TRIP_SCHEMA = {
    "tpep_pickup_datetime": _TIME,
    "pulocationid": _ID,
    "fare_amount": _NUMBER,
    "trip_distance": _NUMBER,
    "total_amount": _NUMBER,
    "store_and_fwd_flag": _TEXT,
}
SCHEMAS = {
    "trips_jan": _TRIP_SCHEMA,
    "trips_feb": _TRIP_SCHEMA | {"congestion_surcharge": _NUMBER},
    "taxi_zones": {
        "locationid": _ID,
        "borough": _TEXT,
        "zone_name": _TEXT,
        "service_zone": _TEXT,
    },
    "demand_series": {"unique_id": _TEXT, "ds": _TIME, "y": _NUMBER},
    "forecast_archive": {"unique_id": _TEXT, "ds": _TEXT}
    | dict.fromkeys(("seasonal_naive", "auto_arima", "boosted", "y"), _NUMBER),
    "model_samples": {
        "unique_id": _TEXT,
        "context_end": _TIME,
        "sample_id": _ID,
        "sample_path": pa.list_(_NUMBER),
    },
}

ZONES = [
    (2, "Manhattan", "007", "Core"),
    (9, "Manhattan", '  Pier "A", north ', "N/A"),
    (10, "Brooklyn", "two\nlines", ""),
    (11, "Brooklyn", "back\\slash\\", None),
    (12, "manhattan", "Île", "Outer"),
    (13, "Brooklyn ", None, "Outer"),
    (14, None, "", "Outer"),
    (15, "Manhattan", "never used", "Core"),
]
_CONFUSABLE_IDS = ["7", "007", "7 ", "", "\u00e9", "e\u0301"]
SERIES_IDS = [*_CONFUSABLE_IDS, 'Yard, "east"', "two\r\nlines", "#x\\", "x" * 320]
_EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -3.5]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2018-12-2",
    "2018-12-32 00:00:00",
    "2019-02-29 00:00:00",
    "2018-12-25 24:00:00",
    "2018-12-25 23:59:60",
    "2018-12-25T01:00:00",
    "2018-12-25 1:00:00",
    "2018-12-25 01:00:00\n",
    " 2018-12-25 01:00:00",
    "2018-12-25 01:00:00.0",
    "27/12/2018 14:00",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet, filling missing trailing values with nulls."""
    output_dir.mkdir(exist_ok=True)
    for name, records in tables.items():
        write_table(output_dir / f"{name}.parquet", name, records)
    return str(output_dir)


def write_table(path: Path, name: str, records: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[name])
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "trips_jan": _make_trips(rng, datetime(2019, 1, 1), datetime(2019, 2, 1)),
        "trips_feb": _make_trips(rng, datetime(2019, 2, 1), datetime(2019, 3, 1)),
        "taxi_zones": ZONES,
        "demand_series": _make_reports(rng),
        "forecast_archive": _results(rng),
        "model_samples": _make_sample_paths(rng),
    }


def _maybe_inject_edge_case(rng: random.Random, value: float) -> float | None:
    return rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.08 else value


def _make_trips(rng: random.Random, start: datetime, end: datetime) -> list[tuple]:
    tick = timedelta(microseconds=1)
    edge_case_times = [
        start - tick,
        start,
        end - tick,
        end,
        None,
        datetime(2088, 1, 1),
        datetime(1969, 1, 1),
    ]
    pickup_times = edge_case_times * 4 + [
        start + rng.random() * (end - start) for _ in range(2400)
    ]
    trips = []
    for pickup_time in pickup_times:
        zone = rng.choice([2] * 7 + [9, 9, 9, 10, 10, 10, 11, 12, 13, 14, 999, None])
        fare = rng.choice([1.0, 1.01, 1.005, 0.004, 7.25, 12.5, 33.33, 123456789.12])
        distance = rng.randint(1, 900) / 100
        amounts = [
            _maybe_inject_edge_case(rng, amount)
            for amount in (fare, distance, fare + 3)
        ]
        flag = rng.choice(["N", "N", "N", "Y", "y", None])
        trips.append(
            (
                pickup_time,
                zone,
                *amounts,
                flag,
                _maybe_inject_edge_case(rng, 2.5 * (zone in (2, 9))),
            )
        )
    return trips + rng.choices(trips, k=200)


def _make_reports(rng: random.Random) -> list[tuple]:
    """Generate a demand feed that starts and ends partway through a day, well within January."""
    first_hour, last_hour = 31, 520
    reports = [
        (
            series_id,
            hour(offset + rng.choice([0, 0, 0.5])),
            _maybe_inject_edge_case(rng, y),
        )
        for sparsity, series_id in enumerate(SERIES_IDS[:7], start=1)
        for offset in range(
            first_hour + 20 * (sparsity % 3), last_hour - 30 * (sparsity % 2)
        )
        if rng.random() < 1.2 / sparsity
        for y in [rng.randint(0, 40 + 8 * (offset % 24)) / 4]
    ]
    for offset in range(first_hour, last_hour + 1):
        reports += [
            ("flat", hour(offset), 0.1),
            ("line", hour(offset), 3 + offset / 8),
            ("periodic", hour(offset), float(offset % 24 * 7 % 11)),
        ]
    corrections = [
        (series_id, ds, y and y / 2) for series_id, ds, y in rng.choices(reports, k=200)
    ]
    invalid_reports = [
        ("void", hour(3), nan),
        ("void", hour(700), None),
        ("stray", hour(744), 4.0),
    ]
    hot_key_reports = [("crowded", hour(last_hour), float(n % 50)) for n in range(1500)]
    return (
        reports
        + corrections
        + invalid_reports
        + hot_key_reports
        + [("7", hour(-0.001), 9.0)]
    )


def _results(rng: random.Random) -> list[tuple]:
    # 02:30 on 10 March does not exist in the test session's time zone (DST gap).
    timestamps = [str(hour(offset - 168)) for offset in range(30)] + [
        "2019-03-10 02:30:00",
        *_INVALID_TIMESTAMPS,
    ]
    results = [
        (
            series_id,
            ds,
            *(_maybe_inject_edge_case(rng, rng.randint(-3, 60) / 3) for _ in range(4)),
        )
        for index, series_id in enumerate(SERIES_IDS)
        for ds in timestamps[index:]
    ]
    edge_cases = [
        ("zeros", timestamps[0], 1.0, None, nan, 0.0),
        ("unmeasured", timestamps[0], 1e-9, 2e9, 3.0, None),
    ]
    return results + rng.choices(results, k=20) + results[:1] * 200 + edge_cases


def _make_sample_paths(rng: random.Random) -> list[tuple]:
    def make_path() -> list[float] | None:
        length = rng.choice([None, 0, 3, 20, 20, 20, 20, 60])
        values = (
            _maybe_inject_edge_case(rng, rng.randint(0, 40) / 2)
            for _ in range(length or 0)
        )
        return None if length is None else list(values)

    paths = [
        (
            series_id,
            hour(rng.choice([-169, -169, -169, -172, -169.5])),
            sample_id,
            make_path(),
        )
        for series_id in [*SERIES_IDS[1:], "not in the results"]
        for sample_id in range(12)
    ]
    return paths + rng.choices(paths, k=10) + [("zeros", hour(-169), 0, [nan, None])]

"""Tests for panel operations, series histories and feature generation."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbcast import Period
from curbcast.operators import features, histories, panel
from curbcast.plans.feed import prepare
from curbcast.plans.sql import VALID_REPORTS
from curbcast.session import create_small_dataframe
from curbcast.sources.versioned import VersionedTable
from tests.awkward import write_tables
from tests.support import (
    PANEL_SCHEMA,
    assert_same_rows,
    capture_plan_nodes,
    make_histories_df,
    hour,
    make_panel_df,
    rows,
    get_scanned_files,
    fetch_sql_rows,
)

series_with_gaps_strategy = st.dictionaries(
    st.sampled_from(["9", "10", "010"]),
    st.lists(st.none() | st.integers(0, 9), min_size=20, max_size=60).map(
        lambda v: [*v, 1]
    ),
    min_size=1,
)


@given(series_with_gaps_strategy)
def test_fill_gaps_preserves_demand_is_idempotent_and_matches_histories(spark, series):
    sparse_df = make_panel_df(spark, series)
    span = panel.observed_span(sparse_df)
    filled_df = panel.fill_gaps(sparse_df, span).drop("is_filled")
    filled_rows = sorted(rows(filled_df))
    assert len(filled_rows) == len(series) * span.hours
    assert sum(y for *_, y in filled_rows) == sum(
        sum(filter(None, values)) for values in series.values()
    )
    assert (
        sorted(rows(panel.fill_gaps(filled_df, span).drop("is_filled"))) == filled_rows
    )
    history_rows = sorted(
        rows(histories.build_dense_histories(sparse_df, span), "unique_id", "history")
    )
    assert [y for _, history in history_rows for y in history] == [
        y for *_, y in filled_rows
    ]


def test_top_zones_break_ties_by_numeric_id(spark):
    fact_df = create_small_dataframe(
        spark, [(2, 9), (10, 5), (9, 5), (None, 50)], "zone int, trips int"
    )
    assert sorted(rows(panel.keep_top_series(fact_df, "zone", "trips", 2), "zone")) == [
        (2,),
        (9,),
    ]


def test_series_without_rows_in_span_is_zero_filled(spark):
    sparse_df = make_panel_df(spark, {"stopped": [4], "running": [1, 2, 3]})
    dense_df = histories.build_dense_histories(sparse_df, Period(hour(1), hour(3)))
    assert sorted(rows(dense_df)) == [
        ("running", hour(2), [2, 3]),
        ("stopped", hour(2), [0, 0]),
    ]


def test_split_holdout_drops_series_below_min_training_length(spark):
    dense_df = make_histories_df(spark, {"long": [1, 2, 3, 4], "short": [1, 2, 3]})
    assert rows(histories.split_holdout(dense_df, 2, min_training=2)) == [
        ("long", hour(1), [1, 2], [3, 4])
    ]


def test_features_use_lagged_values_and_index_weekdays_from_monday(spark):
    features_df = features.build_feature_matrix(
        make_histories_df(spark, {"a": [5, 6, 7, 8]}), lags=(1, 2)
    )
    tuesday = 1
    assert rows(features_df) == [
        ("a", hour(2), 7, 6, 5, 2, tuesday),
        ("a", hour(3), 8, 7, 6, 3, tuesday),
    ]


def test_holdout_split_reports_series_without_training_rows(spark, tmp_path, warehouse):
    reports = [("long", hour(h), 1.0) for h in range(170)] + [("short", hour(0), 1.0)]
    prepare.holdout_split(
        spark, write_tables(tmp_path, {"demand_series": reports}), warehouse.root
    )
    assert warehouse.read_report("holdout_split") == {
        "n_series": 2,
        "train_rows": 2,
        "test_rows": 169,
        "series_too_short": 1,
    }
    assert rows(warehouse.read("series_without_training"), "unique_id") == [("short",)]


def test_panel_upsert_keeps_max_count(spark, tmp_path, warehouse):
    def upsert_batch(name, reports):
        data_dir = write_tables(tmp_path / name, {"demand_series": reports})
        return rows(prepare.panel_upsert(spark, data_dir, warehouse.root))

    upsert_batch(
        "early", [("a", hour(0), 3.0), ("a", hour(1), 5.0), ("a", hour(30), 1.0)]
    )
    assert_same_rows(
        upsert_batch(
            "later", [("a", hour(0.5), 4.0), ("a", hour(1), 2.0), ("b", hour(0), 0.0)]
        ),
        [
            ("a", hour(0), 4.0, 3.0, "updated"),
            ("a", hour(1), 5.0, 5.0, "unchanged"),
            ("a", hour(30), 1.0, 1.0, "unchanged"),
            ("b", hour(0), 0.0, None, "inserted"),
        ],
    )


def test_initial_load_is_written_in_one_pass(spark, warehouse):
    reports_df = make_panel_df(spark, {"a": range(30), "b": range(3)})
    plan_nodes = capture_plan_nodes(
        spark, lambda: prepare.merge_reports(reports_df, warehouse)
    )
    assert (
        sum(
            node.startswith("Exchange hashpartitioning(unique_id")
            for node in plan_nodes
        )
        == 1
    )
    assert not any(node.startswith("InMemoryTableScan") for node in plan_nodes)
    table = VersionedTable(spark, warehouse.path("series_panel"))
    assert table.partitions() == {"2019-01-01", "2019-01-02"}
    assert_same_rows(rows(table.read()), rows(reports_df))


def test_partitions_without_new_reports_are_scanned_once(spark, warehouse):
    def upsert_batch(*reports):
        return prepare.merge_reports(
            create_small_dataframe(spark, reports, PANEL_SCHEMA), warehouse
        )

    upsert_batch(("a", hour(0), 1.0), ("a", hour(24), 2.0), ("b", hour(24), 3.0))
    result_df = upsert_batch(("a", hour(24), 4.0), ("a", hour(48), 5.0))
    # A later merge must not affect the DataFrame returned by an earlier one.
    upsert_batch(("a", hour(0), 9.0), ("a", hour(24), 9.0))
    files = get_scanned_files(result_df)
    assert len(files) == len(set(files)) == 4
    assert_same_rows(
        rows(result_df),
        [
            ("a", hour(0), 1.0, 1.0, "unchanged"),
            ("a", hour(24), 4.0, 2.0, "updated"),
            ("b", hour(24), 3.0, 3.0, "unchanged"),
            ("a", hour(48), 5.0, None, "inserted"),
        ],
    )


def test_panel_upsert_handles_empty_batches_duplicates_and_nulls(spark, warehouse):
    def upsert_batch(*reports):
        return rows(
            prepare.merge_reports(
                create_small_dataframe(spark, reports, PANEL_SCHEMA), warehouse
            )
        )

    assert upsert_batch() == []
    with pytest.raises(ValueError, match="outside"):
        upsert_batch(("a", hour(0), 9.0), ("a", None, 1.0))
    first_batch = [(None, hour(0), 1.0), (None, hour(0.5), 2.0), ("a", hour(30), None)]
    assert_same_rows(
        upsert_batch(*first_batch, *first_batch),
        [
            (None, hour(0), 2.0, None, "inserted"),
            ("a", hour(30), None, None, "inserted"),
        ],
    )
    assert_same_rows(
        upsert_batch((None, hour(0), 3.0)),
        [(None, hour(0), 3.0, 2.0, "updated"), ("a", hour(30), None, None, "inserted")],
    )
    assert_same_rows(
        upsert_batch(),
        [
            (None, hour(0), 3.0, 3.0, "unchanged"),
            ("a", hour(30), None, None, "inserted"),
        ],
    )


def test_panel_size_estimates_are_within_five_percent(spark, data_dir):
    exact_counts_sql = f"""
        WITH reports AS (SELECT *, date_trunc('day', ds)::TIMESTAMP AS d FROM {VALID_REPORTS})
        SELECT d, count(*), count(DISTINCT unique_id), count(DISTINCT (unique_id, ds)),
               (SELECT count(DISTINCT unique_id) FROM reports earlier WHERE earlier.d <= r.d)
        FROM reports r GROUP BY d ORDER BY d"""
    estimates = sorted(rows(prepare.approx_panel_size(spark, data_dir)))
    for estimate, expected in zip(
        estimates, fetch_sql_rows(data_dir, exact_counts_sql), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_panel_size_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    reports = [(str(n), hour(n % 48), 1.0) for n in range(60_000)]
    baseline_df, with_duplicates_df = (
        prepare.approx_panel_size(
            spark, write_tables(tmp_path / name, {"demand_series": feed})
        )
        for name, feed in (
            ("once", reports),
            ("repeated", reports[::-1] + reports[:999]),
        )
    )
    assert sorted(rows(baseline_df.drop("n_rows"))) == sorted(
        rows(with_duplicates_df.drop("n_rows"))
    )
    assert max(rows(baseline_df, "series_to_date"))[0] == pytest.approx(
        60_000, rel=0.05
    )

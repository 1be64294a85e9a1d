"""Tests for Hilbert keys, cumulative offsets and connected components."""

import random
from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest

from curbcast.llm.components import connected_components
from curbcast.llm.hilbert import hilbert_keys
from curbcast.llm.staging import scratch, with_offsets
from curbcast.session import create_small_dataframe
from tests.support import rows


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys((cells + 0.5) / 2**bits, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_offsets_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    offsets_df = with_offsets(
        session.range(1000).repartition(5), ["id"], "id", "before"
    )
    assert sorted(rows(offsets_df)) == [(n, n * (n - 1) // 2) for n in range(1000)]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize:
        files = [
            Path(urlsplit(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_connected_components_resolves_chain_and_star_over_multiple_passes(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((9999, leaf) for leaf in range(1000, 1300))]
    edges += [(1, 2), (2, 1), (1, 2), (5, 5), (6, None), (None, None)]
    random.Random(1).shuffle(edges)
    components = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), edges_per_task=100
    )
    expected = dict.fromkeys(range(101, 400), 100) | dict.fromkeys(
        [*range(1001, 1300), 9999], 1000
    )
    assert sorted(rows(components)) == sorted((expected | {2: 1}).items())

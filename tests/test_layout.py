"""Tests for how training distributes blocks and forests across cores."""

from types import SimpleNamespace

import numpy as np
import pytest

from gablecast.operators.boosting import TreeSettings
from gablecast.operators.boosting.growth import ForestBuilder
from gablecast.operators.boosting.rounds import Layout
from gablecast.operators.boosting.steps import ForestSpec

TWELVE_CORE_SESSION = SimpleNamespace(
    sparkContext=SimpleNamespace(defaultParallelism=12),
    conf={"spark.sql.shuffle.partitions": "12"},
)


@pytest.mark.parametrize(
    ("blocks", "forests", "tasks"),
    [(16, 180, 32), (7, 180, 35), (16, 1, 16), (24, 180, 24)],
)
def test_layout_replicates_blocks_to_fill_last_task_wave(blocks, forests, tasks):
    features = np.arange(40)
    spec = ForestSpec(
        TreeSettings(), blocks, blocks, features, np.full(40, 128), 0, 0.0, 1.0
    )
    builders = [
        ForestBuilder(forest_id, spec, features, features)
        for forest_id in range(forests)
    ]
    layout = Layout.of(TWELVE_CORE_SESSION, blocks * 125_000, builders)
    assert layout.partitions == layout.blocks * layout.copies == tasks

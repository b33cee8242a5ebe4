"""Shared fixtures: the Spark session, test datasets, and overrides that force large-data plans."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from knotwork.louvain import blocks
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.limits import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TASK_EDGES,
    UNPACKED_EDGES,
)
from knotwork.session import build_session
from tests.support import shapes
from tests.support.frames import settings
from tests.support.tables import (
    Tables,
    load_dataset_tables,
    make_graph_rows,
    make_edge_case_rows,
    write_tables,
)

# "odd" (edge cases) and "empty" are generated here. Other names are folders under TEST_DATA_DIR.
DATASETS = os.environ.get("TEST_DATASETS", "sf0.001,odd,empty").split(",")

# Graphs in which nearly all moves tie on modularity gain.
TIED_GRAPHS = {
    "cube": shapes.hypercube(9),
    "shuffled_grid": shapes.permute_ids(shapes.grid(30)),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "knotwork-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Zeroing full-sized memory pages would dominate the runtime on tiny inputs.
            "spark.buffer.pageSize": "1m",
            # A zone with daylight saving exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=DATASETS)
def tables(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Tables:
    if request.param == "odd":
        return request.getfixturevalue("odd_tables")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"), {})
    return load_dataset_tables(request.param)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session", params=TIED_GRAPHS)
def tied_tables(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Tables:
    return write_tables(
        tmp_path_factory.mktemp("tied"), make_graph_rows(TIED_GRAPHS[request.param])
    )


@pytest.fixture
def large_joins(spark: SparkSession) -> Iterator[None]:
    """Force large-data join plans by disabling broadcasts and lowering the hot-key threshold."""
    limits = {BROADCAST_ROWS.key: "0", HOT_KEY_ROWS.key: "10"}
    with settings(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def parcels_only(large_joins: None, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-data joins and disallow `Adjacency.gather`, which shuffles one row per edge."""
    monkeypatch.delattr(Adjacency, "gather")


@pytest.fixture
def in_blocks(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Pack every Louvain level into three blocks and lower the degree threshold for hubs."""
    monkeypatch.setattr(blocks, "waves_for", lambda *_: 3)
    monkeypatch.setattr(blocks, "_COMPARED_ROWS", 16)
    monkeypatch.delattr(Adjacency, "reduce")
    with settings(spark, {UNPACKED_EDGES.key: "0", HOT_KEY_ROWS.key: "8"}):
        yield


@pytest.fixture
def no_single_task(spark: SparkSession) -> Iterator[None]:
    """Disable the single-task shortcut so that component contraction runs to completion."""
    with settings(spark, {TASK_EDGES.key: "0"}):
        yield

"""GraphStore reads its own files, prunes buckets for small lookups and never shuffles its edges."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from knotwork import cli
from knotwork.jobs.graph_store import GraphStore
from knotwork.plans.limits import HOT_KEY_ROWS
from tests.support import shapes
from tests.support.files import stopped_at_write
from tests.support.frames import (
    make_edges_df,
    make_df,
    make_raw_edges_df,
    settings,
    collect_sorted,
)

N_BUCKETS, N_SPOKES = 8, 6_000
WHEEL = shapes.path(range(N_SPOKES)) | dict.fromkeys(
    shapes.star(-1, range(N_SPOKES)), 3
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("a store's 100%")
    with settings(spark, {HOT_KEY_ROWS.key: "200"}):
        GraphStore.build(
            make_edges_df(spark, WHEEL | {(5, 5): 2}), str(path), N_BUCKETS
        )
    return path


@pytest.fixture
def store(spark, folder):
    return GraphStore.open(spark, str(folder))


def ids(spark, *values):
    return make_df(spark, zip(values), "id bigint")


def has_bloom_filter(file, column):
    query = (
        "SELECT bloom_filter_offset FROM parquet_metadata(?) WHERE path_in_schema = ?"
    )
    return duckdb.execute(query, [str(file), column]).fetchone()[0] is not None


def test_lookups_handle_null_duplicate_and_unknown_ids(spark, store):
    lookup_ids = ids(spark, 5, 5, None, -7)
    assert collect_sorted(store.degrees(lookup_ids)) == [(5, 9, 3)]
    assert collect_sorted(store.neighbors(lookup_ids)) == [
        (5, -1, 3),
        (5, 4, 1),
        (5, 5, 2),
        (5, 6, 1),
    ]
    pairs = make_raw_edges_df(spark, [(9, -1), (9, -1), (5, None), (1, 3)])
    assert collect_sorted(store.edge_weights(pairs, default=1)) == [
        (1, 3, False, 1),
        (5, None, False, 1),
        *[(9, -1, True, 3)] * 2,
    ]
    assert not [
        table for table in spark.catalog.listTables() if "knotwork" in table.name
    ]


def test_small_lookup_prunes_buckets(spark, store):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = store.neighbors(ids(spark, 5))
        result_df.collect()
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.optionalBucketSet().get().cardinality() == 1
    assert "EqualTo(key_hash" in scan.metadata().apply("PushedFilters")
    assert (
        scan.metrics().apply("numOutputRows").value() < 2 * 2 * len(WHEEL) / N_BUCKETS
    )


def test_large_lookup_does_not_shuffle_stored_edges(spark, store, capsys, large_joins):
    result_df = store.neighbors(spark.range(10, 3_010))
    result_df.explain()
    join_plan, store_plan, _ = re.split(
        "SortMergeJoin|FileScan", capsys.readouterr().out
    )
    assert "Exchange" not in join_plan + store_plan
    assert result_df.count() == 3 * 3_000


def test_hot_key_is_split_across_sorted_files_with_bloom_filters(spark, store, folder):
    files = list(folder.glob("*/neighbors/rows/*.parquet"))
    tables = [pq.read_table(file) for file in files]
    assert len(files) == N_BUCKETS
    assert max(table["id"].to_pylist().count(-1) for table in tables) < N_SPOKES / 3
    assert all(
        table["key_hash"].equals(table.sort_by("key_hash")["key_hash"])
        for table in tables
    )
    # For repeated keys, Parquet writes a dictionary (an exact filter) instead of a Bloom filter.
    assert all(
        has_bloom_filter(file, "key_hash") for file in folder.glob("*/edges/rows/part*")
    )
    assert store.neighbors(ids(spark, -1)).count() == N_SPOKES


def test_only_committed_build_replaces_store(spark, tmp_path):
    first_input, second_input, ids_path, store_path = (
        str(tmp_path / name) for name in ("a", "b", "ids", "store")
    )
    make_raw_edges_df(spark, [(1, 2), (2, 1)]).write.parquet(first_input)
    make_raw_edges_df(spark, [(1, 3)]).write.parquet(second_input)
    ids(spark, 1).write.parquet(ids_path)

    def query_neighbors(name):
        cli.main(
            ["ask-store", store_path, "neighbors", ids_path, str(tmp_path / name)],
            spark.newSession(),
        )
        return collect_sorted(spark.read.parquet(str(tmp_path / name)))

    cli.main(["build-store", first_input, store_path], spark)
    with stopped_at_write(1):
        cli.main(["build-store", second_input, store_path], spark)
    assert query_neighbors("before") == [(1, 2, 2)]
    cli.main(["build-store", second_input, store_path], spark)
    assert query_neighbors("after") == [(1, 3, 1)]

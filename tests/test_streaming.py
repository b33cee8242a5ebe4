"""Streaming jobs match the batch result after recovering from a mid-batch failure."""

import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from knotwork.plans.joins import Lookup
from knotwork.sources.edge_files import stream_edge_lines
from knotwork.sources.tables import SCHEMAS, read_table, stream_table
from knotwork.streaming.communities import (
    CommunityTraffic,
    CommunityUpkeep,
    ModularityMonitor,
)
from knotwork.streaming.edge_filter import (
    BLOCK_SCHEMA,
    FALSE_POSITIVE_RATE,
    EdgeBloomFilter,
)
from knotwork.streaming.edges import EdgeChangeFeed, EdgeFileIngest, HubAlerts
from knotwork.streaming.triangle_estimate import TriangleEstimate
from knotwork.streaming.triangles import TriangleCounts
from tests.support import brute_force, checks, shapes
from tests.support.files import stopped_at_write, write_files
from tests.support.frames import (
    make_arrow_table,
    make_assignment_df,
    make_df,
    collect_as_dict,
    make_raw_edges_df,
    collect_sorted,
)
from tests.support.tables import load_dataset_tables, make_edge_case_rows

ORDERED_CITATIONS = sorted(make_edge_case_rows()["citations"], key=lambda row: row[3])
VALID_CITATIONS = [row for row in ORDERED_CITATIONS if None not in row[:2]]
NOON = datetime(2020, 1, 1, 12)


def shuffled(rows):
    return random.Random(1).sample(rows, len(rows))


@pytest.fixture
def replay(spark, tmp_path):
    """Stream rows in three batches, failing the second on its last write and restarting the job."""

    def run(job_factory, rows, n_writes, table="citations"):
        input_path = tmp_path / "inbox"
        input_path.mkdir()

        def write_batch(batch_id):
            batch = rows[len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3]
            pq.write_table(
                make_arrow_table(batch, SCHEMAS[table]),
                input_path / f"{batch_id}.parquet",
            )

        def run_job():
            job = job_factory(spark, str(tmp_path / "state"))
            job.catch_up(stream_table(spark, str(input_path), table))
            return job

        write_batch(0)
        run_job()
        write_batch(1)
        with stopped_at_write(n_writes):
            run_job()
        write_batch(2)
        return run_job()

    return run


@pytest.fixture
def filed(odd_tables):
    return odd_tables.filed_under(brute_force.degrees(odd_tables.multigraph))


def test_file_ingest_processes_each_file_exactly_once(spark, tmp_path):
    # The malformed lines are synthetic test data.
    input_path = write_files(
        tmp_path / "inbox", {"a": ["1 2", "x", "#"], "b": ["2 1", "3 3", "1 2 3"]}
    )
    stream = stream_edge_lines(spark, input_path, files_per_batch=1)
    with stopped_at_write(4):
        EdgeFileIngest(spark, str(tmp_path / "state")).catch_up(stream)
    write_files(tmp_path / "inbox", {"c": ["1 2"]})
    job = EdgeFileIngest(spark, str(tmp_path / "state"))

    assert collect_sorted(job.catch_up(stream)) == [(1, 2, 3), (3, 3, 1)]
    assert collect_sorted(job.quarantine()) == [("a", "x"), ("b", "1 2 3")]


def test_change_feed_keeps_latest_state(replay, odd_tables):
    job = replay(
        EdgeChangeFeed,
        shuffled(make_edge_case_rows()["edge_changes"]),
        1,
        "edge_changes",
    )
    expected = odd_tables.rows(
        "SELECT src, dst, change_id, weight IS NULL, weight FROM decided"
    )
    assert collect_sorted(job.result()) == sorted(expected)


def test_triangle_counts(replay, odd_tables):
    job = replay(TriangleCounts, shuffled(ORDERED_CITATIONS), n_writes=2)
    assert collect_as_dict(job.result(), "triangles") == brute_force.triangle_counts(
        odd_tables.canonical
    )


def test_hub_alerts_are_raised_once(replay):
    arrival_times = defaultdict(dict)
    for src, dst, _, received_at in VALID_CITATIONS:
        if src != dst:
            arrival_times[src].setdefault(dst, received_at)
            arrival_times[dst].setdefault(src, received_at)
    expected = {
        v: sorted(times.values())[5]
        for v, times in arrival_times.items()
        if len(times) > 5
    }

    job = replay(partial(HubAlerts, threshold=6), ORDERED_CITATIONS, n_writes=2)
    assert collect_as_dict(job.result(), "reached_at") == expected


def test_modularity_monitor(spark, replay, filed):
    expected, graph = {}, Counter()
    for src, dst, _, received_at in VALID_CITATIONS:
        graph[min(src, dst), max(src, dst)] += 1
        score = pytest.approx(float(brute_force.modularity(graph, filed)))
        expected[received_at.date().replace(day=1)] = (graph.total(), score)

    job_factory = partial(
        ModularityMonitor, assignment=make_assignment_df(spark, filed)
    )
    job = replay(job_factory, shuffled(ORDERED_CITATIONS), n_writes=2)
    assert collect_sorted(job.result()) == [
        (month, *values) for month, values in expected.items()
    ]


def test_traffic_monitor_counts_or_quarantines_every_distinct_row(spark, replay, filed):
    expected = defaultdict(lambda: [0, 0])
    for src, dst, cited_at, received_at in set(VALID_CITATIONS):
        if cited_at and cited_at <= received_at <= cited_at + timedelta(hours=720):
            week_start = cited_at.date() - timedelta(days=cited_at.weekday())
            expected[week_start, filed[src]][filed[src] != filed[dst]] += 1

    job_factory = partial(CommunityTraffic, assignment=make_assignment_df(spark, filed))
    job = replay(job_factory, ORDERED_CITATIONS, n_writes=3)
    assert collect_sorted(job.result()) == sorted(
        (*key, *counts) for key, counts in expected.items()
    )
    assert job.set_aside().count() == len(set(ORDERED_CITATIONS)) - sum(
        map(sum, expected.values())
    )


def test_traffic_monitor_deduplicates_across_batches(spark, tmp_path):
    row = (1, 2, NOON, NOON)
    stale_time = NOON - timedelta(days=9)
    job = CommunityTraffic(spark, str(tmp_path), make_assignment_df(spark, {}))
    for batch_id, rows in enumerate([[row], [row, (3, 4, stale_time, stale_time)]]):
        job.process(make_df(spark, rows, SCHEMAS["citations"]), batch_id)

    assert [row[1:] for row in job.result().collect()] == [(1, 0, 1)]
    assert collect_as_dict(job.set_aside(), "reason", "src") == {3: "out_of_order"}


def test_incremental_louvain(replay, odd_tables):
    rows = (
        replay(CommunityUpkeep, shuffled(ORDERED_CITATIONS), n_writes=3)
        .result()
        .collect()
    )
    labels = collect_as_dict(rows, "community")
    checks.assert_louvain_quality(odd_tables.multigraph, labels, target=1, margin=0.05)
    checks.assert_reported_modularity(rows, odd_tables.multigraph, labels)


def test_triangle_estimate_in_arrival_order_is_within_tolerance_across_seeds(
    spark, tmp_path
):
    tables = load_dataset_tables("sf0.1")
    citations = read_table(spark, tables.folder, "citations")
    batches = [citations.where(f"year(received_at) {op} 2021") for op in ("<", ">=")]
    exact_count = brute_force.count_triangles(tables.canonical)

    def estimate(seed):
        job = TriangleEstimate(spark, str(tmp_path / str(seed)), seed=seed)
        for batch_id, batch in enumerate(batches):
            job.process(batch, batch_id)
        return job.result().first()

    with ThreadPoolExecutor(4) as pool:
        rows = list(pool.map(estimate, range(20)))
    assert all(50_000 < row.n_kept <= len(tables.canonical) / 4 for row in rows)
    assert sum(abs(row.estimate / exact_count - 1) <= 0.15 for row in rows) >= 19


def test_triangle_estimator_stores_only_a_fraction_of_edges(replay):
    # The edge between the two hubs belongs to a seventh of all triangles.
    edges = shapes.ring_of_cliques(10_000, 5) | shapes.star(-1, range(50_000))
    edges |= shapes.star(-2, range(-1, 50_000))
    pairs = [*edges, *[(b, a) for a, b in edges][::3]]
    job = replay(
        TriangleEstimate, shuffled([(*pair, None, NOON) for pair in pairs]), n_writes=3
    )
    (row,) = job.result().collect()

    assert row.n_rows == len(pairs)
    assert row.n_kept <= len(edges) / 4
    assert row.estimate == pytest.approx(brute_force.count_triangles(edges), rel=0.08)


def run_estimates_by_seed(spark, tmp_path, batches, n_seeds):
    batch_dfs = [make_raw_edges_df(spark, batch) for batch in batches]

    def estimate(seed):
        job = TriangleEstimate(
            spark, str(tmp_path / str(seed)), exact_edges=2_000, seed=seed
        )
        for batch_id, batch in enumerate(batch_dfs):
            job.process(batch, batch_id)
        return job.result().first()

    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(estimate, range(n_seeds)))


def test_triangle_estimate_accounts_for_edge_whose_endpoints_later_become_hubs(
    spark, tmp_path
):
    first_batch = shapes.ring_of_cliques(4_000, 5) | {(-2, -1): 1}
    second_batch = shapes.star(-1, range(50_000, 70_000)) | shapes.star(
        -2, range(50_000, 70_000)
    )
    rows = run_estimates_by_seed(
        spark, tmp_path, [first_batch, second_batch], n_seeds=20
    )
    assert all(row.n_kept <= len(first_batch | second_batch) / 4 for row in rows)
    assert sum(abs(row.estimate / 60_000 - 1) <= 0.15 for row in rows) >= 19


def test_triangle_estimate_is_zero_for_nonadjacent_hubs_with_common_neighbors(
    spark, tmp_path
):
    edges = [(hub, neighbor) for neighbor in range(1_500) for hub in range(-25, 0)]
    assert {
        row.estimate
        for row in run_estimates_by_seed(spark, tmp_path, [edges], n_seeds=4)
    } == {0}


def test_growing_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_edges(start, end):
        return spark.range(start, end).selectExpr("id div 7 AS src", "id AS dst")

    bloom_filter = EdgeBloomFilter(make_df(spark, [], BLOCK_SCHEMA))
    for start, end in [
        (0, 10_000),
        (10_000, 11_000),
        (11_000, 17_000),
        (17_000, 40_000),
    ]:
        bloom_filter = bloom_filter.adding(Lookup(make_edges(start, end), end - start))

    assert len(bloom_filter.capacities) == 4 and bloom_filter.n_bytes < 2 * 40_000
    assert bloom_filter.known(make_edges(0, 40_000)).count() == 40_000
    assert (
        bloom_filter.known(make_edges(40_000, 80_000)).count()
        < FALSE_POSITIVE_RATE * 40_000
    )


def test_results_are_readable_before_first_batch(spark, tmp_path):
    assert TriangleCounts(spark, str(tmp_path)).result().isEmpty()
    assert collect_sorted(TriangleEstimate(spark, str(tmp_path)).result()) == [
        (0, 0.0, 0)
    ]

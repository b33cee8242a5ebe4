"""Parquet test datasets, including a synthetic dataset of edge cases."""

from __future__ import annotations

import math
import os
import random
from datetime import date, datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from knotwork.queries.inputs import GRAPH_CTES
from knotwork.sources.tables import SCHEMAS
from tests.support import shapes
from tests.support.frames import make_arrow_table

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


class Tables:
    """DuckDB views over a directory of Parquet tables, with graphs exposed as Python values."""

    def __init__(self, folder: str):
        self.folder = folder
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def rows(self, query: str) -> list[tuple]:
        return self.database.sql(f"{GRAPH_CTES} {query}").fetchall()

    def graph(self, source: str) -> shapes.Edges:
        return {
            (a, b): w for a, b, w in self.rows(f"SELECT src, dst, weight FROM {source}")
        }

    @cached_property
    def multigraph(self) -> shapes.Edges:
        return self.graph("multi")

    @cached_property
    def canonical(self) -> shapes.Edges:
        return {(a, b): 1 for a, b in self.multigraph if a != b}

    def filed_under(self, ids) -> dict[int, int]:
        assignments = dict(self.rows("SELECT * FROM filed WHERE community IS NOT NULL"))
        return {vertex: assignments.get(vertex, vertex) for vertex in ids}


def get_dataset_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def load_dataset_tables(name: str) -> Tables:
    return Tables(get_dataset_dir(name))


def write_tables(directory: Path, rows: dict[str, list[tuple]]) -> Tables:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), directory / f"{name}.parquet"
        )
    return Tables(str(directory))


def make_graph_rows(edges: shapes.Edges) -> dict[str, list[tuple]]:
    """Build synthetic tables for one graph, with a single subject and no community assignments."""
    base_time = datetime(2020, 1, 1)
    vertices = sorted({vertex for pair in edges for vertex in pair})
    return {
        "citations": [
            (*pair, base_time, base_time + timedelta(hours=i))
            for i, pair in enumerate(edges)
        ],
        "edge_lines": [
            ("a.txt", line_no, f"{a} {b}") for line_no, (a, b) in enumerate(edges, 1)
        ],
        "weighted_links": [(*pair, 0.3) for pair in edges],
        "papers": [(vertex, base_time.date(), "optics") for vertex in vertices],
    }


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build tables with extreme ids, a hub, nulls, duplicates, conflicts and irregular text."""
    rng = random.Random(7)
    ids = [SMALLEST_ID, -5, 0, 2**53, 2**53 + 1, LARGEST_ID, *range(1, 55)]
    hub = 17
    pairs = [
        (ids[a], ids[b])
        for a, b in shapes.planted_partition(6, 10, inside=0.6, between=0.02)
    ]
    pairs += [(vertex, hub) for vertex in ids[::2]]
    pairs += [
        *shapes.path([54, *range(100, 110)]),
        *shapes.clique([200, 201, 202]),
        (210, 211),
    ]
    pairs = [pair if rng.random() < 0.6 else pair[::-1] for pair in pairs]
    pairs += [pair[::-1] for pair in pairs[::9]] + pairs[::7]
    pairs += [(300, 300), (3, 3), (3, 3), (None, 4), (301, None), (None, None)]

    def sample_id() -> int | None:
        return rng.choice([*ids, hub, hub, 999, None])

    def sample_pair() -> tuple:
        return rng.choice(pairs) if rng.random() < 0.5 else (sample_id(), sample_id())

    def make_citation(pair: tuple) -> tuple:
        cited_at = datetime(2017, 10, 15) + timedelta(days=rng.randrange(0, 700, 7))
        received_at = cited_at + timedelta(
            hours=rng.choice([0, 1, 30, 30, 720, 721, -1])
        )
        return (*pair, None if rng.random() < 0.1 else cited_at, received_at)

    citations = [make_citation(pair) for pair in pairs]
    changes = [
        (
            change_id,
            *sample_pair(),
            rng.choice([1, 2, 5, 0, -1, None]),
            make_citation(())[1],
        )
        for change_id in range(-3, 90)
    ]
    weights = [
        0.25,
        1.5,
        3.0,
        0.07,
        2.0,
        None,
        0.0,
        -1.0,
        math.nan,
        math.inf,
        -math.inf,
    ]
    subjects = ["optics", "Optics", "", "a/b c+%20=é", "007", None]
    dates = [date(2020, 1, 1), date(2021, 12, 31), date(2022, 1, 1), None]
    lines = [f"{a}\t{b}" for a, b in pairs if None not in (a, b)]
    files = {
        "a.txt": ["# note", *lines[::2], " +007 -5 \r"],
        "_A b+%.txt": lines[1::2],
        "only comments": ["#1 2"],
        "broken.txt": ["1 2", "400 401", "", "1 2 3", f"{2**63} 1", " # late"],
    }
    return {
        "citations": citations + citations[::11] + citations[:1] * 20,
        "edge_lines": [
            (name, line_no, text)
            for name in files
            for line_no, text in enumerate(files[name], 1)
        ],
        "weighted_links": [(*pair, rng.choice(weights)) for pair in pairs * 2],
        "papers": [
            (vertex, rng.choice(dates), subjects[i // 10 % 6])
            for i, vertex in enumerate([*ids, 300, 500, 501])
            if i != 8
        ],
        "assignments": [
            (vertex, ids[i // 10 * 10]) for i, vertex in enumerate(ids[:55])
        ]
        + [(sample_id(), sample_id()) for _ in range(25)]
        + [(None, 1), (100, None), (101, 100), (101, 100), (200, LARGEST_ID)],
        "coarse_assignments": [
            (5, 15),
            (5, 25),
            (15, 35),
            (25, None),
            (None, 5),
            (100, 45),
        ],
        "edge_changes": changes + changes[::5],
        "pair_requests": [(request_id, *sample_pair()) for request_id in range(80)]
        + [(80, 3, 3), (81, 3, None), (82, None, 3), (83, None, None), (84, 998, 999)],
        "link_reviews": [
            (
                n,
                *sample_pair(),
                date(2024, 1 + n % 12, 1),
                rng.choice([True, False, None]),
            )
            for n in range(120)
        ],
        "watchlist": [
            (vertex,) for vertex in (hub, 3, 3, SMALLEST_ID, 109, 210, 300, 999, None)
        ],
        "lineitem": [(rng.randrange(40), sample_id()) for _ in range(160)]
        + [(77, 777)] * 2,
    }

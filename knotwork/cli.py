"""Triangle counts, communities and other graph analyses on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs import loading, reports
from knotwork.jobs.coarsening import coarsen_by_matching
from knotwork.jobs.graph_store import GraphStore
from knotwork.jobs.hierarchy import build_hierarchy
from knotwork.jobs.legacy_reports import run_legacy_reports
from knotwork.jobs.upkeep import EdgeTable, TriangleCountTable
from knotwork.louvain.method import DEFAULT_TARGET
from knotwork.operators.assignments import resolve_assignment
from knotwork.operators.graph import canonical_edges, weighted_edges
from knotwork.queries import (
    communities,
    estimates,
    graphs,
    learning,
    partitions,
    similarity,
    structure,
    triangles,
)
from knotwork.session import build_session
from knotwork.sources.edge_files import stream_edge_lines
from knotwork.sources.tables import stream_table
from knotwork.sources.versions import Versions
from knotwork.streaming.communities import (
    CommunityTraffic,
    CommunityUpkeep,
    ModularityMonitor,
)
from knotwork.streaming.edges import EdgeChangeFeed, EdgeFileIngest, HubAlerts
from knotwork.streaming.triangle_estimate import TriangleEstimate
from knotwork.streaming.triangles import TriangleCounts

Command = Callable[[SparkSession, argparse.Namespace], None]
Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(
    graphs,
    triangles,
    partitions,
    communities,
    structure,
    similarity,
    estimates,
    learning,
)

STREAMS = {
    "edge-files": EdgeFileIngest,
    "edge-changes": EdgeChangeFeed,
    "hub-alerts": HubAlerts,
    "triangle-counts": TriangleCounts,
    "triangle-estimate": TriangleEstimate,
    "communities": CommunityUpkeep,
    "modularity": ModularityMonitor,
    "traffic": CommunityTraffic,
}
_STREAMS_REQUIRING_PARTITION = ("modularity", "traffic")

LOOKUPS = {
    "weights": GraphStore.edge_weights,
    "neighbors": GraphStore.neighbors,
    "degrees": GraphStore.degrees,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, building a session with the recommended settings if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is _stream
        and args.job in _STREAMS_REQUIRING_PARTITION
        and not args.assignments
    ):
        parser.error(f"the stream {args.job} needs --assignments")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("knotwork").setLevel(logging.INFO)
    args.run(spark or build_session(f"knotwork {args.command}"), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="knotwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, **path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            command.add_argument(arg_name, help=help_text)
        return command

    edge_list_args = {
        "input": "edge-list file or folder",
        "output": "folder for the result",
    }
    target_options = {
        "type": int,
        "default": DEFAULT_TARGET,
        "help": "stop at so few communities",
    }
    command = add_command("triangle-report", _triangle_report, **edge_list_args)
    command.add_argument(
        "--floor-total", action="store_true", help="truncate each vertex's share"
    )

    command = add_command("community-report", _community_report, **edge_list_args)
    command.add_argument("--reading", choices=reports.GRAPH_BUILDERS, default="simple")
    command.add_argument("--target", **target_options)

    legacy_args = {
        "input": "Parquet rows (src, dst)",
        "output": "folder for both reports",
    }
    command = add_command("legacy-reports", _legacy_reports, **legacy_args)
    command.add_argument("--target", **target_options)
    command.add_argument(
        "--max-levels", type=int, help="stop after this many Louvain levels"
    )
    command.add_argument(
        "--max-sweeps", type=int, help="sweep each level at most this often"
    )

    command = add_command("load", _load, **edge_list_args)
    command.add_argument(
        "--strict", action="store_true", help="refuse whole files, not lines"
    )

    add_command(
        "hierarchy",
        _hierarchy,
        input="Parquet rows (src, dst)",
        output="folder of the levels",
    )
    add_command(
        "coarsen",
        _coarsen,
        input="Parquet rows (src, dst)",
        output="folder for both tables",
    )

    add_command(
        "build-store",
        _build_store,
        input="Parquet rows (src, dst)",
        store="folder of the store",
    )
    command = add_command("ask-store", _ask_store, store="folder of the store")
    command.add_argument("lookup", choices=LOOKUPS)
    command.add_argument("input", help="Parquet rows (src, dst) for weights, else (id)")
    command.add_argument("output", help="new folder for the answers, as Parquet")

    table_args = {
        "table": "folder of the stored table",
        "changes": "Parquet change log",
    }
    for name, handler in (
        ("merge-changes", _merge_changes),
        ("update-triangles", _update_triangles),
    ):
        command = add_command(name, handler, **table_args)
        command.add_argument(
            "--create-from", help="Parquet rows (src, dst) for a new table"
        )

    command = add_command("stream", _stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("input", help="folder in which files arrive")
    command.add_argument("state", help="folder of the job's tables and progress")
    command.add_argument(
        "--assignments", help="Parquet rows (id, community) of a fixed partition"
    )
    command.add_argument(
        "--every", help="keep running, with a batch this often, e.g. '1 minute'"
    )

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    command.add_argument("tables", help="folder of Parquet tables")
    command.add_argument("output", help="new folder for the result, as Parquet")
    return parser


def _triangle_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the triangles of edge-list files and write the text report."""
    print(reports.run_triangle_report(spark, args.input, args.output, args.floor_total))


def _community_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the Louvain communities of edge-list files and write the text report."""
    print(
        reports.run_community_report(
            spark, args.input, args.output, args.target, args.reading
        )
    )


def _legacy_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write both reports with the truncated triangle total and with unused ids as vertices."""
    limits = (args.target, args.max_levels, args.max_sweeps)
    print(*run_legacy_reports(spark, args.input, args.output, *limits), sep="\n")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load edge-list files into a Parquet table."""
    load = (
        loading.load_edge_files_strictly
        if args.strict
        else loading.load_edge_files_leniently
    )
    load(spark, args.input, args.output)
    print(Versions(spark, args.output).current_folder())


def _hierarchy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store all Louvain levels of a multigraph, resuming an earlier run if there is one."""
    build_hierarchy(weighted_edges(spark.read.parquet(args.input)), args.output)
    print(Versions(spark, args.output).current_folder())


def _coarsen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match a multigraph's vertices by modularity gain; write the matching and coarsened graph."""
    coarsen_by_matching(weighted_edges(spark.read.parquet(args.input)), args.output)
    print(Versions(spark, args.output).current_folder())


def _build_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a multigraph for lookups, replacing an earlier store."""
    GraphStore.build(weighted_edges(spark.read.parquet(args.input)), args.store)


def _ask_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up edge weights, neighbours or degrees in a stored graph."""
    store = GraphStore.open(spark, args.store)
    LOOKUPS[args.lookup](store, spark.read.parquet(args.input)).write.parquet(
        args.output
    )


def _merge_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a change log into a stored edge table."""
    table = EdgeTable(spark, args.table)
    if args.create_from:
        table.create(weighted_edges(spark.read.parquet(args.create_from)))
    table.merge(spark.read.parquet(args.changes))


def _update_triangles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update stored triangle counts from a change log."""
    table = TriangleCountTable(spark, args.table)
    if args.create_from:
        table.create(canonical_edges(spark.read.parquet(args.create_from)))
    table.apply(spark.read.parquet(args.changes))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on data that has arrived since its last run."""
    if args.job == "edge-files":
        stream = stream_edge_lines(spark, args.input)
    else:
        table_name = "edge_changes" if args.job == "edge-changes" else "citations"
        stream = stream_table(spark, args.input, table_name)
    options = {}
    if args.job in _STREAMS_REQUIRING_PARTITION:
        options["assignment"] = resolve_assignment(spark.read.parquet(args.assignments))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    STREAMS[args.job](spark, args.state, **options).start(
        stream, **trigger
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of citation tables."""
    QUERIES[args.name](spark, args.tables).write.parquet(args.output)

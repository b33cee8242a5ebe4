"""Run Louvain to convergence, persisting every level so that an interrupted run can resume."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from knotwork.louvain.level import Level
from knotwork.louvain.method import StoppingCriteria, build_next_level
from knotwork.sources.versions import Version, Versions

_GRAPH_SCHEMA = "src bigint, dst bigint, weight bigint"
_ASSIGNMENT_SCHEMA = "id bigint, community bigint, modularity double"

# Persisted levels are never refined later, so they get more sweeps than in a run with refinement.
_STOP_CRITERIA = StoppingCriteria(min_gain=0.005, min_share=0.04)


def build_hierarchy(
    edges: DataFrame, path: str, last_level: int | None = None
) -> DataFrame:
    """Write the levels missing from ``path``, up to ``last_level``, and return all levels.

    Level 0 consists of singleton communities; each later level only merges communities and
    strictly increases modularity, and every community is connected. A level consists of the
    ``assignment`` and ``graph`` tables, and is committed only when both are fully written. It
    depends only on the previous persisted level, so resuming does not change the result, and
    ``edges`` is read only if level 0 is missing. Use a separate ``path`` for each graph.
    Fractional weights are scaled to integers before they are written.
    """
    spark = edges.sparkSession
    version_log = Versions(spark, path)
    if version_log.latest_number() < 0:
        level = Level.bottom(edges)
        _write_level(version_log, level, level.assignment())
    else:
        latest_version = version_log.finished()[-1]
        graph = spark.read.schema(_GRAPH_SCHEMA).parquet(
            f"{latest_version.folder}/graph"
        )
        level = Level.bottom(graph, number=latest_version.number)

    while last_level is None or level.number < last_level:
        level = build_next_level(level, _STOP_CRITERIA)
        if level is None:
            break
        prev_assignment = _read_assignment(spark, version_log.finished()[-1])
        parents = level.steps[-1].select("id AS below", "community")
        assignment = parents.join(
            prev_assignment.selectExpr("id", "community AS below"), "below"
        )
        _write_level(version_log, level, level.with_modularity(assignment))
    return read_hierarchy(spark, path)


def read_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(level_no, id, community, modularity)`` per committed level and original vertex."""
    versions = Versions(spark, path).finished()
    if not versions:
        raise FileNotFoundError(f"No level has been finished under {path}.")
    assignments = [
        _read_assignment(spark, version).selectExpr(
            f"{version.number} AS level_no", "*"
        )
        for version in versions
    ]
    return reduce(DataFrame.union, assignments)


def _read_assignment(spark: SparkSession, version: Version) -> DataFrame:
    return spark.read.schema(_ASSIGNMENT_SCHEMA).parquet(f"{version.folder}/assignment")


def _write_level(version_log: Versions, level: Level, assignment: DataFrame) -> None:
    with version_log.publish(level.number) as version_dir:
        level.edges.table.select("src", "dst", "weight").write.parquet(
            f"{version_dir}/graph"
        )
        assignment.select("id", "community", "modularity").write.parquet(
            f"{version_dir}/assignment"
        )

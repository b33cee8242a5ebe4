"""The Louvain loop: group the vertices of a level, contract the groups, and go on.

A run climbs to the top, descends while groups and vertices move once more, and climbs again.
Graphs of every size take the same distributed steps, so no setting changes a result.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from knotwork.louvain.graphs import GraphSelection
from knotwork.louvain.level import MODULARITY_SCALE_SQL, Level
from knotwork.louvain.mergers import match_merge_pairs, merge_safely
from knotwork.louvain.moving import move_until_settled
from knotwork.louvain.refinement import (
    split_into_components,
    contract_connected,
    uncoarsen,
    sweep_level,
)
from knotwork.louvain.sweeps import SweepConfig
from knotwork.operators.assignments import with_community_totals
from knotwork.plans.joins import Lookup

logger = logging.getLogger(__name__)

DEFAULT_TARGET = 5

# The heat of the first level, at which nothing but a hub's size speaks against joining it.
INITIAL_TEMPERATURE = 7

# A target does not keep two communities apart whose merger raises modularity by more than this.
_CLEAR_MERGE_GAIN = 0.005

# A graph is full of ties if so much of its links' weight lies between vertices of equal degree.
_HAS_MANY_TIES_SQL = "tied_weight > 0.25D * link_weight"


@dataclass(frozen=True)
class StoppingCriteria:
    """When to leave a level, and when to end a run although a merger would still gain.

    A level is contracted once its moves promise less modularity than ``min_gain``, or a sweep
    gains less than ``min_share`` of what the level has gained. On the way back down, moves go on
    to a fifth of ``min_gain``. By default there is no target, and no limit on levels or sweeps.
    """

    target_communities: int = 1
    max_levels: int | None = None
    max_sweeps: int | None = None
    min_gain: float = 0.01
    min_share: float = 0.15

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.max_levels, self.max_sweeps)
        ):
            raise ValueError("A limit on levels or sweeps must be at least 1.")

    def ends_at(self, level: Level) -> bool:
        """Whether no level may follow this one."""
        return self.max_levels is not None and level.number >= self.max_levels

    @property
    def unfinished(self) -> str:
        """The condition on a graph's facts under which it needs another level."""
        is_plain = f"best_rise > {_CLEAR_MERGE_GAIN / 2}D * {MODULARITY_SCALE_SQL}"
        return (
            f"(n_rising > 0 AND (n_vertices > {self.target_communities} OR {is_plain}))"
        )

    @property
    def worth_sweeping(self) -> str:
        """The condition under which a graph's mergers together are worth more than a sweep."""
        return f"(all_rises >= {self.min_gain}D * {MODULARITY_SCALE_SQL})"

    def climbing(self, heat: float = 0) -> SweepConfig:
        """The pace at which a level's vertices are first grouped."""
        return SweepConfig(self.min_gain, self.min_share, heat, self.max_sweeps)

    def polishing(self) -> SweepConfig:
        """The pace at which groups change between finished communities."""
        return SweepConfig(
            self.min_gain / 5, 2 * self.min_share, 0, self.max_sweeps, self.unfinished
        )


def louvain(
    edges: DataFrame | Lookup,
    target_communities: int = DEFAULT_TARGET,
    start: DataFrame | None = None,
    by: str | None = None,
    vertices: DataFrame | None = None,
    max_levels: int | None = None,
    max_sweeps: int | None = None,
    min_gain: float = StoppingCriteria.min_gain,
    min_share: float = StoppingCriteria.min_share,
) -> DataFrame:
    """``(id, community, modularity)``; a community is connected and named after its smallest id.

    Levels are added until no merger of two communities raises modularity, or until at most
    ``target_communities`` remain and no merger raises it by more than 0.005. The target is an
    early stop, not an exact count; for that see `exact_communities`. The result does not depend
    on row order or partitioning. Give stored ``edges`` as a `Lookup` to save a second copy.

    ``start`` is an assignment to improve on instead of starting from single vertices.
    ``by`` names a column without nulls that has one graph per value. These are all clustered
    together, each as it would be alone, and the column is returned too.
    ``vertices`` has further distinct ``id``. Those without an edge stay alone, and do not count
    towards the target.
    ``max_levels`` and ``max_sweeps``, per level, trade quality for a bounded number of passes.
    Lower values of ``min_gain`` and ``min_share`` trade passes for quality; see `Stops`.
    """
    if by is not None and (start is not None or vertices is not None):
        raise ValueError("A start partition or further vertices need a single graph.")
    stops = StoppingCriteria(
        target_communities, max_levels, max_sweeps, min_gain, min_share
    )
    bottom = Level.bottom(edges, by)
    top = (
        build_refined_top_level(bottom, stops)
        if start is None
        else _warm_start_top_level(bottom, start, stops)
    )
    result = top.assignment(vertices)
    return result.withColumnRenamed("graph", by) if by else result


def run_local_moving(
    edges: DataFrame, start: DataFrame | None = None, max_sweeps: int | None = None
) -> DataFrame:
    """Improve an assignment, by default that of single vertices, until no single move gains.

    Communities keep their labels, and modularity never falls. ``max_sweeps`` may end it sooner.
    """
    level = Level.bottom(edges)
    state = (
        _build_singleton_assignment(level)
        if start is None
        else _build_initial_assignment(level, start)
    )
    return move_until_settled(level, state, max_sweeps).vertices.table.select(
        "id", "community"
    )


def detect_refined_communities(edges: DataFrame) -> DataFrame:
    """``(id, community, modularity)`` for connected communities that nothing simple improves.

    No vertex gains by moving to another community or by leaving its own, and no two communities
    gain by merging, all in exact arithmetic. Louvain's result is settled, split and merged in turn
    until all of that holds at once. Each of the three only raises modularity, so this ends.
    """
    bottom = Level.bottom(edges)
    with bottom.adjacency():
        top = build_refined_top_level(bottom)
        while True:
            members = bottom.assigned(Lookup(top.members(), bottom.vertices.size))
            settled = move_until_settled(bottom, members, may_leave=True)
            if not settled.n_sweeps:
                return top.assignment()
            top = build_hierarchy(contract_connected(bottom, settled.vertices))[-1]


def build_refined_top_level(
    bottom: Level, stops: StoppingCriteria = StoppingCriteria()
) -> Level:
    """Climb while much is left to gain, let groups move on the way down, and climb to the end."""
    with bottom.adjacency():
        levels = build_hierarchy(
            bottom, stops, while_worthwhile=stops.max_levels is None
        )
        return (
            levels[-1]
            if stops.ends_at(levels[-1])
            else _refine_hierarchy(levels, stops)
        )


def build_hierarchy(
    level: Level,
    stops: StoppingCriteria = StoppingCriteria(),
    while_worthwhile: bool = False,
) -> list[Level]:
    """A level and all that follow it, or only those that are reached by sweeping."""
    levels = [level]
    while not stops.ends_at(level) and (
        level := build_next_level(level, stops, while_worthwhile)
    ):
        levels.append(level)
    return levels


def build_next_level(
    level: Level,
    stops: StoppingCriteria = StoppingCriteria(),
    while_worthwhile: bool = False,
) -> Level | None:
    """A level at which each unfinished graph has strictly gained, or None if all are finished.

    Graphs with much to gain are swept. The others make mergers that are certain to gain, and so
    does a graph whose moves have cancelled out.
    """
    logger.info("Level %d has %d edges", level.number, level.edges.size)
    with level.holding():
        return _build_next_level(level, stops, while_worthwhile)


def _build_next_level(
    level: Level, stops: StoppingCriteria, while_worthwhile: bool
) -> Level | None:
    swept = level.graphs.where(f"{stops.unfinished} AND {stops.worth_sweeping}")
    parts = [_sweep_and_split(level, swept, stops)] if swept else []
    if not while_worthwhile:
        if others := level.graphs.where(
            f"{stops.unfinished} AND NOT {stops.worth_sweeping}"
        ):
            parts.append(merge_safely(level, others))
    if not parts:
        return None

    def merged(*moves: DataFrame) -> Level:
        return level.merged(
            Lookup(reduce(DataFrame.unionByName, moves), level.vertices.size)
        )

    higher = merged(*(part.table for part in parts))
    if swept and (
        stalled := swept.within(higher.graphs.where("score <= earlier_score"))
    ):
        kept = (stalled.outside(part.table) for part in parts)
        return merged(*kept, merge_safely(level, stalled).table)
    return higher


def _sweep_and_split(
    level: Level, graphs: GraphSelection, stops: StoppingCriteria
) -> Lookup:
    """Group the vertices of some graphs, and split the groups into connected pieces.

    Where nearly all offers are equal, vertices that choose at once would break their ties against
    each other and grow ragged groups. Such a graph starts from a matching instead.
    """
    tied = graphs.where(_HAS_MANY_TIES_SQL)
    start = (
        level.assigned(_match_tied_pairs(level, tied))
        if tied
        else _build_singleton_assignment(level)
    )
    pace = stops.climbing(0 if level.number else INITIAL_TEMPERATURE)
    swept = sweep_level(level, start, graphs, pace, for_pieces=True)
    return split_into_components(swept, level.by).select(*level.by, "id", "community")


def _match_tied_pairs(level: Level, graphs: GraphSelection) -> Lookup:
    pairs = match_merge_pairs(level, graphs, "src_degree = dst_degree")
    return pairs.select(*level.by, "dst AS id", "src AS community")


def _refine_hierarchy(levels: list[Level], stops: StoppingCriteria) -> Level:
    pace = stops.polishing()
    return build_hierarchy(
        contract_connected(levels[0], uncoarsen(levels, pace), pace), stops
    )[-1]


def _warm_start_top_level(
    bottom: Level, start: DataFrame, stops: StoppingCriteria
) -> Level:
    """Settle a start partition, split what is not connected, and climb. Modularity never falls.

    A start that joins no two vertices is no start at all.
    """
    state = _build_initial_assignment(bottom, start)
    if (
        with_community_totals(state, n_members="count(1)")
        .where("n_members > 1")
        .isEmpty()
    ):
        return build_refined_top_level(bottom, stops)
    with bottom.adjacency():
        settled = move_until_settled(bottom, state, stops.max_sweeps)
        return build_hierarchy(contract_connected(bottom, settled.vertices), stops)[-1]


def _build_singleton_assignment(level: Level) -> Lookup:
    return level.vertices.select(*level.by, "id", "degree", "id AS community")


def _build_initial_assignment(level: Level, start: DataFrame) -> Lookup:
    return level.assigned(Lookup.of(start.select("id", "community")))

"""Keep communities connected and correct early assignments through multilevel refinement.

Local moves can disconnect a community, and contracting it would make that permanent. So, as in the
Leiden method (Traag, Waltman and van Eck 2019), each community is first split into connected
components and only those are contracted. Every vertex at every level is then a connected set of
original vertices.

Coarsening never undoes a merge either. Uncoarsening lets each group, and finally each original
vertex, move to another of the final communities (Rotta and Noack 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from knotwork.louvain.graphs import GraphSelection
from knotwork.louvain.level import Level
from knotwork.louvain.sweeps import SweepConfig, sweep, sweep_blocks
from knotwork.plans.joins import Lookup
from knotwork.plans.pointers import with_roots

# Matches graphs in which some vertices of the previous level were merged.
HAS_SHRUNK_SQL = "n_vertices < earlier_n_vertices"

# Computes parent pointers for the current partition without moving any vertices.
NO_SWEEPS = SweepConfig(min_gain=0, min_share=0, max_sweeps=0)


def sweep_level(
    level: Level,
    initial_state: Lookup,
    graphs: GraphSelection,
    sweep_config: SweepConfig,
    for_pieces: bool = False,
) -> Lookup:
    """Run `knotwork.louvain.sweeps.sweep` over all vertices of a level's selected graphs.

    With ``for_pieces``, a block-partitioned level also finds the roots for `split_into_components`.
    """
    with level.adjacency() as adjacency:
        if graphs and (blocks := level.blocks):
            return sweep_blocks(
                blocks, initial_state, graphs, sweep_config, rooted=for_pieces
            )
        return sweep(adjacency, initial_state, graphs, sweep_config)


def split_into_components(sweep_result: Lookup, by: Sequence[str]) -> Lookup:
    """Return ``(id, community, home)``: each vertex's component and its enclosing community.

    Parent pointers follow intra-community edges and never form a cycle, so each tree is connected.
    Finding the trees requires no additional pass over the edges.
    """
    rooted = (
        sweep_result
        if "root" in sweep_result.table.columns
        else with_roots(sweep_result, "id", "parent", by)
    )
    return rooted.select(*by, "id", "root AS community", "community AS home")


def uncoarsen(levels: Sequence[Level], sweep_config: SweepConfig) -> Lookup:
    """Project the top level's vertices onto the bottom level as ``(id, degree, community)``.

    Groups may move between communities at each intermediate level.
    """
    by = levels[0].by
    labels = levels[-1].vertices.select(*by, "id", "degree", "id AS community")
    for level_index in reversed(range(len(levels) - 1)):
        step = (
            levels[level_index + 1]
            .steps[-1]
            .select(*by, "id", "degree", "community AS above")
        )
        projected_df = labels.select(*by, "id AS above", "community").join(
            step.table, ["above", *by]
        )
        labels = Lookup(projected_df.drop("above"), step.size)
        # Skip the level directly below a graph's top: it was just optimized over these communities.
        if 0 < level_index < len(levels) - 2:
            graphs = levels[level_index].graphs.within(
                levels[level_index + 2].graphs.where(HAS_SHRUNK_SQL)
            )
            refined_df = sweep_level(
                levels[level_index], labels, graphs, sweep_config
            ).table.drop("parent")
            unchanged_df = graphs.outside(labels.table.drop("degree"))
            labels = Lookup(refined_df.unionByName(unchanged_df), step.size)
    return labels


def contract_connected(
    level: Level, state: Lookup, sweep_config: SweepConfig = NO_SWEEPS
) -> Level:
    """Build the level whose vertices are the connected components of the communities in ``state``.

    Parts of the same community are contracted repeatedly until no edge joins two of them. If
    ``sweep_config`` allows sweeps, vertices may move first. Modularity never decreases.
    """
    graphs = level.graphs
    while True:
        with level.holding():
            sweep_result = sweep_level(
                level, state, graphs, sweep_config, for_pieces=True
            )
            if sweep_result.compact().table.where("parent IS NOT NULL").isEmpty():
                return level
            level = level.merged(split_into_components(sweep_result, level.by))
        state = level.vertices.select(*level.by, "id", "degree", "home AS community")
        graphs = level.graphs.where(HAS_SHRUNK_SQL)
        sweep_config = NO_SWEEPS

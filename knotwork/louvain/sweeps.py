"""The local moving phase of Louvain, implemented as synchronous sweeps over all vertices.

In each sweep, every vertex finds its best neighbouring community from the same snapshot. Moving
all vertices at once would make neighbours swap communities indefinitely (Lu, Halappanavar and
Kalyanaraman 2015), so only a hash-based sample of them moves. The same pass measures the previous
sweep's modularity gain, and each graph stops once that gain is too small. Hashing and deterministic
tie-breaking make the result independent of row order, partitioning and task retries.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arithmetic import get_product_type, excess_weight_sql
from knotwork.functions.arrays import exact_excess_weight, extend_xxhash64
from knotwork.functions.hashing import partial_seeded_hash, seeded_hash_sql
from knotwork.louvain.blocks import BlockedGraph, publish_communities
from knotwork.louvain.graphs import GraphSelection
from knotwork.louvain.level import MODULARITY_SCALE_SQL
from knotwork.louvain.rivals import OFFER_COLUMNS, MoveChoices, compare_in_order
from knotwork.operators.assignments import with_community_totals
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup
from knotwork.plans.parcels import Inbox, Message, messages_to_rows
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Result of one pass: (materialized evaluation, graphs with progress metrics, next state).
_SweepEvaluation = tuple[DataFrame, GraphSelection, DataFrame]

# Expressions over the output of `compare_offers`: a vertex's contribution to the modularity score,
# excluding its self-loop, and half the gain from moving it to its best alternative community.
MODULARITY_TERM_SQL = excess_weight_sql("volume", "own_links", "degree", "own_total")
MOVE_GAIN_SQL = excess_weight_sql(
    "volume", "rival.links - own_links", "degree", "rival.total - own_total + degree"
)

# Percentage of the vertices with an improving move that are moved in each sweep.
_MOVE_PERCENT = 75

# Convergence checks are skipped above this penalty, where a small gain does not imply convergence.
_COOLING_PENALTY = 1.6


@dataclass(frozen=True)
class SweepConfig:
    """Stopping criteria and penalty schedule for sweeping a graph.

    A graph stops when the total expected modularity gain of all improving moves is below
    ``min_gain``, when a sweep gains less than half of ``min_gain`` or less than ``min_share`` of
    the cumulative gain, after ``max_sweeps``, or immediately if its metrics do not satisfy the SQL
    predicate ``may_move``.

    Joining a hub can be an improvement for each neighbour individually but not for all of them at
    once. To compensate, the community size penalty can start out scaled by ``1 + heat``, with
    ``heat`` halving after each sweep.
    """

    min_gain: float
    min_share: float
    heat: float = 0
    max_sweeps: int | None = None
    may_move: str = "true"

    def penalty(self, n_sweeps: int) -> float:
        """Return the community size penalty factor after ``n_sweeps`` sweeps."""
        return 1 + self.heat / 2**n_sweeps

    def goes_on(self, n_sweeps: int) -> str:
        """Return a SQL predicate on a graph's metrics that is true if it needs another sweep."""
        if n_sweeps == self.max_sweeps:
            return "false"
        conditions = [self.may_move]
        if self.penalty(n_sweeps) <= _COOLING_PENALTY:
            abs_threshold = f"{self.min_gain / 2}D * {MODULARITY_SCALE_SQL}"
            conditions.append(f"promised > {abs_threshold}")
            if n_sweeps:
                rel_threshold = f"{self.min_share}D * (reached - at_start)"
                has_improved = f"reached - earlier_reached > greatest({abs_threshold}, {rel_threshold})"
                is_unchanged = (
                    "reached = earlier_reached AND promised = earlier_promised"
                )
                conditions.append(f"{has_improved} OR {is_unchanged}")
        return " AND ".join(f"({condition})" for condition in conditions)


def sweep(
    adjacency: Adjacency,
    start: Lookup,
    graphs: GraphSelection,
    config: SweepConfig,
    fixed: Lookup | None = None,
) -> Lookup:
    """Sweep the selected graphs and return ``(id, community, parent)``.

    ``start`` holds the initial ``(id, degree, community)``. ``parent`` is a neighbour in the same
    community with a higher degree, or an equal degree and a smaller id, and null if there is none.
    Vertices of these graphs that are missing from ``start`` must be passed as ``fixed``; they are
    never scored. The final sweep is rolled back if it decreased modularity.
    """
    by = graphs.by
    columns = [*by, "id", "degree", "community"]

    def evaluate(
        state: DataFrame, active_graphs: GraphSelection, n_sweeps: int
    ) -> _SweepEvaluation:
        all_vertices = Lookup(state, start.size)
        if fixed is not None:
            all_vertices = Lookup(
                state.union(fixed.table.select(columns)), start.size + fixed.size
            )
        evaluated, measured = active_graphs.measure(
            compare_all_offers(
                adjacency, all_vertices.compact(), by, config.penalty(n_sweeps)
            ),
            **_build_progress_exprs(
                n_sweeps,
                MODULARITY_TERM_SQL,
                f"if(is_tempted, greatest({MOVE_GAIN_SQL}, 0), 0)",
            ),
        )
        return (
            evaluated.table,
            measured,
            evaluated.table.selectExpr(*by, "id", "degree", _moved(n_sweeps)),
        )

    result = _sweep_until_stopped(start.table.select(columns), graphs, config, evaluate)
    return Lookup(result, start.size).select(*by, "id", "community", "parent")


def sweep_blocks(
    blocks: BlockedGraph,
    start: Lookup,
    graphs: GraphSelection,
    config: SweepConfig,
    rooted: bool = False,
) -> Lookup:
    """Run the equivalent of `sweep` on all vertices of the selected block-partitioned graphs.

    If ``rooted`` is set, also return the ``root`` of each vertex's parent chain.
    """
    by = graphs.by

    def evaluate(
        state: DataFrame, active_graphs: GraphSelection, n_sweeps: int
    ) -> _SweepEvaluation:
        seeded = state.withColumn("seed", partial_seeded_hash(n_sweeps))
        messages = checkpoint(
            blocks.decided(seeded, _move_in_block, config.penalty(n_sweeps))
        )
        evaluated = messages.where("kind = 'judged'")
        progress_exprs = _build_progress_exprs(n_sweeps, "sums[0]", "sums[1]")
        _, measured = active_graphs.measure(
            evaluated.select(*by, "sums"), **progress_exprs
        )
        return evaluated, measured, messages.where("kind <> 'judged'")

    assignment = graphs.attach(start.table.drop("volume"), "bigint(volume)", "volume")
    result = _sweep_until_stopped(
        blocks.announced(assignment), graphs, config, evaluate
    )
    kind, root_cols = "judged", []
    if rooted:
        result = blocks.rooted(result)
        kind = "rooted"
        root_cols = ["root"]
    rows = Lookup(
        messages_to_rows(result, kind, ["id", "community", "parent", *root_cols]),
        start.size,
    )
    return rows.select(
        *by, "id", "community", "nullif(parent, id) AS parent", *root_cols
    )


def offers(
    state: Lookup, by: Sequence[str] = (), penalty: float | None = None
) -> DataFrame:
    """Build each vertex's offer to its neighbours: its community, with its total degree and cost.

    Costs are exact when ``penalty`` is None. The penalty is applied here, before the join, so that
    Spark's generated code for the per-edge work is identical in every sweep.
    """
    return with_community_totals(state, by, total="sum(degree)").selectExpr(
        *by, "id", "community", "total", *_build_cost_exprs(penalty)
    )


def compare_all_offers(
    adjacency: Adjacency,
    state: Lookup,
    by: Sequence[str] = (),
    penalty: float | None = None,
) -> DataFrame:
    """Run `compare_offers` for every vertex. If offers are shuffled, compute costs afterwards.

    Large inputs are compared in a single pass, unless their costs require exact decimals.
    """

    def compare_grouped(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return compare_offers(
            df.selectExpr("*", *_build_cost_exprs(penalty)), [*by, *keys]
        )

    def compare_single_pass(df: DataFrame) -> DataFrame:
        sorted_df = df.select(*by, *OFFER_COLUMNS).sortWithinPartitions("id", *by)
        schema = compare_grouped(df, []).schema.toNullable()
        return sorted_df.mapInArrow(
            partial(compare_in_order, by=by, penalty=penalty), schema
        )

    offers_df = offers(state, by, penalty)
    local_reducer = (
        compare_single_pass if penalty is not None and adjacency.has_many_rows else None
    )
    if adjacency.is_broadcast and not local_reducer:
        return compare_offers(adjacency.gather(offers_df), by)
    return adjacency.reduce(
        offers_df.drop("price", "own_price"), compare_grouped, local_reducer
    )


def compare_offers(offers_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare each vertex's current community with its best alternative, ``rival``.

    ``is_tempted`` is true if the alternative is better. Ties go to the community whose label is
    closest to the vertex id. When ids follow the graph's structure, as in a lattice, all vertices
    then break ties in the same way.
    """
    gain = excess_weight_sql(
        "volume", "links", "degree", "price", get_product_type(offers_df, "price")
    )
    candidate = """struct(
        -gain AS loss, abs(double(id) - community) AS distance, id ^ community AS side,
        community, links, total, is_lone
    )"""
    is_higher_ranked = (
        "neighbor_degree > degree OR (neighbor_degree = degree AND neighbor < id)"
    )
    return (
        offers_df.groupBy("id", *by, "degree", "volume", "community", "total")
        .agg(
            F.expr("sum(weight) AS links"),
            F.expr("max(id = neighbor) AS is_own"),
            F.expr("max(total = neighbor_degree) AS is_lone"),
            F.expr("min(if(id = neighbor, own_price, price)) AS price"),
            F.expr(f"min(if({is_higher_ranked}, neighbor, NULL)) AS senior"),
        )
        .selectExpr("*", f"{gain} AS gain")
        .groupBy("id", *by, "degree", "volume")
        .agg(
            F.expr("max(if(is_own, community, NULL)) AS community"),
            F.expr("max(if(is_own, senior, NULL)) AS parent"),
            F.expr("max(if(is_own, links, NULL)) AS own_links"),
            F.expr("max(if(is_own, total, NULL)) AS own_total"),
            F.expr(f"min(if(is_own, NULL, {candidate})) AS rival"),
            F.expr("max(gain) > max(if(is_own, gain, NULL)) AS is_tempted"),
        )
    )


def compute_modularity_score(chosen: MoveChoices, volume: int) -> int:
    """Return the sum of `MODULARITY_TERM_SQL` over the given vertices."""
    return sum(
        exact_excess_weight(
            volume, chosen.own_links, chosen.degree, chosen.own_total
        ).tolist()
    )


def compute_move_gains(chosen: MoveChoices, volume: int) -> np.ndarray:
    """Return the value of `MOVE_GAIN_SQL` for each vertex."""
    total_delta = chosen.total - chosen.own_total + chosen.degree
    return exact_excess_weight(
        volume, chosen.links - chosen.own_links, chosen.degree, total_delta
    )


def _sweep_until_stopped(
    state: DataFrame,
    graphs: GraphSelection,
    config: SweepConfig,
    evaluate: Callable[[DataFrame, GraphSelection, int], _SweepEvaluation],
) -> DataFrame:
    """Sweep until every graph has stopped and return the evaluation of each one's final state."""
    results, previous = [], None
    for n_sweeps in itertools.count():
        evaluated, measured, state = evaluate(graphs.among(state), graphs, n_sweeps)
        graphs = measured.where(config.goes_on(n_sweeps))
        if not (graphs and graphs.are_all):
            stopped = graphs.outside(evaluated)
            if previous is not None and (
                regressed := measured.where("reached < earlier_reached")
            ):
                results.append(regressed.among(graphs.outside(previous)))
                stopped = regressed.outside(stopped)
            results.append(stopped)
        if not graphs:
            break
        previous = evaluated
    return reduce(DataFrame.unionByName, results)


def _build_progress_exprs(
    n_sweeps: int, score_term: str, promised: str
) -> dict[str, str]:
    """Build the metrics used by `SweepConfig.goes_on` as SQL sums of the given terms."""
    names = ["reached"] if n_sweeps else ["reached", "at_start"]
    return {"promised": f"sum({promised})"} | dict.fromkeys(names, f"sum({score_term})")


def _build_cost_exprs(penalty: float | None) -> list[str]:
    factor = "1" if penalty is None else f"{penalty}D"
    return [f"{factor} * total AS price", f"{factor} * (total - degree) AS own_price"]


def _moved(seed: int) -> str:
    """Return SQL for the next ``community``. Moves between two singletons go only one way."""
    communities = "(community, rival.community)"
    pair_hash = seeded_hash_sql(seed, f"least{communities}", f"greatest{communities}")
    can_move = f"""if(
        rival.is_lone AND own_total = degree,
        ({pair_hash} < 0) = (community < rival.community),
        pmod({seeded_hash_sql(seed, "id", "degree")}, 100) < {_MOVE_PERCENT}
    )"""
    return f"if(is_tempted AND {can_move}, rival.community, community) AS community"


def _move_in_block(inbox: Inbox, chosen: MoveChoices) -> Iterator[Message]:
    """Emit the evaluation of a block's vertices and publish their next communities.

    Applies the same move rule as `_moved`.
    """
    volume = inbox.labels["volume"]
    seed = inbox.labels["seed"]
    expected_gain = sum(
        np.maximum(compute_move_gains(chosen, volume)[chosen.is_tempted], 0).tolist()
    )
    payload = chosen.id, chosen.community, chosen.parent
    yield Message(
        inbox.home,
        "judged",
        payload,
        [compute_modularity_score(chosen, volume), expected_gain],
    )

    communities = chosen.community, chosen.rival
    can_move = np.where(
        chosen.is_lone & (chosen.own_total == chosen.degree),
        (extend_xxhash64(seed, np.minimum(*communities), np.maximum(*communities)) < 0)
        == np.less(*communities),
        extend_xxhash64(seed, chosen.id, chosen.degree) % 100 < _MOVE_PERCENT,
    )
    next_community = np.where(
        chosen.is_tempted & can_move, chosen.rival, chosen.community
    )
    yield from publish_communities(inbox, next_community)

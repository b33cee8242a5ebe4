"""Partition the edges of a large Louvain level into bounded blocks that are shuffled only once.

Every vertex is hashed to a shard (its *home*), and a shard's *block* holds the adjacency rows of
its vertices. A hub's rows would overflow a block, so they are stored with its neighbours instead,
as *spokes*. The endpoints of a block's rows are its *members*.

A community assignment reaches the rows in three message shuffles (see `knotwork.plans.parcels`).
Each shard sends its partial community totals to the shards that own those labels, receives the
full totals, and sends every block the communities of that block's members as *offers*. Spokes are
aggregated along with the totals, so only a hub's top few offers are sent to its shard.

Communities are contracted using the same routing. Each block then pre-aggregates its edges by
community pair, and these *links* are summed on the shard that the pair hashes to, so a giant
community does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.arrays import (
    extend_xxhash64,
    factorize,
    is_run_start,
    sum_by_group,
)
from knotwork.louvain.rivals import (
    MoveChoices,
    NeighborOffers,
    choose_best_moves,
    prune_offers,
    aggregate_offers,
)
from knotwork.plans.checkpoints import checkpoint, checkpoint_with_metrics
from knotwork.plans.joins import Lookup, KeySalter
from knotwork.plans.limits import UNPACKED_EDGES, waves_for
from knotwork.plans.ordering import with_running_sum
from knotwork.plans.parcels import (
    Inbox,
    Message,
    process_messages,
    scatter_to_shards,
    shuffle_messages,
    hash_to_shard,
    restore_request_order,
    process_messages_to_rows,
    rows_to_messages,
    messages_to_rows,
)
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Callback that returns the messages a shard sends after its vertices have evaluated their offers.
DecisionFn = Callable[[Inbox, MoveChoices], Iterable[Message]]

# Callback that computes output columns from a group's adjacency rows and their vertices' marks.
VisitFn = Callable[[Inbox, NeighborOffers, np.ndarray], Sequence[np.ndarray]]

# Each graph gets its own blocks, which is not worth the overhead beyond this many graphs.
_MAX_GRAPHS = 10_000

# With multiple graphs, use smaller blocks so that they are balanced across partitions.
_BLOCKS_PER_PARTITION = 4

# Evaluate offers in batches of roughly this many rows so that they fit in the CPU cache.
_COMPARED_ROWS = 32_768

# The message kinds that make up a block.
_BLOCK_MESSAGE_KINDS = ("vertices", "members", "arcs", "spokes")

_EDGE_COLUMNS = ("src", "src_degree", "dst", "dst_degree", "weight")


class BlockedGraph:
    """Materialized graphs with integer weights, cached from first use until `unpersist`."""

    def __init__(
        self, edges: Lookup, by: Sequence[str] = (), sizes: Lookup | None = None
    ):
        self.n_edges, self._by = edges.size, list(by)
        self._n_partitions = waves_for(edges.table.sparkSession, edges.size)
        self._homes = self._homes_by_size(sizes) if by else None
        rows = self._with_homes(_flag_hubs(edges.table, by))
        arcs = rows_to_messages(
            rows, ["src", "dst", "weight", "src_is_hub", "dst_is_hub"], _scatter_arcs
        )
        blocks = checkpoint(self._step(arcs, _index_block))
        self._routed = checkpoint(
            self._step(blocks.where("kind = 'requests'"), _build_routes)
        )
        state = blocks.where("kind <> 'requests'").unionByName(self._routed)
        self._stored = self._delivered(state)
        self._is_cached = False

    @classmethod
    def of(cls, edges: Lookup, by: Sequence[str] = ()) -> BlockedGraph | None:
        """Build blocks from materialized edges with 64-bit ids, or None if plain rows fit better."""
        has_long_ids = all(
            dict(edges.table.dtypes)[endpoint] == "bigint"
            for endpoint in ("src", "dst")
        )
        if (
            edges.size <= UNPACKED_EDGES.get(edges.table.sparkSession)
            or not has_long_ids
        ):
            return None
        sizes = Lookup.of(edges.table.groupBy(*by).count()) if by else None
        return None if by and sizes.size > _MAX_GRAPHS else cls(edges, by, sizes)

    def degrees(self) -> DataFrame:
        """Return ``(id, degree)`` for every vertex."""
        return messages_to_rows(self._routed, "vertices", ["id", "degree"])

    def edges(self) -> DataFrame:
        """Return the input edges with ``src_degree`` and ``dst_degree`` added."""
        return process_messages_to_rows(
            self._kept(*_BLOCK_MESSAGE_KINDS), _gather_edge_degrees, _EDGE_COLUMNS
        )

    def merged(
        self, moves: DataFrame, extra_columns: Sequence[str] = ()
    ) -> tuple[DataFrame, Lookup]:
        """Apply the ``(id, community)`` moves and return all vertices and the contracted edges.

        Vertices are returned as ``(id, degree, community, total)``, and each community is labelled
        by its smallest member. ``extra_columns`` names non-null 64-bit columns of ``moves`` to pass
        through; they are null for vertices without a move. Both tables are checkpointed as messages.
        """
        columns = ["id", "community", *extra_columns]
        rows = moves.selectExpr(*self._by, *[f"bigint({name})" for name in columns])
        move_messages = rows_to_messages(
            self._with_homes(rows), columns, _scatter_moves
        )
        # A step only runs on shards that receive a message, and some shards may have no moves.
        triggers = self._kept("vertices").withColumns(
            {"kind": F.lit("call"), "data": F.lit(b"")}
        )
        proposals = self._step(
            move_messages.unionByName(triggers), _propose_labels, "vertices"
        )
        resolved = self._step(proposals, _resolve_labels)
        relabel = partial(_apply_labels, n_further=len(extra_columns))
        labeled = checkpoint(self._step(resolved, relabel, "vertices", "routes"))
        partial_links = self._step(
            labeled.where("kind = 'offers'"),
            _scatter_block_links,
            *_BLOCK_MESSAGE_KINDS,
        )
        links, metrics = checkpoint_with_metrics(
            self._step(partial_links, _sum_links),
            size="coalesce(bigint(sum(sums[0])), 0)",
        )
        base_columns = ["id", "degree", "community", "total"]
        vertices = messages_to_rows(
            labeled, "named", [*base_columns, "has_moved", *extra_columns]
        ).selectExpr(
            *self._by,
            *base_columns,
            *[f"if(has_moved > 0, {name}, NULL) AS {name}" for name in extra_columns],
        )
        edges = messages_to_rows(links, "links", _EDGE_COLUMNS)
        # Re-alias the columns so that Spark can disambiguate the two sides of a self-join.
        return vertices, Lookup(edges.toDF(*edges.columns), metrics["size"])

    def announced(
        self, assignment: DataFrame, earlier: DataFrame | None = None
    ) -> DataFrame:
        """Return each shard's `publish_communities` messages for ``(id, community, volume)`` rows.

        ``assignment`` holds either all vertices of some graphs, or only the changes relative to the
        `build_communities_message` output in ``earlier``.
        """
        rows = self._with_homes(
            assignment.select(*self._by, "id", "community", "volume")
        )
        moves = rows_to_messages(rows, ["id", "community"], _scatter_moves)
        if earlier is not None:
            moves = moves.union(
                earlier.where("kind = 'communities'").select(moves.columns)
            )
        return self._step(moves, _apply_moves, "vertices", "members", "spokes")

    def decided(
        self, published: DataFrame, decision_fn: DecisionFn, penalty: float | None
    ) -> DataFrame:
        """Evaluate the published communities and return each shard's ``decision_fn`` messages."""
        return process_messages(
            self._delivered(self._offers(published, penalty)),
            lambda inbox: decision_fn(inbox, _compute_choices(inbox, penalty)),
            self._kept(*_BLOCK_MESSAGE_KINDS),
        )

    def clashing(self, candidates: DataFrame) -> DataFrame:
        """Return ``(src, dst)`` edges between candidates where one chooses the other's community.

        ``candidates`` is ``(id, community, choice)``. Only these vertices' values are shuffled.
        """
        marks = self._delivered(self._marks(candidates, ["community", "choice"]))
        return process_messages_to_rows(
            marks,
            _find_conflicting_edges,
            ["src", "dst"],
            self._kept(*_BLOCK_MESSAGE_KINDS),
        )

    def in_groups(
        self,
        published: DataFrame,
        selected: DataFrame,
        work: VisitFn,
        columns: Sequence[str],
    ) -> DataFrame:
        """Apply ``work`` to the published offers of each group of vertices and return its rows.

        ``selected`` is ``(id, part, mark, volume)``. A group consists of the selected vertices with
        the same community and ``part``, and must have a bounded number of adjacency rows.
        """
        offers = self._offers(published)
        messages = offers.unionByName(self._marks(selected, ["part", "mark"], "volume"))
        rows = self._delivered(
            self._step(messages, _scatter_groups, *_BLOCK_MESSAGE_KINDS)
        )
        return process_messages_to_rows(
            rows, partial(_visit_groups, work=work), columns
        )

    def rooted(self, forest: DataFrame) -> DataFrame:
        """Append an array of roots to each message in ``forest``.

        ``forest`` holds one materialized message per shard, whose last array is the parent ids. A
        root is its own parent. Each pointer-jumping step doubles the distance that every pointer
        covers (Wyllie 1979), and each shard deduplicates its requests for the same vertex.
        """
        requests = self._step(
            forest.withColumn("kind", F.lit("forest")),
            _request_parent_pointers,
            "vertices",
        )
        while True:
            jumped = self._step(
                self._step(requests, _reply_with_pointers, "vertices"), _jump_pointers
            )
            requests, metrics = checkpoint_with_metrics(jumped, n_open="sum(sums[0])")
            if not metrics["n_open"]:
                messages = requests.unionByName(
                    forest.withColumn("kind", F.lit("forest"))
                )
                return checkpoint(self._step(messages, _add_roots))

    def unpersist(self) -> None:
        """Drop the cache. It is repopulated by the next step that needs it."""
        self._stored.unpersist()
        self._is_cached = False

    def _homes_by_size(self, sizes: Lookup) -> Lookup:
        n_shards_expr = f"ceil(`count` * {_BLOCKS_PER_PARTITION * self._n_partitions} / {self.n_edges})"
        shard_counts = sizes.select(
            *self._by, f"int(least({n_shards_expr}, {self._n_partitions})) AS n_homes"
        )
        cumulative = with_running_sum(shard_counts, [], self._by, "n_homes")
        first_shard_expr = "int(running - n_homes) AS first_home"
        return Lookup.of(cumulative.selectExpr(*self._by, first_shard_expr, "n_homes"))

    def _with_homes(self, df: DataFrame) -> DataFrame:
        if self._homes is None:
            return df.selectExpr(
                "*", "0 AS first_home", f"{self._n_partitions} AS n_homes"
            )
        return self._homes.join(df, self._by)

    def _offers(self, published: DataFrame, penalty: float | None = None) -> DataFrame:
        totals = self._step(published, partial(_sum_community_totals, penalty=penalty))
        return self._step(totals, _send_offers, "vertices", "routes")

    def _marks(
        self, vertices: DataFrame, values: Sequence[str], *labels: str
    ) -> DataFrame:
        """Send the ``values`` columns of the given vertices to every block they are members of."""
        rows = self._with_homes(vertices.select(*self._by, "id", *values, *labels))
        return self._step(
            rows_to_messages(rows, ["id", *values], _scatter_moves),
            _send_marks,
            "vertices",
            "routes",
        )

    def _step(
        self,
        messages: DataFrame,
        work: Callable[[Inbox], Iterable[Message]],
        *kept: str,
    ) -> DataFrame:
        return process_messages(
            self._delivered(messages), work, self._kept(*kept) if kept else None
        )

    def _delivered(self, messages: DataFrame) -> DataFrame:
        return shuffle_messages(messages, self._n_partitions)

    def _kept(self, *kinds: str) -> DataFrame:
        if not self._is_cached:
            # Spark's planner only uses a cached table's partitioning once it is materialized.
            self._stored.persist().count()
            self._is_cached = True
        return self._stored.where(F.col("kind").isin(*kinds))


def build_communities_message(inbox: Inbox, community: np.ndarray) -> Message:
    """Dictionary-encode a shard's communities as distinct labels and one index per vertex."""
    return Message(inbox.home, "communities", np.unique(community, return_inverse=True))


def publish_communities(inbox: Inbox, community: np.ndarray) -> Iterator[Message]:
    """Publish the communities of a shard's vertices, given in vertex id order."""
    ids, degree = inbox.joined("vertices")
    yield (message := build_communities_message(inbox, community))
    labels, indices = message.arrays
    partial_totals = sum_by_group(indices, degree, len(labels))
    yield from scatter_to_shards(
        "shares", hash_to_shard(labels, inbox.n_homes), labels, partial_totals
    )

    src, dst, weight, _ = inbox.joined("spokes")
    if len(src):
        members = np.stack(inbox.joined("members"))
        dst_community = community[ids.searchsorted(members[0, dst])]
        endpoints = (*members[:, src], *members[:, dst])
        hub_offers = aggregate_offers(
            NeighborOffers(
                *endpoints, weight * (src != dst), dst_community, np.zeros_like(weight)
            )
        )
        yield from scatter_to_shards(
            "bids", hash_to_shard(hub_offers.community, inbox.n_homes), *hub_offers
        )


def _flag_hubs(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    rows = edges.selectExpr(*by, "src", "dst", "bigint(weight)")
    hubs = KeySalter.of(
        rows.selectExpr(*by, "explode(array(src, dst)) AS id"), ["id", *by]
    ).hot
    if hubs is None:
        return rows.selectExpr("*", "false AS src_is_hub", "false AS dst_is_hub")
    for endpoint in ("src", "dst"):
        flags = hubs.selectExpr(*by, f"id AS {endpoint}", f"true AS {endpoint}_is_hub")
        rows = rows.join(F.broadcast(flags), [endpoint, *by], "left").fillna(
            {f"{endpoint}_is_hub": False}
        )
    return rows


def _scatter_arcs(
    labels: dict,
    src: np.ndarray,
    dst: np.ndarray,
    weight: np.ndarray,
    *is_hub: np.ndarray,
) -> Iterator[Message]:
    """Send every edge in both directions, plus a zero-weight self-loop for each hub."""
    hubs = np.union1d(src[is_hub[0]], dst[is_hub[1]])
    arc_src = np.concatenate([src, dst, hubs])
    arc_dst = np.concatenate([dst, src, hubs])
    weight = np.concatenate([weight, weight, np.zeros_like(hubs)])
    is_spoke = np.concatenate([*is_hub, np.ones(len(hubs), bool)])
    order = np.argsort(arc_src)
    arc_src = arc_src[order]
    arc_dst = arc_dst[order]
    weight = weight[order]
    is_spoke = is_spoke[order]
    shards = hash_to_shard(np.where(is_spoke, arc_dst, arc_src), labels["n_homes"])
    return scatter_to_shards(
        "arcs", shards, arc_src, arc_dst, weight, order < len(src), is_spoke
    )


def _index_block(inbox: Inbox) -> Iterator[Message]:
    """Replace ids with block-local slots, and send each member's partial degree to its shard."""
    src, dst, weight, is_forward, is_spoke = inbox.joined("arcs")
    local_ids = np.unique(src[is_run_start(src, is_spoke) & (is_spoke == 0)])
    src = np.append(src, local_ids)
    dst = np.append(dst, local_ids)
    order = np.argsort(src, kind="stable")
    weight, is_forward, is_spoke = (
        np.pad(column, (0, len(local_ids)))[order]
        for column in (weight, is_forward > 0, is_spoke > 0)
    )
    src = src[order]
    ids, dst = np.unique(
        np.append(dst[order], src[is_run_start(src)]), return_inverse=True
    )
    src, dst = ids.searchsorted(src), dst[: len(src)]
    shards = hash_to_shard(ids, inbox.n_homes)
    yield from scatter_to_shards(
        "requests", shards, ids, sum_by_group(dst, weight, len(ids))
    )
    slots = restore_request_order(shards, np.arange(len(ids)))
    for kind, mask in (("arcs", ~is_spoke), ("spokes", is_spoke)):
        arcs = slots[src[mask]], slots[dst[mask]], weight[mask], is_forward[mask]
        yield Message(inbox.home, kind, arcs)


def _build_routes(inbox: Inbox) -> Iterator[Message]:
    """Build a shard's vertex list and routing table, and send each block its members."""
    requested_ids, weights = inbox.joined("requests")
    ids, indices = np.unique(requested_ids, return_inverse=True)
    degree = sum_by_group(indices, weights, len(ids))
    routes = {
        block: ids.searchsorted(member_ids)
        for block, (member_ids, _) in inbox.opened("requests")
    }
    yield Message(inbox.home, "vertices", (ids, degree))
    yield Message(inbox.home, "routes", (list(routes), *routes.values()))
    for block, route in routes.items():
        yield Message(block, "members", (ids[route], degree[route]))


def _scatter_moves(
    labels: dict, ids: np.ndarray, *values: np.ndarray
) -> Iterator[Message]:
    order = np.argsort(ids)
    columns = [column[order] for column in (ids, *values)]
    return scatter_to_shards(
        "moves", hash_to_shard(columns[0], labels["n_homes"]), *columns
    )


def _apply_moves(inbox: Inbox) -> Iterator[Message]:
    ids, _ = inbox.joined("vertices")
    labels, indices = inbox.joined("communities") or (ids, np.arange(len(ids)))
    community = labels[indices]
    for _, (moved_ids, targets) in inbox.opened("moves"):
        community[ids.searchsorted(moved_ids)] = targets
    return publish_communities(inbox, community)


def _sum_community_totals(inbox: Inbox, penalty: float | None) -> Iterator[Message]:
    yield from inbox.kept("communities")
    if not (partial_totals := inbox.joined("shares")):
        return
    labels, indices = np.unique(partial_totals[0], return_inverse=True)
    totals = sum_by_group(indices, partial_totals[1], len(labels))
    for sender, (requested_labels, _) in inbox.opened("shares"):
        yield Message(sender, "totals", [totals[labels.searchsorted(requested_labels)]])
    if received := inbox.joined("bids"):
        hub_offers = aggregate_offers(NeighborOffers(*received))
        hub_offers = hub_offers._replace(
            total=totals[labels.searchsorted(hub_offers.community)]
        )
        hub_offers = prune_offers(hub_offers, inbox.labels["volume"], penalty)
        yield from scatter_to_shards(
            "bids", hash_to_shard(hub_offers.id, inbox.n_homes), *hub_offers
        )


def _send_offers(inbox: Inbox) -> Iterator[Message]:
    yield from inbox.kept("bids")
    labels, indices = inbox.joined("communities")
    totals = restore_request_order(
        hash_to_shard(labels, inbox.n_homes), *inbox.joined("totals")
    )
    yield from _send_offers_to_blocks(inbox, labels, totals, indices)


def _send_offers_to_blocks(
    inbox: Inbox, labels: np.ndarray, totals: np.ndarray, indices: np.ndarray
) -> Iterator[Message]:
    """Send each block the communities and totals of its members.

    A community appears once per message, delta-encoded against its first vertex's id and degree.
    """
    ids, degree = inbox.joined("vertices")
    label_deltas = labels[indices] ^ ids
    total_deltas = totals[indices] - degree
    blocks, *routes = inbox.joined("routes")
    for block, route in zip(blocks.tolist(), routes):
        codes = factorize(indices[route])
        is_first = is_run_start(np.maximum.accumulate(codes))
        first_indices = route[is_first]
        offers = (
            np.packbits(is_first),
            codes[~is_first],
            label_deltas[first_indices],
            total_deltas[first_indices],
        )
        yield Message(block, "offers", offers)


def _decode_member_offers(inbox: Inbox) -> np.ndarray:
    """Decode the offers into one ``(id, degree, community, total)`` row per slot of a block."""
    chunks = []
    for (_, (ids, degree)), (
        _,
        (bitmap, repeated_codes, label_deltas, total_deltas),
    ) in zip(inbox.opened("members"), inbox.opened("offers"), strict=True):
        is_first = np.unpackbits(bitmap.astype(np.uint8), count=len(ids)).view(bool)
        first_indices = np.flatnonzero(is_first)
        codes = is_first.cumsum() - 1
        codes[~is_first] = repeated_codes
        community = (label_deltas ^ ids[first_indices])[codes]
        total = (total_deltas + degree[first_indices])[codes]
        chunks.append(np.column_stack([ids, degree, community, total]))
    return np.concatenate(chunks)


def _build_edge_offers(
    members: np.ndarray, src: np.ndarray, dst: np.ndarray, weight: np.ndarray
) -> NeighborOffers:
    neighbor, neighbor_degree, community, total = members.take(dst, axis=0).T.copy()
    ids, degree = members[src, 0], members[src, 1]
    return NeighborOffers(
        ids, degree, neighbor, neighbor_degree, weight * (src != dst), community, total
    )


def _compute_choices(inbox: Inbox, penalty: float | None) -> MoveChoices:
    """Compute the best moves for a shard's vertices, sorted by vertex id."""

    def iter_offer_batches() -> Iterator[NeighborOffers]:
        members, (*arcs, _) = _decode_member_offers(inbox), inbox.joined("arcs")
        batch_starts = np.unique(arcs[0].searchsorted(arcs[0][::_COMPARED_ROWS]))
        for batch in zip(*(np.split(column, batch_starts)[1:] for column in arcs)):
            yield _build_edge_offers(members, *batch)
        if hub_offers := inbox.joined("bids"):
            yield aggregate_offers(NeighborOffers(*hub_offers))

    volume = inbox.labels["volume"]
    results = [
        choose_best_moves(offers, is_run_start(offers.id), volume, penalty)
        for offers in iter_offer_batches()
    ]
    order = np.argsort(np.concatenate([result.id for result in results]), kind="stable")
    return MoveChoices(*(np.concatenate(columns)[order] for columns in zip(*results)))


def _gather_edge_values(inbox: Inbox, values: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the member values for each edge's ``src``, then for its ``dst``, then its weight."""
    *arcs, is_forward = map(np.append, inbox.joined("arcs"), inbox.joined("spokes"))
    *endpoints, weight = (column[is_forward > 0] for column in arcs)
    return [*(column[endpoint] for endpoint in endpoints for column in values), weight]


def _gather_edge_degrees(inbox: Inbox) -> list[np.ndarray]:
    return _gather_edge_values(inbox, inbox.joined("members"))


def _propose_labels(inbox: Inbox) -> Iterator[Message]:
    """Send each community's smallest local member and partial total to its label's shard."""
    ids, degree = inbox.joined("vertices")
    community = ids.copy()
    for _, (moved_ids, targets, *_) in inbox.opened("moves"):
        community[ids.searchsorted(moved_ids)] = targets
    if moves := inbox.joined("moves"):
        order = np.argsort(moves[0])
        yield Message(
            inbox.home, "moved", [column[order] for column in (moves[0], *moves[2:])]
        )
    labels, first_indices, indices = np.unique(
        community, return_index=True, return_inverse=True
    )
    shards = hash_to_shard(labels, inbox.n_homes)
    yield Message(inbox.home, "claimed", (shards, indices))
    yield from scatter_to_shards(
        "claims",
        shards,
        labels,
        ids[first_indices],
        sum_by_group(indices, degree, len(labels)),
    )


def _resolve_labels(inbox: Inbox) -> Iterator[Message]:
    yield from (*inbox.kept("moved"), *inbox.kept("claimed"))
    if not (proposals := inbox.joined("claims")):
        return
    labels, indices = np.unique(proposals[0], return_inverse=True)
    min_ids = np.full(len(labels), proposals[1].max())
    np.minimum.at(min_ids, indices, proposals[1])
    resolved = np.stack([min_ids, sum_by_group(indices, proposals[2], len(labels))])
    for sender, (requested_labels, *_) in inbox.opened("claims"):
        yield Message(
            sender, "names", resolved[:, labels.searchsorted(requested_labels)]
        )


def _apply_labels(inbox: Inbox, n_further: int) -> Iterator[Message]:
    (ids, degree), (shards, indices) = inbox.joined("vertices"), inbox.joined("claimed")
    labels, totals = (
        restore_request_order(shards, column) for column in inbox.joined("names")
    )
    move_columns = np.zeros((1 + n_further, len(ids)), np.int64)
    for _, (moved_ids, *extra_values) in inbox.opened("moved"):
        move_columns[:, ids.searchsorted(moved_ids)] = (
            np.ones_like(moved_ids),
            *extra_values,
        )
    yield Message(
        inbox.home,
        "named",
        (ids, degree, labels[indices], totals[indices], *move_columns),
    )
    yield from _send_offers_to_blocks(inbox, labels, totals, indices)


def _aggregate_links(
    labels: np.ndarray,
    totals: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    weight: np.ndarray,
) -> list[np.ndarray]:
    """Sum edge weights by unordered label pair, where ``a`` and ``b`` index into ``labels``.

    The result has the same layout as the input, with labels and edges deduplicated.
    """
    labels, first_indices, indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    a, b = indices[a], indices[b]
    pairs, pair_indices = np.unique(
        np.minimum(a, b) * len(labels) + np.maximum(a, b), return_inverse=True
    )
    src, dst = np.divmod(pairs, len(labels))
    return [
        labels,
        totals[first_indices],
        src,
        dst,
        sum_by_group(pair_indices, weight, len(pairs)),
    ]


def _scatter_block_links(inbox: Inbox) -> Iterator[Message]:
    community, total = _decode_member_offers(inbox).T[2:]
    edges = _gather_edge_values(inbox, [np.arange(len(community))])
    return _build_link_messages(
        inbox.n_homes, *_aggregate_links(community, total, *edges)
    )


def _build_link_messages(
    n_shards: int, labels: np.ndarray, totals: np.ndarray, *links: np.ndarray
) -> Iterator[Message]:
    """Hash-partition the links by community pair.

    Each total appears once per message, since totals of fractional weights compress poorly.
    """
    shards = hash_to_shard(
        extend_xxhash64(0, labels[links[0]], labels[links[1]]), n_shards
    )
    for shard, kind, (*endpoints, weight), _ in scatter_to_shards(
        "links", shards, *links
    ):
        used, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        yield Message(
            shard, kind, [labels[used], totals[used], *np.split(indices, 2), weight]
        )


def _sum_links(inbox: Inbox) -> Iterator[Message]:
    received, n_labels = [], 0
    for _, (labels, totals, src, dst, weight) in inbox.opened("links"):
        received.append((labels, totals, src + n_labels, dst + n_labels, weight))
        n_labels += len(labels)
    labels, totals, src, dst, weight = _aggregate_links(
        *map(np.concatenate, zip(*received))
    )
    edges = labels[src], totals[src], labels[dst], totals[dst], weight
    yield Message(inbox.home, "links", edges, [len(weight)])


def _send_marks(inbox: Inbox) -> Iterator[Message]:
    (ids, _), (marked_ids, *values) = inbox.joined("vertices"), inbox.joined("moves")
    value_indices = np.full(len(ids), -1)
    value_indices[ids.searchsorted(marked_ids)] = np.arange(len(marked_ids))
    blocks, *routes = inbox.joined("routes")
    for block, route in zip(blocks.tolist(), routes):
        if len(indices := np.flatnonzero(value_indices[route] >= 0)):
            yield Message(
                block,
                "marks",
                [
                    indices,
                    *(column[value_indices[route[indices]]] for column in values),
                ],
            )


def _decode_member_marks(inbox: Inbox, n_values: int) -> np.ndarray:
    """Return a matrix over a block's slots: a 0/1 row of marked slots, then one row per value."""
    marks_by_sender = {
        sender: np.zeros((1 + n_values, len(ids)), np.int64)
        for sender, (ids, _) in inbox.opened("members")
    }
    for sender, (indices, *values) in inbox.opened("marks"):
        marks_by_sender[sender][:, indices] = np.ones_like(indices), *values
    return np.hstack(list(marks_by_sender.values()))


def _find_conflicting_edges(inbox: Inbox) -> list[np.ndarray]:
    (ids, _), (is_candidate, community, choice) = inbox.joined(
        "members"
    ), _decode_member_marks(inbox, 2)
    src, dst, _ = _gather_edge_values(inbox, [np.arange(len(ids))])
    candidate_edges = np.flatnonzero(is_candidate[src] & is_candidate[dst])
    src = src[candidate_edges]
    dst = dst[candidate_edges]
    is_conflict = (choice[src] == community[dst]) | (choice[dst] == community[src])
    return [ids[src[is_conflict]], ids[dst[is_conflict]]]


def _scatter_groups(inbox: Inbox) -> Iterator[Message]:
    """Send each group's rows to one shard, with endpoints as slots into the referenced members."""
    if not inbox.kept("marks"):
        return
    is_selected, *marks = _decode_member_marks(inbox, 2)
    members = np.vstack([_decode_member_offers(inbox).T, *marks])
    shards = hash_to_shard(extend_xxhash64(0, members[2], marks[0]), inbox.n_homes)
    *arcs, _ = map(np.append, inbox.joined("arcs"), inbox.joined("spokes"))
    src, dst, weight = np.stack(arcs)[:, is_selected[arcs[0]] > 0]
    for shard, kind, (*endpoints, weights), _ in scatter_to_shards(
        "rows", shards[src], src, dst, weight
    ):
        used, slots = np.unique(np.concatenate(endpoints), return_inverse=True)
        yield Message(shard, kind, [*np.split(slots, 2), weights, *members[:, used]])


def _visit_groups(inbox: Inbox, work: VisitFn) -> list[np.ndarray]:
    received = []
    for _, (src, dst, weight, *members, part, mark) in inbox.opened("rows"):
        offers = _build_edge_offers(np.column_stack(members), src, dst, weight)
        received.append((*offers, members[2][src], part[src], mark[src]))
    *offer_columns, community, part, mark = map(np.concatenate, zip(*received))
    order = np.lexsort((part, community))
    groups = np.split(
        order, np.flatnonzero(is_run_start(community[order], part[order]))
    )[1:]
    results = [
        work(
            inbox,
            NeighborOffers(*(column[group] for column in offer_columns)),
            mark[group],
        )
        for group in groups
    ]
    return list(map(np.concatenate, zip(*results)))


def _request_pointers(
    inbox: Inbox, pointers: np.ndarray, is_pending: np.ndarray
) -> Iterator[Message]:
    requested_ids = np.unique(pointers[is_pending])
    yield Message(inbox.home, "pointers", (pointers, is_pending), [len(requested_ids)])
    yield from scatter_to_shards(
        "asked", hash_to_shard(requested_ids, inbox.n_homes), requested_ids
    )


def _request_parent_pointers(inbox: Inbox) -> Iterator[Message]:
    parents = inbox.joined("forest")[-1]
    return _request_pointers(inbox, parents, parents != inbox.joined("vertices")[0])


def _reply_with_pointers(inbox: Inbox) -> Iterator[Message]:
    yield from inbox.kept("pointers")
    (ids, _), pointer_state = inbox.joined("vertices"), np.stack(
        inbox.joined("pointers")
    )
    for sender, (requested_ids,) in inbox.opened("asked"):
        yield Message(sender, "told", pointer_state[:, ids.searchsorted(requested_ids)])


def _jump_pointers(inbox: Inbox) -> Iterator[Message]:
    pointers, is_pending = inbox.joined("pointers")
    if replies := inbox.joined("told"):
        pending = np.flatnonzero(is_pending)
        requested_ids, indices = np.unique(pointers[pending], return_inverse=True)
        shards = hash_to_shard(requested_ids, inbox.n_homes)
        pointers[pending], is_pending[pending] = (
            restore_request_order(shards, column)[indices] for column in replies
        )
    return _request_pointers(inbox, pointers, is_pending > 0)


def _add_roots(inbox: Inbox) -> Iterator[Message]:
    yield Message(
        inbox.home, "rooted", [*inbox.joined("forest"), inbox.joined("pointers")[0]]
    )

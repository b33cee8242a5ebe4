"""Find the best Louvain move for each vertex in a single streaming pass over a partition.

The output is bit-for-bit identical to that of `knotwork.louvain.sweeps.compare_offers`, which
makes Spark fill two hash tables and a sort buffer with roughly one row per edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.functions.arrays import exact_excess_weight, factorize, is_run_start
from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


class NeighborOffers(NamedTuple):
    """Adjacency rows with each neighbour's community and that community's total degree."""

    id: np.ndarray
    degree: np.ndarray
    neighbor: np.ndarray
    neighbor_degree: np.ndarray
    weight: np.ndarray
    community: np.ndarray
    total: np.ndarray


class MoveChoices(NamedTuple):
    """Each vertex's current community and its best alternative, ``rival``.

    If a vertex has no parent, ``parent`` is its own id. If it has no alternative, ``rival`` is its
    current community, and ``links``, ``total`` and ``gain`` are those of an empty community.
    """

    id: np.ndarray
    degree: np.ndarray
    community: np.ndarray
    parent: np.ndarray
    own_links: np.ndarray
    own_total: np.ndarray
    rival: np.ndarray
    links: np.ndarray
    total: np.ndarray
    gain: np.ndarray
    is_lone: np.ndarray
    is_tempted: np.ndarray


OFFER_COLUMNS = (*NeighborOffers._fields, "volume")


def compare_in_order(
    batches: Iterator[pa.RecordBatch], by: Sequence[str], penalty: float
) -> Iterator[pa.RecordBatch]:
    """Yield the best move for each vertex from a stream of offer batches.

    Batches must contain ``by`` and `OFFER_COLUMNS`, and each vertex's rows must be contiguous.
    """
    buffered = []
    for batch in filter(len, batches):
        if last_start := np.flatnonzero(_is_first_vertex_row(batch, by))[-1]:
            yield _compare_offer_batch([*buffered, batch[:last_start]], by, penalty)
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield _compare_offer_batch(buffered, by, penalty)


def choose_best_moves(
    rows: NeighborOffers,
    is_vertex_start: np.ndarray,
    volume: np.ndarray | int,
    penalty: float | None,
) -> MoveChoices:
    """Choose the best alternative community for each vertex.

    Each vertex's rows must be contiguous. Gains are exact when ``penalty`` is None.
    """
    starts = np.flatnonzero(is_vertex_start)
    vertex_idx = is_vertex_start.cumsum() - 1
    volume = np.broadcast_to(volume, vertex_idx.shape)
    self_idx = np.flatnonzero(rows.id == rows.neighbor)
    own = _take_rows(rows, self_idx[is_run_start(vertex_idx[self_idx])])
    if len(own.id) != len(starts):
        raise ValueError(
            "Each vertex needs its row to itself, beside all its other rows."
        )

    is_internal = rows.community == own.community[vertex_idx]
    own_links = np.add.reduceat(rows.weight * is_internal, starts)
    parent_idx = np.flatnonzero(is_internal & _is_higher_ranked_neighbor(rows))
    parent_idx = parent_idx[
        _is_group_min(rows.neighbor[parent_idx], vertex_idx[parent_idx])
    ]
    parent = own.id.copy()
    parent[vertex_idx[parent_idx]] = rows.neighbor[parent_idx]

    # Group the external rows by (vertex, community); each group is aggregated into one offer.
    external_idx = np.flatnonzero(~is_internal)
    key = vertex_idx[external_idx] * len(external_idx) + factorize(
        rows.community[external_idx]
    )
    order = np.argsort(key, kind="stable")
    external_idx = external_idx[order]
    run_starts = np.flatnonzero(is_run_start(key[order]))
    offer_idx = external_idx[run_starts]
    offers = _take_rows(rows, offer_idx)._replace(
        weight=np.add.reduceat(rows.weight[external_idx], run_starts)
    )
    best = _find_best_offers(offers, vertex_idx[offer_idx], volume[offer_idx], penalty)

    targets = np.stack([own.community, *np.zeros((2, len(starts)), np.int64)])
    targets[:, vertex_idx[offer_idx[best]]] = (
        offers.community[best],
        offers.weight[best],
        offers.total[best],
    )
    target, links, total = targets
    gain = _compute_gain(volume[starts], links, own.degree, total, penalty)
    own_gain = _compute_gain(
        volume[starts], own_links, own.degree, own.total - own.degree, penalty
    )
    is_singleton = (rows.community == target[vertex_idx]) & (
        rows.total == rows.neighbor_degree
    )
    return MoveChoices(
        *(
            own.id,
            own.degree,
            own.community,
            parent,
            own_links,
            own.total,
            *targets,
            gain,
        ),
        is_lone=np.logical_or.reduceat(is_singleton, starts),
        is_tempted=(target != own.community) & (gain > own_gain),
    )


def aggregate_offers(rows: NeighborOffers) -> NeighborOffers:
    """Sum weights per (vertex, community), keeping self rows separate, and sort the result.

    Each group is represented by its higher-ranked neighbour with the smallest id or, if there is
    none, by its highest-degree neighbour, so aggregation does not change the chosen moves.
    """
    is_self = rows.id == rows.neighbor
    is_higher_ranked = _is_higher_ranked_neighbor(rows)
    rank = np.where(is_higher_ranked, rows.neighbor, -rows.neighbor_degree)
    order = np.lexsort((rank, ~is_higher_ranked, is_self, rows.community, rows.id))
    run_starts = np.flatnonzero(
        is_run_start(rows.id[order], rows.community[order], is_self[order])
    )
    return _take_rows(rows, order[run_starts])._replace(
        weight=np.add.reduceat(rows.weight[order], run_starts)
    )


def prune_offers(
    rows: NeighborOffers, volume: int, penalty: float | None
) -> NeighborOffers:
    """Keep only the rows for each vertex's current community and its best alternative.

    ``rows`` must be the complete `aggregate_offers` output for a subset of communities.
    """
    offer_ids = is_run_start(rows.id, rows.community).cumsum()
    keep_mask = np.isin(offer_ids, offer_ids[rows.id == rows.neighbor])
    external_idx = np.flatnonzero(~keep_mask)
    keep_mask[
        external_idx[
            _find_best_offers(
                _take_rows(rows, external_idx), rows.id[external_idx], volume, penalty
            )
        ]
    ] = True
    return _take_rows(rows, keep_mask)


def _is_first_vertex_row(batch: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    key_changes = [
        np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in ("id", *by)
    ]
    return np.append(True, np.any(key_changes, axis=0))


def _compare_offer_batch(
    batches: list[pa.RecordBatch], by: Sequence[str], penalty: float
) -> pa.RecordBatch:
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    *offer_columns, volume = (batch[name].to_numpy() for name in OFFER_COLUMNS)
    is_vertex_start = _is_first_vertex_row(batch, by)
    chosen = choose_best_moves(
        NeighborOffers(*offer_columns), is_vertex_start, volume, penalty
    )
    community = chosen.rival.astype(chosen.community.dtype)
    target = {
        "loss": -chosen.gain,
        "distance": _compute_label_distance(chosen.id, community),
        "side": chosen.id ^ community,
        "community": community,
        "links": chosen.links,
        "total": chosen.total,
        "is_lone": chosen.is_lone,
    }
    null_mask = pa.array(community == chosen.community)
    return pa.record_batch(
        {
            name: batch[name].filter(is_vertex_start)
            for name in ("id", *by, "degree", "volume")
        }
        | {
            "community": chosen.community,
            "parent": pa.array(chosen.parent, mask=chosen.parent == chosen.id),
            "own_links": chosen.own_links,
            "own_total": chosen.own_total,
            "rival": pa.StructArray.from_arrays(
                list(target.values()), list(target), mask=null_mask
            ),
            "is_tempted": chosen.is_tempted,
        }
    )


def _find_best_offers(
    offers: NeighborOffers,
    vertex_keys: np.ndarray,
    volume: np.ndarray | int,
    penalty: float | None,
) -> np.ndarray:
    """Return the index of each vertex's best offer."""
    gain = _compute_gain(volume, offers.weight, offers.degree, offers.total, penalty)
    best = np.flatnonzero(_is_group_min(-gain, vertex_keys))
    for tie_breaker in (_compute_label_distance, np.bitwise_xor):
        best = best[
            _is_group_min(
                tie_breaker(offers.id[best], offers.community[best]), vertex_keys[best]
            )
        ]
    return best


def _compute_gain(
    volume: np.ndarray | int,
    links: np.ndarray,
    degree: np.ndarray,
    total: np.ndarray,
    penalty: float | None,
) -> np.ndarray:
    if penalty is None:
        return exact_excess_weight(volume, links, degree, total)
    return np.asarray(volume, float) * links - degree * (float(penalty) * total)


def _compute_label_distance(ids: np.ndarray, community: np.ndarray) -> np.ndarray:
    return abs(ids.astype(float) - community)


def _is_higher_ranked_neighbor(rows: NeighborOffers) -> np.ndarray:
    is_same_degree = rows.neighbor_degree == rows.degree
    return (rows.neighbor_degree > rows.degree) | is_same_degree & (
        rows.neighbor < rows.id
    )


def _take_rows(rows: NeighborOffers, indexer: np.ndarray) -> NeighborOffers:
    return NeighborOffers(*(column[indexer] for column in rows))


def _is_group_min(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the values equal to their group's minimum. Groups must be contiguous."""
    is_start = is_run_start(groups)
    return (
        values
        == np.minimum.reduceat(values, np.flatnonzero(is_start))[is_start.cumsum() - 1]
    )

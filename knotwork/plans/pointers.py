"""Find the roots of a forest by pointer jumping, in a number of steps logarithmic in its depth."""

from __future__ import annotations

from collections.abc import Sequence

from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup

# Number of hops that reuse one broadcast. A shuffled table is joined only once per step.
_BROADCAST_HOPS = 6


def with_roots(nodes: Lookup, key: str, parent: str, by: Sequence[str] = ()) -> Lookup:
    """Add a ``root`` column: the ``key`` reached by following ``parent`` until it is null.

    ``nodes`` must be materialized and form a forest. Each step applies pointer jumping
    (Wyllie 1979), and a root with many descendants is salted like any hot key.
    """
    columns = nodes.table.columns
    state = nodes.select(
        "*", f"coalesce({parent}, {key}) AS root", f"{parent} IS NULL AS _arrived"
    )
    while True:
        next_hop = state.select(
            *by, f"{key} AS root", "root AS _further", "_arrived AS _ends"
        )
        jumped_df = state.compact().table
        for _ in range(_BROADCAST_HOPS if nodes.is_small else 1):
            jumped_df = next_hop.join(jumped_df, ["root", *by]).selectExpr(
                *columns, "_further AS root", "_arrived OR _ends AS _arrived"
            )
        checkpointed_df, metrics = checkpoint_with_metrics(
            jumped_df, n_open="count_if(NOT _arrived)"
        )
        state = Lookup(checkpointed_df, nodes.size)
        if not metrics["n_open"]:
            return state.select(*columns, "root")

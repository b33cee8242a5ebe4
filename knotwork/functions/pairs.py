"""Column expressions over the edge endpoints ``src`` and ``dst``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ENDPOINTS_NOT_NULL = "src IS NOT NULL AND dst IS NOT NULL"


def canonical_pair(first: str = "src", second: str = "dst") -> list[Column]:
    """Order two non-null ids as ``src`` (the smaller) and ``dst`` (the larger)."""
    return [F.least(first, second).alias("src"), F.greatest(first, second).alias("dst")]


def explode_both_directions(endpoint_attrs: Sequence[str] = ()) -> Column:
    """Explode each edge into two ``(id, neighbor)`` rows, one per direction.

    For each name in ``endpoint_attrs``, the columns ``src_<name>`` and ``dst_<name>`` become
    ``<name>`` for the ``id`` endpoint and ``neighbor_<name>`` for the other.
    """

    def build_struct_sql(id_col: str, neighbor_col: str) -> str:
        fields = [f"{id_col} AS id", f"{neighbor_col} AS neighbor"]
        for name in endpoint_attrs:
            fields += [
                f"{id_col}_{name} AS {name}",
                f"{neighbor_col}_{name} AS neighbor_{name}",
            ]
        return f"struct({', '.join(fields)})"

    return F.expr(
        f"inline(array({build_struct_sql('src', 'dst')}, {build_struct_sql('dst', 'src')}))"
    )

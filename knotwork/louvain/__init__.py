"""Community detection with the Louvain method (Blondel et al. 2008), and analyses built on it."""

from knotwork.louvain.method import (
    run_local_moving,
    louvain,
    detect_refined_communities,
)
from knotwork.louvain.packing import exact_communities

__all__ = ["exact_communities", "louvain"]

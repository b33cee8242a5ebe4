"""Link prediction for candidate vertex pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.learning.logistic import fit_log_odds, probability
from knotwork.operators.graph import edge_weights
from knotwork.operators.similarity import pair_similarity
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.plans.checkpoints import checkpoint

_FEATURES = (
    "n_common > 0",
    "n_common > 1",
    "log1p(n_common)",
    "sqrt(jaccard)",
    "1 - exp(-2 * rarity_score)",
    "log1p(src_degree)",
    "log1p(dst_degree)",
    "least(src_degree, dst_degree) = 0",
    "has_edge",
)


def predict_links(edges: Graph, pairs: DataFrame, label: str) -> DataFrame:
    """Return the ``pairs`` whose boolean ``label`` is null, with the ``probability`` it is true.

    A logistic regression is trained on the labelled rows, with common neighbours, their rarity
    and both endpoint degrees as features. Unless both classes have examples, every row gets the
    smoothed base rate. Self-loops and rows with a null endpoint are dropped.
    """
    graph = StoredGraph.of(edges)
    valid_pairs = edge_weights(graph.edges, pairs.where("src <> dst"))
    pair_features = checkpoint(pair_similarity(graph, valid_pairs))
    examples = pair_features.where(f"{label} IS NOT NULL")
    log_odds = fit_log_odds(examples, _FEATURES, label)
    if log_odds is None:
        predicted = examples.agg(
            F.expr(f"(count_if({label}) + 1) / (count(1) + 2)")
        ).scalar()
    else:
        predicted = probability(log_odds)
    return pair_features.where(f"{label} IS NULL").select(
        *pairs.columns, predicted.alias("probability")
    )

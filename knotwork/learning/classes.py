"""Node classification: predict a vertex's class from the labels in its neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.hashing import uniform_hash
from knotwork.learning.logistic import fit_log_odds, probability
from knotwork.operators.stored_graph import Graph, StoredGraph
from knotwork.plans.adjacency import Adjacency
from knotwork.plans.checkpoints import checkpoint

# Fraction of labelled vertices held out of the two-hop features and used to train the model.
_HOLDOUT_FRACTION = 0.25

_MIN_EXAMPLES = 20

_FEATURES = (
    "near_share",
    "far_share",
    "sqrt(near_share)",
    "sqrt(far_share)",
    "log1p(near_votes)",
    "is_commonest",
)

# Heuristic used when there are too few examples to fit a model.
_FALLBACK_LOG_ODDS = "2 * near_share + 2 * far_share + 0.1D * int(is_commonest) - 2"


def predict_classes(edges: Graph, labels: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``(id, predicted, confidence)`` for ``ids``, given ``labels`` as ``(id, class)``.

    The candidates for a vertex are the classes in its neighbourhood plus the most frequent class.
    A logistic regression scores each candidate by its vote share among labelled neighbours
    (*near*) and among the neighbours' own predicted classes (*far*). To avoid label leakage, the
    model is trained on vertices whose labels were held out of those neighbour predictions.
    ``predicted`` and ``confidence`` are null if ``labels`` is empty.
    """
    labels = checkpoint(
        labels.withColumn("held_out", uniform_hash(0, "id") < _HOLDOUT_FRACTION)
    )
    mode_row = labels.groupBy("class").count().orderBy(F.desc("count"), "class").first()
    default = F.lit(mode_row and mode_row["class"]).cast(
        labels.schema["class"].dataType
    )
    if mode_row is None:
        return ids.select(
            "id", default.alias("predicted"), F.expr("double(NULL) AS confidence")
        )

    targets = labels.where("held_out").selectExpr("id", "class AS truth")
    targets = targets.unionByName(ids.select("id"), allowMissingColumns=True)
    candidates = checkpoint(
        _evidence(StoredGraph.of(edges), labels)
        .unionByName(
            targets.select("id", default.alias("class")), allowMissingColumns=True
        )
        .groupBy("id", "class")
        .agg(
            F.expr("coalesce(max(near_votes), 0) AS near_votes"),
            F.expr("coalesce(max(near_share), 0) AS near_share"),
            F.expr("coalesce(max(far_share), 0) AS far_share"),
        )
        .join(targets, "id")
        .withColumn("is_commonest", F.col("class") == default)
    )
    log_odds = fit_log_odds(
        candidates.where("truth IS NOT NULL"), _FEATURES, "class = truth", _MIN_EXAMPLES
    )
    confidence = probability(
        F.expr(_FALLBACK_LOG_ODDS) if log_odds is None else log_odds
    )
    return (
        candidates.where("truth IS NULL")
        .groupBy("id")
        .agg(F.min(F.struct((-confidence).alias("doubt"), "class")).alias("best"))
        .selectExpr("id", "best.class AS predicted", "-best.doubt AS confidence")
    )


def _evidence(graph: StoredGraph, labels: DataFrame) -> DataFrame:
    """Return ``(id, class)`` rows with ``near_votes`` and ``near_share``, or with ``far_share``."""
    with graph.adjacency() as adjacency:
        voters = labels.join(graph.degrees.table, "id", "semi")
        one_hop = _aggregate_neighbor_votes(
            adjacency, voters, votes="count(1)", open_votes="count_if(NOT held_out)"
        )
        pseudo_labels = (
            one_hop.where("open_votes > 0")
            .groupBy("id")
            .agg(
                F.expr("min(struct(-open_votes, class)).class AS class"),
                F.expr("max(open_votes) / (sum(open_votes) + 1) AS certainty"),
            )
        )
        two_hop = _aggregate_neighbor_votes(
            adjacency, pseudo_labels, votes="sum(certainty)"
        )
    return one_hop.selectExpr(
        "id", "class", "votes AS near_votes", "share AS near_share"
    ).unionByName(
        two_hop.selectExpr("id", "class", "share AS far_share"),
        allowMissingColumns=True,
    )


def _aggregate_neighbor_votes(
    adjacency: Adjacency, voters: DataFrame, **aggregates: str
) -> DataFrame:
    """Aggregate each vertex's neighbours by class and add each class's share of ``votes``."""
    return checkpoint(
        adjacency.gather(voters)
        .where("id <> neighbor")
        .groupBy("id", "class")
        .agg(
            *[
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            ]
        )
        .selectExpr("*", "votes / sum(votes) OVER (PARTITION BY id) AS share")
    )

"""Paper similarity queries based on common neighbours and random walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import similarity
from knotwork.operators.random_walks import local_communities
from knotwork.queries.inputs import GRAPH_CTES, load_canonical_graph
from knotwork.sources.tables import read_table


def pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common neighbour counts, Jaccard and Adamic-Adar scores for requested pairs."""
    requests = read_table(spark, data_dir, "pair_requests")
    scores = similarity.pair_similarity(load_canonical_graph(spark, data_dir), requests)
    return scores.select("request_id", "n_common", "jaccard", "rarity_score")


PAIR_COMMON_NEIGHBORS_SQL = f"""{GRAPH_CTES},
around AS (
    SELECT request_id, neighbor AS id, count(*) = 2 AS is_common
    FROM (SELECT request_id, unnest([src, dst]) AS id FROM pair_requests) JOIN adjacent USING (id)
    GROUP BY request_id, neighbor
),
scored AS (
    SELECT request_id, count(*) FILTER (is_common) AS n_common, n_common / count(*) AS jaccard,
           coalesce(sum(1 / ln(degree)) FILTER (is_common), 0) AS rarity_score
    FROM pair_requests LEFT JOIN around USING (request_id) LEFT JOIN degrees USING (id)
    WHERE src <> dst GROUP BY request_id
)
SELECT request_id, n_common, jaccard, rarity_score
FROM pair_requests LEFT JOIN scored USING (request_id)
"""


def watchlist_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top ten new links per watchlist vertex, ranked by common neighbour count."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return similarity.suggest_links(
        load_canonical_graph(spark, data_dir), watchlist, n_suggestions=10
    )


WATCHLIST_LINK_SUGGESTIONS_SQL = f"""{GRAPH_CTES},
shared AS (
    SELECT a.id, b.id AS neighbor, count(*) AS n_common
    FROM adjacent a JOIN adjacent b ON a.neighbor = b.neighbor AND a.id <> b.id
    WHERE a.id IN (SELECT id FROM watchlist) GROUP BY a.id, b.id
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY n_common DESC, neighbor))::INT AS place,
       neighbor AS candidate, n_common
FROM shared ANTI JOIN adjacent USING (id, neighbor)
QUALIFY place <= 10
"""


def approx_similar_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paper pairs with at least five common neighbours and Jaccard similarity >= 0.5."""
    edges = load_canonical_graph(spark, data_dir)
    return similarity.similar_vertices(edges, min_jaccard=0.5, min_common=5)


# Candidate generation can skip the four largest hubs: a match needs five common neighbours.
APPROX_SIMILAR_VERTICES_SQL = f"""{GRAPH_CTES},
hubs AS (SELECT id AS neighbor FROM degrees ORDER BY degree DESC, id LIMIT 4),
sets AS (SELECT id, list(neighbor) AS around, count(*) AS n FROM adjacent GROUP BY id),
meeting AS (
    SELECT DISTINCT a.id AS id_a, b.id AS id_b
    FROM (FROM adjacent ANTI JOIN hubs USING (neighbor)) a
    JOIN adjacent b ON a.neighbor = b.neighbor AND a.id < b.id
)
SELECT id_a, id_b, len(list_intersect(a.around, b.around)) AS n_common,
       n_common / (a.n + b.n - n_common) AS jaccard
FROM meeting JOIN sets a ON a.id = id_a JOIN sets b ON b.id = id_b AND a.n / b.n BETWEEN 0.5 AND 2
WHERE n_common >= 5 AND jaccard >= 0.5
"""


def watchlist_local_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each watchlist vertex's local community using random walks with restart."""
    watchlist = read_table(spark, data_dir, "watchlist")
    edges = load_canonical_graph(spark, data_dir)
    return local_communities(edges, watchlist, restart=0.15, tolerance=1e-4)

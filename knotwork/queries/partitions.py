"""Evaluate, audit and summarize the editor-supplied community partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators import (
    assignments,
    community_measures,
    graph,
    member_sets,
    modularity,
)
from knotwork.plans.checkpoints import new_scratch_path
from knotwork.queries.inputs import (
    GRAPH_CTES,
    load_canonical_graph,
    load_editor_assignments,
    multigraph,
)
from knotwork.sources import reports
from knotwork.sources.tables import read_table

_PAGE_SIZE = 1_000


def singleton_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial singleton communities and their modularity contributions."""
    stats = modularity.singleton_stats(multigraph(spark, data_dir))
    return stats.selectExpr("community AS id", "community", "contribution")


SINGLETON_COMMUNITIES_SQL = f"""{GRAPH_CTES}
SELECT id, id AS community,
       (m * sum(if(id = neighbor, weight, 0)) - sum(weight) * sum(weight)) / (m * m) AS contribution
FROM arcs, volume GROUP BY id, m
"""


def community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's size, internal weight, degree sum and modularity contribution."""
    partition = load_editor_assignments(spark, data_dir)
    return modularity.community_stats(multigraph(spark, data_dir), partition)


COMMUNITY_STATS_SQL = f"""{GRAPH_CTES}
SELECT community, n_members, inside::BIGINT AS internal_weight, total::BIGINT AS degree_sum,
       (m * inside - total * total) / (m * m) AS contribution
FROM communities, volume
"""


def partition_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the partition."""
    scores = modularity.modularity(
        multigraph(spark, data_dir), load_editor_assignments(spark, data_dir)
    )
    return scores.select("n_communities", "total_weight", "modularity")


PARTITION_MODULARITY_SQL = f"""{GRAPH_CTES}
SELECT count(*) AS n_communities, coalesce(sum(total) // 2, 0)::BIGINT AS total_weight,
       sum(inside / m - (total / m) ** 2) AS modularity
FROM communities, volume
"""


def community_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the edge weight from each vertex to each adjacent community."""
    partition = load_editor_assignments(spark, data_dir)
    return modularity.community_links(multigraph(spark, data_dir), partition)


COMMUNITY_LINKS_SQL = f"""{GRAPH_CTES}
SELECT id, other AS community, sum(weight)::BIGINT AS links
FROM labelled WHERE id <> neighbor GROUP BY id, other
"""

_GAIN_CTES = f"""{GRAPH_CTES},
gains AS (
    SELECT id, other, other = members.community AS is_own, m,
           m * links - degree * (total - if(is_own, degree, 0)) AS score
    FROM (SELECT id, other, sum(weight) AS links FROM labelled WHERE id <> neighbor GROUP BY ALL)
    JOIN members USING (id) JOIN communities ON communities.community = other, volume
)
"""


def modularity_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity gain for each vertex and adjacent community."""
    partition = load_editor_assignments(spark, data_dir)
    return modularity.modularity_gains(multigraph(spark, data_dir), partition)


MODULARITY_GAINS_SQL = f"""{_GAIN_CTES}
SELECT id, other AS community, is_own, score / (m * m) AS gain FROM gains
"""


def best_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's best community to identify misassigned vertices."""
    return modularity.best_moves(
        multigraph(spark, data_dir), load_editor_assignments(spark, data_dir)
    )


BEST_MOVES_SQL = f"""{_GAIN_CTES},
best AS (
    SELECT id, first(other ORDER BY score DESC, is_own DESC, other) AS other
    FROM gains WHERE score > 0 GROUP BY id
)
SELECT id, community, coalesce(other, community) AS best_community
FROM members LEFT JOIN best USING (id)
"""


def contract_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract each community into one vertex and return the weighted edges."""
    partition = load_editor_assignments(spark, data_dir)
    return modularity.contract_graph(multigraph(spark, data_dir), partition)


CONTRACT_GRAPH_SQL = f"""{GRAPH_CTES}
SELECT least(community, other) AS src, greatest(community, other) AS dst,
       (sum(weight) // 2)::BIGINT AS weight
FROM labelled GROUP BY ALL
"""


def compose_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vertex to its editor-assigned fine and coarse communities."""
    coarse = load_editor_assignments(spark, data_dir, "coarse_assignments")
    return assignments.compose_assignments(
        _load_vertex_assignments(spark, data_dir), coarse
    )


COMPOSE_ASSIGNMENTS_SQL = f"""{GRAPH_CTES}
SELECT members.id, members.community AS fine_community,
       coalesce(parents.community, members.community) AS community
FROM members LEFT JOIN parents ON parents.id = members.community
"""


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community with its full member list."""
    return member_sets.community_members(_load_vertex_assignments(spark, data_dir))


COMMUNITY_MEMBERS_SQL = f"""{GRAPH_CTES}
SELECT community, count(*) AS n_members, list(id ORDER BY id) AS members
FROM members GROUP BY community
"""


def community_member_pages(
    spark: SparkSession, data_dir: str, page_size: int = _PAGE_SIZE
) -> DataFrame:
    """Paginate the member lists to support communities too large for one row."""
    return member_sets.paginate_members(
        _load_vertex_assignments(spark, data_dir), page_size
    )


COMMUNITY_MEMBER_PAGES_SQL = f"""{GRAPH_CTES},
paged AS (
    SELECT id, community, count(*) OVER (PARTITION BY community) AS n_members,
           (row_number() OVER (PARTITION BY community ORDER BY id) - 1) // {_PAGE_SIZE} AS page
    FROM members
)
SELECT community, n_members, page, list(id ORDER BY id) AS members FROM paged GROUP BY ALL
"""


def community_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the community report for the simple graph and return its lines."""
    summary = graph.graph_summary(
        graph.simple_edges(read_table(spark, data_dir, "citations"))
    )
    path = new_scratch_path(spark, "community-report")
    reports.write_community_report(
        summary, _load_vertex_assignments(spark, data_dir), path
    )
    return reports.read_report(spark, path)


COMMUNITY_REPORT_SQL = f"""{GRAPH_CTES}
SELECT '图的节点数: ' || count(*) AS line_text FROM members
UNION ALL SELECT '图的边数: ' || count(*) FROM multi
UNION ALL SELECT '最终社区划分：'
UNION ALL
SELECT '社区 ' || community || ': 包含节点 ' || string_agg(id, ', ' ORDER BY id)
FROM members GROUP BY community
"""


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unassigned vertices, conflicting assignments and assigned ids not in the graph."""
    vertex_ids = graph.vertices(read_table(spark, data_dir, "citations"))
    return assignments.audit_assignment(
        vertex_ids, read_table(spark, data_dir, "assignments")
    )


ASSIGNMENT_AUDIT_SQL = f"""{GRAPH_CTES}
SELECT id, count(assignments.id) AS n_rows, count(DISTINCT community) AS n_communities,
       CASE WHEN count(vertices.id) = 0 THEN 'not_in_graph'
            WHEN n_communities = 0 THEN 'unassigned'
            WHEN n_communities > 1 THEN 'conflicting' ELSE 'ok' END AS status
FROM (SELECT id FROM members) vertices FULL JOIN assignments USING (id)
WHERE id IS NOT NULL GROUP BY id
"""


def partition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the singleton, editor-assigned (fine and coarse) and subject partitions."""
    papers = read_table(spark, data_dir, "papers")
    subjects = assignments.label_by_smallest_member(
        papers.selectExpr("id", "subject AS community").dropna()
    )
    attributes = compose_assignments(spark, data_dir).join(
        subjects.withColumnRenamed("community", "subject_label"), "id", "left"
    )
    schemes = {
        "singletons": F.col("id"),
        "assigned": F.col("fine_community"),
        "coarse": F.col("community"),
        "subject": F.coalesce("subject_label", "id"),
    }
    return community_measures.compare_partitions(
        multigraph(spark, data_dir), attributes, schemes
    )


PARTITION_COMPARISON_SQL = f"""{GRAPH_CTES},
labels AS (
    SELECT members.id, unnest(['singletons', 'assigned', 'coarse', 'subject']) AS scheme,
           unnest([members.id::VARCHAR, members.community::VARCHAR,
                   coalesce(parents.community, members.community)::VARCHAR,
                   coalesce('subject ' || subject, members.id::VARCHAR)]) AS label
    FROM members
    LEFT JOIN parents ON parents.id = members.community
    LEFT JOIN papers ON papers.id = members.id
),
shares AS (
    SELECT a.scheme, sum(if(a.label = b.label, weight, 0)) / m AS inside, sum(weight) / m AS total
    FROM arcs JOIN labels a USING (id) JOIN labels b ON b.id = neighbor AND b.scheme = a.scheme,
         volume
    GROUP BY a.scheme, a.label, m
)
SELECT scheme, count(total) AS n_communities, sum(inside) AS coverage,
       sum(inside - total ** 2) AS modularity
FROM (VALUES ('singletons'), ('assigned'), ('coarse'), ('subject')) schemes(scheme)
LEFT JOIN shares USING (scheme) GROUP BY scheme
"""


def community_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's cut size, conductance and internal triangle count."""
    partition = load_editor_assignments(spark, data_dir)
    return community_measures.community_cohesion(
        load_canonical_graph(spark, data_dir), partition
    )


COMMUNITY_COHESION_SQL = f"""{GRAPH_CTES},
cuts AS (
    SELECT community, count(DISTINCT id) AS n_members,
           count(*) FILTER (community = other) // 2 AS inner_edges,
           count(*) FILTER (community <> other) AS cut_edges,
           cut_edges / nullif(least(count(*), (SELECT count(*) FROM adjacent) - count(*)), 0)
               AS conductance
    FROM labelled WHERE id <> neighbor GROUP BY community
),
corners AS (
    SELECT x.community, unnest([a, b, c]) AS id
    FROM triples
    JOIN members x ON x.id = a
    JOIN members y ON y.id = b AND y.community = x.community
    JOIN members z ON z.id = c AND z.community = x.community
)
SELECT cuts.*, count(id) // 3 AS inner_triangles,
       count(DISTINCT id) / any_value(n_members) AS triangle_share
FROM cuts LEFT JOIN corners USING (community) GROUP BY ALL
"""


def community_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top three members by internal edge weight."""
    partition = load_editor_assignments(spark, data_dir)
    return community_measures.community_leaders(multigraph(spark, data_dir), partition)


COMMUNITY_LEADERS_SQL = f"""{GRAPH_CTES}
SELECT community,
       (row_number() OVER (PARTITION BY community ORDER BY sum(weight) DESC, id))::INT AS place,
       id, sum(weight)::BIGINT AS links
FROM labelled WHERE community = other AND id <> neighbor GROUP BY community, id
QUALIFY place <= 3
"""


def bridge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertices that connect communities, with their participation coefficients."""
    partition = load_editor_assignments(spark, data_dir)
    return community_measures.bridge_vertices(multigraph(spark, data_dir), partition)


BRIDGE_VERTICES_SQL = f"""{GRAPH_CTES},
spread AS (
    SELECT id, community, other, sum(weight) AS links,
           links / sum(links) OVER (PARTITION BY id) AS share
    FROM labelled WHERE id <> neighbor GROUP BY id, community, other
)
SELECT id, community, count(*) AS n_communities,
       (sum(links) FILTER (other <> community))::BIGINT AS outside_weight,
       1 - sum(share ** 2) AS participation
FROM spread GROUP BY id, community HAVING count(*) > 1
"""


def community_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merge with the largest positive modularity gain for each community."""
    partition = load_editor_assignments(spark, data_dir)
    return modularity.merge_candidates(multigraph(spark, data_dir), partition)


COMMUNITY_MERGE_CANDIDATES_SQL = f"""{GRAPH_CTES},
mergers AS (
    SELECT a.community, other, m, sum(weight) AS weight,
           m * sum(weight) - a.total * b.total AS score
    FROM labelled JOIN communities a USING (community) JOIN communities b ON b.community = other,
         volume
    WHERE a.community <> other GROUP BY a.community, other, m, a.total, b.total
)
SELECT community, other AS partner, weight::BIGINT AS weight, 2 * score / (m * m) AS rise
FROM mergers WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY community ORDER BY score DESC, other) = 1
"""


def partition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the partition and the author-selected subjects."""
    agreement = community_measures.partition_agreement(
        read_table(spark, data_dir, "papers"),
        "subject",
        load_editor_assignments(spark, data_dir),
    )
    return agreement.withColumnsRenamed(
        {"n_items": "n_papers", "n_classes": "n_subjects"}
    )


PARTITION_AGREEMENT_SQL = f"""{GRAPH_CTES},
sized AS (
    SELECT coalesce(community, id) AS label, subject, count(*) OVER () AS n,
           count(*) OVER (PARTITION BY label) AS in_label,
           count(*) OVER (PARTITION BY subject) AS in_subject,
           count(*) OVER (PARTITION BY label, subject) AS in_both
    FROM papers LEFT JOIN filed USING (id) WHERE subject IS NOT NULL
),
sums AS (
    SELECT count(*) AS n_papers, count(DISTINCT label) AS n_communities,
           count(DISTINCT subject) AS n_subjects,
           avg(ln(n * in_both / (in_label * in_subject))) AS mutual,
           avg(ln(n / in_label) + ln(n / in_subject)) / 2 AS entropy,
           sum(in_both - 1) AS agreeing, sum(in_label + in_subject - 2) / 2 AS most,
           sum(in_label - 1) * sum(in_subject - 1) / nullif(sum(n - 1), 0) AS expected
    FROM sized
)
SELECT n_papers, n_communities, n_subjects,
       (SELECT sum(best) FROM (SELECT max(in_both) AS best FROM sized GROUP BY label)) / n_papers
           AS purity,
       mutual / nullif(entropy, 0) AS nmi,
       (agreeing - expected) / nullif(most - expected, 0) AS adjusted_rand
FROM sums
"""


def modularity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partition's modularity on each year's new citations."""
    citations = read_table(spark, data_dir, "citations").where("cited_at IS NOT NULL")
    group_cols = ["cited_year"]
    edges = graph.weighted_edges(
        citations.withColumn("cited_year", F.year("cited_at")), by=group_cols
    )
    return modularity.modularity(
        edges, load_editor_assignments(spark, data_dir), group_cols
    ).drop("coverage")


MODULARITY_BY_YEAR_SQL = f"""{GRAPH_CTES},
ends AS (
    SELECT year(cited_at)::INT AS cited_year, unnest([src, dst]) AS id,
           unnest([a.community, b.community]) AS community, a.community = b.community AS is_inside
    FROM citations JOIN members a ON a.id = src JOIN members b ON b.id = dst
    WHERE cited_at IS NOT NULL
),
terms AS (
    SELECT cited_year, count(DISTINCT id) AS n_members, count(*) FILTER (is_inside) AS inside,
           count(*) AS total, sum(total) OVER (PARTITION BY cited_year) AS m
    FROM ends GROUP BY cited_year, community
)
SELECT cited_year, sum(n_members)::BIGINT AS n_vertices, count(*) AS n_communities,
       (m // 2)::BIGINT AS total_weight, sum(inside / m - (total / m) ** 2) AS modularity
FROM terms GROUP BY cited_year, m
"""


def _load_vertex_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    vertex_ids = graph.vertices(read_table(spark, data_dir, "citations"))
    return assignments.join_communities(
        vertex_ids, load_editor_assignments(spark, data_dir)
    )

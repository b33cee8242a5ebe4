"""Estimate the triangle count of an unordered edge stream without storing the full graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.hashing import uniform_hash
from knotwork.functions.pairs import explode_both_directions
from knotwork.operators.graph import weighted_edges
from knotwork.operators.stored_graph import StoredGraph
from knotwork.operators.triangles import triangles_with_values
from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup
from knotwork.streaming.edge_filter import (
    BLOCK_SCHEMA,
    FALSE_POSITIVE_RATE,
    EdgeBloomFilter,
)
from knotwork.streaming.job import StreamJob

# Size of a sampled edge: two endpoints and an inclusion probability.
_EDGE_BYTES = 24

# Criteria for probing the Bloom filter with a hub pair: the number of top hubs considered, the
# minimum share of all triangles the pair would close, and its minimum sampled common neighbours.
_N_HUBS = 32
_TELLING_SHARE = 0.02
_MIN_WEDGES = 10

# Significance level: filter matches are accepted if the probability of getting at least as many
# from false positives alone is below this value.
_ERROR_TOLERANCE = 0.04


class TriangleEstimate(StreamJob):
    """Estimates the triangle count from an edge sample and a Bloom filter of dropped edges.

    An edge is sampled if its hash is below the sampling rate, so duplicates have no effect and a
    lower rate gives a subset of the sample. All edges are kept up to ``exact_edges``. After that,
    the state budget is the larger of that many edges and ``max_rate`` of all edges, and the rate
    is reduced further whenever the sample has more triangles than needed.

    An edge between two hubs may close so many triangles that sampling it would dominate the
    variance, so part of the budget goes to the edges with the highest minimum endpoint degree.
    That cannot recover an edge dropped before its endpoints became hubs. With ``remember_dropped``,
    dropped edges go into a Bloom filter, which is probed for the few high-impact hub pairs. The
    filter's size counts towards ``n_kept`` as the equivalent number of edges.
    """

    # Number of sampled triangles needed for a standard error of about 1%.
    ENOUGH_TRIANGLES = 20_000

    # Heavy edges kept in addition to the random sample, as a fraction of its size.
    HEAVY_SHARE = 0.02

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        exact_edges: int = 48_000,
        max_rate: float = 0.24,
        seed: int = 0,
        remember_dropped: bool = True,
    ):
        super().__init__(spark, path)
        self._exact_edges = exact_edges
        self._max_rate = max_rate
        self._seed = seed
        self._remember_dropped = remember_dropped
        self._sample = self._table("sample", "src bigint, dst bigint, chance double")
        self._dropped = self._table("dropped", BLOCK_SCHEMA)
        self._estimates = self._table(
            "estimates",
            "n_rows bigint, estimate double, n_kept bigint, next_rate double, "
            "capacities array<bigint>, n_dropped bigint",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous = self._estimates.read(before=batch_id).first()
        n_rows, _, _, rate, capacities, n_dropped = previous or (0, 0.0, 0, 1.0, [], 0)
        bloom = EdgeBloomFilter(
            self._dropped.read(batch_id), tuple(capacities), n_dropped, self._seed
        )
        candidates, metrics = checkpoint_with_metrics(
            self._candidates(batch, batch_id, bloom),
            n_rows="coalesce(sum(n_rows), 0)",
            n_drawn=f"count_if(draw < {rate}D)",
            n_unknown="count_if(NOT is_known)",
        )
        n_edges = metrics["n_drawn"] / rate
        if n_edges > self._exact_edges:
            rate = min(rate, self._room(n_edges, bloom, metrics["n_unknown"]) / n_edges)

        sample = StoredGraph.of(
            _downsample_edges(candidates, rate, self.HEAVY_SHARE * rate * n_edges)
        )
        n_triangles, estimate = (
            triangles_with_values(sample, "chance")
            .selectExpr("count(1)", "coalesce(sum(1 / (ab * ac * bc)), 0)")
            .first()
        )
        if rate < 1 and self._remember_dropped:
            dropped = candidates.where("NOT is_known").join(
                sample.edges, ["src", "dst"], "anti"
            )
            bloom = bloom.adding(Lookup.of(dropped.select("src", "dst")))
            estimate += _compute_hub_pair_correction(sample, bloom, estimate)
            self._dropped.replace(batch_id, bloom.blocks)
        if rate < 1 and n_triangles > self.ENOUGH_TRIANGLES:
            rate *= (self.ENOUGH_TRIANGLES / n_triangles) ** (1 / 3)

        self._sample.replace(batch_id, sample.edges)
        self._estimates.replace(
            batch_id,
            self._spark.range(1, numPartitions=1).selectExpr(
                f"{n_rows + metrics['n_rows']}L AS n_rows",
                f"{max(0.0, estimate)}D AS estimate",
                f"{sample.n_edges + math.ceil(bloom.n_bytes / _EDGE_BYTES)}L AS n_kept",
                f"{rate}D AS next_rate",
                f"array({', '.join(map(str, bloom.capacities))})::array<bigint> AS capacities",
                f"{bloom.n_edges}L AS n_dropped",
            ),
        )

    def result(self) -> DataFrame:
        """Return a single row ``(n_rows, estimate, n_kept)``, all 0 before the first batch."""
        names = ("n_rows", "estimate", "n_kept")
        return self._estimates.read().selectExpr(
            *[f"coalesce(max({n}), 0) AS {n}" for n in names]
        )

    def _candidates(
        self, batch: DataFrame, batch_id: int, bloom: EdgeBloomFilter
    ) -> DataFrame:
        """Combine the batch's edges with the stored sample and flag Bloom filter matches."""
        batch_edges = weighted_edges(batch.where("src <> dst")).withColumn(
            "chance", F.lit(1.0)
        )
        matches = bloom.known(batch_edges).withColumn("is_known", F.lit(True))
        return (
            batch_edges.unionByName(
                self._sample.read(before=batch_id), allowMissingColumns=True
            )
            .unionByName(matches, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(
                F.expr("sum(weight) AS n_rows"),
                F.expr("max(chance) AS chance"),
                F.expr("count(is_known) > 0 AS is_known"),
            )
            .withColumn("draw", uniform_hash(self._seed, "src", "dst"))
        )

    def _room(self, n_edges: float, bloom: EdgeBloomFilter, n_unknown: int) -> float:
        """Return the sample budget in edges, after reserving filter space for dropped edges."""
        budget = max(self._exact_edges, self._max_rate * n_edges)
        n_sampled = 0.0
        if not self._remember_dropped:
            return budget
        # The first pass underestimates the sample size, giving a safe lower bound for the second.
        for _ in range(2):
            resized = bloom.with_room_for(n_unknown - int(0.9 * n_sampled))
            n_sampled = max(budget - resized.n_bytes / _EDGE_BYTES, budget / 20)
        return n_sampled


def _downsample_edges(
    candidates: DataFrame, rate: float, max_heavy: float
) -> DataFrame:
    """Return the sampled edges, with each edge's inclusion probability in ``chance``."""
    if rate == 1:
        return candidates.select("src", "dst", "chance")
    # Bucket degrees on a log scale, eight per doubling, so the histogram has at most 512 rows.
    bands = Lookup.of(
        candidates.selectExpr("explode(array(src, dst)) AS id", "chance")
        .groupBy("id")
        .agg(F.expr("int(8 * log2(sum(bigint(1 / chance)))) AS band"))
    )
    banded = bands.join_ends(candidates).withColumn(
        "band", F.least("src_band", "dst_band")
    )
    cutoff_band, n_heavy = -1, 0
    for band, n_edges in sorted(banded.groupBy("band").count().collect(), reverse=True):
        n_heavy += n_edges
        if n_heavy > max_heavy:
            cutoff_band = band
            break
    is_heavy = F.col("band") > cutoff_band
    return banded.where(is_heavy | (F.col("draw") < rate)).select(
        "src", "dst", F.when(is_heavy, F.col("chance")).otherwise(rate).alias("chance")
    )


def _compute_hub_pair_correction(
    sample: StoredGraph, bloom: EdgeBloomFilter, estimate: float
) -> float:
    """Return the correction from looking up high-impact hub edges instead of sampling them.

    When many non-adjacent hubs share neighbours, false positives would add more error than the
    lookup removes, so no correction is applied if all matches could plausibly be false positives.
    """
    pairs = _find_high_overlap_hub_pairs(sample, estimate)
    if not pairs.size:
        return 0.0
    matches = bloom.known(pairs.table.where("chance IS NULL")).withColumn(
        "is_found", F.lit(True)
    )
    n_probes, n_matches, correction = (
        pairs.table.join(matches, ["src", "dst"], "left")
        .selectExpr(
            "count_if(chance IS NULL)",
            "count(is_found)",
            "coalesce(sum(n_shared * if(is_found, 1, 1 - 1 / chance)), 0)",
        )
        .first()
    )
    binomial_cdf = sum(
        math.comb(n_probes, n)
        * FALSE_POSITIVE_RATE**n
        * (1 - FALSE_POSITIVE_RATE) ** (n_probes - n)
        for n in range(n_matches)
    )
    return correction if not n_matches or 1 - binomial_cdf < _ERROR_TOLERANCE else 0.0


def _find_high_overlap_hub_pairs(sample: StoredGraph, estimate: float) -> Lookup:
    """Return ``(src, dst, n_shared, chance)`` for hub pairs with many common neighbours.

    ``n_shared`` estimates the common non-hub neighbours; ``chance`` is null for unsampled pairs.
    """
    hubs = [
        row["id"]
        for row in sample.degrees.table.orderBy(F.desc("degree"), "id").take(_N_HUBS)
    ]
    hub_edges = sample.edges.select(explode_both_directions(), "chance").where(
        F.col("id").isin(hubs)
    )
    to_hub = F.col("neighbor").isin(hubs)
    src, dst = (
        hub_edges.where(~to_hub).toDF(end, "rim", f"{end}_chance")
        for end in ("src", "dst")
    )
    return Lookup.of(
        src.join(dst, "rim")
        .where("src < dst")
        .groupBy("src", "dst")
        .agg(
            F.expr("count(1) AS n_wedges"),
            F.expr("sum(1 / src_chance / dst_chance) AS n_shared"),
        )
        .where(
            f"n_wedges >= {_MIN_WEDGES} AND n_shared >= {_TELLING_SHARE * estimate}D"
        )
        .join(
            hub_edges.where(to_hub).toDF("src", "dst", "chance"), ["src", "dst"], "left"
        )
    )

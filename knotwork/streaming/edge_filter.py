"""A scalable Bloom filter for edges, backed by a DataFrame.

An edge sets one bit in each word of one block (Putze, Sanders and Singler 2007), so insertion is
a grouped ``bit_or`` and a membership test is an equi-join. When the filter reaches capacity, a new
*generation* of blocks is added, with more bits per edge to keep the combined false positive rate
of all generations low (Almeida et al. 2007).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.hashing import seeded_hash_sql, uniform_hash
from knotwork.plans.checkpoints import checkpoint
from knotwork.plans.joins import Lookup

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
BLOCK_SCHEMA = ", ".join(
    ["generation int", "block bigint", *(f"{w} bigint" for w in _WORD_COLUMNS)]
)

# Size of a block's words plus its index.
_BLOCK_BYTES = 8 * (len(_WORD_COLUMNS) + 1)

# Bits per edge in the first generation, and extra bits each time the generation count doubles.
_FIRST_BITS, _MORE_BITS = 10, 3

# Upper bound on the probability that an edge that was never added is reported as present.
FALSE_POSITIVE_RATE = 0.02


@dataclass(frozen=True)
class EdgeBloomFilter:
    """Bloom filter state: the ``blocks``, per-generation capacities and inserted edge count."""

    blocks: DataFrame
    capacities: tuple[int, ...] = ()
    n_edges: int = 0
    seed: int = 0

    @property
    def n_bytes(self) -> int:
        """The size of all blocks in bytes, including unused ones."""
        return _BLOCK_BYTES * sum(self._block_counts)

    def with_room_for(self, n_new_edges: int) -> EdgeBloomFilter:
        """Return a filter that fits ``n_new_edges`` more, growing by at least half if needed."""
        excess = self.n_edges + n_new_edges - sum(self.capacities)
        if excess <= 0:
            return self
        return replace(
            self, capacities=(*self.capacities, max(excess, sum(self.capacities) // 2))
        )

    def adding(self, edges: Lookup) -> EdgeBloomFilter:
        """Return a checkpointed filter with ``edges`` added. They must be distinct and new."""
        if not edges.size:
            return self
        resized = self.with_room_for(edges.size)
        # Use a hash as a proxy for each edge's insertion position, which determines its generation.
        position = self.n_edges + edges.size * uniform_hash(
            f"place {self.seed}", "src", "dst"
        )
        boundaries = (
            sum(resized.capacities[:n]) for n in range(1, len(resized.capacities))
        )
        generation = sum(
            ((position >= boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        blocks = (
            resized._probes(edges.table.withColumn("generation", generation))
            .select(self.blocks.columns)
            .union(self.blocks)
            .groupBy("generation", "block")
            .agg(*[F.bit_or(word).alias(word) for word in _WORD_COLUMNS])
        )
        return replace(
            resized, blocks=checkpoint(blocks), n_edges=self.n_edges + edges.size
        )

    def known(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct ``(src, dst)`` that match the filter, including false positives."""
        if not self.capacities:
            return pairs.select("src", "dst").limit(0)
        generations = F.expr(f"explode(sequence(0, {len(self.capacities) - 1}))")
        stored = self.blocks.withColumnsRenamed(
            {word: f"stored_{word}" for word in _WORD_COLUMNS}
        )
        return (
            self._probes(pairs.withColumn("generation", generations))
            .join(stored, ["block", "generation"])
            .where(
                " AND ".join(f"{word} & stored_{word} <> 0" for word in _WORD_COLUMNS)
            )
            .select("src", "dst")
            .distinct()
        )

    @property
    def _block_counts(self) -> list[int]:
        return [
            math.ceil(
                capacity
                * (_FIRST_BITS + _MORE_BITS * math.log2(n))
                / (64 * len(_WORD_COLUMNS))
            )
            for n, capacity in enumerate(self.capacities, 1)
        ]

    def _probes(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's ``block`` index within its ``generation``, and a bit mask per word."""

        def hash_sql(salt: str) -> str:
            return seeded_hash_sql(f"{salt} {self.seed}", "generation", "src", "dst")

        def bit_mask(index: int) -> Column:
            return F.expr(
                f"shiftleft(1L, int(shiftright({hash_sql('bits')}, {6 * index}) & 63))"
            )

        n_blocks = F.lit(self._block_counts)[F.col("generation")]
        masks = {word: bit_mask(i) for i, word in enumerate(_WORD_COLUMNS)}
        return pairs.withColumns(
            {"block": F.pmod(F.expr(hash_sql("block")), n_blocks), **masks}
        )

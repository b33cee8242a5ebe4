"""Deterministic randomness: unlike ``rand``, hashes are stable across retries and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash_sql(seed: object, *columns: str) -> str:
    """Return SQL for a 64-bit hash of the columns, collision-free for a single 64-bit column.

    The seed is passed as a string literal, which Spark does not inline in generated code. A loop
    that changes its seed on every iteration can then reuse the compiled code.
    """
    return f"xxhash64('{seed}', {', '.join(columns)})"


def partial_seeded_hash(seed: object, *columns: str) -> Column:
    """Return an intermediate `seeded_hash_sql` value that a task can extend with more columns."""
    return F.xxhash64(F.lit(str(seed)), *columns)


def uniform_hash(seed: object, *columns: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the column values."""
    return F.expr(
        f"shiftrightunsigned({seeded_hash_sql(seed, *columns)}, 11) / {2**53}D"
    )

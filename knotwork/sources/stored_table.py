"""A Parquet table with exactly-once upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.sources.versions import DELTA, SNAPSHOT, Version, Versions

Transform = Callable[[DataFrame], DataFrame]


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


def sum_by_keys(*keys: str) -> Transform:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        return rows.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )

    return merge


class StoredTable:
    """A merge-on-read table backed by a `Versions`, e.g. with one version per micro-batch.

    An upsert writes only a delta; ``merge`` combines rows with the same key at read time, and
    every ``compact_every`` upserts the table is compacted into a snapshot. Append-only tables have
    nothing to merge and are never compacted. Writing an existing version is a no-op, which makes
    batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform = keep_all,
        compact_every: int = 16,
    ):
        self._spark = spark
        self._versions = Versions(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._compact_every = compact_every

    def latest_version(self) -> int:
        """Return the latest version number, or -1 if the table has never been written."""
        return self._versions.latest_number()

    def read(
        self, before: int | None = None, restrict: Transform | None = None
    ) -> DataFrame:
        """Read the current table, or its state before version ``before``.

        ``restrict`` filters rows by key before the merge, so that only the required part of a
        large table is shuffled.
        """
        rows = self.unmerged(before)
        if restrict is not None:
            rows = restrict(rows)
        return self._merge(rows) if len(self._parts(before)) > 1 else rows

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Read the rows as written, without a shuffle. A key may appear more than once."""
        folders = [part.folder for part in self._parts(before)]
        return self._spark.read.schema(self._schema).parquet(*folders)

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Merge ``rows`` into the table. Keys must be unique within ``rows``."""
        if self._merge is not keep_all and len(self._parts()) >= self._compact_every:
            self.replace(
                version, self._merge(self.read().unionByName(rows.to(self._schema)))
            )
        else:
            self._write(version, DELTA, rows)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. The previous state stays readable for batch replay."""
        self._write(version, SNAPSHOT, rows)
        previous = self._parts(before=version)
        if previous:
            self._versions.discard_own_before(previous[0].number)

    def _write(self, version: int, kind: str, rows: DataFrame) -> None:
        if version > self.latest_version():
            with self._versions.publish(version, kind) as folder:
                rows.to(self._schema).write.parquet(folder)

    def _parts(self, before: int | None = None) -> list[Version]:
        """Return the latest snapshot and the deltas that follow it."""
        versions = [
            v for v in self._versions.finished() if before is None or v.number < before
        ]
        start = max(
            (i for i, v in enumerate(versions) if v.kind == SNAPSHOT), default=0
        )
        return versions[start:]

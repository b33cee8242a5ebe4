"""Bucketed Parquet tables optimized for point and bulk key lookups.

Rows are bucketed and sorted by a hash of their key columns, which also has a Bloom filter. Small
lookups push down a filter on that hash to prune buckets, row groups and pages. Large lookups
shuffle the requested keys to match the bucketing, avoiding a shuffle of the stored rows.

Spark reads bucketing metadata only from its catalog. Catalog entries here are temporary, so the
files are the only persistent state and any later session can read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.plans.joins import Lookup

# Maximum number of keys to push down to the scan as an IN filter.
_MAX_IN_LIST_KEYS = 1_000

_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.bloom.filter.enabled#key_hash": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed table in ``folder``. Keys may repeat, but a key's rows must fit in one task."""

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    n_buckets: int

    def write(self, df: DataFrame) -> None:
        """Write one sorted file per bucket. The table directory must be new."""
        hashed = df.withColumn("key_hash", F.xxhash64(*self.keys))
        writer = hashed.repartition(self.n_buckets, "key_hash").write.format("parquet")
        writer = writer.bucketBy(self.n_buckets, "key_hash").sortBy("key_hash")
        with self._catalog_entry() as table_name:
            writer.options(path=self._location, **_PARQUET_OPTIONS).saveAsTable(
                table_name
            )
        # Store the schema separately, since an empty table has no bucket files to infer it from.
        hashed.limit(0).write.parquet(f"{self.folder}/schema")

    def fetch(self, requested_keys: DataFrame) -> DataFrame:
        """Return rows matching ``requested_keys``, which may contain duplicates or nulls."""
        schema = self._rows.schema
        keys = requested_keys.select(
            [F.col(key).cast(schema[key].dataType) for key in self.keys]
        )
        lookup = Lookup.of(keys.dropna().distinct()).select(
            f"xxhash64({', '.join(self.keys)}) AS wanted_hash",
            *[f"{key} AS wanted_{key}" for key in self.keys],
        )
        df = self._rows
        if lookup.size <= _MAX_IN_LIST_KEYS:
            df = df.where(
                F.col("key_hash").isin([row[0] for row in lookup.table.collect()])
            )
        # Use BETWEEN instead of equality so Spark does not add these columns to the shuffle keys.
        key_predicates = [
            f"{key} BETWEEN wanted_{key} AND wanted_{key}" for key in self.keys
        ]
        join_condition = F.expr(
            " AND ".join(["key_hash = wanted_hash", *key_predicates])
        )
        lookup_df = (
            F.broadcast(lookup.table) if lookup.is_small else lookup.table.hint("merge")
        )
        return df.join(lookup_df, join_condition, "semi").drop("key_hash")

    @cached_property
    def _rows(self) -> DataFrame:
        schema_ddl = self.spark.read.parquet(f"{self.folder}/schema").schema.toDDL()
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table_name:
            self.spark.sql(f"""
                CREATE TABLE {table_name} ({schema_ddl}) USING parquet
                CLUSTERED BY (key_hash) SORTED BY (key_hash) INTO {self.n_buckets} BUCKETS
                LOCATION '{location}'
                """)
            return self.spark.table(table_name)

    @property
    def _location(self) -> str:
        """Fully qualified data path, as the catalog resolves relative paths in its warehouse."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/rows")
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.makeQualified(path).toString()

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit, keeping its files."""
        table_name = f"knotwork_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

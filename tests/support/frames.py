"""Convert small datasets between Python collections and Spark DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_edges_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return make_df(spark, pairs, "src bigint, dst bigint")


def make_edges_df(
    spark: SparkSession, edges: Mapping[tuple[int, int], float]
) -> DataFrame:
    dtype = (
        "double"
        if any(isinstance(weight, float) for weight in edges.values())
        else "bigint"
    )
    rows = [(*pair, weight) for pair, weight in edges.items()]
    return make_df(spark, rows, f"src bigint, dst bigint, weight {dtype}")


def make_assignment_df(spark: SparkSession, labels: Mapping[int, int]) -> DataFrame:
    return make_df(spark, labels.items(), "id bigint, community bigint")


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=nulls_first)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def collect_as_dict(rows: Iterable, value_col: str, key_col: str = "id") -> dict:
    """Return a mapping from ``key_col`` to ``value_col``, asserting that keys are unique."""
    rows = rows.collect() if isinstance(rows, DataFrame) else list(rows)
    values_by_key = {row[key_col]: row[value_col] for row in rows}
    assert len(values_by_key) == len(rows), f"{key_col} repeats"
    return values_by_key


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

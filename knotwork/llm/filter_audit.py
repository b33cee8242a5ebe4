"""Audit how filters interact: what each one removes, and at what cost, in every possible order.

The texts are scanned once to checkpoint a table of failing ids per filter. Everything else is
computed by joining those narrow tables. The result of a step depends only on the set of filters
before it, its *prefix*, which is encoded as a bitmask. Five filters therefore have 80 distinct
steps rather than 600, and three joins compute them all:

* rows passing a prefix: all rows, anti-joined with the prefix's failures;
* rows a filter removes: its own failures, anti-joined with the prefix's failures;
* redundant failures: its own failures, semi-joined with the prefix's failures.

The join key is the row number, and rows are exploded by prefix only after the shuffle. A source
or duplicate group is therefore never sent to a single partition, however large it is.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.plans.checkpoints import checkpoint_as_parquet
from knotwork.plans.joins import Lookup

# Bounds the broadcast steps table: seven filters give 35,280 rows across all permutations.
MAX_FILTERS = 7


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that fails a row if any row with a smaller ``doc_id`` has the same ``value``."""

    value: Column


@dataclass(frozen=True)
class FilterFailures:
    """Checkpointed ``rows`` as ``(row_no, doc_id, part)``, and the failing rows of each filter."""

    rows: DataFrame
    tables: Mapping[str, DataFrame]

    def survivors(self, *names: str) -> DataFrame:
        """Return the rows that pass all the named filters."""
        rows = self.rows
        for name in names:
            rows = rows.join(self.tables[name], "row_no", "left_anti")
        return rows


def compute_filter_failures(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    part: str = "source",
) -> FilterFailures:
    """Apply every filter, either a `DuplicateFilter` or a failure condition, to every row.

    A null condition or value passes, and a null ``part`` becomes an empty string. Repeated rows
    are counted separately, and rows with equal or null ids are not duplicates of each other.
    Columns that no filter references are ignored, regardless of their names.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters.")
    filter_exprs = [
        (
            F.unhex(F.sha2(rule.value.cast("string"), 256))
            if isinstance(rule, DuplicateFilter)
            else rule
        )
        for rule in filters.values()
    ]
    evaluated = checkpoint_as_parquet(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col("doc_id").cast("long"),
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            *[
                expr.alias(f"finding_{index}")
                for index, expr in enumerate(filter_exprs)
            ],
        )
    )
    tables = {}
    for index, (name, rule) in enumerate(filters.items()):
        find_failures = (
            _find_duplicate_rows
            if isinstance(rule, DuplicateFilter)
            else DataFrame.where
        )
        failed_rows = find_failures(evaluated, f"finding_{index}")
        tables[name] = checkpoint_as_parquet(
            failed_rows.select("row_no", "doc_id", "part")
        )
    return FilterFailures(evaluated.select("row_no", "doc_id", "part"), tables)


def audit_filter_orders(
    failures: FilterFailures,
    labelled: Mapping[str, DataFrame] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return counts per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``kept`` counts the rows remaining after the step, and ``removed`` the rows it drops.
    ``redundant`` counts rows that fail the step's ``filter`` but were dropped earlier, and
    ``unique_fails`` rows that fail only that filter. ``labelled`` maps names to tables of
    ``doc_id`` (duplicates allowed), and ``<name>_lost`` counts the removed rows found in each.
    ``shapley`` sums the filter's removals over all orders, which equals its Shapley value times
    the number of orders. Empty input has no parts, so the result is empty.
    """
    labelled = labelled or {}
    counts = _count_steps(failures, labelled)
    steps = failures.rows.sparkSession.createDataFrame(
        _build_steps_table(list(failures.tables), separator)
    )
    filter_window = Window.partitionBy("part", "bit")
    removed_at_last_step = F.when(
        F.col("step") == len(failures.tables), F.col("removed")
    )
    return counts.join(F.broadcast(steps), ["prefix", "bit"]).select(
        "part",
        "filter_order",
        F.col("step").cast("int"),
        "kept",
        "removed",
        "redundant",
        F.max(removed_at_last_step).over(filter_window).alias("unique_fails"),
        *[f"{name}_lost" for name in labelled],
        F.sum("removed").over(filter_window).alias("shapley"),
        "filter",
    )


def _find_duplicate_rows(judged: DataFrame, digest: str) -> DataFrame:
    duplicate_groups = (
        judged.groupBy(digest)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
    )
    return Lookup.of(duplicate_groups).join(judged, digest).where("doc_id > first_id")


def _count_steps(
    failures: FilterFailures, labelled: Mapping[str, DataFrame]
) -> DataFrame:
    """Return counts per ``part``, ``prefix`` and ``bit`` of the filter applied after the prefix."""
    bits = [1 << index for index in range(len(failures.tables))]
    all_prefixes = F.explode(F.sequence(F.lit(0), F.lit(sum(bits)))).alias("prefix")
    all_bits = F.explode(F.lit(bits)).alias("bit")
    tagged = (
        table.withColumn("bit", F.lit(b))
        for b, table in zip(bits, failures.tables.values())
    )
    failed_rows = reduce(DataFrame.union, tagged)

    def join_prefix_failures(rows: DataFrame, how: str) -> DataFrame:
        """Explode each row by prefix and join it to its failures among that prefix's filters."""
        prior_failures = failed_rows.selectExpr(
            "row_no AS failed_row", "bit AS failed_bit"
        )
        is_in_prefix = F.expr("row_no = failed_row AND prefix & failed_bit <> 0")
        return (
            rows.repartition("row_no")
            .select("*", all_prefixes)
            .join(prior_failures, is_in_prefix, how)
        )

    def count_per_step(rows: DataFrame, how: str, name: str) -> DataFrame:
        steps = join_prefix_failures(rows, how).where("prefix & bit = 0")
        return steps.groupBy("part", "prefix", "bit").agg(F.count("*").alias(name))

    metrics = {
        "kept": join_prefix_failures(failures.rows, "left_anti")
        .groupBy("part", "prefix")
        .agg(F.count("*").alias("kept"))
        .select("*", all_bits)
        .withColumn("prefix", F.expr("prefix ^ bit")),
        "removed": count_per_step(failed_rows, "left_anti", "removed"),
        "redundant": count_per_step(failed_rows, "left_semi", "redundant"),
    }
    for label, ids in labelled.items():
        with_label = failed_rows.join(
            ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        metrics[f"{label}_lost"] = count_per_step(
            with_label, "left_anti", f"{label}_lost"
        )
    all_keys = (
        failures.rows.select("part")
        .distinct()
        .select("*", all_prefixes)
        .select("*", all_bits)
    )
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            metrics.values(),
            all_keys,
        )
        .where("prefix & bit = 0")
        .groupBy("part", "prefix", "bit")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics])
    )


def _build_steps_table(names: list[str], separator: str) -> pa.Table:
    """Build one row per step of every filter order, with its prefix bitmask and filter bit."""
    return pa.Table.from_pylist(
        [
            {
                "filter_order": separator.join(names[i] for i in order),
                "step": step_index + 1,
                "filter": names[filter_index],
                "prefix": sum(1 << i for i in order[:step_index]),
                "bit": 1 << filter_index,
            }
            for order in permutations(range(len(names)))
            for step_index, filter_index in enumerate(order)
        ]
    )

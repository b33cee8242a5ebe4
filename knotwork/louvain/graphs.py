"""Per-graph statistics, used to decide the next step for each graph in a run independently.

All statistics are integers, so no decision depends on summation order. For a single graph they are
collected as observed metrics during checkpointing and need no extra Spark job. For multiple graphs
they are stored in a DataFrame, so the number of graphs is unbounded. If the graph count is small,
that DataFrame is inlined in the plan as a local relation, and filtering it needs no job either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.plans.checkpoints import checkpoint_with_metrics
from knotwork.plans.joins import Lookup

# Maximum number of graphs whose statistics (one small row each) are inlined in the query plan.
_FEW_GRAPHS_THRESHOLD = 1_000


class GraphSelection(ABC):
    """A subset of the graphs in a run. An empty selection is falsy.

    ``by`` lists the key columns that identify a graph in every table.
    """

    by: tuple[str, ...]

    @abstractmethod
    def measure(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[Lookup, GraphSelection]:
        """Checkpoint rows of the selected graphs and compute the named aggregates per graph.

        When a statistic is recomputed, its previous value is kept as ``earlier_<name>``.
        """

    @abstractmethod
    def where(self, condition: str) -> GraphSelection:
        """Filter the selection to graphs whose statistics satisfy a SQL condition."""

    @abstractmethod
    def within(self, other: GraphSelection) -> GraphSelection:
        """Return the intersection of this selection and ``other``."""

    @abstractmethod
    def total(self, name: str) -> int:
        """Return the sum of a statistic over the selected graphs."""

    @abstractmethod
    def attach(self, df: DataFrame, expression: str, name: str) -> DataFrame:
        """Add a column that evaluates a SQL expression over the statistics of each row's graph."""

    @abstractmethod
    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to the selected graphs."""

    @abstractmethod
    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to the selected graphs."""

    @property
    @abstractmethod
    def are_all(self) -> bool:
        """Whether every graph in the run is selected."""

    @abstractmethod
    def __bool__(self) -> bool: ...


@dataclass(frozen=True)
class SingleGraphSelection(GraphSelection):
    """Selection for a single-graph run, which either contains that graph or is empty."""

    spark: SparkSession
    facts: dict[str, int] = field(default_factory=dict)
    is_chosen: bool = True

    by = ()

    def measure(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[Lookup, GraphSelection]:
        checkpointed_df, metrics = checkpoint_with_metrics(
            df, _size="count(1)", **aggregates
        )
        previous_stats = {
            f"earlier_{name}": self.facts[name]
            for name in aggregates
            if name in self.facts
        }
        latest_stats = {name: int(metrics[name] or 0) for name in aggregates}
        selection = replace(self, facts=self.facts | previous_stats | latest_stats)
        return Lookup(checkpointed_df, metrics["_size"]), selection

    def where(self, condition: str) -> GraphSelection:
        return replace(
            self, is_chosen=self.is_chosen and bool(self._evaluate(condition))
        )

    def within(self, other: GraphSelection) -> GraphSelection:
        return replace(self, is_chosen=self.is_chosen and bool(other))

    def total(self, name: str) -> int:
        return self.facts[name] if self else 0

    def attach(self, df: DataFrame, expression: str, name: str) -> DataFrame:
        value_df = self._select(expression)
        return df.withColumn(
            name, F.lit(value_df.first()[0]).cast(value_df.schema[0].dataType)
        )

    def among(self, df: DataFrame) -> DataFrame:
        return df if self else df.limit(0)

    def outside(self, df: DataFrame) -> DataFrame:
        return df.limit(0) if self else df

    @property
    def are_all(self) -> bool:
        return self.is_chosen

    def __bool__(self) -> bool:
        return self.is_chosen

    def _evaluate(self, expression: str) -> object:
        return self._select(expression).collect()[0][0]

    def _select(self, expression: str) -> DataFrame:
        """Select an expression over one row of literals, which Spark evaluates at planning time."""
        values = ", ".join(f"{value}BD" for value in self.facts.values())
        names = ", ".join(self.facts)
        return self.spark.sql(
            f"SELECT {expression} FROM VALUES ({values}) AS facts({names})"
        )


@dataclass(frozen=True)
class MultiGraphSelection(GraphSelection):
    """A subset of ``n_graphs`` graphs, keyed by the ``graph`` column."""

    facts: Lookup | None = None
    n_graphs: int = 0

    by = ("graph",)

    def measure(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[Lookup, GraphSelection]:
        checkpointed = Lookup.of(df)
        agg_columns = [
            F.expr(f"coalesce({sql}, 0) AS {name}") for name, sql in aggregates.items()
        ]
        latest_stats = checkpointed.compact().table.groupBy("graph").agg(*agg_columns)
        if self.facts is None:
            stats = Lookup.of(latest_stats)
            selection = MultiGraphSelection(stats, stats.size)
            return checkpointed, (
                selection._knowing(stats.table) if selection._are_few else selection
            )
        rename_map = {name: f"earlier_{name}" for name in aggregates}
        previous_stats = self.facts.table.drop(*rename_map.values()).withColumnsRenamed(
            rename_map
        )
        stats = Lookup(previous_stats, self.facts.size).join(latest_stats, "graph")
        return checkpointed, self._knowing(stats)

    def where(self, condition: str) -> GraphSelection:
        if not self._are_few:
            return self._knowing(self.facts.compact().table.where(condition))
        filtered_df = self.facts.table.where(condition)
        return replace(
            self, facts=Lookup(filtered_df, len(filtered_df.select(F.lit(1)).collect()))
        )

    def within(self, other: GraphSelection) -> GraphSelection:
        return self._knowing(other.among(self.facts.table)) if other else other

    def total(self, name: str) -> int:
        return self.facts.compact().table.agg(F.sum(name)).first()[0] or 0

    def attach(self, df: DataFrame, expression: str, name: str) -> DataFrame:
        return self.facts.select("graph", f"{expression} AS {name}").join(df, "graph")

    def among(self, df: DataFrame) -> DataFrame:
        return (
            df if self.are_all else self.facts.select("graph").join(df, "graph", "semi")
        )

    def outside(self, df: DataFrame) -> DataFrame:
        if self.are_all:
            return df.limit(0)
        return self.facts.select("graph").join(df, "graph", "anti")

    @property
    def are_all(self) -> bool:
        return self.facts.size == self.n_graphs

    def __bool__(self) -> bool:
        return self.facts.size > 0

    @property
    def _are_few(self) -> bool:
        return (
            self.n_graphs <= _FEW_GRAPHS_THRESHOLD
            and Lookup(self.facts.table, self.n_graphs).is_small
        )

    def _knowing(self, stats_df: DataFrame) -> GraphSelection:
        """Materialize ``stats_df`` once and return the selection of graphs it contains."""
        if not self._are_few:
            return replace(self, facts=Lookup.of(stats_df))
        arrow_table = stats_df.toArrow()
        local_df = stats_df.sparkSession.createDataFrame(arrow_table, stats_df.schema)
        return replace(self, facts=Lookup(local_df, arrow_table.num_rows))

"""Modularity arithmetic that is exact for integer weights.

With ``M`` the sum of all degrees, every modularity term and every gain has the form
``(M * weight - a * b) / M**2``. The numerator overflows 64 bits at about 1.5 billion edges and
loses precision as a double much earlier, so it is computed as a decimal and divided last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

EXACT_TYPE = "decimal(19, 0)"
APPROXIMATE_TYPE = "double"

Operand = Column | str | int | float


def get_product_type(df: DataFrame, column: str = "weight") -> str:
    """Return the SQL type to use when multiplying the column's values."""
    return (
        EXACT_TYPE
        if isinstance(df.schema[column].dataType, IntegralType)
        else APPROXIMATE_TYPE
    )


def safe_product(a: Operand, b: Operand, product_type: str = EXACT_TYPE) -> Column:
    """Compute ``a * b`` without overflow. String operands are column names."""
    return _to_column(a).cast(product_type) * _to_column(b).cast(product_type)


def excess_weight(
    volume: Operand,
    weight: Operand,
    a: Operand,
    b: Operand,
    product_type: str = EXACT_TYPE,
) -> Column:
    """Compute ``volume * weight - a * b``.

    This is the observed minus expected weight for degrees ``a`` and ``b``, scaled by ``volume``.
    """
    return safe_product(volume, weight, product_type) - safe_product(a, b, product_type)


def excess_weight_sql(
    volume: str, weight: str, a: str, b: str, product_type: str = EXACT_TYPE
) -> str:
    """Return `excess_weight` as a SQL string, which makes plan construction faster in loops."""
    volume, weight, a, b = (
        f"cast({expr} AS {product_type})" for expr in (volume, weight, a, b)
    )
    return f"({volume} * {weight} - {a} * {b})"


def divide_by_squared_volume(numerator: Operand, volume: Operand) -> Column:
    """Compute ``numerator / volume**2`` as a double, or null for an empty graph."""
    return F.try_divide(
        _to_column(numerator).cast("double"),
        safe_product(volume, volume, APPROXIMATE_TYPE),
    )


def _to_column(operand: Operand) -> Column:
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)

"""Expressions over embeddings and other numeric arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

EMBEDDING_SIZE = 32


def is_valid_embedding(embedding: str, size: int | None) -> Column:
    """Check that an embedding is a finite, non-zero vector, of length `size` if given."""
    conditions = [f"size({embedding}) = {size}"] if size else []
    conditions.append(f"forall({embedding}, v -> abs(v) < double('infinity'))")
    conditions.append(f"exists({embedding}, v -> v != 0)")
    return expr(" AND ".join(conditions))


def vector_sum(vector: str, size: int, weight: str = "1") -> Column:
    """Aggregate fixed-length arrays into an element-wise sum, weighted by a SQL expression."""
    return expr(
        f"array({', '.join(f'sum({weight} * {vector}[{i}])' for i in range(size))})"
    )


def number_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def weighted_sum_sql(columns: Sequence[str], weights: Sequence[float]) -> str:
    """Build SQL for the sum of columns multiplied by constant weights."""
    return " + ".join(
        f"{name} * {number_sql(weight)}" for name, weight in zip(columns, weights)
    )

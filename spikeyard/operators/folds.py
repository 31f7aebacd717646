"""Cross-validation folds. Every row is predicted by a model trained on the other folds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

N_FOLDS = 5


def assign_fold(key: str) -> Column:
    """Return the zero-based `fold` for an integer SQL expression."""
    return expr(f"CAST(pmod({key}, {N_FOLDS}) AS INT) AS fold")


def expand_training_folds(df: DataFrame, n_models: int = N_FOLDS) -> DataFrame:
    """Replicate each row for every model that trains on it, setting `fold` to the model's index."""
    other_folds = expr(f"explode(array_remove(sequence(0, {n_models - 1}), fold))")
    return df.withColumn("fold", other_folds)

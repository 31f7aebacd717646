"""Nearest-centroid classification of images from their embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from spikeyard.functions.vectors import EMBEDDING_SIZE, vector_sum
from spikeyard.operators.folds import N_FOLDS, assign_fold, expand_training_folds
from spikeyard.operators.vector_search import (
    MatchCriteria,
    candidates_in_cells,
    rank_matches,
    select_valid_vectors,
)
from spikeyard.schemas import IMAGE_KEY


def classify_stimuli(stimuli: DataFrame) -> DataFrame:
    """Predict each image's category from the nearest centroid by cosine similarity.

    Labeled images are scored against centroids that exclude their own fold. Unlabeled images form
    an extra fold, scored against centroids built from all labeled images.
    """
    fold = when(isnull("category_name"), N_FOLDS).otherwise(assign_fold("xxhash64(id)"))
    images = select_valid_vectors(stimuli, IMAGE_KEY, "category_name").withColumn(
        "fold", fold
    )
    centroid_keys = ["fold", "category_name"]
    fold_sums = (
        images.dropna(subset=["category_name"])
        .selectExpr(
            "*", "sqrt(aggregate(vector, 0D, (total, v) -> total + pow(v, 2))) AS norm"
        )
        .groupBy(*centroid_keys)
        .agg(vector_sum("vector", EMBEDDING_SIZE, "1 / norm").alias("vector"))
    )
    centroids = (
        expand_training_folds(fold_sums, N_FOLDS + 1)
        .groupBy(*centroid_keys)
        .agg(vector_sum("vector", EMBEDDING_SIZE).alias("vector"))
        .toDF("cell", "id", "vector")
    )
    candidates = candidates_in_cells(
        images.withColumnRenamed("fold", "cell"), centroids, MatchCriteria(1)
    )
    predictions = rank_matches(candidates, 1).selectExpr("query_id AS id", "item_id")
    return images.join(predictions, "id", "left").selectExpr(
        f"id AS {IMAGE_KEY}", "category_name", "item_id AS predicted_category"
    )

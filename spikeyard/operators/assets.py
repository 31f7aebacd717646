"""Query the archive's file listing, which has one row for each time a file was listed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

RECORDING_SUFFIX = ".nwb"
# Columns that identify an uploaded version of a file.
VERSION_COLUMNS = ["asset_path", "content_url", "size_bytes", "modified_at"]


def is_recording() -> Column:
    """Check whether `asset_path` has the recording suffix. Case- and whitespace-sensitive."""
    return col("asset_path").endswith(RECORDING_SUFFIX)


def listed_recordings(assets: DataFrame) -> DataFrame:
    """Return the latest version of each recording and the time the recording was first listed."""
    return (
        assets.filter(is_recording())
        .groupBy("asset_path")
        .agg(
            F.max(struct("modified_at", "size_bytes", "content_url")).alias("latest"),
            F.min("listed_at").alias("first_listed_at"),
        )
        .select(
            "asset_path",
            "latest.content_url",
            "latest.size_bytes",
            "latest.modified_at",
            "first_listed_at",
        )
    )


def stored_paths(sessions: DataFrame) -> DataFrame:
    """Return the distinct source paths of the stored sessions."""
    return sessions.selectExpr("nwb_asset_path AS asset_path").dropna().distinct()


def pending_files(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the files that are not the source of any stored session."""
    return files.join(
        sessions.select("nwb_asset_path").toDF("asset_path"), "asset_path", "anti"
    )


def mark_pending(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add a `pending` flag that is true unless the file is the source of a stored session."""
    stored = stored_paths(sessions).withColumn("pending", lit(False))
    return files.join(stored, "asset_path", "left").fillna({"pending": True})

"""Decode recordings uploaded as JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, format_string, from_json, inline, sha2
from pyspark.sql.types import ArrayType

from spikeyard.schemas import RECORDING_SCHEMA, STRING, record
from spikeyard.sources.recordings import with_status

# Spark's parser ignores anything after the first JSON value. To detect trailing content, wrap the
# upload between two sentinel documents holding its hash, which the upload itself cannot contain.
_ENVELOPE_TEMPLATE = '{"documents":[{"identifier":"%1$s"},%2$s,{"identifier":"%1$s"}]}'
_ENVELOPE_SCHEMA = record(documents=ArrayType(RECORDING_SCHEMA), malformed=STRING)
_PARSER_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
}


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads by path and parse them in the JVM into the `sources.recordings` format.

    Content that is not exactly one complete JSON object is marked 'unreadable' and yields no data.
    """
    hashed_df = uploads.dropDuplicates(["upload_path"]).withColumn(
        "seal", sha2("content", 256)
    )
    envelope_json = format_string(_ENVELOPE_TEMPLATE, "seal", "content")
    parsed_df = hashed_df.select(
        col("upload_path").alias("asset_path"),
        "seal",
        # A generator prevents the optimiser from re-parsing the JSON for every referenced field.
        inline(array(from_json(envelope_json, _ENVELOPE_SCHEMA, _PARSER_OPTIONS))),
    )
    is_readable = """malformed IS NULL AND size(documents) = 3
        AND get(documents, 0).identifier = seal AND get(documents, 2).identifier = seal"""
    return with_status(
        parsed_df.selectExpr(
            "asset_path",
            f"IF({is_readable}, get(documents, 1), NULL) AS recording",
            "0 AS electrodes_before",
            "0 AS units_before",
        )
    )

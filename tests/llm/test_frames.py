"""Test recovering the write order of a stored table."""

from spikeyard.llm.frames import add_storage_order_index, stage
from tests.comparing import assert_rows, rows_of


def test_index_follows_write_order_not_read_order(spark, configure):
    padding = "IF(id > 250, md5(string(id)), '') AS file"
    input_df = spark.range(0, 400, 1, 5).selectExpr("id", padding)
    staged_df = stage(input_df)
    assert rows_of(staged_df) != rows_of(input_df)
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    indexed_df = add_storage_order_index(staged_df, "place")
    assert_rows(indexed_df, [(*row, row[0]) for row in rows_of(input_df)])


def test_handles_unstaged_duplicate_and_empty_input_with_conflicting_columns(spark):
    df = spark.range(0, 6, 1, 3).selectExpr("id div 2 AS _metadata", "'old' AS start")
    assert_rows(add_storage_order_index(df, "start"), [(n // 2, n) for n in range(6)])
    assert add_storage_order_index(df.limit(0), "start").isEmpty()

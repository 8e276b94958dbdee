import pytest
from pyspark.sql.functions import spark_partition_id

from anchorline.llm.repeats import number_duplicates, split_by_id_frequency
from anchorline.sources.tables import small_table
from tests.support import assert_same_rows

SCHEMA = "id long, text string"


@pytest.mark.parametrize("large", [False, True])
def test_splits_rows_by_id_frequency(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rare_rows = [(1, "a"), (2, "a"), (2, None)]
    frequent_rows = [
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, "a"),
        (None, None),
        (None, "c"),
    ]
    rare_df, frequent_df = split_by_id_frequency(
        small_table(spark, rare_rows + frequent_rows, SCHEMA), "id", "text", 2
    )
    assert_same_rows(rare_df, rare_rows)
    assert_same_rows(frequent_df, frequent_rows)


def test_numbers_duplicates_across_multiple_partitions(spark):
    counts = {(None, None): 20_000, (1, "a"): 1001, (1, "b"): 1}
    df = small_table(
        spark, [row for row, n in counts.items() for _ in range(n)], SCHEMA
    )
    actual = number_duplicates(df).withColumn("task", spark_partition_id()).collect()
    expected = [
        (*row, duplicate_idx) for row, n in counts.items() for duplicate_idx in range(n)
    ]
    assert len(actual) == len(expected) and {row[:3] for row in actual} == set(expected)
    assert len({row.task for row in actual if row.id is None}) >= 5

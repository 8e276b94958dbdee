from anchorline.llm.sampling import apply_bloom_filter, sample_rows


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    first, second = (
        sample_rows(spark.range(0, 9000, 1, n), 100, 1).collect() for n in (1, 7)
    )
    assert first == second and len(set(first)) == 100
    assert 3500 < sum(row.id for row in first) / 100 < 5500


def test_sampling_small_table_returns_each_distinct_row_once(spark):
    df = spark.range(60).selectExpr("nullif(id % 3, 2) AS kind")
    assert sorted(str(row.kind) for row in sample_rows(df, 50, 1).collect()) == [
        "0",
        "1",
        "None",
    ]
    assert sample_rows(df.limit(0), 50, 1).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(4_000_000)
    keys_df = spark.range(0, 4_000_000, 4)
    counts_by_membership = dict(
        apply_bloom_filter(df, keys_df, "id").groupBy(df.id % 4 == 0).count().collect()
    )
    assert (
        counts_by_membership[True] == 1_000_000
        and counts_by_membership[False] < 0.02 * 3_000_000
    )

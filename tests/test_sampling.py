from collections import Counter

from pyspark.sql.functions import col, when

from tests.support import read_pandas_table, to_pandas
from tillroll.operators.sampling import replicate_rows, sample_rows, split_rows
from tillroll.plans.features import stratified_split
from tillroll.plans.profiles import sample_lines


def make_skewed_df(spark, n_rows):
    return spark.range(n_rows).select(when(col("id") % 3 > 0, col("id")).alias("value"))


def test_rows_are_replicated_in_chunks(spark):
    counts_df = spark.createDataFrame(
        [("none", 0), ("few", 4), ("many", 11)], "name string, count long"
    )

    copies = sorted(replicate_rows(counts_df, copies_per_task=4).collect())

    assert copies == [("few", i) for i in range(4)] + [("many", i) for i in range(11)]


def test_sample_is_deterministic_per_seed_and_draws_duplicates_independently(spark):
    df = make_skewed_df(spark, 3000)

    sample = Counter(sample_rows(df, 600, seed=1).collect())

    assert sample.total() == 600
    assert sample == Counter(sample_rows(df.repartition(3), 600, seed=1).collect())
    assert sample != Counter(sample_rows(df, 600, seed=2).collect())
    assert 160 < sample.pop((None,)) < 240
    assert set(sample.values()) == {1}


def test_sample_larger_than_table_returns_all_rows(spark):
    df = make_skewed_df(spark, 30)

    assert Counter(sample_rows(df, 100).collect()) == Counter(df.collect())


def test_sample_preserves_region_and_category_proportions(spark, medium_data):
    sample = to_pandas(sample_lines(spark, medium_data))
    lines = read_pandas_table(medium_data, "order_lines")

    assert sample.shape == (2000, lines.shape[1])
    for name in ("region", "category"):
        proportion_diffs = sample[name].value_counts(normalize=True) - lines[
            name
        ].value_counts(normalize=True)
        assert proportion_diffs.abs().max() < 0.05


def test_stratified_split_sizes_are_within_one_row_per_class(spark, odd_data):
    splits = to_pandas(stratified_split(spark, odd_data))

    assert Counter(splits.row_id) == Counter(
        read_pandas_table(odd_data, "order_lines").row_id
    )
    assert splits.fold.isna().equals(splits.split == "test")
    for _, group in splits.groupby("is_profitable"):
        fold_sizes = group.fold.value_counts()
        assert abs((group.split == "test").sum() - 0.2 * len(group)) < 1
        assert (
            sorted(fold_sizes.index) == [1, 2, 3]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_split_is_deterministic_per_seed(spark):
    df = make_skewed_df(spark, 300)

    def count_assignments(source_df, seed):
        return Counter(split_rows(source_df, 0.25, 3, seed=seed).collect())

    assert (
        count_assignments(df, 1)
        == count_assignments(df.repartition(5), 1)
        != count_assignments(df, 2)
    )

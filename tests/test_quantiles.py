import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor

from tests.support import to_pandas
from tillroll.operators import quantiles
from tillroll.operators.ranking import with_running_totals

PROBABILITIES = [0, 0.001, 0.25, 1 / 3, 0.5, 0.75, 1]


@pytest.mark.parametrize("n_parts", [8, quantiles.SUB_BUCKETS_PER_BUCKET])
def test_quantiles_are_exact_for_any_distribution(spark, n_parts):
    rng, n = np.random.default_rng(1), 3001
    pdf = pd.DataFrame(
        {
            "both_signs": rng.normal(size=n),
            "hot_value": np.where(rng.random(n) < 0.4, 0.0, rng.normal(size=n)),
            "crowded": 1e9 + rng.random(n) / 1000,
            "all_magnitudes": 10.0 ** rng.uniform(-300, 300, n),
            "whole": rng.integers(1, 9, n),
            "constant": 0.1,
        }
    )

    actual = quantiles.exact_quantiles(
        spark.createDataFrame(pdf), list(pdf), PROBABILITIES, n_parts
    )

    for name in pdf:
        assert actual[name] == pytest.approx(
            np.quantile(pdf[name], PROBABILITIES), rel=1e-12, abs=0
        ), name


def test_nulls_are_skipped_and_filled_with_the_median(spark):
    df = spark.createDataFrame(
        [(1, None), (None, None), (4, None)], "some int, none double"
    )

    assert quantiles.exact_medians(df, df.columns) == {"some": 2.5, "none": None}
    assert quantiles.fill_with_medians(df, df.columns).collect() == [
        (1.0, None),
        (2.5, None),
        (4.0, None),
    ]


@pytest.mark.parametrize(
    ("values", "tiers"),
    [
        ([1, 2, 3, 4, 5, 6, 7], [0, 0, 0, 1, 1, 2, 2]),
        ([1, 1, 1, 1, 2, 3, 4], [0, 0, 0, 0, 0, 1, 1]),
        ([5, 5, 5], [0, 0, 0]),
    ],
)
def test_tiers_include_upper_bound_and_merge_duplicate_bounds(spark, values, tiers):
    df = spark.createDataFrame([(value,) for value in values], "value int")

    actual = quantiles.with_quantile_tiers(df, "value").collect()

    assert [row.tier for row in actual] == tiers
    assert all(row.tier_low <= row.value <= row.tier_high for row in actual)


def test_running_totals_accumulate_across_buckets(spark):
    df = spark.range(1000).select(
        (col("id") % 10 == 0).alias("key"), "id", (col("id") % 7).alias("n")
    )

    actual = to_pandas(
        with_running_totals(df, ["key"], ["id"], ["n"], floor(col("id") / 90))
    ).sort_values("id")

    assert (
        actual.n_before.tolist()
        == (actual.groupby("key").n.cumsum() - actual.n).tolist()
    )
    assert actual.n_total.tolist() == actual.groupby("key").n.transform("sum").tolist()

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    create_df,
    make_order_line,
    get_physical_plan,
)
from tillroll.errors import MissingInputError
from tillroll.operators import features, lookups
from tillroll.operators.lookups import Lookup
from tillroll.plans.features import augmented_lines
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import load


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcasts and AQE, including skew handling, to mimic joins on streams or very large tables."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_hot_and_null_join_keys_do_not_skew_partitions(spark, plain_shuffles):
    n_rows, row_id = 90_000, col("id")
    join_key = when(row_id % 3 == 0, "hot").when(row_id % 3 == 1, row_id.cast("string"))
    df = spark.range(n_rows, numPartitions=64).withColumn("customer", join_key)
    key_counts_df = (
        df.dropna()
        .groupBy(col("customer").alias("key"))
        .agg(count("*").alias("n_lines"))
    )
    large_lookup = Lookup(
        key_counts_df.withColumn("value", col("key")),
        lookups.MAX_BROADCAST_BYTES + 1,
        n_rows,
    )

    joined_df = large_lookup.attach(df, col("customer"), "found")

    correct_count = count_if(col("found").eqNullSafe(col("customer")))
    partition_counts = [
        n_correct
        for _, n_correct in joined_df.groupBy(spark_partition_id())
        .agg(correct_count)
        .collect()
    ]
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert sum(partition_counts) == n_rows
    assert max(partition_counts) < n_rows / 5


def make_even_number_lookup(spark, upper_bound):
    """Build a lookup of the even numbers below ``upper_bound``, with no hot keys."""
    return Lookup.of(
        spark.range(0, upper_bound, 2).withColumn("n_lines", lit(1)),
        col("id"),
        col("id"),
    )


def test_hot_key_missing_from_lookup_does_not_skew_partitions(
    spark, plain_shuffles, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100_000)
    n_rows, join_key = 90_000, col("customer")
    df = spark.range(n_rows, numPartitions=64).withColumn(
        "customer", expr("if(id % 4 < 2, -1, id)")
    )

    joined_df = (
        make_even_number_lookup(spark, n_rows)
        .narrowed_to(df, join_key)
        .attach(df, join_key, "found")
    )

    correct_count = count_if(col("found").eqNullSafe(when(join_key % 2 == 0, join_key)))
    partition_counts = [
        n_correct
        for _, n_correct in joined_df.groupBy(spark_partition_id())
        .agg(correct_count)
        .collect()
    ]
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert sum(partition_counts) == n_rows and max(partition_counts) < n_rows / 4


def test_small_batch_prunes_buckets_and_avoids_shuffling_lookup(
    spark, plain_shuffles, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100_000)
    large_lookup = make_even_number_lookup(spark, 30_000).bucketed()
    batch_df = spark.range(6, 8)
    plans = []
    monkeypatch.setattr(
        lookups,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )

    joined_df = large_lookup.narrowed_to(batch_df, col("id")).attach(
        batch_df, col("id"), "found"
    )

    assert large_lookup.n_buckets == 10 and sorted(joined_df.collect()) == [
        (6, 6),
        (7, None),
    ]
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi(?s:(?!Exchange).)*PartitionFilters: \[[^\]]*bucket",
        plans[-1],
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(joined_df)


def test_large_and_broadcast_lookups_produce_same_features(
    spark, odd_data, plain_shuffles, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_HOT_KEYS", 20)
    broadcast_lookups = features.FeatureLookups.fit(
        load(spark, odd_data, "order_lines")
    )
    large_lookups = replace(
        broadcast_lookups,
        sizes={
            name: (2**40, n_lines)
            for name, (_, n_lines) in broadcast_lookups.sizes.items()
        },
    )
    requests_df = load(spark, odd_data, "deal_requests")

    assert "Exchange hashpartitioning" not in get_physical_plan(
        broadcast_lookups.live_features(requests_df)
    )
    assert_same_rows(
        large_lookups.live_features(requests_df),
        broadcast_lookups.live_features(requests_df),
    )


def test_union_preserves_existing_identifiers_on_synthetic_lines(spark):
    real_df = create_df(spark, [make_order_line()])
    synthetic_df = real_df.withColumnRenamed("row_id", "sample_no").drop(
        "product_name", "order_id"
    )

    line = (
        features.union_real_and_synthetic(real_df, synthetic_df)
        .filter("origin = 'synthetic'")
        .first()
    )

    assert (line.customer_id, line.product_name, line.order_id) == (
        "C-1",
        features.SYNTHETIC_PRODUCT,
        None,
    )


def test_missing_order_lines_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="order_lines"):
        augmented_lines(spark, str(tmp_path))

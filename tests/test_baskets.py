import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.support import read_pandas_table, to_pandas
from tillroll.functions.statistics import chi_square_p_value
from tillroll.operators.baskets import Baskets


def count_pairs(baskets):
    return Counter(
        pair
        for items in baskets
        for pair in combinations(sorted(set(items) - {None}), 2)
    )


@pytest.mark.parametrize("items_per_block", [4, 1000])
@pytest.mark.parametrize("few_items", [False, True])
def test_counts_all_pairs_in_large_baskets(spark, items_per_block, few_items):
    rng = random.Random(1)
    items = [f"item {i}" for i in range(60)]
    orders = {f"order {i}": rng.choices(items, k=rng.randint(1, 7)) for i in range(50)}
    orders |= {"long": items, "copies": items[:2] * 100, "empty": [None] * 9}
    rows = [
        (order_id, item) for order_id, basket in orders.items() for item in basket
    ] + [(None, items[0])]
    lines_df = spark.createDataFrame(rows, "order_id string, name string")

    baskets = Baskets(lines_df, "name", items_per_block, few_items)

    assert baskets.n_baskets == len(orders)
    assert {(a, b): n for a, b, n in baskets.pair_counts().collect()} == count_pairs(
        orders.values()
    )
    expected_item_counts = Counter(
        item for basket in orders.values() for item in set(basket) - {None}
    )
    assert dict(baskets.item_counts().collect()) == expected_item_counts


def test_rules_are_filtered_by_min_support_and_sorted_by_descending_lift(spark):
    orders = ["abx", "abx", "cdx", "cx", "ex"]
    rows = [
        (order_id, item) for order_id, basket in enumerate(orders) for item in basket
    ]
    lines_df = spark.createDataFrame(rows, "order_id int, name string")

    rules = Baskets(lines_df, "name").association_rules(min_support=0.4).collect()

    assert [(rule.item_a, rule.item_b) for rule in rules] == [
        ("a", "b"),
        ("a", "x"),
        ("b", "x"),
        ("c", "x"),
    ]
    assert (rules[0].lift, rules[0].chi_square) == pytest.approx((2.5, 5 * 3.5**2 / 36))
    assert rules[1].chi_square is None and rules[1].p_value is None


def test_p_values_are_accurate_in_extreme_tail(spark):
    statistics = [0.0, 1e-9, 0.5, 3.841459, 7.99, 8.01, 50.0, 1300.0]
    df = spark.createDataFrame(
        [(value,) for value in [*statistics, 1400.0, 1e9]], "statistic double"
    )

    actual = [
        p_value
        for (p_value,) in df.select(chi_square_p_value(col("statistic"))).collect()
    ]

    expected = [math.erfc(math.sqrt(value / 2)) for value in statistics]
    assert actual == pytest.approx([*expected, 0.0, 0.0], rel=1e-11, abs=0)

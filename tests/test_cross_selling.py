from tests.support import create_df, make_order_line
from tillroll.operators import cross_selling
from tillroll.operators.cross_selling import recommend_products
from tillroll.sources.scratch import materialize


def test_recommends_lower_ranked_products_when_top_candidates_are_already_purchased(
    spark,
):
    products = [f"P-{i:03d}" for i in range(100)]
    sales = [
        make_order_line(order_id=name, customer_id=None, product_name=item)
        for name in products
        for item in ("Hit", name)
    ]
    purchases = [
        make_order_line(order_id=None, customer_id="Big", product_name=name)
        for name in ["Hit", *products[1:90]]
    ]

    recommendations = sorted(
        recommend_products(create_df(spark, sales + purchases), k=3).collect()
    )

    assert recommendations == [
        ("Big", rank, name, "Hit", 1, 0.01)
        for rank, name in enumerate(["P-000", "P-090", "P-091"], 1)
    ]


def test_empty_input_returns_no_recommendations(spark):
    assert recommend_products(create_df(spark, [])).collect() == []


def test_lower_confidence_candidate_lists_are_pruned_before_materialization(
    spark, monkeypatch
):
    common_products = [f"Common {i}" for i in range(20)]
    other_products = [f"Other {i}" for i in range(4)]
    baskets = [
        ("Rare", *other_products),
        *((name, other) for name in common_products for other in other_products),
    ]
    sales = [
        make_order_line(order_id=str(i), customer_id=None, product_name=name)
        for i, basket in enumerate(baskets)
        for name in basket
    ]
    customers = [f"Buyer {i:02d}" for i in range(30)]
    purchases = [
        make_order_line(order_id=None, customer_id=customer, product_name=name)
        for customer in customers
        for name in ["Rare", *common_products]
    ]
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(cross_selling, "materialize", materialize_spy)
    recommendations = sorted(
        recommend_products(create_df(spark, sales + purchases), k=2).collect()
    )

    assert recommendations == [
        (customer, i + 1, other_products[i], "Rare", 1, 1.0)
        for customer in customers
        for i in range(2)
    ]
    assert max(df.count() for df in materialized_dfs) <= len(sales + purchases)

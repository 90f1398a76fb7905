"""Cross-sell recommendations: products a customer has not bought that co-occur with products they have."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillroll.operators.baskets import Baskets
from tillroll.operators.ranking import with_running_totals, get_top_k_per_group
from tillroll.sources.scratch import materialize

OFFERS_PER_CUSTOMER = 5

_DEPTH_GROWTH = 8


def _rank_copurchased_items(baskets: Baskets) -> DataFrame:
    """Rank each ``item``'s co-purchased items by frequency; ``place`` is the 1-based rank out of ``n_companions``."""
    pairs = baskets.directed_pairs().withColumns(
        {"rarity": -col("n_both"), "one": lit(1)}
    )
    ranked = with_running_totals(
        materialize(pairs), ["item"], ["rarity", "companion"], ["one"]
    )
    return ranked.join(baskets.item_counts(), "item").select(
        "item",
        "companion",
        "n_both",
        (col("n_both") / col("n_orders")).alias("confidence"),
        (col("one_before") + 1).alias("place"),
        col("one_total").alias("n_companions"),
    )


def _compute_confidence_lower_bounds(
    purchases: DataFrame, copurchases: DataFrame, k: int
) -> DataFrame:
    """Compute a lower bound (``floor``) on the confidence of each customer's top ``k`` recommendations.

    The seed is the purchased item whose ``k``-th co-purchase has the highest confidence, preferring items with at least
    ``2 * k`` co-purchases. If its top ``2 * k`` include ``k`` products the customer has not bought, the confidence of
    the ``k``-th is the bound. Otherwise the customer is omitted.
    """
    seed_priority = struct(
        (col("n_companions") >= 2 * k).alias("is_long"), "confidence", "item"
    )
    kth_copurchases = purchases.join(copurchases.filter(col("place") == k), "item")
    seed_items = kth_copurchases.groupBy("customer_id").agg(
        F.max(seed_priority)["item"].alias("item")
    )
    candidates = seed_items.join(copurchases.filter(col("place") <= 2 * k), "item")
    unpurchased = candidates.join(
        purchases.withColumnRenamed("item", "companion"),
        ["customer_id", "companion"],
        "anti",
    )
    kth_candidates = get_top_k_per_group(
        unpurchased, ["customer_id"], ["place"], k
    ).filter(col("rank_no") == k)
    return kth_candidates.select("customer_id", col("confidence").alias("floor"))


def _generate_candidates(
    purchases: DataFrame, copurchases: DataFrame, k: int
) -> DataFrame:
    """Return at least the top ``k`` unpurchased products that meet the lower bound, per customer and purchased item.

    Lower-ranked products cannot be recommended. A best seller joins to nearly every customer and product, so ranks are
    scanned in growing batches, and only for the few customer-item pairs that still have fewer than ``k`` candidates.
    """
    lower_bounds = materialize(
        _compute_confidence_lower_bounds(purchases, copurchases, k)
    )
    pending = (
        purchases.join(lower_bounds, "customer_id", "left")
        .fillna({"floor": 0.0})
        .withColumn("missing", lit(k))
    )
    purchase_flags = purchases.select(
        "customer_id", col("item").alias("companion"), lit(True).alias("is_owned")
    )
    start, end, candidate_batches = 0, 2 * k, []
    while not candidate_batches or not pending.isEmpty():
        has_more = (col("place") == end) & (col("n_companions") > end)
        batch = copurchases.filter(col("place").between(start + 1, end)).withColumn(
            "goes_on", has_more
        )
        candidates = pending.join(batch.drop("place", "n_companions"), "item").filter(
            "confidence >= floor"
        )
        flagged = materialize(
            candidates.join(purchase_flags, ["customer_id", "companion"], "left")
        )
        candidate_batches.append(flagged.filter(isnull("is_owned")))
        progress = flagged.groupBy("customer_id", "item", "floor").agg(
            (F.max("missing") - count_if(isnull("is_owned"))).alias("missing"),
            F.max("goes_on").alias("goes_on"),
        )
        pending = materialize(
            progress.filter((col("missing") > 0) & col("goes_on")).drop("goes_on")
        )
        start, end = end, end * _DEPTH_GROWTH
    return reduce(DataFrame.unionByName, candidate_batches)


def _index_product_names(sales: DataFrame) -> DataFrame:
    """Assign each ``product_name`` a numeric ``item`` ID that preserves the sort order of the names."""
    names = sales.select("product_name").distinct()
    sorted_names = names.repartitionByRange("product_name").sortWithinPartitions(
        "product_name"
    )
    return materialize(sorted_names.withColumn("item", monotonically_increasing_id()))


def recommend_products(lines: DataFrame, k: int = OFFERS_PER_CUSTOMER) -> DataFrame:
    """Return each customer's top ``k`` recommendations, by confidence given the purchased product ``because_of``.

    Ties are broken by higher co-occurrence count, then by name. Products are encoded as IDs until the final joins.
    """
    sales = lines.select("customer_id", "order_id", "product_name").dropna(
        subset=["product_name"]
    )
    product_index = _index_product_names(sales)
    indexed_sales = materialize(
        sales.join(product_index, "product_name").drop("product_name")
    )
    purchases = materialize(
        indexed_sales.select("customer_id", "item").dropna().distinct()
    )
    candidates = _generate_candidates(
        purchases,
        materialize(_rank_copurchased_items(Baskets(indexed_sales, "item"))),
        k,
    )
    sort_key = struct(
        (-col("confidence")).alias("doubt"), (-col("n_both")).alias("rarity"), "item"
    )
    best_rules = candidates.groupBy("customer_id", "companion").agg(
        F.min(sort_key).alias("reason")
    )
    recommendations = get_top_k_per_group(
        best_rules, ["customer_id"], ["reason.doubt", "reason.rarity", "companion"], k
    )
    return (
        recommendations.select("customer_id", "rank_no", "companion", "reason.*")
        .join(product_index.toDF("product_name", "companion"), "companion")
        .join(product_index.toDF("because_of", "item"), "item")
        .select(
            "customer_id",
            "rank_no",
            "product_name",
            "because_of",
            (-col("rarity")).alias("n_both"),
            (-col("doubt")).alias("confidence"),
        )
    )

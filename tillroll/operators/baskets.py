"""Market basket analysis: baskets, pair counts, association rules and co-purchased items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    when,
    xxhash64,
)

from tillroll.functions.columns import sum_or_zero
from tillroll.functions.statistics import chi_square_p_value, yates_chi_square
from tillroll.operators.lookups import Lookup, count_lines_per_key
from tillroll.operators.ranking import get_top_k_per_group, get_top_k
from tillroll.session import get_cluster_parallelism
from tillroll.sources.scratch import materialize

ITEMS_PER_BLOCK = 1024
MIN_SUPPORT = 0.01


def build_order_baskets(lines: DataFrame) -> DataFrame:
    """Return one row per order with its sorted, distinct sub-categories and product names."""
    return (
        lines.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("n_lines"),
            (count("*") >= 2).alias("multi_line"),
            sort_array(collect_set("sub_category")).alias("sub_categories"),
            sort_array(collect_set("product_name")).alias("product_names"),
        )
    )


def filter_multi_line_orders(lines: DataFrame) -> DataFrame:
    """Return the lines of orders that have at least two lines."""
    multi_line_orders = Lookup.of_keys(
        count_lines_per_key(lines, "order_id").filter(col("n_lines") >= 2), "order_id"
    )
    return multi_line_orders.known(lines, "order_id")


def _count_large_order_blocks(
    order_items: DataFrame, items_per_block: int
) -> DataFrame:
    """Return ``n_blocks`` for each order whose distinct items need more than one block."""
    sizes = order_items.groupBy("order_id").agg(
        ceil(count_distinct("item") / items_per_block).alias("n_blocks")
    )
    return materialize(sizes.filter(col("n_blocks") > 1))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", posexplode("items").alias("place", "item_a"))
    return exploded.select(
        "item_a",
        explode(F.slice("items", col("place") + 2, size("items"))).alias("item_b"),
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    block = col("block")
    last = col("n_blocks") - 1
    low_blocks = blocks.filter(block < last).select(
        "order_id", block, explode(sequence(block + 1, last)), "items"
    )
    high_blocks = blocks.filter(block > 0).select(
        "order_id", explode(sequence(lit(0), block - 1)), block, "items"
    )
    # Tiles have small inputs but large outputs, so fix the partition count to stop Spark coalescing by input size.
    join_keys = ["order_id", "low", "high"]
    n_partitions = get_cluster_parallelism(blocks.sparkSession)
    left = low_blocks.toDF(*join_keys, "items").repartition(n_partitions, *join_keys)
    right = high_blocks.toDF(*join_keys, "others").repartition(n_partitions, *join_keys)
    return (
        left.join(right.hint("merge"), join_keys)
        .select(explode("items").alias("item"), "others")
        .select("item", explode("others").alias("other"))
        .select(
            least("item", "other").alias("item_a"),
            greatest("item", "other").alias("item_b"),
        )
    )


class Baskets:
    """The distinct values of one column per order, such as its products or sub-categories.

    A typical basket fits in one block, which is collected in one shuffle and paired within its partition. A large
    basket is hashed into several blocks, and each pair of blocks forms a tile that any task can process. No basket is
    truncated, and no row holds more than two blocks. Pairs are aggregated map-side, so only the counts are shuffled.

    Detecting large baskets costs an extra shuffle. ``few_items`` first checks whether all distinct values of the
    column fit in one block, in which case detection is skipped.
    """

    def __init__(
        self,
        lines: DataFrame,
        item_column: str,
        items_per_block: int = ITEMS_PER_BLOCK,
        few_items: bool = False,
    ):
        order_items = lines.filter(col("order_id").isNotNull()).select(
            "order_id", col(item_column).alias("item")
        )
        items = sort_array(collect_set("item")).alias("items")
        if (
            few_items
            and order_items.select("item").distinct().count() <= items_per_block
        ):
            self._blocks = materialize(
                order_items.groupBy("order_id").agg(items).select("items")
            )
            self._has_tiles = False
            self.n_baskets = self._blocks.count()
            return

        # One row per order with more lines than fit in a block, plus one null-ID row that counts all other orders.
        large_order_id = when(col("count") > items_per_block, col("order_id")).alias(
            "order_id"
        )
        order_counts = materialize(
            order_items.groupBy("order_id").count().groupBy(large_order_id).count()
        )
        self.n_baskets, n_large = order_counts.agg(
            sum_or_zero("count"), count("order_id")
        ).first()
        block_counts = (
            _count_large_order_blocks(
                order_items.join(order_counts, "order_id", "semi"), items_per_block
            )
            if n_large
            else None
        )
        self._has_tiles = block_counts is not None and not block_counts.isEmpty()

        if not self._has_tiles:
            self._blocks = order_items.groupBy("order_id").agg(items)
            return
        self._blocks = materialize(
            order_items.dropna()
            .join(block_counts, "order_id", "left")
            .fillna({"n_blocks": 1})
            .groupBy(
                "order_id",
                "n_blocks",
                pmod(xxhash64("item"), col("n_blocks")).alias("block"),
            )
            .agg(items)
        )

    def item_counts(self) -> DataFrame:
        """Count the orders containing each ``item`` as ``n_orders``."""
        return (
            self._blocks.select(explode("items").alias("item"))
            .groupBy("item")
            .agg(count("*").alias("n_orders"))
        )

    def item_support(self) -> DataFrame:
        """Return each item's basket count and support (its share of all baskets, including empty ones)."""
        return self.item_counts().withColumn(
            "support", col("n_orders") / self.n_baskets
        )

    def pair_counts(self) -> DataFrame:
        """Return the co-occurrence count ``n_both`` for each pair ``item_a < item_b`` that shares an order."""
        pairs = _pairs_within_blocks(self._blocks)
        if self._has_tiles:
            pairs = pairs.union(_pairs_across_blocks(self._blocks))
        return pairs.groupBy("item_a", "item_b").agg(count("*").alias("n_both"))

    def directed_pairs(self) -> DataFrame:
        """Return the pair counts in both directions, as ``item``, ``companion`` and ``n_both``."""
        a, b = col("item_a"), col("item_b")
        return self.pair_counts().select(
            stack(lit(2), a, b, b, a).alias("item", "companion"), "n_both"
        )

    def top_pairs(self, k: int = 20) -> DataFrame:
        pairs = self.pair_counts().withColumnRenamed("n_both", "n_orders")
        return get_top_k(pairs, [desc("n_orders"), "item_a", "item_b"], k)

    def association_rules(self, min_support: float = MIN_SUPPORT) -> DataFrame:
        """Return pairs that meet ``min_support``, with a chi-square independence test, sorted by descending lift."""
        n = lit(self.n_baskets)
        n_both = col("n_both")
        n_a = col("n_a")
        n_b = col("n_b")
        frequent_items = self.item_counts().filter(col("n_orders") / n >= min_support)
        support = n_both / n
        support_a = n_a / n
        support_b = n_b / n
        return (
            self.pair_counts()
            .filter(support >= min_support)
            .join(frequent_items.toDF("item_a", "n_a"), "item_a")
            .join(frequent_items.toDF("item_b", "n_b"), "item_b")
            .select(
                "item_a",
                "item_b",
                n_both,
                support.alias("support"),
                support_a.alias("support_a"),
                support_b.alias("support_b"),
                (support / (support_a * support_b)).alias("lift"),
                (n_both / n_a).alias("confidence_ab"),
                (n_both / n_b).alias("confidence_ba"),
                yates_chi_square(
                    n_both, n_a - n_both, n_b - n_both, n - n_a - n_b + n_both
                ).alias("chi_square"),
            )
            .withColumn("p_value", chi_square_p_value(col("chi_square")))
            .orderBy(desc("lift"), "item_a", "item_b")
        )

    def top_companions(self, k: int = 5) -> DataFrame:
        """Return the ``k`` most frequently co-purchased items for each item, with confidence and lift."""
        counts = self.item_counts()
        confidence = col("n_both") / col("n_orders")
        return (
            get_top_k_per_group(
                self.directed_pairs(), ["item"], [desc("n_both"), "companion"], k
            )
            .join(counts, "item")
            .join(counts.toDF("companion", "n_companion"), "companion")
            .select(
                "item",
                "rank_no",
                "companion",
                "n_both",
                confidence.alias("confidence"),
                (confidence / (col("n_companion") / self.n_baskets)).alias("lift"),
            )
        )

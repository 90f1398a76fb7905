"""Feature definitions for the profit models, shared by training, explanation, reporting and scoring.

Group features are aggregated first and joined back. A window per key would send all lines of the largest state or
customer to one task, and shuffle the whole table once for each of the five keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    datediff,
    lit,
    month,
    nullif,
    struct,
    to_date,
    try_divide,
    when,
)

from tillroll.functions.columns import double, explode_records, sum_or_zero
from tillroll.functions.orders import profit_margin
from tillroll.operators.deal_form import NEW_CUSTOMER
from tillroll.operators.lookups import Lookup, build_size_aggregates
from tillroll.operators.quantiles import fill_with_medians
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.schemas import ORDER_LINES
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_literal_dataframe

# Placeholder identifiers for synthetic lines, chosen to avoid collisions with real customers or products.
SYNTHETIC_CUSTOMER_PREFIX = "SYNTH_"
SYNTHETIC_PRODUCT = "Synthetic Product"


@dataclass(frozen=True)
class GroupFeature:
    """An aggregate feature: the mean or sum of ``source``, grouped by ``key``."""

    name: str
    key: str
    source: str
    summed: bool = False


CUSTOMER_FEATURE = GroupFeature("customer_avg_order_size", "customer_id", "total_sales")
CONTEXT_FEATURES = (
    GroupFeature("postal_code_profitability", "postal_code", "profit_margin"),
    GroupFeature("state_sales_volume", "state", "total_sales", summed=True),
    GroupFeature("subcategory_avg_margin", "sub_category", "profit_margin"),
    GroupFeature("category_avg_discount", "category", "discount"),
)
GROUP_FEATURES = (*CONTEXT_FEATURES, CUSTOMER_FEATURE)
GROUP_FEATURE_NAMES = tuple(feature.name for feature in GROUP_FEATURES)

ENGINEERED_FEATURES = ("month_of_year", "days_since_first_order", *GROUP_FEATURE_NAMES)
DEAL_CATEGORICAL_COLUMNS = ("segment", "region", "state", "category", "sub_category")
DEAL_NUMERIC_COLUMNS = ("quantity", "sales_price", "discount")


def union_real_and_synthetic(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union real and synthetic lines, identifying each row by ``origin`` and ``source_id``."""
    placeholders = {
        "customer_id": concat(
            lit(SYNTHETIC_CUSTOMER_PREFIX), col("sample_no").cast("string")
        ),
        "product_name": lit(SYNTHETIC_PRODUCT),
    }
    missing_columns = {
        name: value
        for name, value in placeholders.items()
        if name not in synthetic.columns
    }
    combined = real.withColumns(
        {"origin": lit("real"), "source_id": col("row_id")}
    ).unionByName(
        synthetic.withColumns(
            {
                "origin": lit("synthetic"),
                "source_id": col("sample_no"),
                **missing_columns,
            }
        ),
        allowMissingColumns=True,
    )
    return combined.select(
        "origin", "source_id", *(name for name in ORDER_LINES.names if name != "row_id")
    )


def _compute_group_statistics(
    lines: DataFrame, features: Sequence[GroupFeature]
) -> DataFrame:
    """Aggregate all features in a single scan. Null keys are kept because fallbacks are computed over all lines."""
    feature_records = explode_records(
        {
            "feature": lit(f.name),
            "lookup_key": col(f.key).cast("string"),
            "value": col(f.source),
        }
        for f in features
    )
    is_sum = col("feature").isin(
        [feature.name for feature in features if feature.summed]
    )
    return (
        lines.withColumn("profit_margin", profit_margin())
        .select(feature_records, "order_date")
        .groupBy("feature", "lookup_key")
        .agg(
            when(is_sum, sum_or_zero("value"))
            .otherwise(avg("value"))
            .alias("feature_value"),
            count("*").alias("n_lines"),
            count("value").alias("n_values"),
            F.sum("value").alias("total"),
            F.min("order_date").alias("first_order_date"),
        )
    )


@dataclass(frozen=True)
class FeatureLookups:
    """Group feature lookups fitted on an order history, with each feature's fallback value and lookup size."""

    statistics: DataFrame
    fallbacks: dict[str, float | None]
    sizes: dict[str, tuple[int, int]]
    bucketed: dict[str, Lookup] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, lines: DataFrame, features: Sequence[GroupFeature] = GROUP_FEATURES
    ) -> "FeatureLookups":
        statistics = materialize(_compute_group_statistics(lines, features))
        fallback = try_divide(F.sum("total"), F.sum("n_values")).alias("fallback")
        summaries = (
            statistics.groupBy("feature")
            .agg(fallback, *build_size_aggregates(statistics.drop("feature")))
            .collect()
        )
        sizes = {
            summary.feature: (summary.n_bytes, summary.n_lines) for summary in summaries
        }
        return cls(
            statistics,
            {summary.feature: summary.fallback for summary in summaries},
            sizes,
        )

    def save(self, folder: str) -> None:
        self.statistics.write.partitionBy("feature").parquet(f"{folder}/statistics")
        metadata = {
            "fallbacks": self.fallbacks,
            "sizes": self.sizes,
            "columns": self.statistics.schema.toDDL(),
        }
        files.write_json(
            self.statistics.sparkSession, f"{folder}/fallbacks.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureLookups":
        metadata = files.read_json(spark, f"{folder}/fallbacks.json")
        statistics = spark.read.schema(metadata["columns"]).parquet(
            f"{folder}/statistics"
        )
        return cls(statistics, metadata["fallbacks"], metadata["sizes"])

    def fallback_table(self) -> DataFrame:
        return create_literal_dataframe(
            self.statistics.sparkSession,
            self.fallbacks.items(),
            "feature string, default_value double",
        )

    def table(self) -> DataFrame:
        """Return one row per feature and non-null key, with the feature's fallback as ``default_value``."""
        keyed_stats = self.statistics.filter(col("lookup_key").isNotNull())
        return keyed_stats.select(
            "feature", "lookup_key", "feature_value", "n_lines"
        ).join(self.fallback_table(), "feature")

    def _lookup(self, name: str) -> Lookup:
        keyed_stats = self.statistics.filter(
            (col("feature") == name) & col("lookup_key").isNotNull()
        )
        entries = keyed_stats.select(
            "lookup_key", struct("feature_value", "first_order_date"), "n_lines"
        )
        return Lookup(
            entries.toDF("key", "value", "n_lines"), *self.sizes.get(name, (0, 0))
        )

    def for_many_batches(self) -> "FeatureLookups":
        """Return a copy with large lookups hash-partitioned, so a batch reads only the partitions holding its keys."""
        return replace(
            self,
            bucketed={
                name: self._lookup(name).bucketed() for name in GROUP_FEATURE_NAMES
            },
        )

    def attach(self, lines: DataFrame, are_the_history: bool = False) -> DataFrame:
        """Add ``first_order_date`` and the engineered features; null or unseen keys yield null."""
        input_lines = lines
        # Join the customer lookup first, while rows are still narrow, because it is the one that may need a shuffle.
        for feature in (CUSTOMER_FEATURE, *CONTEXT_FEATURES):
            key = col(feature.key).cast("string")
            lookup = self.bucketed.get(feature.name) or self._lookup(feature.name)
            lines = (
                lookup if are_the_history else lookup.narrowed_to(input_lines, key)
            ).attach(lines, key, feature.name)
        first_order_date = col(f"{CUSTOMER_FEATURE.name}.first_order_date")
        return lines.withColumns(
            {
                **{name: col(f"{name}.feature_value") for name in GROUP_FEATURE_NAMES},
                "first_order_date": first_order_date,
                "month_of_year": month("order_date"),
                "days_since_first_order": datediff("order_date", first_order_date),
            }
        )

    def live_features(self, requests: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the model inputs and any ``extra_columns`` for deal requests, using fallbacks for unknown keys."""
        request_lines = requests.withColumns(
            {
                "order_date": to_date("requested_at"),
                "customer_id": nullif("customer_id", lit(NEW_CUSTOMER)),
            }
        )
        imputed_features = {
            name: coalesce(name, double(self.fallbacks.get(name)))
            for name in GROUP_FEATURE_NAMES
        }
        return (
            self.attach(request_lines)
            .withColumns(imputed_features)
            .fillna({"days_since_first_order": 0})
            .select(
                "request_id",
                "requested_at",
                *DEAL_CATEGORICAL_COLUMNS,
                *DEAL_NUMERIC_COLUMNS,
                *ENGINEERED_FEATURES,
                *extra_columns,
            )
        )


def with_features(lines: DataFrame) -> DataFrame:
    """Add the profit margin and the engineered features, fitted on the same ``lines``."""
    return FeatureLookups.fit(lines).attach(
        lines.withColumn("profit_margin", profit_margin()), are_the_history=True
    )


def _build_training_lines(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    return union_real_and_synthetic(real, synthetic).filter(
        col("order_date").isNotNull()
    )


def build_master_features(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Build the profit models' training table from all dated lines, imputing missing numeric values with medians."""
    amount_columns = [
        *DEAL_NUMERIC_COLUMNS,
        "total_sales",
        "total_profit",
        "profit_margin",
    ]
    history_columns = ["days_since_first_order", *GROUP_FEATURE_NAMES]
    id_columns = ["origin", "source_id", "customer_id", "order_date"]
    feature_table = with_features(_build_training_lines(real, synthetic)).select(
        *id_columns,
        *DEAL_CATEGORICAL_COLUMNS,
        *amount_columns,
        "month_of_year",
        "first_order_date",
        *history_columns,
    )
    return fill_with_medians(
        materialize(feature_table), amount_columns + history_columns
    )


def compute_training_serving_skew(real: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Compare the training and serving values of the context features for each key seen in training."""
    fit_tasks = (
        partial(FeatureLookups.fit, lines, CONTEXT_FEATURES)
        for lines in (_build_training_lines(real, synthetic), real)
    )
    training, serving = run_concurrently(real.sparkSession, fit_tasks)
    join_keys = ["feature", "lookup_key"]
    serving_value = coalesce("looked_up", "default_value")
    return (
        training.table()
        .drop("default_value")
        .toDF(*join_keys, "training_value", "n_training")
        .join(
            serving.table()
            .drop("default_value")
            .toDF(*join_keys, "looked_up", "n_serving"),
            join_keys,
            "left",
        )
        .join(serving.fallback_table(), "feature", "left")
        .select(
            *join_keys,
            "n_training",
            coalesce("n_serving", lit(0)).alias("n_serving"),
            "training_value",
            serving_value.alias("serving_value"),
            col("looked_up").isNull().alias("uses_default"),
            (serving_value - col("training_value")).alias("gap"),
        )
    )

"""Column-level data profiling: null counts, distinct counts, top values and summary statistics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    desc,
    grouping,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillroll.functions.columns import (
    date_columns,
    double,
    alias_columns,
    numeric_columns,
    explode_records,
    sum_or_zero,
)
from tillroll.functions.hashing import fingerprint
from tillroll.operators.quantiles import (
    EXTREME_IQR_MULTIPLIER,
    QUARTILES,
    exact_quantiles,
)
from tillroll.operators.ranking import get_top_k_per_group
from tillroll.session import get_cluster_parallelism
from tillroll.sources.tables import create_literal_dataframe

QUARTILE_NAMES = ("p25", "p50", "p75")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and the aggregates from ``build_aggs``, in a single scan."""
    records = (
        struct(lit(name).alias("column_name"), *alias_columns(build_aggs(name)))
        for name in columns
    )
    return df.agg(array(*records).alias("records")).select(inline("records"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each ``column_name`` and ``column_value`` (cast to string, including nulls).

    Other profiles in this module are derived from these counts, so a report shuffles its input only once.
    """
    dtypes = dict(df.dtypes)
    # Adding zero normalises -0.0 to 0.0; otherwise they would cast to different strings.
    values = {
        name: (col(name) + 0.0 if dtypes[name] == "double" else col(name)).cast(
            "string"
        )
        for name in columns
    }
    unpivoted = df.select(*alias_columns(values)).unpivot(
        [], list(columns), "column_name", "column_value"
    )
    return unpivoted.groupBy("column_name", "column_value").agg(
        count("*").alias("n_rows")
    )


def _compute_column_totals(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    is_null = col("column_value").isNull()
    return counts.groupBy("column_name").agg(
        sum_or_zero(when(is_null, col("n_rows"))).alias("n_null"),
        sum_or_zero(when(~is_null, col("n_rows"))).alias("n_values"),
        count("column_value").alias("n_distinct"),
        *extra_aggs,
    )


def get_top_values(counts: DataFrame, k: int) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values, breaking ties by ascending value."""
    return get_top_k_per_group(
        counts.dropna(), ["column_name"], [desc("n_rows"), "column_value"], k
    )


def summarise_top_values(counts: DataFrame, k: int) -> DataFrame:
    """Return each column's top ``k`` values with their share of non-null rows and the column's distinct count."""
    share = col("n_rows") / col("n_values")
    ranked = get_top_values(counts, k).join(
        _compute_column_totals(counts.dropna()), "column_name"
    )
    return ranked.select(
        "column_name",
        "rank_no",
        "column_value",
        "n_rows",
        "n_distinct",
        share.alias("share"),
    )


def categorical_summary(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the distinct count and the ``k`` most frequent values of each column in ``counts``."""
    return summarise_top_values(counts, k).drop("share")


def category_shares(
    counts: DataFrame, k: int = 25, distinct_limit: int = 50
) -> DataFrame:
    """Return counts and shares of the top ``k`` values for columns with cardinality below ``distinct_limit``."""
    low_cardinality = summarise_top_values(counts, k).filter(
        col("n_distinct") < distinct_limit
    )
    return low_cardinality.select(
        "column_name", "column_value", "rank_no", "n_rows", "share"
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single-row count of exact duplicates, excluding first occurrences and treating nulls as equal."""
    fingerprint_counts = df.groupBy(*alias_columns(fingerprint(df))).count()
    return fingerprint_counts.agg(
        sum_or_zero(col("count") - 1).alias("n_duplicate_rows")
    )


def profile_column_quality(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Profile each column's nulls, cardinality and summary statistics, given the ``value_counts`` of all columns."""
    numeric_cols = numeric_columns(df)
    column_metadata = create_literal_dataframe(
        df.sparkSession,
        [
            (name, i, "numeric" if name in numeric_cols else "text")
            for i, name in enumerate(df.columns, start=1)
        ],
        "column_name string, column_no int, kind string",
    )
    is_numeric = col("column_name").isin(numeric_cols)
    value = col("column_value")
    n = col("n_rows")
    numeric_value = when(is_numeric, value.try_cast("double"))
    totals = _compute_column_totals(
        counts,
        F.min(numeric_value).alias("min_value"),
        (F.sum(numeric_value * n) / F.sum(when(numeric_value.isNotNull(), n))).alias(
            "mean_value"
        ),
        F.max(numeric_value).alias("max_value"),
    )
    top_values = get_top_values(counts.filter(~is_numeric), 1)
    return (
        column_metadata.join(totals, "column_name", "left")
        .join(
            top_values.select(
                "column_name", value.alias("top_value"), n.alias("top_count")
            ),
            "column_name",
            "left",
        )
        .fillna(0, ["n_null", "n_values", "n_distinct"])
        .select(
            *column_metadata.columns,
            (col("n_null") + col("n_values")).alias("n_rows"),
            count_duplicates(df).scalar().alias("n_duplicate_rows"),
            "n_null",
            "n_distinct",
            "top_value",
            "top_count",
            "min_value",
            "mean_value",
            "max_value",
        )
    )


def infer_semantic_types(df: DataFrame) -> dict[str, str]:
    """Classify each column as 'id', 'datetime', 'numerical' or 'categorical' from its name and data type."""
    type_by_column = dict.fromkeys(date_columns(df), "datetime") | dict.fromkeys(
        numeric_columns(df), "numerical"
    )
    return {
        name: "id" if name.endswith("_id") else type_by_column.get(name, "categorical")
        for name in df.columns
    }


def profile_semantic_types(df: DataFrame) -> DataFrame:
    """Profile each column's semantic type, nulls and cardinality; a high ``distinct_ratio`` suggests an identifier."""
    semantic_types = create_literal_dataframe(
        df.sparkSession,
        infer_semantic_types(df).items(),
        "column_name string, kind string",
    )
    totals = semantic_types.join(
        _compute_column_totals(value_counts(df, df.columns)), "column_name", "left"
    ).fillna(0)
    ratio = try_divide("n_distinct", "n_values")
    return totals.select(
        "column_name", "kind", "n_null", "n_distinct", ratio.alias("distinct_ratio")
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    quartiles = exact_quantiles(df, columns, QUARTILES)

    def build_aggs(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        return {
            "n": count(value),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value),
            **dict(zip(QUARTILE_NAMES, map(double, quartiles[name]))),
            "max_value": F.max(value),
        }

    return aggregate_per_column(df, columns, build_aggs)


def approx_numeric_summary(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quartiles and outlier fences in one scan; ``rank_error`` bounds each quartile's relative rank error."""

    def build_aggs(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        quartiles = percentile_approx(value, QUARTILES, round(1 / rank_error))
        fence_offset = EXTREME_IQR_MULTIPLIER * (quartiles[2] - quartiles[0])
        return {
            "n": count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            **{label: quartiles[i] for i, label in enumerate(QUARTILE_NAMES)},
            "lower_fence": quartiles[0] - fence_offset,
            "upper_fence": quartiles[2] + fence_offset,
        }

    # Coalesce so the final task merges one sketch per core rather than one per input split.
    return aggregate_per_column(
        df.select(*columns).coalesce(get_cluster_parallelism(df.sparkSession)),
        columns,
        build_aggs,
    )


def approx_distinct_counts(
    df: DataFrame,
    group_col: str,
    columns_by_alias: Mapping[str, str],
    relative_error: float = 0.0125,
) -> DataFrame:
    """Estimate distinct counts with HyperLogLog, overall and per non-null ``group_col`` value.

    ``columns_by_alias`` maps output names to the columns to count.
    """
    # One sketch per row in long format plans much faster than several wide sketch buffers side by side.
    unpivoted = df.select(
        group_col,
        explode_records(
            {"measure": lit(name), "value": col(column)}
            for name, column in columns_by_alias.items()
        ),
    )
    sketches = unpivoted.groupingSets(
        [[group_col, "measure"], ["measure"]], group_col, "measure"
    ).agg(
        when(grouping(group_col) == 1, "all").otherwise(group_col).alias("scope"),
        count("*").alias("n_lines"),
        approx_count_distinct("value", relative_error).alias("estimate"),
    )
    labelled = sketches.withColumn(
        "label", when(col("scope") == "all", "all").otherwise(col(group_col))
    )
    default_total_row = create_literal_dataframe(
        df.sparkSession, [("all", "all")], "scope string, label string"
    )
    estimates = {
        name: F.max(when(col("measure") == name, col("estimate")))
        for name in columns_by_alias
    }
    return (
        labelled.dropna(subset=["label"])
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("scope", "label")
        .agg(F.max("n_lines").alias("n_lines"), *alias_columns(estimates))
        .fillna(0)
    )

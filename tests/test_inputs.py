from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import col, spark_partition_id, when

from tillroll.models import inputs


def test_skewed_input_is_repartitioned_evenly_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_ROWS_PER_TASK", 1000)
    skewed_df = spark.range(9000, numPartitions=1).union(
        spark.range(9000, 9500, numPartitions=5)
    )

    repartitioned_df = inputs.repartition_for_training(skewed_df, 9500)

    sizes = [
        size
        for _, size in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 9500 and 900 <= min(sizes) <= max(sizes) <= 1000


def test_indexer_fits_on_distinct_values_and_keeps_rare_categories(spark, monkeypatch):
    colour = when(col("id") == 777, "rare").when(col("id") % 2 == 0, "common")
    train_df = spark.range(1000).select(colour.alias("colour"), "id")
    row_counts = []
    original_fit = StringIndexer.fit
    monkeypatch.setattr(
        StringIndexer,
        "fit",
        lambda self, df: row_counts.append(df.count()) or original_fit(self, df),
    )

    encoding = inputs.InputProfile(
        train_df, inputs.PredictionTask(("colour",), ("id",), classify=True)
    ).encoding()

    assert row_counts == [3]
    assert list(encoding.indexer.labelsArray[0]) == ["common", "rare"]

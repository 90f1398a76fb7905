"""Jobs that train the deal model, score planned deals, and explain its forecasts."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_format, explode, lit

from tillroll.models import explain
from tillroll.models.contributions import with_contributions
from tillroll.models.profit import (
    LOG_PROFIT,
    MIN_FORECAST_PROFIT,
    PARALLEL_FITS,
    SCORE_COLUMNS,
    EngineSettings,
    ProfitEngine,
    fit_and_cross_validate,
    fit_engines,
    forecast_examples,
    profitability_examples,
)
from tillroll.operators.cleaning import clean
from tillroll.operators.encoding import DealEncoding
from tillroll.operators.features import FeatureLookups, build_master_features
from tillroll.operators.metrics import accuracy, r_squared, regression_report, roc_auc
from tillroll.operators.products import product_features
from tillroll.session import run_concurrently, repartition_small_scan
from tillroll.sources import exports, files
from tillroll.sources.schemas import DEAL_REQUESTS
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.tables import (
    materialise_summary,
    read_order_lines,
    read_table,
    write_csv_report,
    write_table,
)
from tillroll.sources.versions import new_version, require_version

log = logging.getLogger(__name__)

ENCODED_NUMERIC_COLUMNS = ("sales_price", "quantity", "discount")
ENCODED_CATEGORICAL_COLUMNS = ("segment", "region", "category", "sub_category")


def read_master_features(
    spark: SparkSession, real_path: str, synthetic_path: str
) -> DataFrame:
    return build_master_features(
        read_order_lines(spark, real_path), read_order_lines(spark, synthetic_path)
    )


def load_engine(spark: SparkSession, model_path: str) -> ProfitEngine:
    return ProfitEngine.load(spark, require_version(spark, model_path, "profit engine"))


def load_lookups(spark: SparkSession, lookups_path: str) -> FeatureLookups:
    return FeatureLookups.load(
        spark, require_version(spark, lookups_path, "feature lookups")
    )


def build_lookups(
    spark: SparkSession, history_path: str, lookups_path: str
) -> DataFrame:
    """Save scoring lookups from the history: group features, fallbacks, first order dates and product features."""
    history = read_order_lines(spark, history_path)
    lookups = FeatureLookups.fit(history)
    with new_version(spark, lookups_path) as folder:
        product_writer = product_features(history).write
        run_concurrently(
            spark,
            [
                partial(lookups.save, folder),
                partial(product_writer.parquet, f"{folder}/products"),
            ],
        )
    return lookups.table()


def fit_deal_encoding(
    spark: SparkSession, history_path: str, encoding_path: str
) -> DataFrame:
    """Fit the scaling and one-hot encoding of deals on the history, save it, and return its layout."""
    encoding = DealEncoding.fit(
        read_table(spark, history_path),
        ENCODED_NUMERIC_COLUMNS,
        ENCODED_CATEGORICAL_COLUMNS,
    )
    with new_version(spark, encoding_path) as folder:
        encoding.save(folder)
    return encoding.layout


def encode_deals(
    spark: SparkSession, requests_path: str, encoding_path: str, output_path: str
) -> DataFrame:
    """Apply a saved encoding to planned deals."""
    encoding = DealEncoding.load(
        spark, require_version(spark, encoding_path, "deal encoding")
    )
    input_columns = [*ENCODED_NUMERIC_COLUMNS, *ENCODED_CATEGORICAL_COLUMNS]
    requests = (
        read_table(spark, requests_path, input_columns)
        .select("request_id", *input_columns)
        .distinct()
    )
    return write_table(encoding.apply(requests).drop(*input_columns), output_path)


def _compute_cv_metrics(predictions: DataFrame) -> dict[str, float]:
    classified = profitability_examples(predictions).withColumn(
        "prediction", (col("p_profitable") > 0.5).cast("int")
    )
    forecast = forecast_examples(predictions).withColumnRenamed(
        "log_forecast", "prediction"
    )
    return {
        "accuracy": classified.agg(accuracy()).first()[0],
        "r2": forecast.agg(r_squared()).first()[0],
    }


def train_profit_engine(
    spark: SparkSession,
    real_path: str,
    synthetic_path: str,
    model_path: str,
    *,
    cross_validate: bool = True,
    parallel_fits: int = PARALLEL_FITS,
    settings: EngineSettings = EngineSettings(),
    features: DataFrame | None = None,
) -> DataFrame | None:
    """Fit the classifier and the forecaster on real and synthetic order lines, and save them.

    Returns out-of-fold predictions for every line, or ``None`` if cross-validation is disabled. Reduce
    ``parallel_fits`` if a single fit fills the cluster's memory. Pass ``features`` to reuse precomputed master
    features.
    """
    if features is None:
        features = read_master_features(spark, real_path, synthetic_path)
    if cross_validate:
        engine, predictions = fit_and_cross_validate(features, settings, parallel_fits)
    else:
        (engine,), predictions = fit_engines([features], settings, parallel_fits), None
    with new_version(spark, model_path) as folder:
        engine.save(spark, folder)
        if cross_validate:
            metrics = _compute_cv_metrics(predictions)
            log.info("Cross-validated accuracy %(accuracy)s, R² %(r2)s", metrics)
            files.write_json(spark, f"{folder}/scores.json", metrics)
    return predictions


def score_deals(
    spark: SparkSession,
    requests_path: str,
    lookups_path: str,
    model_path: str,
    output_path: str,
) -> DataFrame:
    """Score each planned deal with its predicted profitability, confidence and expected profit."""
    requests = read_table(spark, requests_path, DEAL_REQUESTS.names).distinct()
    lookups = load_lookups(spark, lookups_path)
    engine = load_engine(spark, model_path)
    with scratch_scope(spark):
        scored = engine.score(lookups.live_features(requests))
        return write_table(scored.select("request_id", *SCORE_COLUMNS), output_path)


def _compute_period_metrics(predictions: DataFrame) -> DataFrame:
    periods = array(date_format("order_date", "yyyy-MM"), lit("all"))
    lines = predictions.withColumn("period", explode(periods))
    classified = profitability_examples(lines).withColumns(
        {
            "probability": col("p_profitable"),
            "prediction": (col("p_profitable") > 0.5).cast("int"),
        }
    )
    counts = classified.groupBy("period").agg(
        count("*").alias("n_lines"),
        F.sum("label").alias("n_profitable"),
        count_if(col("total_profit") > MIN_FORECAST_PROFIT).alias("n_forecast"),
        accuracy().alias("accuracy"),
    )
    errors = regression_report(
        forecast_examples(lines).withColumnRenamed("log_forecast", "prediction"),
        ["period"],
    )
    joined = counts.join(roc_auc(classified, ["period"]), "period").join(
        errors, "period", "left"
    )
    return joined.select(*counts.columns, "auc", "rmse", "r2")


def backtest_engine(
    spark: SparkSession,
    raw_path: str,
    history_path: str,
    lookups_path: str,
    model_path: str,
    report_path: str,
) -> DataFrame:
    """Evaluate the saved deal models against the actual outcomes in a new export, per month and overall.

    Only lines absent from the history are evaluated, with features built as for planned deals. No model is trained.
    """
    lookups = load_lookups(spark, lookups_path)
    engine = load_engine(spark, model_path)
    history_ids = (
        read_table(spark, history_path, ["row_id"]).select("row_id").distinct()
    )
    with scratch_scope(spark), new_version(spark, report_path) as folder:
        cleaned, _ = clean(exports.read_raw_lines(spark, raw_path))
        column_mapping = {"row_id": "request_id", "order_date": "requested_at"}
        requests = cleaned.join(history_ids, "row_id", "anti").withColumnsRenamed(
            column_mapping
        )
        predictions = engine.predict(lookups.live_features(requests, "total_profit"))
        id_columns = (
            col(request_name).alias(name)
            for name, request_name in column_mapping.items()
        )
        predictions.select(
            *id_columns, "total_profit", "p_profitable", "log_forecast"
        ).write.parquet(f"{folder}/lines")
        metrics = materialise_summary(
            _compute_period_metrics(spark.read.parquet(f"{folder}/lines"))
        )
        write_csv_report(metrics, f"{folder}/periods", "period")
    return metrics


def explain_forecasts(
    spark: SparkSession,
    real_path: str,
    synthetic_path: str,
    model_path: str,
    report_path: str,
    features: DataFrame | None = None,
) -> DataFrame:
    """Compute the saved forecaster's feature contributions for every real order line, and rank the features.

    The synthetic lines are needed because the features must match those used in training. Pass ``features`` to reuse
    precomputed master features.
    """
    forecaster = ProfitEngine.load_forecaster(
        spark, require_version(spark, model_path, "profit engine")
    )
    if features is None:
        features = read_master_features(spark, real_path, synthetic_path)
    real_features = features.filter(col("origin") == "real")
    lines = repartition_small_scan(
        real_features.select(col("source_id").alias("row_id"), *LOG_PROFIT.inputs)
    )
    explained = with_contributions(forecaster, lines).withColumnRenamed(
        "prediction", "log_forecast"
    )
    with new_version(spark, report_path) as folder:
        explained.write.parquet(f"{folder}/contributions")
        contributions = spark.read.schema(explained.schema).parquet(
            f"{folder}/contributions"
        )
        ranking = explain.ranking(
            spark, explain.mean_absolute_contributions(contributions, LOG_PROFIT.inputs)
        )
        gains = explain.ranking(spark, explain.split_importance(forecaster))
        write_csv_report(ranking, f"{folder}/ranking", "rank_no")
        write_csv_report(gains, f"{folder}/split_gains", "rank_no")
        explain.input_effects(contributions, LOG_PROFIT).write.parquet(
            f"{folder}/effects"
        )
    return contributions.drop(*LOG_PROFIT.inputs)


def input_effects(
    spark: SparkSession,
    real_path: str,
    synthetic_path: str,
    model_path: str,
    report_path: str,
    features: DataFrame | None = None,
) -> DataFrame:
    """Explain the saved forecaster and return the direction and size of the effect of each feature level or range."""
    with scratch_scope(spark):
        explain_forecasts(
            spark, real_path, synthetic_path, model_path, report_path, features=features
        )
    return spark.read.parquet(
        f"{require_version(spark, report_path, 'explanation')}/effects"
    )

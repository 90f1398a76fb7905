"""A common fit, predict and save interface for linear models, random forests and boosted trees."""

import math
from collections.abc import Callable, Iterable
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial
from threading import BoundedSemaphore, Lock

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    raise_error,
    var_pop,
)

from tillroll import DEFAULT_SEED
from tillroll.errors import NotEnoughDataError
from tillroll.models.boosting import Ensemble, fit_boosted_trees
from tillroll.models.forest import fit_random_forest
from tillroll.models.inputs import (
    MAX_ROWS_PER_TASK,
    InputEncoding,
    InputProfile,
    PredictionTask,
    repartition_for_training,
    repartition_evenly,
    filled_name,
    index_name,
)
from tillroll.models.moments import build_sigma_points
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.scratch import checkpoint_dataframe, materialize

# A forest caches every example with its bootstrap counts for all trees. One large fit already saturates the cores, so
# more concurrent fits would only evict each other's caches; the second runs while the first is between passes.
MAX_CONCURRENT_LARGE_FORESTS = 2

_large_forest_semaphore = BoundedSemaphore(MAX_CONCURRENT_LARGE_FORESTS)


@dataclass(frozen=True)
class Model:
    """A fitted Spark ML pipeline or histogram-based tree ensemble, together with its input encoding."""

    encoding: InputEncoding
    fitted: PipelineModel | Ensemble

    @property
    def predictor(self):
        """The underlying linear or tree model."""
        return (
            self.fitted if isinstance(self.fitted, Ensemble) else self.fitted.stages[-1]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for classifiers, the ``probability`` of class 1. Supports streaming DataFrames."""
        return self.predict_encoded(self.encoding.apply(df), df.columns)

    def predict_encoded(
        self, encoded_df: DataFrame, keep_cols: Iterable[str]
    ) -> DataFrame:
        """Like ``predict``, but for rows that already have this model's encoding. Passes through only ``keep_cols``."""
        if isinstance(self.fitted, Ensemble):
            scored_df = encoded_df.select(
                *keep_cols,
                self.fitted.output(self.encoding.indexes).alias("prediction"),
            )
            if not self.fitted.classify:
                return scored_df
            raw_score = col("prediction")
            probability = self.fitted.probability(raw_score)
            return scored_df.withColumns(
                {"prediction": (raw_score > 0).cast("int"), "probability": probability}
            )
        scored_df = self.fitted.transform(encoded_df)
        if not isinstance(self.predictor, ClassificationModel):
            return scored_df.select(*keep_cols, "prediction")
        probability = coalesce(get(vector_to_array(col("probability")), 1), lit(0.0))
        return scored_df.select(
            *keep_cols, col("prediction").cast("int"), probability.alias("probability")
        )

    def with_output(self, df: DataFrame, name: str) -> DataFrame:
        """Add the column ``name`` with a classifier's probability of class 1 or a regressor's prediction."""
        scored_df = self.predict(df)
        return scored_df.select(*df.columns, col(scored_df.columns[-1]).alias(name))

    def after_rounds(self, rounds: int) -> "Model":
        """Return this boosted model truncated to its first ``rounds`` trees."""
        return Model(
            self.encoding, replace(self.fitted, trees=self.fitted.trees[:rounds])
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        if isinstance(self.fitted, Ensemble):
            self.fitted.save(spark, f"{folder}/boosted")
        else:
            self.fitted.save(f"{folder}/pipeline")
        self.encoding.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        encoding = InputEncoding.load(spark, folder)
        if files.exists(spark, f"{folder}/boosted"):
            return cls(encoding, Ensemble.load(spark, f"{folder}/boosted"))
        return cls(encoding, PipelineModel.load(f"{folder}/pipeline"))


def _build_assembler(columns: Iterable[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


@dataclass(frozen=True)
class TrainingSet:
    """Training examples and their input profile, reusable across learners."""

    problem: PredictionTask
    seed: int
    n_rows: int
    n_classes: int
    label_variance: float
    profile: InputProfile
    examples: DataFrame
    _tables: dict[tuple[str, int], DataFrame] = field(default_factory=dict, init=False)
    _lock: Lock = field(default_factory=Lock, init=False)

    @classmethod
    def of(
        cls, examples: DataFrame, task: PredictionTask, seed: int = DEFAULT_SEED
    ) -> "TrainingSet":
        """Build a training set from materialised examples. Class labels, if any, must be numbered from 0."""
        examples = examples.select(col("label").cast("double"), *task.inputs)
        label_stats_df = examples.agg(count("*"), F.max("label"), var_pop("label"))
        scan_jobs = [label_stats_df.first, partial(InputProfile, examples, task)]
        (n_rows, max_label, variance), profile = run_concurrently(
            examples.sparkSession, scan_jobs
        )
        if not n_rows:
            raise NotEnoughDataError("There are no examples to train on.")
        n_classes = max(int(max_label) + 1, 2) if task.classify else 0
        return cls(task, seed, n_rows, n_classes, variance, profile, examples)

    def fit(self, learner: "Learner") -> Model:
        return learner.fit(self)

    def one_versus_rest(self, label: int) -> "TrainingSet":
        """Return a copy with binary labels: 1 for examples of class ``label``, 0 for all others."""
        examples = self.examples.withColumn(
            "label", (col("label") == label).cast("double")
        )
        prior = 1 / self.n_classes
        return replace(
            self, n_classes=2, label_variance=prior * (1 - prior), examples=examples
        )

    def min_leaf_share(self, min_leaf_rows: int) -> float:
        # Spark only accepts fractions below 0.5; beyond that no split is possible anyway.
        return min(min_leaf_rows / self.n_rows, math.nextafter(0.5, 0))

    def _made_once(
        self, key: tuple[str, int], build_table: Callable[[], DataFrame]
    ) -> DataFrame:
        with self._lock:
            if key not in self._tables:
                self._tables[key] = build_table()
            return self._tables[key]

    def tree_table(self, bins: int, folded: bool) -> DataFrame:
        """Return the feature indexes, ``label`` and ``weight`` for tree training.

        Examples with identical indexes are indistinguishable to trees. ``folded`` aggregates them into weighted rows,
        so boosting finds the same splits in a table whose size is bounded by the number of distinct combinations.
        """
        index_cols = [index_name(name) for name in self.problem.inputs]
        df = (
            self.profile.encoding(bins)
            .apply(self.examples)
            .select(*index_cols, "label", lit(1.0).alias("weight"))
        )
        if not folded:
            return df
        group_keys = (
            [*index_cols, col("label").alias("class")] if self.n_classes else index_cols
        )
        aggregated_df = df.groupBy(*group_keys).agg(
            avg("label").alias("label"), F.sum("weight").alias("weight")
        )
        return self._made_once(
            ("folded", bins), partial(materialize, aggregated_df.select(*df.columns))
        )

    def vector_table(self, bins: int) -> DataFrame:
        """Return ``features``, ``label`` and ``weight``, built once per ``bins`` value and shared across forests."""
        # If an executor is lost, its partitions are reloaded from the checkpoint in the same row order.
        return self._made_once(
            ("vectors", bins), lambda: checkpoint_dataframe(self._vector_rows(bins))
        )

    def _vector_rows(self, bins: int) -> DataFrame:
        index_cols = [index_name(name) for name in self.problem.inputs]
        df = self.tree_table(bins, folded=False)
        # Spark's trees need as many rows as a feature has categories, so add a zero-weight row for the unseen category.
        padding_df = df.sparkSession.range(1, numPartitions=1).select(
            *[lit(0.0)] * len(df.columns)
        )
        partitioned_df = repartition_for_training(df.union(padding_df), self.n_rows)
        # The metadata gives trees the number of classes even if some are absent from the data.
        ml_attr = (
            {"type": "nominal", "num_vals": self.n_classes}
            if self.n_classes
            else {"type": "numeric"}
        )
        label = col("label").alias("label", metadata={"ml_attr": ml_attr})
        # Use the assembler only for its feature metadata; plain numeric vectors are cheaper to build from an array.
        feature_metadata = (
            _build_assembler(index_cols)
            .transform(partitioned_df)
            .schema["features"]
            .metadata
        )
        features = array_to_vector(array(*index_cols)).alias(
            "features", metadata=feature_metadata
        )
        return partitioned_df.select(features, label, "weight")


def _fit_trees(
    kind: type, data: TrainingSet, bins: int, min_leaf_rows: int, **params
) -> Model:
    encoding = data.profile.encoding(bins)
    estimator = kind(
        weightCol="weight",
        maxBins=max(bins, *(n + 1 for n in encoding.n_levels.values())),
        minWeightFractionPerNode=data.min_leaf_share(min_leaf_rows),
        seed=data.seed,
        **params,
    )
    tree_model = estimator.fit(data.vector_table(bins))
    return Model(
        encoding,
        PipelineModel(
            [_build_assembler(map(index_name, data.problem.inputs)), tree_model]
        ),
    )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting (regression or binary) with exactly ``rounds`` trees and ``bins`` bins per numeric feature."""

    rounds: int = 15
    depth: int = 5
    rate: float = 0.3
    min_leaf_rows: int = 50
    bins: int = 64

    def fit(self, data: TrainingSet) -> Model:
        if self.rounds < 1 or self.depth < 0 or not 0 < self.rate <= 1:
            raise ValueError(
                f"{self} needs a round, a depth from 0, and a rate above 0 and up to 1."
            )
        if data.n_classes > 2:
            raise ValueError("Boosted trees tell only two classes apart.")
        encoding = data.profile.encoding(self.bins)
        encoded_df = data.tree_table(self.bins, folded=data.problem.few_combinations)
        train_df = encoded_df.select(
            encoding.indexes.alias("indexes"), "label", "weight"
        )
        params = (
            self.rounds,
            self.depth,
            self.rate,
            data.min_leaf_share(self.min_leaf_rows),
        )
        return Model(
            encoding,
            fit_boosted_trees(
                train_df, encoding.layout, data.problem.classify, *params
            ),
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest that bootstraps examples per tree and considers ``input_share`` of the features per split.

    Large binary datasets with few feature combinations are bootstrapped per group instead of being scanned row by row.
    """

    trees: int = 20
    depth: int = 8
    min_leaf_rows: int = 20
    input_share: float = 0.7
    bins: int = 64

    def fit(self, data: TrainingSet) -> Model:
        if (
            data.problem.few_combinations
            and data.n_classes == 2
            and data.n_rows > MAX_ROWS_PER_TASK
        ):
            encoding = data.profile.encoding(self.bins)
            aggregated_df = data.tree_table(self.bins, folded=True)
            train_df = aggregated_df.select(
                encoding.indexes.alias("indexes"), "label", "weight"
            )
            params = (
                self.trees,
                self.depth,
                self.input_share,
                data.min_leaf_share(self.min_leaf_rows),
                data.seed,
            )
            return Model(
                encoding, fit_random_forest(train_df, encoding.layout, *params)
            )
        with (
            _large_forest_semaphore
            if data.n_rows > MAX_ROWS_PER_TASK
            else nullcontext()
        ):
            return _fit_trees(
                (
                    RandomForestClassifier
                    if data.problem.classify
                    else RandomForestRegressor
                ),
                data,
                self.bins,
                self.min_leaf_rows,
                numTrees=self.trees,
                maxDepth=self.depth,
                featureSubsetStrategy=str(self.input_share),
            )


@dataclass(frozen=True)
class Linear:
    """Logistic or linear regression with one-hot encoding. ``lasso`` is the L1 penalty in label standard deviations."""

    lasso: float = 0.0

    def fit(self, data: TrainingSet) -> Model:
        encoding = data.profile.encoding()
        index_cols = [
            index_name(name) for name, n_levels in encoding.n_levels.items() if n_levels
        ]
        one_hot_cols = [f"{name}_one_hot" for name in index_cols]
        estimator_cls = (
            LogisticRegression if data.problem.classify else LinearRegression
        )
        estimator = estimator_cls(
            regParam=self.lasso * math.sqrt(data.label_variance),
            elasticNetParam=1.0,
            tol=1e-4,
        )
        if data.problem.few_combinations and not data.problem.classify:
            # The count, means and covariances per category combination are sufficient statistics for least squares.
            value_cols = {
                name: coalesce(name, lit(mean)) for name, mean in encoding.means.items()
            }
            value_cols["label"] = coalesce(
                "label", raise_error("An example has no label.")
            )
            points_df = build_sigma_points(
                data.examples.withColumns(value_cols),
                data.problem.text,
                list(value_cols),
            )
            train_df = materialize(points_df)
            estimator = estimator.setWeightCol("weight")
        else:
            train_df = repartition_evenly(data.examples, data.n_rows)
        # The encoder drops each feature's last index, reserved for null and unseen values, so those become all zeros.
        stages = [
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            _build_assembler([*one_hot_cols, *map(filled_name, data.problem.numbers)]),
            estimator,
        ]
        return Model(encoding, Pipeline(stages=stages).fit(encoding.apply(train_df)))


Learner = BoostedTrees | RandomForest | Linear

CLASSIFIERS = {
    "logistic_regression": Linear(),
    "random_forest": RandomForest(),
    "boosted_trees": BoostedTrees(),
}
REGRESSORS = {
    "lasso": Linear(lasso=0.01),
    "random_forest": RandomForest(),
    "boosted_trees": BoostedTrees(),
}


def fit(
    examples: DataFrame,
    task: PredictionTask,
    learner: Learner,
    seed: int = DEFAULT_SEED,
) -> Model:
    return TrainingSet.of(examples, task, seed).fit(learner)


def predict_one_versus_rest(
    data: TrainingSet, learner: Learner, df: DataFrame
) -> DataFrame:
    """Fit one binary model per class and add the most probable class to ``df`` as ``prediction``."""
    fit_jobs = (
        partial(data.one_versus_rest(label).fit, learner)
        for label in range(data.n_classes)
    )
    scored_df = df
    probability_cols = [f"probability_{label}" for label in range(data.n_classes)]
    for name, model in zip(
        probability_cols, run_concurrently(df.sparkSession, fit_jobs)
    ):
        scored_df = model.with_output(scored_df, name)
    probabilities = array(*probability_cols)
    predicted_class = array_position(probabilities, array_max(probabilities)) - 1
    return scored_df.select(
        *df.columns, predicted_class.cast("int").alias("prediction")
    )

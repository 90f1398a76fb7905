"""Cross-validation that retains the per-fold scores and predictions that Spark ML's ``CrossValidator`` discards."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from dataclasses import replace
from functools import partial, reduce
from statistics import fmean, pstdev
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll import DEFAULT_SEED
from tillroll.models.inputs import PredictionTask, index_name
from tillroll.models.learners import BoostedTrees, Learner, Linear, Model, TrainingSet
from tillroll.operators.sampling import replicate_rows, split_rows
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize


def assign_splits_and_folds(
    examples: DataFrame,
    task: PredictionTask,
    test_fraction: float = 0.0,
    folds: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Materialise the examples with ``split`` and ``fold`` columns, stratified by label for classification."""
    return materialize(
        split_rows(
            examples, test_fraction, folds, ["label"] if task.classify else [], seed
        )
    )


def get_train_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")


def get_test_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "test")


class CandidateResult(NamedTuple):
    """A candidate's cross-validation result. Folds with an undefined score are excluded from the mean."""

    candidate: Hashable
    fold_scores: list[float | None]
    mean_score: float | None
    std_score: float | None
    is_best: bool


def rank_candidates(
    fold_scores: Mapping[Hashable, list[float | None]],
) -> list[CandidateResult]:
    """Rank candidates by descending mean score, breaking ties by ascending candidate key."""
    results = []
    for candidate, scores in fold_scores.items():
        valid_scores = [score for score in scores if score is not None]
        mean, std = (
            (fmean(valid_scores), pstdev(valid_scores))
            if valid_scores
            else (None, None)
        )
        results.append(CandidateResult(candidate, scores, mean, std, is_best=False))
    results.sort(
        key=lambda result: (
            result.mean_score is None,
            -(result.mean_score or 0.0),
            result.candidate,
        )
    )
    return [results[0]._replace(is_best=True), *results[1:]]


def _plan_shared_fits(
    learners: Mapping[Hashable, Learner],
) -> dict[Learner, dict[Hashable, Learner]]:
    """Group candidates by the learner to fit. Boosted trees that differ only in rounds share the longest fit."""
    groups = defaultdict(dict)
    for candidate, learner in learners.items():
        groups[
            replace(learner, rounds=0) if isinstance(learner, BoostedTrees) else learner
        ][candidate] = learner
    return {
        max(group.values(), key=lambda x: getattr(x, "rounds", 0)): group
        for group in groups.values()
    }


class CrossValidation:
    """Cross-validation over preassigned folds. Each fold's training set and encoding are built from the other folds."""

    def __init__(
        self, df: DataFrame, task: PredictionTask, folds: int, seed: int = DEFAULT_SEED
    ):
        self._spark, self._dealt = df.sparkSession, df
        fold_ids = range(1, folds + 1)
        build_jobs = (
            partial(TrainingSet.of, df.filter(col("fold") != fold), task, seed)
            for fold in fold_ids
        )
        self._training_sets = dict(
            zip(fold_ids, run_concurrently(self._spark, build_jobs))
        )
        self._counted = {}
        self._locks = {fold: Lock() for fold in fold_ids}

    def _combinations(self, fold: int, bins: int) -> DataFrame:
        """Return the fold's row ``count`` by label and feature indexes, computed once and shared across tree models."""
        data = self._training_sets[fold]
        with self._locks[fold]:
            if (fold, bins) not in self._counted:
                encoded_df = data.profile.encoding(bins).apply(
                    self._dealt.filter(col("fold") == fold)
                )
                counts_df = encoded_df.groupBy(
                    "label", *map(index_name, data.problem.inputs)
                ).count()
                self._counted[fold, bins] = materialize(counts_df)
            return self._counted[fold, bins]

    def _answers(self, fold: int, learner: Learner, model: Model) -> DataFrame:
        """Predict every example in the fold. With ``few_combinations``, tree classifiers score duplicates only once."""
        task = self._training_sets[fold].problem
        if task.few_combinations and task.classify and not isinstance(learner, Linear):
            scored_df = model.predict_encoded(
                self._combinations(fold, learner.bins), ["label", "count"]
            )
            return replicate_rows(scored_df).drop("copy_no")
        return model.predict_encoded(
            model.encoding.apply(self._dealt.filter(col("fold") == fold)), ["label"]
        )

    def models(self, learner: Learner) -> dict:
        """Fit one model per fold, with that fold held out."""
        fit_jobs = (partial(data.fit, learner) for data in self._training_sets.values())
        return dict(zip(self._training_sets, run_concurrently(self._spark, fit_jobs)))

    def compare(
        self, learners: Mapping[Hashable, Learner], metric: Column
    ) -> list[CandidateResult]:
        """Score every candidate on every fold with the aggregate ``metric`` and return the results, best first."""

        def evaluate_fold(
            fold: int, shared_learner: Learner, candidates: Mapping[Hashable, Learner]
        ) -> dict:
            model = self._training_sets[fold].fit(shared_learner)
            scores = {}
            for candidate, learner in candidates.items():
                candidate_model = (
                    model
                    if learner == shared_learner
                    else model.after_rounds(learner.rounds)
                )
                scores[candidate] = (
                    self._answers(fold, learner, candidate_model).agg(metric).first()[0]
                )
            return scores

        jobs = [
            partial(evaluate_fold, fold, *fit)
            for fit in _plan_shared_fits(learners).items()
            for fold in self._training_sets
        ]
        results = run_concurrently(self._spark, jobs)
        return rank_candidates(
            {
                name: [scores[name] for scores in results if name in scores]
                for name in learners
            }
        )


def predict_out_of_fold(
    df: DataFrame, predictors: Mapping[int, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Score each fold with its own prediction function, whose models were trained with that fold held out."""

    def score(fold: int) -> DataFrame:
        # Materialise each fold separately so that only that fold's models are serialised with a task.
        return materialize(predictors[fold](df.filter(col("fold") == fold)))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            df.sparkSession, (partial(score, fold) for fold in predictors)
        ),
    )

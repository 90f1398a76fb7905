"""Test model comparisons and quality gates with the real candidate models and enough data to meet their thresholds."""

import numpy as np
import pytest

from tests.support import r_squared, read_report_part, read_pandas_table, to_pandas
from tillroll.jobs import first_purchase
from tillroll.models.learners import BoostedTrees, Model
from tillroll.sources.tables import load, table_path, write_table

STUMP = BoostedTrees(rounds=1, depth=1, rate=0.5)
CLASSIFIERS = {"logistic_regression", "random_forest", "boosted_trees"}
REGRESSORS = {"lasso", "random_forest", "boosted_trees"}


@pytest.fixture(scope="module")
def history(medium_data):
    return table_path(medium_data, "order_lines")


def get_validated_best_row(leaderboard, n_folds):
    """Validate the leaderboard's mean scores against its fold scores and return the single best row."""
    for row in leaderboard:
        assert len(row.fold_scores) == n_folds
        assert row.mean_score == pytest.approx(np.mean(row.fold_scores))
    (best_row,) = (row for row in leaderboard if row.is_best)
    assert best_row.mean_score == max(row.mean_score for row in leaderboard) < 1
    return best_row


def test_segment_models_share_train_test_split_and_predict_known_labels(
    spark, odd_data, tmp_path
):
    paths = (table_path(odd_data, name) for name in ("order_lines", "segment_labels"))

    predictions = to_pandas(
        first_purchase.predict_segments(spark, *paths, str(tmp_path))
    )

    by_customer = predictions.groupby("customer_id")
    assert (by_customer.size() == 3).all() and (by_customer.split.nunique() == 1).all()
    assert set(predictions.predicted_label) <= set(
        predictions.segment_label[predictions.split == "train"]
    )
    assert (
        read_report_part(tmp_path).n_actual.sum() == (predictions.split == "test").sum()
    )


def test_lifetime_profit_models_are_evaluated_on_holdout_customers(
    spark, odd_data, tmp_path
):
    history_path = table_path(odd_data, "order_lines")

    predictions = to_pandas(
        first_purchase.predict_lifetime_profit(spark, history_path, str(tmp_path))
    )

    assert (
        len(predictions)
        == 3 * read_pandas_table(odd_data, "order_lines").customer_id.nunique()
    )
    assert np.isfinite(predictions.predicted_profit).all()
    holdout_by_model = predictions[predictions.split == "test"].groupby("model_name")
    expected = [
        r_squared(group.lifetime_profit, group.predicted_profit)
        for _, group in holdout_by_model
    ]
    assert read_report_part(tmp_path).r2.tolist() == pytest.approx(expected)


def test_first_purchase_models_beat_baseline_on_holdout_customers(
    spark, large_data, tmp_path
):
    history_path, labels_path = (
        table_path(large_data, name) for name in ("order_lines", "segment_labels")
    )

    segments_df = first_purchase.predict_segments(
        spark, history_path, labels_path, str(tmp_path / "segments")
    )
    first_purchase.predict_lifetime_profit(
        spark, history_path, str(tmp_path / "profit")
    )

    holdout = to_pandas(segments_df).query("split == 'test'")
    accuracy = (
        (holdout.predicted_label == holdout.segment_label)
        .groupby(holdout.model_name)
        .mean()
    )
    assert (
        accuracy.min()
        >= holdout.segment_label.value_counts(normalize=True).max() + 0.03
    )
    assert read_report_part(tmp_path / "profit").r2.max() > 0.03

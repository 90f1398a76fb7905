from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import to_pandas
from tillroll.models.inputs import PredictionTask
from tillroll.models.learners import Linear, fit
from tillroll.models.moments import build_sigma_points


@pytest.fixture(scope="module")
def rows():
    """Return groups of one, two and many rows, with a constant column and a collinear column."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "colour": list("abb" + "cd" * 500),
            "width": rng.uniform(0, 10, 1003),
            "constant": 1.0,
        }
    )
    return pdf.assign(
        twice=2 * pdf.width,
        label=pdf.width + 4 * (pdf.colour == "c") + rng.normal(0, 1, 1003),
    )


def test_sigma_points_preserve_group_counts_means_and_covariances(spark, rows):
    value_cols = ["width", "constant", "twice", "label"]

    sigma_points = to_pandas(
        build_sigma_points(spark.createDataFrame(rows), ["colour"], value_cols)
    )

    for colour, group in rows.groupby("colour"):
        group_points = sigma_points[sigma_points.colour == colour]
        assert group_points.weight.tolist() == [len(group) / 8] * 8
        assert group_points[value_cols].mean().to_numpy() == pytest.approx(
            group[value_cols].mean().to_numpy()
        )
        assert np.cov(group_points[value_cols].T, ddof=0) == pytest.approx(
            np.cov(group[value_cols].T, ddof=0)
        )


def test_lasso_on_sigma_points_matches_fit_on_all_rows(spark, rows):
    train_df = spark.createDataFrame(rows).replace(float(rows.width[5]), None, "width")
    task = PredictionTask(
        ("colour",), ("width", "constant"), classify=False, few_combinations=True
    )

    actual = fit(train_df, task, Linear(lasso=0.01)).predictor
    expected = fit(
        train_df, replace(task, few_combinations=False), Linear(lasso=0.01)
    ).predictor

    assert actual.summary.numInstances == 4 * 6
    assert [actual.intercept, *actual.coefficients] == pytest.approx(
        [expected.intercept, *expected.coefficients]
    )

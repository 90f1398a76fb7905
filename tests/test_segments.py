import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, lit

from tests.support import (
    exact_silhouettes,
    create_df,
    make_order_line,
    run_sql,
    read_pandas_table,
    to_pandas,
)
from tillroll.models import silhouette
from tillroll.models.grid import aggregate_grid_cells
from tillroll.models.kmeans import fit_kmeans
from tillroll.models.silhouette import compute_silhouettes
from tillroll.operators.customers import (
    RFM,
    Z_RFM,
    compute_active_rfm,
    find_undated_lines,
)
from tillroll.plans import customers as queries
from tillroll.sources.tables import table_path

FEATURE_COLUMNS = ["x", "y", "z"]


@pytest.fixture(scope="module")
def history(medium_data):
    return table_path(medium_data, "order_lines")


@pytest.fixture(scope="module")
def blobs():
    """Return three overlapping clusters, a cluster of identical points (a third of the data) and one outlier."""
    rng = np.random.default_rng(1)
    groups = [
        rng.normal(centre, 0.6, (400, 3))
        for centre in ([0, 0, 0], [2, 0, 0], [0, 3, 1])
    ]
    groups += [np.full((600, 3), -2.0), np.full((1, 3), 40.0)]
    return pd.concat(
        pd.DataFrame(group, columns=FEATURE_COLUMNS).assign(label=i)
        for i, group in enumerate(groups)
    )


def z_scores(customers: pd.DataFrame) -> np.ndarray:
    values = customers[list(RFM)].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def distances_to(points: np.ndarray, centroids) -> np.ndarray:
    return np.linalg.norm(points[:, None] - np.array(centroids), axis=2)


def lowest_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across 30 randomly initialized runs of Lloyd's algorithm."""
    inertias = []
    for seed in range(30):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        for _ in range(30):
            labels = distances_to(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)
            ]
        inertias.append((distances_to(points, centroids).min(axis=1) ** 2).sum())
    return min(inertias)


def test_grid_aggregation_reduces_rows_and_preserves_counts_and_means(spark, blobs):
    cells = to_pandas(
        aggregate_grid_cells(
            spark.createDataFrame(blobs), FEATURE_COLUMNS, ["label"], step=1.0
        )
    )

    assert cells.groupby("label").size().max() <= 50
    assert (
        cells.groupby("label").n.sum().tolist()
        == blobs.groupby("label").size().tolist()
    )
    assert np.average(cells[FEATURE_COLUMNS], axis=0, weights=cells.n) == pytest.approx(
        blobs[FEATURE_COLUMNS].mean().to_numpy()
    )


def test_silhouettes_for_many_labels_are_computed_in_broadcast_batches(
    spark, blobs, monkeypatch
):
    monkeypatch.setattr(silhouette, "CELLS_PER_BROADCAST", 500)
    points = blobs.assign(label=blobs.x.rank(method="first").astype(int) // 6)
    exact = pd.Series(
        exact_silhouettes(points[FEATURE_COLUMNS].to_numpy(), points.label.to_numpy())
    ).groupby(points.label.values)

    actual = to_pandas(
        compute_silhouettes(
            spark.createDataFrame(points), FEATURE_COLUMNS, [col("label")]
        )
    ).sort_values("label")

    assert len(actual) > 300 and actual.silhouette.tolist() == pytest.approx(
        exact.mean().tolist(), abs=0.02
    )


def test_grid_is_refined_when_outlier_makes_it_too_coarse(spark):
    # The outlier widens its cluster's grid cells until two dense groups, collinear with the other cluster, share a cell.
    x_values = [*[0.0, 1.0] * 50, 300.0, *np.linspace(-2.5, 3.5, 5)]
    points = pd.DataFrame(
        {"x": x_values, "y": 0.0, "z": 0.0, "label": [0] * 101 + [1] * 5}
    )
    exact = pd.Series(
        exact_silhouettes(points[FEATURE_COLUMNS].to_numpy(), points.label.to_numpy())
    ).groupby(points.label)

    actual = to_pandas(
        compute_silhouettes(
            spark.createDataFrame(points), FEATURE_COLUMNS, [col("label")]
        )
    ).sort_values("label")

    assert actual.silhouette.tolist() == pytest.approx(exact.mean().tolist(), abs=1e-4)


def test_stored_label_silhouettes_match_exact_pairwise_scores(spark, medium_data):
    labelled = to_pandas(queries.customer_rfm(spark, medium_data)).merge(
        read_pandas_table(medium_data, "segment_labels")
    )
    exact = labelled.assign(
        s=exact_silhouettes(
            labelled[list(Z_RFM)].to_numpy(), labelled.segment_label.to_numpy()
        )
    )

    actual = to_pandas(queries.segment_silhouette(spark, medium_data)).sort_values(
        "segment_label"
    )

    assert actual.n_customers.tolist() == exact.groupby("segment_label").size().tolist()
    assert actual.silhouette.tolist() == pytest.approx(
        exact.groupby("segment_label").s.mean().tolist(), abs=0.005
    )


def test_silhouettes_match_exact_pairwise_scores(spark, blobs):
    exact = pd.Series(
        exact_silhouettes(blobs[FEATURE_COLUMNS].to_numpy(), blobs.label.to_numpy())
    )

    actual = to_pandas(
        compute_silhouettes(
            spark.createDataFrame(blobs), FEATURE_COLUMNS, [col("label"), lit(0)]
        )
    )

    multi_cluster, single_cluster = (
        group.sort_values("label") for _, group in actual.groupby("labelling")
    )
    assert multi_cluster.silhouette.tolist() == pytest.approx(
        exact.groupby(blobs.label.values).mean().tolist(), abs=0.005
    )
    assert multi_cluster.overall_silhouette.tolist() == pytest.approx(
        [exact.mean()] * 5, abs=0.005
    )
    assert (
        single_cluster.silhouette.isna().all()
        and single_cluster.overall_silhouette.isna().all()
    )


def test_kmeans_separates_distinct_points_and_groups_duplicates(spark):
    points = spark.createDataFrame([(0.0,), (1e-9,), (5.0,), (5.0,)], "x double")

    models_by_k = fit_kmeans(points, ["x"], [3, 4])

    assert models_by_k[3].sizes == models_by_k[4].sizes == [1, 1, 2]


def test_new_and_updated_customers_are_assigned_to_nearest_saved_centroid_after_export(
    spark, medium_data
):
    before = run_sql("rfm_active_window", medium_data).to_pandas()
    values = before[list(RFM)].astype(float)

    after = to_pandas(queries.assign_saved_segments(spark, medium_data))

    centroids = np.stack(after.groupby("segment_no").centre.first())
    distances = distances_to(
        ((after[list(RFM)] - values.mean()) / values.std(ddof=0)).to_numpy(), centroids
    )
    assert after.segment_no.tolist() == distances.argmin(axis=1).tolist()
    assert after.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    is_existing = after.previous_segment_no.notna()
    assert (
        is_existing.equals(after.customer_id.isin(before.customer_id))
        and not is_existing.all()
    )
    assert (after.segment_no != after.previous_segment_no)[is_existing].any()


def make_tiered_customers(**spend_overrides: float) -> list[dict]:
    """Build order lines for two high-, three medium- and five low-spend customers, with optional overrides."""
    amounts = (
        dict(zip("abcdefghij", [1000.0] * 2 + [500.0] * 3 + [10.0] * 5))
        | spend_overrides
    )
    return [
        make_order_line(customer_id=name, total_sales=amount)
        for name, amount in amounts.items()
        if amount
    ]


def test_active_window_includes_intervening_low_volume_years_and_excludes_outlier_years(
    spark,
):
    order_years = {
        "old": [2020, 2020],
        "quiet": [2021],
        "new": [2022, 2022],
        "stray": [2099],
    }
    rows = [
        make_order_line(customer_id=name, order_date=date(year, 1, 1))
        for name, years in order_years.items()
        for year in years
    ]

    customers = compute_active_rfm(create_df(spark, rows), min_lines=2)

    assert dict(customers.select("customer_id", "recency").collect()) == {
        "old": 732,
        "quiet": 366,
        "new": 1,
    }


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([make_order_line()], "No year"),
        (
            [make_order_line()] * 10 + [make_order_line(order_date=None)],
            "no valid order date",
        ),
    ],
)
def test_unusable_dates_log_error_and_return_no_customers(spark, rows, message, caplog):
    with caplog.at_level(logging.ERROR, "tillroll"):
        assert compute_active_rfm(create_df(spark, rows)).isEmpty()

    assert message in caplog.text


def test_invalid_date_error_identifies_affected_lines(spark, caplog):
    lines = create_df(
        spark,
        [
            make_order_line(order_id="good"),
            make_order_line(order_id="bad", order_date=None),
        ],
    )
    lines = lines.withColumn(
        "order_date", coalesce(col("order_date").cast("string"), lit("2024-02-30"))
    )

    with caplog.at_level(logging.ERROR, "tillroll"):
        assert compute_active_rfm(lines, min_lines=1).isEmpty()

    assert "orders bad ('2024-02-30');" in caplog.text
    assert (
        find_undated_lines(lines).collect()
        == lines.where(col("order_id") == "bad").collect()
    )

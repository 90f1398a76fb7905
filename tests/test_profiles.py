import logging

import numpy as np
import pytest

from tests.support import (
    get_physical_plan,
    read_report_part,
    read_pandas_table,
    to_pandas,
)
from tillroll.plans import profiles, sales
from tillroll.sources.tables import load, write_table


def test_density_curves_match_exact_kde(spark, odd_data):
    lines = read_pandas_table(odd_data, "order_lines")
    lines["profit_margin"] = (lines.total_profit / lines.total_sales).where(
        lines.total_sales > 0, 0.0
    )

    curves = to_pandas(profiles.density_curves(spark, odd_data))

    assert curves.groupby("column_name").size().tolist() == [200] * 5
    for name, curve in curves.sort_values("point_no").groupby("column_name"):
        values = lines[name].dropna().to_numpy(float)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min(), values.max(), 200)
        kernels = np.exp(-((np.subtract.outer(x, values) / bandwidth) ** 2) / 2)
        exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert curve.x.to_numpy() == pytest.approx(x, abs=1e-9)
        assert curve.density.to_numpy() == pytest.approx(exact, abs=0.001 * exact.max())


def test_approximate_quartiles_are_within_rank_error(spark, medium_data):
    lines = read_pandas_table(medium_data, "order_lines")

    summary = profiles.approx_numeric_summary(spark, medium_data).collect()

    assert len(summary) == 9
    for row in summary:
        values = lines[row.column_name].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.upper_fence == pytest.approx(row.p75 + 3 * (row.p75 - row.p25))
        for p, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (
                (values < estimate).mean() - 0.001
                <= p
                <= (values <= estimate).mean() + 0.001
            )


def test_approximate_distinct_counts_are_within_tolerance(spark, odd_data):
    lines = read_pandas_table(odd_data, "order_lines")
    scopes = {("all", "all"): lines} | {
        ("region", region): group for region, group in lines.groupby("region")
    }

    estimates = {
        (row.scope, row.label): row
        for row in profiles.approx_distinct_counts(spark, odd_data).collect()
    }

    assert estimates.keys() == scopes.keys()
    for scope, group in scopes.items():
        exact = group[["order_id", "customer_id", "product_name"]].nunique().tolist()
        assert estimates[scope].n_lines == len(group)
        assert list(estimates[scope][3:]) == pytest.approx(exact, rel=0.05, abs=2)


def test_aggregation_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_physical_plan(sales.price_bounds(spark, small_data))

    assert "PushedFilters: [IsNotNull(sub_category)]" in plan
    assert "ReadSchema: struct<sub_category:string,sales_price:double>" in plan


def test_top_customers_are_written_in_rank_order(spark, small_data, tmp_path):
    ranked_df = sales.top_customers(spark, small_data, str(tmp_path))

    assert read_report_part(tmp_path).customer_id.tolist() == [
        row.customer_id for row in sorted(ranked_df.collect())
    ]

"""Models outperform simple baselines on held-out data and have no target leakage."""

from datetime import datetime

import numpy as np
import pytest

from starwright import learning
from starwright.statements import duckdb_sql
from tests.awkward import generate_edge_case_extracts
from tests.support import assert_rows, query, row_multiset, write_extracts

MODELS = [getattr(learning, name) for name in learning.__all__]
FORECAST_KEY = ["category_key", "forecast_date"]


def collect_predictions(df, keys, column):
    return {tuple(row[:-1]): row[-1] for row in df.select(*keys, column).collect()}


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_predictions(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()


def test_delivery_predictions_beat_median_baseline(spark, medium_dir):
    orders_sql = f"""
        SELECT *, if(actual_hours BETWEEN 1 AND 240, actual_hours, NULL) AS hours, shipped_at < '2025-04-01' AS past
        FROM ({duckdb_sql("shipped_orders")})"""
    [(median,)] = query(
        medium_dir, f"SELECT median(hours) FROM ({orders_sql}) WHERE past"
    )
    result_df = learning.predict_delivery_hours(spark, medium_dir)
    assert_rows(
        result_df.drop("predicted_hours"),
        query(
            medium_dir,
            f"SELECT shipment_order_id, hours FROM ({orders_sql}) WHERE NOT past",
        ),
    )
    mae_exprs = (
        f"avg(abs(actual_hours - {prediction}))"
        for prediction in ("predicted_hours", median)
    )
    model_mae, baseline_mae = result_df.selectExpr(*mae_exprs).first()
    assert model_mae <= 0.75 * float(baseline_mae)


def test_delivery_predictions_have_no_target_leakage(spark, awkward_dir, tmp_path):
    extracts = generate_edge_case_extracts()
    extracts["shipment_orders"] = [
        (
            (key, sale_id, shipped_at, "Cancelado", method, carrier_id, None)
            if shipped_at and shipped_at >= datetime(2025, 4, 1)
            else order
        )
        for order in extracts["shipment_orders"]
        for key, sale_id, shipped_at, _, method, carrier_id, _ in [order]
    ]
    original, altered = (
        collect_predictions(
            learning.predict_delivery_hours(spark, source_dir),
            ["shipment_order_id"],
            "predicted_hours",
        )
        for source_dir in (awkward_dir, write_extracts(tmp_path, **extracts))
    )
    assert original and altered == pytest.approx(original)
    assert all(1 <= hours <= 240 for hours in original.values())


@pytest.mark.parametrize(("past_orders", "hours"), [(0, 72), (1, 30), (2, 30)])
def test_delivery_predictions_handle_little_or_no_history(
    spark, tmp_path, past_orders, hours
):
    history = [
        (key, 1, datetime(2025, 1, 1), "Entregado", None, 1, datetime(2025, 1, 2, 6))
        for key in range(past_orders)
    ]
    source_dir = write_extracts(
        tmp_path,
        shipment_orders=[*history, (9, None, datetime(2025, 4, 1), *[None] * 4)],
    )
    assert learning.predict_delivery_hours(spark, source_dir).collect() == [
        (9, None, pytest.approx(hours))
    ]


def test_product_is_classified_without_using_its_own_label(spark, tmp_path):
    products = [(1, "Mesa", None, "Muebles", None), (2, None, None, " ", None)]
    assert_rows(
        learning.classify_product_category(
            spark, write_extracts(tmp_path / "lone", products=products)
        ),
        [(1, "muebles", None), (2, None, "muebles")],
    )
    mislabelled = [
        (1, "Mesa rara única", "Sin igual", "Ropa", None),
        (2, "Mesa", None, "Muebles", None),
    ]
    shirts = [(key, "Camisa", None, "Ropa", None) for key in (3, 4)]
    toys = [(key, "Balón", None, f"Juguetes {key}", None) for key in range(5, 9)]
    source_dir = write_extracts(tmp_path / "odd", products=mislabelled + shirts + toys)
    result_df = learning.classify_product_category(spark, source_dir)
    assert (1, "ropa", "muebles") in row_multiset(result_df)


@pytest.mark.parametrize("extracts", ["small_dir", "medium_dir"])
def test_customer_segmentation_converges_to_compact_clusters(request, spark, extracts):
    source_dir = request.getfixturevalue(extracts)
    result_df = learning.segment_customers(spark, source_dir)
    rfm_sql = f"""
        SELECT customer_id, DATE '2025-07-01' - last_sale_date, sale_count, spend
        FROM ({duckdb_sql("buying_habits")})"""
    assert_rows(result_df.drop("segment_no"), query(source_dir, rfm_sql))

    data = np.array(result_df.collect(), dtype=float)
    features, segments = np.log1p(data[:, 1:4].clip(0)), data[:, 4].astype(int) - 1
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        )
        >= 0.95
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_identical_customers_share_a_segment(spark, tmp_path):
    sold_at = datetime(2026, 1, 1)
    source_dir = write_extracts(
        tmp_path,
        products=[(1, *[None] * 4)],
        employees=[(1, *[None] * 5)],
        customers=[(key, *[None] * 6) for key in (1, 2)],
        sale_headers=[(key, sold_at, key, 1, None) for key in (1, 2)],
        sale_details=[(key, key, 1, None, None, sold_at) for key in (1, 2)],
    )
    assert_rows(
        learning.segment_customers(spark, source_dir),
        [(1, -184, 1, 0, 1), (2, -184, 1, 0, 1)],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    result_df = learning.forecast_category_demand(spark, medium_dir)
    line_counts_sql = f"""
        SELECT category_key, day::DATE, count(*) FILTER (sale_date = day),
               count(*) FILTER (sale_date BETWEEN '2025-05-25' AND '2025-05-31' AND dayname(sale_date) = dayname(day))
        FROM ({duckdb_sql("sales_facts")}), range(DATE '2025-06-01', DATE '2025-07-01', INTERVAL 1 DAY) june (day)
        GROUP BY 1, 2
        HAVING min(sale_date) < '2025-06-01'"""
    assert_rows(result_df.drop("forecast_lines"), query(medium_dir, line_counts_sql))
    error_exprs = (
        f"sum(abs(actual_lines - {prediction}))"
        for prediction in ("forecast_lines", "naive_lines")
    )
    model_error, baseline_error = result_df.selectExpr(*error_exprs).first()
    assert model_error <= 0.95 * baseline_error


def test_forecast_has_no_target_leakage(spark, awkward_dir, tmp_path):
    extracts = generate_edge_case_extracts()
    extracts["sale_headers"] = [
        sale
        for sale in extracts["sale_headers"]
        if sale[1] and sale[1] < datetime(2025, 6, 1)
    ]
    original, without_june = (
        collect_predictions(
            learning.forecast_category_demand(spark, source_dir),
            FORECAST_KEY,
            "forecast_lines",
        )
        for source_dir in (awkward_dir, write_extracts(tmp_path, **extracts))
    )
    assert original and without_june == pytest.approx(original)
    assert all(0 <= lines < float("inf") for lines in original.values())

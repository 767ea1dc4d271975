"""Tests for the retail dashboard on a few sample orders, and for its approximate counts on full tables."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from concilio.plans.retail import datasets, queries
from concilio.plans.retail.dashboard import Dashboard
from tests.helpers import get_executed_plan, table, collect_sorted_tuples


@pytest.fixture(scope="module")
def dashboard(spark):
    timestamps = [
        datetime(1996, 1, 1, 23),
        datetime(1996, 1, 10),
        datetime(1998, 6, 30, 23),
        None,
    ]
    order_rows = [
        {"o_orderkey": key, "o_orderdate": timestamp}
        for key, timestamp in enumerate(timestamps)
    ]
    lineitem_rows = [
        {"l_orderkey": key, "l_suppkey": key, "l_shipdate": timestamp}
        for key, timestamp in enumerate(timestamps)
    ]
    return Dashboard(
        table(spark, "orders", order_rows, o_custkey=1, o_totalprice=5.0),
        table(
            spark,
            "lineitem",
            lineitem_rows * 2,
            l_extendedprice=100.0,
            l_discount=0.5,
            l_shipmode="AIR",
        ),
        table(spark, "customer", [{"c_custkey": 1, "c_nationkey": 0}]),
        table(spark, "nation", [{"n_nationkey": 0, "n_name": "PERU"}]),
        table(spark, "region", [{"r_regionkey": 0}]),
        nations=["PERU"],
    )


def test_refresh_filters_all_widgets_except_customer_table(spark, dashboard, tmp_path):
    assert collect_sorted_tuples(dashboard.refresh(str(tmp_path))) == [
        ("daily_priority_revenue", None, "1996-01-10", 5.0),
        ("priority_totals", None, None, 5.0),
        ("ship_mode_matrix", None, "AIR", 4.0),
        ("unique_customers", None, None, 1.0),
        ("unique_suppliers", None, None, 2.0),
        ("yearly_nation_revenue", "PERU", "1996", 7.0),
        ("yearly_nation_revenue", "PERU", "1998", 9.0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/customer_value_bands"), "total_revenue"
    ) == [(20.0,)]


def test_date_filter_counts_include_out_of_range_dates(dashboard):
    counts_df = dashboard.date_filter_counts(
        (date(1996, 1, 1), date(1996, 1, 9))
    ).filter("dataset = 'orders'")
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            counts_df, "filter_date", "n_rows", "n_passing"
        )
    ] == [(1, 0), (1, 1), (1, 0), (1, 0)]


def test_totals_between_bands_use_fallback_colour(spark, dashboard):
    totals = [1_500_000.0, 1_500_000.5, 1_500_001.5, 0.0]
    orders_df = table(
        spark,
        "orders",
        [{"o_custkey": key, "o_totalprice": total} for key, total in enumerate(totals)],
    )
    customers_df = table(
        spark, "customer", [{"c_custkey": key} for key in range(4)], c_nationkey=0
    )
    bands_df = datasets.customer_value_bands(
        orders_df, customers_df, dashboard.region, page_size=2
    )
    cells = [("88BFE0", "1,500,000"), ("CACFD3", "1,500,000"), ("FCED9F", "1,500,002")]
    expected = [
        (key, datasets.REVENUE_CELL_TEMPLATE % cell, key // 2 + 1)
        for key, cell in enumerate(cells)
    ]
    assert (
        collect_sorted_tuples(bands_df, "customer_id", "revenue_cell", "page_no")
        == expected
    )


def test_headline_counts_and_returns(spark):
    noon = datetime(1996, 1, 1, 12)
    lineitem_rows = [
        (noon, 1, "R"),
        (noon, 1, "R"),
        (datetime(1996, 1, 1), 1, "r"),
        (None, 7, None),
        (noon, None, "R"),
    ]
    lineitem_df = table(
        spark,
        "lineitem",
        [
            dict(zip(("l_shipdate", "l_suppkey", "l_returnflag"), row))
            for row in lineitem_rows
        ],
    )
    suppliers_df = table(spark, "supplier", [{"s_suppkey": key} for key in (1, 2, 3)])
    assert collect_sorted_tuples(
        datasets.headline_counts(
            suppliers_df, lineitem_df, table(spark, "orders", [{}])
        )
    ) == [(3, 2, 0)]
    expected_daily_counts = [
        (None, 7, 1, 0),
        (noon.date(), None, 1, 1),
        (noon.date(), 1, 3, 2),
    ]
    assert (
        collect_sorted_tuples(datasets.orders_vs_returns(lineitem_df))
        == expected_daily_counts
    )


def test_dashboard_job_raises_when_ship_mode_column_is_missing(spark, data_dir):
    with pytest.raises(AnalysisException, match="l_shipmode"):
        queries.retail_dashboard_refresh(spark, data_dir)


def test_month_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "GreaterThanOrEqual(o_orderdate" in get_executed_plan(
        queries.retail_daily_priority_revenue(spark, data_dir)
    )


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir, duck):
    exact_counts = duck.sql("""
        SELECT metric, span, count(DISTINCT key)
        FROM (SELECT 'customers' AS metric, o_custkey AS key, o_orderdate AS day FROM orders
              UNION ALL SELECT 'suppliers', l_suppkey, l_shipdate FROM lineitem),
             unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS spans(span)
        WHERE key IS NOT NULL AND day IS NOT NULL
        GROUP BY ALL""").fetchall()
    approx_counts = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            queries.retail_unique_counts_approx(spark, data_dir)
        )
    }
    assert approx_counts == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.03, abs=1
    )

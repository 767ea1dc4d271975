"""Dashboard datasets. Date-filtered datasets keep a date column so that widgets can filter and re-aggregate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    format_number,
    format_string,
)

from concilio.operators.ordering import take_top_n

NATIONS = tuple(f"NATION_{number}" for number in range(6, 14))
# Exclusive order date bounds for the priority charts.
PRIORITY_MONTH = (date(1996, 1, 1), date(1996, 1, 31))
# (min total, max total, cell colour) for each customer value band. All other totals use DEFAULT_COLOUR.
REVENUE_BANDS = (
    (0, 1_500_000, "88BFE0"),
    (1_500_001, 3_000_000, "FCED9F"),
    (3_000_001, 5_000_000, "ED9A93"),
)
DEFAULT_COLOUR = "CACFD3"
REVENUE_CELL_TEMPLATE = (
    '<div style="background-color:#%s; text-align:center;"> $%s</div>'
)
PAGE_SIZE = 25


def headline_counts(
    supplier: DataFrame, lineitem: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row of distinct counts: registered suppliers, suppliers with shipments and customers with orders."""
    keys_by_metric = {
        "num_suppliers": supplier.select("s_suppkey"),
        "unique_suppliers": lineitem.select("l_suppkey"),
        "unique_customers": orders.select("o_custkey"),
    }
    counts = [
        df.agg(count_distinct(df.columns[0])).scalar().alias(metric)
        for metric, df in keys_by_metric.items()
    ]
    return supplier.sparkSession.range(1, numPartitions=1).select(*counts)


def order_customers(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "date(o_orderdate) AS order_date", "o_custkey AS customer_key"
    )


def orders_vs_returns(lineitem: DataFrame) -> DataFrame:
    """Count shipped and returned line items by ship date and supplier."""
    return lineitem.groupBy(
        expr("date(l_shipdate) AS ship_date"), expr("l_suppkey AS supplier_key")
    ).agg(
        expr("count(*) AS total_orders"),
        expr("count_if(l_returnflag = 'R') AS return_count"),
    )


def priority_ship_mode(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Count line items by order priority, ``l_shipmode`` and order date."""
    return (
        lineitem.join(orders, expr("l_orderkey = o_orderkey"))
        .selectExpr(
            "o_orderpriority AS priority",
            "l_shipmode AS ship_mode",
            "date(o_orderdate) AS order_date",
        )
        .groupBy("priority", "ship_mode", "order_date")
        .agg(expr("count(*) AS order_count"))
    )


def revenue_by_nation(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    nation: DataFrame,
    nations: Sequence[str] = NATIONS,
) -> DataFrame:
    """Sum discounted revenue by order date and nation, weighted by nation name length and order year."""
    selected_nations = nation.filter(col("n_name").isin(*nations))
    nation_orders = orders.join(
        customer.join(selected_nations, expr("c_nationkey = n_nationkey")),
        expr("o_custkey = c_custkey"),
    ).selectExpr(
        "o_orderkey AS l_orderkey",
        "date(o_orderdate) AS order_date",
        "n_name AS nation",
    )
    weight_sql = "(length(nation) + year(order_date) - 1993) / 100"
    return (
        lineitem.join(nation_orders, "l_orderkey")
        .groupBy("order_date", "nation")
        .agg(expr(f"sum(l_extendedprice * (1 - l_discount)) * {weight_sql} AS revenue"))
    )


def daily_priority_revenue(
    orders: DataFrame, date_bounds: tuple[date, date] = PRIORITY_MONTH
) -> DataFrame:
    """Sum order totals by date and priority within ``date_bounds``, excluding both bounds."""
    lower_bound, upper_bound = date_bounds
    # Filter on the raw timestamp so data skipping can use file statistics; a cast to date may prevent pushdown.
    return (
        orders.filter(f"o_orderdate >= TIMESTAMP_NTZ '{lower_bound}' + INTERVAL 1 DAY")
        .filter(f"o_orderdate < TIMESTAMP_NTZ '{upper_bound}'")
        .groupBy(
            expr("date(o_orderdate) AS order_date"), expr("o_orderpriority AS priority")
        )
        .agg(expr("sum(o_totalprice) AS revenue"))
    )


def customer_value_bands(
    orders: DataFrame,
    customer: DataFrame,
    region: DataFrame,
    limit: int = 400,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first ``limit`` customers by ID with positive revenue, paginated and colour-coded by value band.

    Per the dashboard's definition, only customers whose nation key matches a region key are included.
    """
    totals = (
        orders.groupBy(expr("o_custkey AS customer_id"))
        .agg(expr("sum(try_cast(o_totalprice AS decimal(18, 2))) AS total"))
        .filter("total > 0")
    )
    customers = customer.join(
        region, expr("c_nationkey = r_regionkey"), "left_semi"
    ).selectExpr("c_custkey AS customer_id", "c_mktsegment AS segment")
    when_clauses = " ".join(
        f"WHEN total BETWEEN {low} AND {high} THEN '{colour}'"
        for low, high, colour in REVENUE_BANDS
    )
    return (
        take_top_n(
            totals.join(customers, "customer_id"), ["customer_id"], limit, "position"
        )
        .withColumn("colour", expr(f"CASE {when_clauses} ELSE '{DEFAULT_COLOUR}' END"))
        .withColumn(
            "revenue_cell",
            format_string(REVENUE_CELL_TEMPLATE, "colour", format_number("total", 0)),
        )
        .selectExpr(
            "customer_id",
            "segment",
            "double(total) AS total_revenue",
            "colour",
            "revenue_cell",
            f"int((position - 1) DIV {page_size} + 1) AS page_no",
        )
    )


def unique_counts_approx(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Estimate distinct customers and suppliers per month, per year and overall.

    A single scan builds one HyperLogLog sketch per metric and month, with a standard error under 1%. Yearly
    and overall estimates are computed by merging the monthly sketches.
    """
    activity = orders.selectExpr(
        "'customers' AS metric", "o_custkey AS key", "o_orderdate AS day"
    ).union(lineitem.selectExpr("'suppliers'", "l_suppkey", "l_shipdate"))
    periods_sql = (
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        activity.filter("key IS NOT NULL AND day IS NOT NULL")
        .groupBy("metric", expr("trunc(day, 'month') AS month"))
        .agg(expr("hll_sketch_agg(key, 14) AS sketch"))
        .selectExpr("metric", f"explode({periods_sql}) AS date_span", "sketch")
        .groupBy("metric", "date_span")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"))
    )

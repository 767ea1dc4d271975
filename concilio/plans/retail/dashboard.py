"""Dashboard widgets with a shared date range filter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from concilio.plans.retail import datasets
from concilio.sources.sinks import write_tables

DateRange = tuple[date, date]
DATE_RANGE = (date(1996, 1, 10), date(1998, 6, 30))

# SQL expressions that map each widget to the combined view's (category, bucket, amount) columns.
_WIDGET_CELL_EXPRS = {
    "unique_customers": ("NULL", "NULL", "unique_customers"),
    "unique_suppliers": ("NULL", "NULL", "unique_suppliers"),
    "priority_totals": ("priority", "NULL", "revenue"),
    "daily_priority_revenue": ("priority", "order_date", "revenue"),
    "yearly_nation_revenue": ("nation", "order_year", "revenue"),
    "ship_mode_matrix": ("priority", "ship_mode", "order_count"),
}


def priority_totals(daily_priority_revenue: DataFrame) -> DataFrame:
    return daily_priority_revenue.groupBy("priority").agg(
        expr("sum(revenue) AS revenue")
    )


def yearly_nation_revenue(revenue_by_nation: DataFrame) -> DataFrame:
    by_year = revenue_by_nation.groupBy(
        "nation", expr("year(order_date) AS order_year")
    )
    return by_year.agg(expr("sum(revenue) AS revenue"))


def ship_mode_matrix(priority_ship_mode: DataFrame) -> DataFrame:
    return priority_ship_mode.groupBy("priority", "ship_mode").agg(
        expr("sum(order_count) AS order_count")
    )


@dataclass(frozen=True)
class Dashboard:
    """Builds the dashboard widgets from the source tables. ``lineitem`` must have an ``l_shipmode`` column."""

    orders: DataFrame
    lineitem: DataFrame
    customer: DataFrame
    nation: DataFrame
    region: DataFrame
    nations: Sequence[str] = datasets.NATIONS
    priority_month: DateRange = datasets.PRIORITY_MONTH

    def dated_datasets(self) -> dict[str, tuple[DataFrame, str]]:
        """Return the datasets that the date filter applies to, each with the name of its date column."""
        by_nation = datasets.revenue_by_nation(
            self.customer, self.orders, self.lineitem, self.nation, self.nations
        )
        by_priority = datasets.daily_priority_revenue(self.orders, self.priority_month)
        return {
            "orders": (datasets.order_customers(self.orders), "order_date"),
            "retail_orders_vs_returns": (
                datasets.orders_vs_returns(self.lineitem),
                "ship_date",
            ),
            "retail_priority_ship_mode": (
                datasets.priority_ship_mode(self.orders, self.lineitem),
                "order_date",
            ),
            "retail_revenue_by_nation": (by_nation, "order_date"),
            "retail_daily_priority_revenue": (by_priority, "order_date"),
        }

    def widgets(self, date_range: DateRange = DATE_RANGE) -> dict[str, DataFrame]:
        """Return a DataFrame per widget. Dates are grouping keys, so Spark pushes the filter down to the scans."""
        filtered = {
            name: df.filter(col(date_col).between(*date_range))
            for name, (df, date_col) in self.dated_datasets().items()
        }
        return {
            "unique_customers": filtered["orders"].selectExpr(
                "count(DISTINCT customer_key) AS unique_customers"
            ),
            "unique_suppliers": filtered["retail_orders_vs_returns"].selectExpr(
                "count(DISTINCT supplier_key) AS unique_suppliers"
            ),
            "priority_totals": priority_totals(
                filtered["retail_daily_priority_revenue"]
            ),
            "daily_priority_revenue": filtered["retail_daily_priority_revenue"],
            "yearly_nation_revenue": yearly_nation_revenue(
                filtered["retail_revenue_by_nation"]
            ),
            "ship_mode_matrix": ship_mode_matrix(filtered["retail_priority_ship_mode"]),
            "customer_value_bands": datasets.customer_value_bands(
                self.orders, self.customer, self.region
            ),
        }

    def refresh(self, out_dir: str, date_range: DateRange = DATE_RANGE) -> DataFrame:
        """Write one table per widget and return the union of all counters and charts in long format."""
        return _union_widget_cells(write_tables(self.widgets(date_range), out_dir))

    def date_filter_counts(self, date_range: DateRange = DATE_RANGE) -> DataFrame:
        """Count total and in-range rows per dataset and date, for the date picker."""
        date_dfs = [
            df.selectExpr(f"'{name}' AS dataset", f"{date_col} AS filter_date")
            for name, (df, date_col) in self.dated_datasets().items()
        ]
        in_range_count = count_if(col("filter_date").between(*date_range))
        return (
            reduce(DataFrame.union, date_dfs)
            .groupBy("dataset", "filter_date")
            .agg(expr("count(*) AS n_rows"), in_range_count.alias("n_passing"))
        )


def _union_widget_cells(widgets: Mapping[str, DataFrame]) -> DataFrame:
    widget_dfs = [
        widgets[name].selectExpr(
            f"'{name}' AS widget",
            f"string({category}) AS category",
            f"string({bucket}) AS bucket",
            f"double({amount}) AS amount",
        )
        for name, (category, bucket, amount) in _WIDGET_CELL_EXPRS.items()
    ]
    return reduce(DataFrame.union, widget_dfs)

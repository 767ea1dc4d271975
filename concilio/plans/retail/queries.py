"""Retail queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concilio.operators.ordering import page
from concilio.plans.retail import dashboard, datasets
from concilio.plans.retail.dashboard import DATE_RANGE, Dashboard, DateRange
from concilio.sources.tables import Tables
from concilio.workspace import output_folder


def retail_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    date_range: DateRange = DATE_RANGE,
) -> DataFrame:
    """Write all dashboard widgets for the given date range."""
    tables = Tables(spark, data_dir)
    retail_dashboard = Dashboard(
        tables["orders"],
        tables["lineitem"],
        tables["customer"],
        tables["nation"],
        tables["region"],
    )
    return retail_dashboard.refresh(output_folder(spark, out_dir), date_range)


def retail_headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered suppliers, suppliers with shipments and customers with orders."""
    tables = Tables(spark, data_dir)
    return datasets.headline_counts(
        tables["supplier"], tables["lineitem"], tables["orders"]
    )


def retail_orders_vs_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipped and returned line items by ship date and supplier."""
    return datasets.orders_vs_returns(Tables(spark, data_dir)["lineitem"])


def retail_revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted daily revenue for the dashboard's nations."""
    tables = Tables(spark, data_dir)
    return datasets.revenue_by_nation(
        tables["customer"], tables["orders"], tables["lineitem"], tables["nation"]
    )


def retail_yearly_nation_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted revenue by nation and year."""
    return dashboard.yearly_nation_revenue(retail_revenue_by_nation(spark, data_dir))


def retail_daily_priority_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals by date and priority within ``datasets.PRIORITY_MONTH``."""
    return datasets.daily_priority_revenue(Tables(spark, data_dir)["orders"])


def retail_priority_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals by priority within ``datasets.PRIORITY_MONTH``."""
    return dashboard.priority_totals(retail_daily_priority_revenue(spark, data_dir))


def retail_customer_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with their revenue formatted as a colour-coded HTML cell."""
    tables = Tables(spark, data_dir)
    return datasets.customer_value_bands(
        tables["orders"], tables["customer"], tables["region"]
    )


def retail_customer_page(
    spark: SparkSession, data_dir: str, page_no: int = 1
) -> DataFrame:
    """Return one page of the customer value band table."""
    return page(
        retail_customer_value_bands(spark, data_dir),
        ["customer_id"],
        page_no,
        datasets.PAGE_SIZE,
    )


def retail_unique_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and suppliers per month, per year and overall."""
    tables = Tables(spark, data_dir)
    return datasets.unique_counts_approx(tables["orders"], tables["lineitem"])

"""Contact queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concilio.plans.contacts import loading
from concilio.sources.landing import get_latest_files, deliveries
from concilio.sources.tables import Tables
from concilio.sources.warehouse import Connection
from concilio.workspace import output_folder


def contacts_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create or reset the contacts table, load the landing files into it, and return it."""
    warehouse = Connection("parquet", {"path": output_folder(spark, out_dir)})
    contacts = warehouse.table("contacts")
    rejects = warehouse.table("rejected_contacts")
    contacts.reset(spark, loading.CONTACTS_SCHEMA)
    rejects.reset(spark, loading.REJECTS_SCHEMA)
    loading.append_files(_files(spark, data_dir), contacts, rejects)
    return contacts.read(spark)


def contacts_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that a load into an empty table would reject, with their violations."""
    return loading.violations(loading.validate_files(_files(spark, data_dir)))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_files(
        deliveries(Tables(spark, data_dir)["landing_files"], "contacts")
    )

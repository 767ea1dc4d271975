"""Validate CSV files and append them to the contacts table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from concilio.operators.constraints import Constraints
from concilio.operators.ordering import add_row_number
from concilio.sources.delimited import Field, Layout
from concilio.sources.warehouse import WarehouseTable
from concilio.workspace import checkpoint, run_concurrently

CONTACTS_SCHEMA = "contact_id bigint, name string, email string, created_at timestamp, file_id bigint, line_no int"
REJECTS_SCHEMA = (
    "file_id bigint, line_no int, violation string, name string, email string"
)

CONTACT_LAYOUT = Layout([Field("name"), Field("email")])
CONSTRAINTS = Constraints(
    not_null=["name"], max_length={"name": 100, "email": 255}, unique="email"
)
LOAD_ORDER = ("file_id", "line_no")


def validate_files(files: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return each line of the files with its ``violations``, as if appended to the ``existing`` contacts."""
    lines = checkpoint(
        CONTACT_LAYOUT.lines(files.select("file_id", "file_text")).drop("line")
    ).frame
    # A malformed line has a null name, so it is always rejected and does not count toward email uniqueness.
    return CONSTRAINTS.check(lines, LOAD_ORDER, existing).selectExpr(
        *LOAD_ORDER,
        "IF(malformed, array('malformed'), violations) AS violations",
        "name",
        "email",
    )


def violations(validated: DataFrame) -> DataFrame:
    """Return one row per rejected line and violation."""
    return validated.selectExpr(
        *LOAD_ORDER, "explode(violations) AS violation", "name", "email"
    )


def append_files(
    files: DataFrame, contacts: WarehouseTable, rejects: WarehouseTable
) -> None:
    """Append valid records to ``contacts``, with ids continuing from the current maximum, and the rest to ``rejects``."""
    existing = contacts.read(files.sparkSession)
    validated = validate_files(files, existing)

    def append_valid_records() -> None:
        max_id = existing.selectExpr("coalesce(max(contact_id), 0)").first()[0]
        valid_records = validated.filter("size(violations) = 0").drop("violations")
        with_ids = add_row_number(
            valid_records, LOAD_ORDER, "contact_id", start=max_id + 1
        )
        contacts.append(
            with_ids.selectExpr(
                "contact_id", "name", "email", "now() AS created_at", *LOAD_ORDER
            )
        )

    run_concurrently(
        files.sparkSession,
        append_valid_records,
        lambda: rejects.append(violations(validated)),
    )

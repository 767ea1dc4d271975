"""Full-table tests of the backfill, audit, contact and box-office jobs against sequential reference implementations."""

import csv
import re

import duckdb
import pytest

from concilio.plans.box_office.queries import (
    box_office_daily_run,
    box_office_reprocess,
    box_office_title_link,
)
from concilio.plans.contacts.queries import contacts_load
from concilio.plans.viewing import queries
from concilio.sql import load_statements
from tests.brute_force.text import group_by, indel, title_key, strip_accents
from tests.helpers import assert_same_rows, records

SQL_STATEMENTS = load_statements()
CASE = ("title", "release_year", "title_type")


def get_case_key(row):
    return tuple(row[name] for name in CASE)


def spellings(entry):
    """Return the non-null original and regional titles of a registry row."""
    titles = [
        entry["original_title"],
        *(
            alternate["title"]
            for alternate in entry["alternate_titles"] or ()
            if alternate
        ),
    ]
    return [title for title in titles if title is not None]


def connect_with_table_override(data_dir, table_name, view_sql, *other_tables):
    """Return a DuckDB connection with one table overridden by a query over its source rows, exposed as ``original``."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view("original")
    connection.sql(f"CREATE VIEW {table_name} AS {view_sql}")
    for other_table in other_tables:
        connection.read_parquet(f"{data_dir}/{other_table}.parquet").create_view(
            other_table
        )
    return connection


@pytest.fixture(scope="module")
def regional(duck):
    def normalize_title(title):
        return strip_accents(title or "").lower().strip()

    entries = duck.sql(
        "SELECT title_id, unnest(alternate_titles).title FROM titles"
    ).fetchall()
    entries_by_title = group_by(
        entries, lambda entry: normalize_title(entry[1]) or None
    )
    rows = []
    titles_missing_id = duck.sql(
        "SELECT DISTINCT title FROM viewing WHERE external_id IS NULL AND title IS NOT NULL"
    )
    for (title,) in titles_missing_id.fetchall():
        ids = {title_id for title_id, _ in entries_by_title[normalize_title(title)]}
        unique_id = min(ids) if len(ids) == 1 else None
        rows.append(
            {
                "title": title,
                "folded_title": normalize_title(title),
                "n_ids": len(ids),
                "external_id": unique_id,
            }
        )
    return rows


@pytest.fixture(scope="module")
def found(duck, data_dir, regional):
    """Return a function that maps a row with no ID to its expected ``external_id`` and ``id_source``."""
    second_attempt_sql = "SELECT * REPLACE (attempt - 1 AS attempt) FROM original"
    retry_connection = connect_with_table_override(
        data_dir, "search_results", second_attempt_sql, "viewing"
    )
    ids_by_title = {
        row["title"]: (row["external_id"], "regional")
        for row in regional
        if row["external_id"]
    }
    ids_by_case = {
        get_case_key(row): (row["external_id"], f"{row['provider']}{attempt}")
        for attempt, connection in ((2, retry_connection), (1, duck))
        for row in records(connection.sql(SQL_STATEMENTS["viewing_id_lookup"]))
        if row["external_id"]
    }
    no_match = (None, None)
    return lambda row: dict(
        zip(
            ("external_id", "id_source"),
            ids_by_case.get(get_case_key(row))
            or ids_by_title.get(row["title"], no_match),
        )
    )


@pytest.fixture(scope="module")
def filled_views(duck, found):
    views = records(duck.sql("SELECT DISTINCT * FROM viewing"))
    return [
        view | (found(view) if view["external_id"] is None else {"id_source": "given"})
        for view in views
    ]


def test_regional_title_fallback(spark, data_dir, regional):
    assert_same_rows(queries.regional_title_fallback(spark, data_dir), regional)


def test_viewing_id_backfill(spark, data_dir, duck, found):
    rows_missing_id = records(
        duck.sql(
            f"SELECT DISTINCT season, {', '.join(CASE)} FROM viewing WHERE external_id IS NULL"
        )
    )
    assert_same_rows(
        queries.viewing_id_backfill(spark, data_dir),
        [row | found(row) for row in rows_missing_id],
    )


def test_viewing_ids_filled(spark, data_dir, filled_views):
    expected = [
        {name: view[name] for name in ("view_id", "external_id", "id_source")}
        for view in filled_views
    ]
    assert_same_rows(queries.viewing_ids_filled(spark, data_dir), expected)


def test_viewing_by_catalog_title(spark, data_dir, duck, filled_views):
    catalog = dict(
        duck.sql(SQL_STATEMENTS["catalog_id_mapping"])
        .aggregate("external_id, min(title)")
        .fetchall()
    )
    expected = [
        {
            "external_id": external_id,
            "platform": platform,
            "catalog_title": catalog[external_id],
            "n_views": len(views),
            "n_backfilled": sum(view["id_source"] != "given" for view in views),
            "n_viewers": len({view["viewer_id"] for view in views} - {None}),
            "minutes_viewed": sum(view["minutes_viewed"] or 0 for view in views),
        }
        for (external_id, platform), views in group_by(
            filled_views, lambda view: (view["external_id"], view["platform"])
        ).items()
        if external_id is not None and external_id in catalog
    ]
    assert_same_rows(queries.viewing_by_catalog_title(spark, data_dir), expected)


def test_lookup_id_audit(spark, data_dir, duck, filled_views):
    registry = {row["title_id"]: row for row in records(duck.sql("FROM titles"))}
    id_mappings = {
        (origin, row["title"], row["release_year"], row["external_id"])
        for origin, rows in (
            ("catalog", records(duck.sql(SQL_STATEMENTS["catalog_mapping_refresh"]))),
            ("viewing", filled_views),
        )
        for row in rows
        if row["id_source"] in ("a1", "b1", "a2", "b2")
    }

    def audit_title(title, entry):
        if entry is None:
            return None, None, None, "unknown_id"
        scores = [
            indel(title_key(title), title_key(known_title))
            for known_title in spellings(entry)
            if title is not None
        ]
        status = (
            "unchecked"
            if not scores
            else "confirmed" if max(scores) >= 80 else "other_title"
        )
        return (
            entry["original_title"],
            entry["release_year"],
            max(scores, default=None),
            status,
        )

    audit_df = queries.lookup_id_audit(spark, data_dir)
    expected = [
        (*mapping, *audit_title(mapping[1], registry.get(mapping[3])))
        for mapping in id_mappings
    ]
    assert_same_rows(audit_df, [dict(zip(audit_df.columns, row)) for row in expected])


def test_box_office_title_link(spark, data_dir, duck):
    def normalize_title(title):
        return strip_accents(title.replace(",", "")).lower().strip()

    registry = {row["title_id"]: row for row in records(duck.sql("FROM titles"))}
    final_ids = dict(
        duck.sql(SQL_STATEMENTS["title_remap_resolution"])
        .select("title_id, final_id")
        .fetchall()
    )
    films = (
        row
        for row in registry.values()
        if row["title_type"] in ("movie", "tvMovie", "tvSpecial")
    )
    title_id_pairs = [
        (normalize_title(title), final_ids[film["title_id"]])
        for film in films
        for title in spellings(film)
    ]
    pairs_by_title = group_by(filter(all, title_id_pairs), lambda pair: pair[0])

    def link_title(title, status):
        ids = {final_id for _, final_id in pairs_by_title[normalize_title(title)]}
        unique_id = min(ids) if len(ids) == 1 else None
        alternates = filter(
            None, registry.get(unique_id, {}).get("alternate_titles") or ()
        )
        by_region = group_by(
            (alt for alt in alternates if (alt["title"] or "").strip()),
            lambda alt: alt["region"],
        )
        preferred = next(
            filter(None, map(by_region.get, "AR MX CO CL PE EC UY ES".split())), ()
        )
        return (
            title,
            status,
            len(ids),
            unique_id,
            min((alt["title"] for alt in preferred), default=None),
        )

    links_df = box_office_title_link(spark, data_dir)
    report_statuses = (
        duck.sql(SQL_STATEMENTS["report_file_status"])
        .select("title, status")
        .distinct()
        .fetchall()
    )
    assert_same_rows(
        links_df,
        [dict(zip(links_df.columns, link_title(*row))) for row in report_statuses],
    )


def test_daily_run_matches_ingest_with_fetched_reports_appended(spark, data_dir, duck):
    fetched = duck.sql(SQL_STATEMENTS["fetched_report_files"]).to_arrow_table()
    connection = connect_with_table_override(data_dir, "landing_files", "FROM original")
    connection.register("fetched", fetched)
    connection.sql(
        "CREATE OR REPLACE VIEW landing_files AS FROM original UNION ALL BY NAME FROM fetched"
    )
    weeks_by_title = group_by(
        records(connection.sql(SQL_STATEMENTS["box_office_ingest"])),
        lambda row: row["title"],
    )
    origins = dict.fromkeys(fetched["file_name"].to_pylist(), "fetched")

    result_df = box_office_daily_run(spark, data_dir)
    report_statuses = (
        duck.sql(SQL_STATEMENTS["report_file_status"])
        .select("title, file_name, status")
        .distinct()
        .fetchall()
    )
    expected = [
        dict.fromkeys(result_df.columns)
        | row
        | {
            "origin": (
                "delivered"
                if status == "descargado"
                else origins.get(file_name, "pending")
            )
        }
        for title, file_name, status in report_statuses
        for row in weeks_by_title[title] or [{"title": title, "file_name": file_name}]
    ]
    assert_same_rows(result_df, expected)


def test_contacts_load_matches_row_by_row_inserts(spark, data_dir, duck):
    files = (
        duck.sql(SQL_STATEMENTS["current_landing_files"])
        .filter("folder = 'contacts' AND file_text != ''")
        .order("file_id")
    )
    expected, seen_emails = [], set()
    for file in records(files):
        header, *lines = csv.reader(
            re.split(r"\r?\n", file["file_text"].removeprefix("\N{BYTE ORDER MARK}"))
        )
        for line_no, cells in enumerate(lines, 2):
            values = {name.strip().lower(): cell for name, cell in zip(header, cells)}
            name, email = values.get("name", ""), values.get("email", "")
            if (
                len(cells) == len(header)
                and 0 < len(name) <= 100
                and len(email) <= 255
                and email not in seen_emails
            ):
                seen_emails |= {email} - {""}
                contact = {
                    "name": name,
                    "email": email or None,
                    "file_id": file["file_id"],
                    "line_no": line_no,
                }
                expected.append(contact | {"contact_id": len(expected) + 1})
    assert_same_rows(
        contacts_load(spark, data_dir)
        .filter("created_at IS NOT NULL")
        .drop("created_at"),
        expected,
    )


def test_reprocessing_matches_two_sequential_ingests(spark, data_dir, duck):
    first_run_connection = connect_with_table_override(
        data_dir,
        "landing_files",
        "FROM original WHERE landed_at < TIMESTAMP '2025-12-30'",
    )
    first_run_rows, second_run_rows = (
        records(connection.sql(SQL_STATEMENTS["box_office_ingest"]))
        for connection in (first_run_connection, duck)
    )

    def clean_title(title):
        title = re.sub("[\r\n]", "", title).strip().strip('"')
        article_match = re.fullmatch(
            r"(?i)\s*([^,]*?)\s*,\s*(o|a|os|as|um|uma|uns|umas|à)\s*", title
        )
        return article_match.expand(r"\2, \1") if article_match else title

    changes = records(duck.sql(SQL_STATEMENTS["listing_snapshot_diff"]))
    changed_titles = {
        clean_title(row["title"]) for row in changes if row["change"] != "unchanged"
    }
    unchanged_titles = {row["title"] for row in first_run_rows} - changed_titles
    expected = [
        row | {"run_no": 1}
        for row in first_run_rows
        if row["title"] in unchanged_titles
    ]
    expected += [
        row | {"run_no": 2}
        for row in second_run_rows
        if row["title"] not in unchanged_titles
    ]
    assert_same_rows(box_office_reprocess(spark, data_dir), expected)

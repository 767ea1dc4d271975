"""Test fuzzy title queries and the film matcher on full tables against brute-force search or held-out labels."""

import math

import pytest

from concilio.plans.box_office.queries import report_misnamed_files
from concilio.plans.titles import queries
from concilio.sql import load_statements
from tests.brute_force.text import best, group_by, indel, title_key, strip_accents
from tests.helpers import assert_same_rows, records


@pytest.fixture(scope="module")
def lists(duck):
    return group_by(
        records(duck.sql("FROM title_lists ORDER BY row_id")),
        lambda row: row["list_name"],
    )


def make_title_matcher(rows, company_column):
    """Return a function that looks up a title in one list and returns (matched title, score, company)."""
    rows_by_key = group_by(
        [row for row in rows if row["title"] is not None],
        lambda row: title_key(row["title"]),
    )

    def match_title(title, min_score):
        best_match = (
            None
            if title is None
            else best(title_key(title), rows_by_key, indel, min_score)
        )
        if not best_match or best_match[1] < 80:
            return None, best_match and best_match[1], None
        matched_title = rows_by_key[best_match[0]][-1]["title"]
        return (
            matched_title,
            best_match[1],
            next(
                row[company_column]
                for row in rows_by_key[best_match[0]]
                if row["title"] == matched_title
            ),
        )

    return match_title


def test_attribution(spark, data_dir, lists):
    match_box_office = make_title_matcher(lists["box_office"], "distributor")
    match_survey = make_title_matcher(lists["survey"], "studio")
    actual = queries.title_attribution(spark, data_dir)
    expected = [
        dict(
            zip(
                actual.columns,
                (
                    row["row_id"],
                    row["title"],
                    *match_box_office(row["title"], 0),
                    *match_survey(row["title"], 0),
                ),
            )
        )
        for row in lists["wanted"]
    ]
    assert_same_rows(actual, expected)


def test_best_match(spark, data_dir, lists):
    match_title = make_title_matcher(lists["box_office"], "distributor")
    expected = [
        dict(
            zip(
                ("title", "matched_title", "score", "distributor"),
                (title, *match_title(title, 80)),
            )
        )
        for title in {row["title"] for row in lists["survey"]} - {None}
    ]
    assert_same_rows(queries.title_best_match(spark, data_dir), expected)


def test_misnamed_reports(spark, data_dir, duck):
    def normalize_file_name(file_name):
        return "".join(
            filter(
                str.isalnum, strip_accents(file_name).lower().removesuffix("_2025.csv")
            )
        )

    status_rows = records(
        duck.sql(load_statements()["report_file_status"])
        .select("title, file_name, status")
        .distinct()
    )
    delivered_files = {
        name
        for (name,) in duck.sql(
            "SELECT file_name FROM landing_files WHERE folder = 'weekly'"
        ).fetchall()
    }
    unexpected_files_by_key = group_by(
        sorted(delivered_files - {row["file_name"] for row in status_rows}),
        normalize_file_name,
    )
    expected = [
        {
            "title": row["title"],
            "file_name": row["file_name"],
            "delivered_as": unexpected_files_by_key[best_match[0]][0],
            "score": best_match[1],
        }
        for row in status_rows
        if row["file_name"] not in delivered_files
        and (
            best_match := best(
                normalize_file_name(row["file_name"]),
                unexpected_files_by_key,
                indel,
                90,
            )
        )
    ]
    assert_same_rows(report_misnamed_files(spark, data_dir), expected)


def test_approx_registry_matches_are_valid_with_high_recall(spark, data_dir, duck):
    registry = dict(
        duck.sql(
            "SELECT title_id, original_title FROM titles WHERE original_title IS NOT NULL"
        ).fetchall()
    )
    registry_keys = {title_key(title) for title in registry.values()}
    titles_missing_id = duck.sql(
        "SELECT DISTINCT title FROM viewing WHERE external_id IS NULL AND title IS NOT NULL"
    )
    rows = records(queries.title_registry_match_approx(spark, data_dir))
    assert_same_rows([{"title": row["title"]} for row in rows], titles_missing_id)
    is_best_match = []
    for row in rows:
        if row["title_id"] is not None:
            assert row["original_title"] == registry[row["title_id"]]
            assert (
                row["score"]
                == indel(title_key(row["title"]), title_key(row["original_title"]))
                >= 80
            )
        if best_match := best(
            title_key(row["title"]), registry_keys, indel, row["score"] or 80
        ):
            is_best_match.append(row["score"] == best_match[1])
    assert sum(is_best_match) >= math.floor(0.95 * len(is_best_match))

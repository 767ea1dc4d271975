"""Test the brand jobs' rules, options and outputs on small handwritten feeds."""

import json
import re
from datetime import date
from decimal import Decimal

import pytest

from concilio.plans.brands import (
    feed,
    fixpoint,
    master,
    matching,
    queries,
    review,
    spend,
)
from concilio.plans.resolver.requests import write_requests
from concilio.sources.warehouse import Connection
from tests.brute_force.text import token_set
from tests.helpers import write_tables, get_executed_plan, table, collect_sorted_tuples


def make_master_df(spark, *rows):
    return table(
        spark, "brand_master", [dict(zip(master.NAME_COLUMNS, row)) for row in rows]
    )


def make_feed_df(spark, *brands, **defaults):
    return table(
        spark,
        "ad_brands",
        [{"feed_brand": b} if not isinstance(b, dict) else b for b in brands],
        **defaults,
    )


@pytest.fixture(scope="module")
def known(spark):
    return make_master_df(
        spark,
        ("Norvik Foods SA", "Norvik", "Grupo Halden"),
        ("norvik foods", "Shadowed", "Nobody"),
        ("Bluewidget", None, None),
        ("The Store", "Unreachable", ""),
    )


@pytest.fixture(scope="module")
def lines(spark):
    return make_feed_df(
        spark,
        {"feed_brand": "NÓRVIK foods", "brand_id": float("nan"), "legal_name": ""},
        {"feed_brand": "Norvik Foods", "brand_id": 7.0, "legal_name": "late"},
        "Norvik",
        "Norvik Foods Chile",
        "Bluewidged",
        "Bluewidget",
        {"feed_brand": "Zarzal", "advertiser": "", "feed_advertiser": "Grupo Halden"},
        {"feed_brand": "Yedra", "advertiser": "Halden Grupo Sur"},
        {"feed_brand": "Xilema", "advertiser": " ", "feed_advertiser": "Grupo Halden"},
        {"feed_brand": "Norvik", "advertiser": "N/A"},
        {"feed_brand": None, "raw_brand": " Not set ", "advertiser": "The"},
        "Shadowed",
    )


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("brands"))


@pytest.fixture(scope="module")
def matches(lines, known, out_dir):
    return matching.standardize(lines, known, out_dir)


def test_standardize_covers_all_match_types(matches):
    columns = (
        "brand_key",
        "n",
        "match_scope",
        "label",
        "score",
        "clean_brand",
        "master_advertiser",
    )
    assert collect_sorted_tuples(matches, *columns) == [
        ("", 1, None, "SIN MATCH", 0, "", ""),
        ("BLUEWIDGED", 1, None, "SIN MATCH", 0, "", ""),
        ("BLUEWIDGET", 1, "brand", "EXACTA", 100, None, None),
        ("NORVIK", 1, "brand", "EXACTA", 100, "Norvik", "Grupo Halden"),
        ("NORVIK FOODS", 2, "brand", "EXACTA", 100, "Norvik", "Grupo Halden"),
        # 'NORVIK' wins the tie-break at score 100 but fails the guard; there is no fallback to the next candidate.
        ("NORVIK FOODS CHILE", 1, None, "SIN MATCH", 0, "", ""),
        ("SHADOWED", 1, None, "SIN MATCH", 0, "", ""),
        ("XILEMA", 1, None, "SIN MATCH", 0, "", ""),
        ("YEDRA", 1, "advertiser", "FUZZY", 100, "", "Grupo Halden"),
        ("ZARZAL", 1, "advertiser", "EXACTA", 100, "", "Grupo Halden"),
    ]
    assert collect_sorted_tuples(
        matches.filter("n = 2"), "feed_brand", "brand_id", "legal_name"
    ) == [("NÓRVIK foods", 7.0, "")]


def test_typo_is_flagged_as_new_alias_once_when_guard_is_disabled(
    spark, known, tmp_path
):
    minimal_feed_df = spark.createDataFrame(
        [(1, "Bluewidged")], "row_id bigint, feed_brand string"
    )
    sheet_df = known.toDF("row_id", " MARCA", "Nombre estandar", "Anunciante")
    matches_df = matching.standardize(
        minimal_feed_df, sheet_df, str(tmp_path), guard=False
    )
    assert collect_sorted_tuples(
        matches_df, "score", "new_variant", "legal_name", "brand_id"
    ) == [(90, True, "", None)]
    flagged_df = spark.read.parquet(f"{tmp_path}/flagged_master")
    keys = ["", "BLUEWIDGED", "BLUEWIDGET", "NORVIK FOODS"]
    assert collect_sorted_tuples(flagged_df, "alias_key", "is_new") == [
        (key, key == "BLUEWIDGED") for key in keys
    ]
    rerun_df = master.flag_new_aliases(
        flagged_df.selectExpr("*", "1 AS row_id"), matches_df
    )
    assert collect_sorted_tuples(rerun_df, "alias_key", "is_new") == [
        (key, False) for key in keys
    ]


def test_rejects_master_without_advertiser_column(lines, known):
    with pytest.raises(ValueError, match="advertiser.*clean_brand"):
        matching.match_brands(lines, known.drop("advertiser"))


def test_job_accepts_master_sheet_headers_and_rejects_unknown_headers(
    spark, lines, known, matches, tmp_path
):
    sheet_df = known.toDF("row_id", "MARCA", "Marca Limpio", "Anunciante")
    data_dir = write_tables(tmp_path, ad_brands=lines, brand_master=sheet_df)
    assert collect_sorted_tuples(
        queries.brand_standardize(spark, data_dir)
    ) == collect_sorted_tuples(matches)
    write_tables(tmp_path, brand_master=known.toDF("row_id", "foo", "bar", "baz"))
    with pytest.raises(ValueError, match="foo.*bar.*baz"):
        queries.brand_standardize(spark, data_dir)


def test_flag_new_aliases_supports_custom_alias_column(spark, known):
    columns = [
        "brand_key",
        "feed_advertiser",
        "clean_brand",
        "master_advertiser",
        "new_variant",
    ]
    variants = [
        ("B", "halden sur", "Late", "", True),
        ("A", "Halden Sur", "Norvik", "", True),
        ("C", "", "", "", True),
    ]
    flagged_df = master.flag_new_aliases(
        known, spark.createDataFrame(variants, columns), alias_col="feed_advertiser"
    )
    assert collect_sorted_tuples(flagged_df.filter("is_new")) == [
        ("HALDEN SUR", "Halden Sur", "Norvik", "", True)
    ]


def test_skewed_advertiser_key_is_salted(spark, known, as_if_huge):
    brands = [
        {"feed_brand": f"Q{i}", "advertiser": "Grupo Halden" * (i % 3 == 0)}
        for i in range(60)
    ]
    matches_df = matching.match_brands(make_feed_df(spark, *brands), known)
    assert re.search(
        r"hashpartitioning\(advertiser_key#\d+, _salt", get_executed_plan(matches_df)
    )
    assert matches_df.filter("master_advertiser = 'Grupo Halden'").count() == 20


def test_alias_matching_accepts_any_column_and_sorts_for_review(spark, known, tmp_path):
    names = [
        " Bluewidged ",
        "Bluewidget",
        "Bluewidget Sur",
        "Zarzal",
        "no classified",
        "Not classified",
        "zarzal",
    ]
    sheet_df = spark.createDataFrame(
        list(enumerate(names)), "row_id bigint, `Marca vista` string"
    )
    matches_df = matching.match_and_learn(
        sheet_df, known, str(tmp_path), "Marca vista", learn_mode=None
    )
    expected_order = [
        "Bluewidget",
        "Bluewidget Sur",
        "Bluewidged",
        "Zarzal",
        "Not classified",
    ]
    assert [row.raw_brand for row in matches_df.collect()] == expected_order
    assert spark.read.parquet(f"{tmp_path}/updated_master").count() == 2
    with pytest.raises(ValueError, match="learn mode"):
        master.learn_aliases(master.get_unique_aliases(known), matches_df, ["some"])


def test_expand_master_learns_aliases_transitively(spark, tmp_path, either_size):
    feed_df = make_feed_df(
        spark, "Aro Bel Cid", "Bel Cid", "Bel Cid Dux", "Cid Dux", "Zzz"
    )
    learned_df = fixpoint.expand_master(
        feed_df, make_master_df(spark, ("Aro Bel", "Aro Bel", None)), str(tmp_path)
    )
    first_rounds = [
        (1, "ARO BEL CID", "ARO BEL"),
        (2, "BEL CID", "ARO BEL CID"),
        (3, "BEL CID DUX", "BEL CID"),
    ]
    assert collect_sorted_tuples(learned_df, "round_no", "brand_key", "via_key") == [
        *first_rounds,
        (4, "CID DUX", "BEL CID DUX"),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/grown_master"))[
        -1
    ] == (5, "Cid Dux", "Aro Bel", None)


def test_detects_unmatched_rows_in_manually_edited_tables(spark):
    rows = [("brand", "COINCIDE", "EXACTA"), (None, "", "")]
    rows += [("brand", " nuevo/revisar", ""), ("brand", "", "Sin Match ")]
    assert (
        matching.unmatched(
            spark.createDataFrame(rows, ["match_scope", "decision", "label"])
        ).count()
        == 3
    )


def test_review_pool_includes_unmatched_brands_and_unclassified_lines(lines, matches):
    unmatched_keys = ["BLUEWIDGED", "NORVIK FOODS CHILE", "SHADOWED", "XILEMA"]
    expected = [("not_classified", "NOT SET")] + [
        ("nuevo_revisar", key) for key in unmatched_keys
    ]
    assert (
        collect_sorted_tuples(
            review.build_review_pool(lines, matches), "origin", "cluster_key"
        )
        == expected
    )


def test_cluster_labels_fall_back_from_common_tokens_to_majority_tokens_to_leader(
    spark,
):
    clusters = {
        "RED BOLT": ["RED", "RED NO"],
        "B C D E": ["B C D E F", "B C D E G", "X", "E Y"],
        "NOT SET": [],
    }
    members = [
        (key, f" {key.lower()}'s", 1, leader)
        for leader, keys in clusters.items()
        for key in (leader, *keys)
    ]
    labels_df = review.label_clusters(
        spark.createDataFrame(
            members, ["cluster_key", "raw_brand", "weight", "leader_key"]
        )
    )
    assert collect_sorted_tuples(labels_df, "members", "label", "suggestion") == [
        (1, " Not Set'S", " Not Set'S"),
        (3, "Red", " Red Bolt'S"),
        (5, "B C E", " B C D E'S"),
    ]


def test_empty_inputs_return_empty_results(spark, tmp_path):
    empty_df = make_feed_df(spark)
    matches_df = matching.match_brands(empty_df, make_master_df(spark))
    assert (
        collect_sorted_tuples(
            review.write_review_table(empty_df, matches_df, str(tmp_path))
        )
        == []
    )


def test_placeholder_line_stays_unmatched_even_if_brand_matches(
    lines, matches, either_size
):
    standardized_df = spend.standardize_lines(lines, matches)
    assert standardized_df.count() == lines.count()
    norvik_df = standardized_df.filter("brand_key = 'NORVIK'")
    assert collect_sorted_tuples(norvik_df, "row_id", "decision", "clean_brand") == [
        (3, "COINCIDE", "Norvik"),
        (10, None, None),
    ]


def test_spend_is_converted_at_latest_positive_rate(spark, matches):
    rate_history = [
        ("USDBRL", date(2025, 2, 3), 5.0),
        ("USDBRL", date(2025, 3, 3), 0.0),
        ("USDBRL", date(2025, 4, 7), 4.0),
    ]
    ad_dates = [
        date(2025, 2, 2),
        date(2025, 3, 9),
        date(2025, 4, 7),
        date(2030, 1, 1),
        None,
    ]
    rows = [{"ad_date": ad_date} for ad_date in ad_dates] + [
        {"currency": "USD"},
        {"currency": "USD", "spend": None},
    ]
    feed_df = make_feed_df(
        spark, *rows, feed_brand="Norvik", currency="BRL", spend=Decimal(100)
    )
    totals_df = spend.aggregate_spend_by_advertiser(
        feed_df,
        matches,
        spark.createDataFrame(rate_history, ["pair", "week_date", "rate"]),
    )
    assert collect_sorted_tuples(
        totals_df, "ad_month", "n_lines", "n_unconverted", "spend_usd"
    ) == [
        (None, 3, 2, 100.0),
        (date(2025, 2, 1), 1, 1, 0.0),
        (date(2025, 3, 1), 1, 0, 20.0),
        (date(2025, 4, 1), 1, 0, 25.0),
        (date(2030, 1, 1), 1, 0, 25.0),
    ]


def test_requests_contain_instructions_examples_and_cases_in_order(
    spark, matches, out_dir
):
    write_requests(
        matches, out_dir, batch_size=3, instructions="Name them.", examples="Like so."
    )
    request_parts = [
        text.split("\n\n")
        for _, text in collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/resolver_requests")
        )
    ]
    assert [parts[:2] for parts in request_parts] == [["Name them.", "Like so."]] * 2
    first_batch, second_batch = (json.loads(parts[2]) for parts in request_parts)
    assert [case["id"] for case in first_batch + second_batch] == [0, 1, 2, 3, 4]
    assert first_batch[0] == {
        "id": 0,
        "brand_raw": None,
        "advertiser_raw": None,
        "brand_hint": "",
        "advertiser_hint": "",
    }


def test_rejected_sheets_are_reported_with_headers(spark, tmp_path):
    valid_csv = "Grupo anunciante,Marca limpia, marca\nHalden,Norvik,norvik\nx,y, \n"
    sheets = [("good", valid_csv), ("bad", "MARCA,Notas\na,b")]
    imported_df = master.import_sheets(
        spark.createDataFrame(sheets, ["file_name", "file_text"]), str(tmp_path)
    )
    assert collect_sorted_tuples(imported_df) == [
        ("good", 2, "norvik", "Norvik", "Halden")
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/rejected_sheets")) == [
        ("bad", ["MARCA", "Notas"])
    ]


@pytest.mark.parametrize("as_query", [True, False])
def test_extract_overwrites_target_table(spark, tmp_path, as_query):
    warehouse = Connection("orc", {"path": str(tmp_path)})
    warehouse.table("feed").replace(make_feed_df(spark, {}, {}, {"brand": ""}))
    for _ in range(2):
        pairs_df = feed.extract_advertiser_brands(
            spark, warehouse, "feed", warehouse.table("pairs"), {}, as_query
        )
        assert collect_sorted_tuples(pairs_df) == [(None, None), (None, "")]

"""Tests for the ID mapping and viewing history jobs, using hand-built tables."""

import json
import re
from dataclasses import dataclass
from datetime import date

import pytest

from concilio.plans.catalog import mapping, refresh
from concilio.plans.titles import attribution, registry
from concilio.plans.viewing import backfill, history
from concilio.services.search import RecordedSearch
from concilio.sources.versioned import VersionedTable
from concilio.workspace import checkpoint
from tests.helpers import measure_shuffled_rows, table, collect_sorted_tuples


def make_claims_df(spark, *claims):
    """Build an ``id_claims`` DataFrame from (source, external ID, key) tuples.

    The key is a catalog ID, a product ID or a dict of numeric key columns.
    """

    def to_key_columns(key):
        return (
            key
            if isinstance(key, dict)
            else {"content_id" if isinstance(key, str) else "product_id": key}
        )

    rows = [
        {"source_name": source, "external_id": external_id, **to_key_columns(key)}
        for source, external_id, key in claims
    ]
    return table(spark, "id_claims", rows)


def agreed(external_id, content_id, ref):
    return [
        ("a", external_id, content_id),
        ("b", external_id, ref),
        ("c", external_id, ref),
    ]


def make_mapping_df(spark, *rows):
    base_df = spark.createDataFrame(
        rows, "program_id string, series_id string, title string, external_id string"
    )
    default_exprs = (
        "boolean(NULL) AS is_animated",
        "int(NULL) AS release_year",
        "'movie' AS content_class",
    )
    null_string_exprs = (
        f"string(NULL) AS {name}"
        for name in ("original_language", "country", "main_actor")
    )
    return base_df.selectExpr("*", *default_exprs, *null_string_exprs).select(
        *mapping.MAPPING_COLUMNS
    )


def test_mapping_applies_rules_then_consensus_then_overrides(spark, either_size):
    title_rows = [
        ("tt1", "short", "Sol"),
        ("tt2", "tvMovie", "Sol"),
        ("tt3", "movie", "Sol"),
        ("tt4", "short", "Mar"),
    ]
    title_rows += [
        ("tt6", "tvSeries", "Pilot"),
        ("tt50", "tvMiniSeries", "Pilot"),
        ("tt7", "tvEpisode", "Lost"),
    ]
    titles_df = table(
        spark,
        "titles",
        [
            dict(zip(("title_id", "title_type", "original_title"), row))
            for row in title_rows
        ],
        release_year=2000,
        cast_members=json.dumps([{"nameId": "nm1"}]),
    )
    people_df = table(spark, "people", [{"name_id": "nm1", "full_name": "Ana"}])
    episode = {
        "content_class": "series",
        "season_number": 1,
        "episode_number": 1,
        "series_title": "Show",
    }
    rows = [
        {"program_id": "two ids", "program_title": "Sol", "program_ref": 1},
        {"program_id": "tier 2", "program_title": "Mar"},
        {"program_id": "tier 2, second edition", "program_title": "Mar"},
        {"program_id": "agreed", "program_title": "Lost", "program_ref": 0},
        {"program_id": "disputed", "program_ref": 3},
        episode | {"series_id": "by rule", "program_title": "Pilot"},
        episode | {"series_id": "by season", "season_ref": 4},
        episode | {"series_id": "cleared", "program_title": "Pilot"},
        episode | {"series_id": "no first episode", "episode_number": 2},
    ]
    programs_df = table(
        spark,
        "programs",
        rows * 2,
        content_class="movie",
        release_year=2000,
        main_actor="Ana",
    )
    claims_df = make_claims_df(
        spark,
        *agreed("overruled", "two ids", 1),
        *agreed("tt8", "agreed", 0),
        ("c", "no veto", 0),
        *[("a", "tt9", "disputed"), ("b", "tt9", {"group_number": 3}), ("c", "tt9", 3)],
        *[
            ("a", "tt10", "by season"),
            ("b", "tt10", {"product_number": 4}),
            ("c", "tt10", 4),
        ],
    )
    overrides_csv = "series_id,action,value\ncleared,set_title,First\ncleared,clear_id,\ncleared,set_title,Last\nby rule,keep,x"
    overrides = mapping.read_overrides(
        table(spark, "landing_files", [{"file_text": overrides_csv}])
    )
    mapping_df = mapping.build_id_mapping(
        programs_df,
        mapping.LinkEvidence.gather(titles_df, people_df, claims_df),
        overrides,
    )
    assert collect_sorted_tuples(
        mapping_df, "program_id", "series_id", "title", "external_id"
    ) == [
        (None, "by rule", "Show", "tt50"),
        (None, "by season", "Show", "tt10"),
        (None, "cleared", "Last", None),
        ("agreed", None, "Lost", "tt8"),
        ("disputed", None, None, None),
        ("tier 2", None, "Mar", "tt4"),
        ("tier 2, second edition", None, "Mar", None),
        ("two ids", None, "Sol", "tt2"),
        ("two ids", None, "Sol", "tt3"),
    ]


def test_ids_are_ranked_by_frequency_then_lexically_with_nulls_last(spark):
    ids = [None, "tt2", "tt10", None, "tt2", "tt10", "tt9", "tt9", "tt9", "tt1"]
    ranked_df = refresh.rank_ids_by_frequency(
        make_mapping_df(
            spark, *((None, None, None, external_id) for external_id in ids)
        )
    )
    expected = [
        (1, "tt9", 3),
        (2, "tt10", 2),
        (3, "tt2", 2),
        (4, None, 2),
        (5, "tt1", 1),
    ]
    assert (
        collect_sorted_tuples(ranked_df, "frequency_rank", "external_id", "n")
        == expected
    )


def test_available_seasons_use_exact_match_filters_and_keep_shows_without_genre(spark):
    included_rows = [
        {"external_id": name} for name in ("drama", "drama", "cut", "unknown", None)
    ]
    included_rows += [
        {
            "external_id": "empty",
            "platform": "Kelmora  Video",
            "data_date": date(2024, 12, 31),
        }
    ]
    excluded_rows = [
        {"platform": "Kelmora Video"},
        {"platform": "zorva"},
        {"content_type": "TV Show"},
        {"data_date": None},
    ]
    excluded_rows += [
        {"data_date": date(2020, 12, 31)},
        {"data_date": date(2025, 1, 1)},
    ]
    rows = included_rows + [row | {"external_id": "dropped"} for row in excluded_rows]
    availability_df = table(
        spark,
        "availability",
        rows,
        platform="Zorva",
        content_type="Tv Show",
        data_date=date(2021, 1, 1),
    )
    genres = {"drama": '["Drama", "War"]', "cut": '["Drama", "W', "empty": "[]"}
    titles_df = table(
        spark,
        "titles",
        [{"title_id": title_id, "genres": text} for title_id, text in genres.items()],
    )
    seasons = collect_sorted_tuples(
        registry.get_available_seasons(availability_df, titles_df),
        "external_id",
        "first_genre",
    )
    assert seasons == [
        (None, None),
        ("cut", None),
        ("drama", "Drama"),
        ("empty", None),
        ("unknown", None),
    ]


def test_title_fields_are_parsed_despite_duplicate_json_key(spark):
    titles_df = table(
        spark,
        "titles",
        [{"episode_info": '{"episodeNumber":1,"seasonNumber":2,"x":1,"x":1}'}],
    )
    assert collect_sorted_tuples(
        registry.parse_json_fields(titles_df), "episode_number", "season_number"
    ) == [(1, 2)]


@dataclass(frozen=True)
class FailOnRetryStub(RecordedSearch):
    def first_ids(self, variants, keys, stages, id_rule):
        if stages[-1].attempt == 2:
            raise ConnectionError("stopped")
        return super().first_ids(variants, keys, stages, id_rule)


def test_interrupted_refresh_keeps_previous_mapping_and_resumes(spark, tmp_path):
    def make_search_results_df(*rows):
        columns = ("provider", "attempt", "result_rank", "url")
        records = [
            {"query_text": f"movie, {title}, TITLES", **dict(zip(columns, row))}
            for title, *row in rows
        ]
        return table(spark, "search_results", records)

    published_table, replica_table = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("published", "replica")
    )
    previous_df = published_table.replace(
        make_mapping_df(
            spark, ("p1", None, "Kept", "by hand"), ("p2", None, "Old", None)
        )
    )
    incoming_df = make_mapping_df(
        spark,
        ("p1", None, "Changed", "tt1"),
        ("p3", "s3", "New", None),
        ("p4", None, "Lost", None),
    )

    def run_refresh(search):
        return refresh.refresh_mapping(
            published_table.read(),
            incoming_df,
            search,
            [published_table, replica_table],
            str(tmp_path),
            "today",
        )

    first_results_df = make_search_results_df(
        ("Old", "a", 1, 2, "/tt_too_deep/"), ("Old", "b", 1, 2, "/title/tt2/")
    )
    with pytest.raises(ConnectionError):
        run_refresh(FailOnRetryStub(first_results_df))
    assert collect_sorted_tuples(published_table.read()) == collect_sorted_tuples(
        previous_df
    )

    resumed_results_df = make_search_results_df(
        ("New", "a", 1, 1, "/tt_asked_again"), ("New", "a", 2, 1, "/tt3")
    )
    final_df = run_refresh(RecordedSearch(resumed_results_df))
    assert collect_sorted_tuples(
        final_df, "title", "external_id", "is_new", "id_source"
    ) == [
        ("Kept", "by hand", False, "mapping"),
        ("Lost", None, True, None),
        ("New", "tt3", True, "a2"),
        ("Old", "tt2", False, "b1"),
    ]
    assert (
        collect_sorted_tuples(replica_table.read())
        == collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/id_mapping_parquet"))
        == collect_sorted_tuples(final_df)
    )
    assert spark.read.csv(f"{tmp_path}/id_mapping_csv", header=True).count() == 4
    rerun_df, new_counts = refresh.append_new(published_table.read(), incoming_df)
    assert (rerun_df.count(), new_counts) == (4, {"program_id": 0, "series_id": 0})


def test_append_flags_new_rows_and_writes_new_key_counts(spark, tmp_path):
    published_table = VersionedTable(spark, str(tmp_path / "published"))
    published_table.replace(make_mapping_df(spark, ("p1", None, "Withdrawn", None)))
    incoming_df = make_mapping_df(
        spark,
        ("p2", "s2", "Twice", "tt1"),
        ("p2", "s2", "Twice", "tt2"),
        (None, "s3", "Show", None),
    )
    merged_df = refresh.append_to_table(published_table, incoming_df, str(tmp_path))
    assert collect_sorted_tuples(merged_df, "title", "is_new") == [
        ("Show", True),
        ("Twice", True),
        ("Twice", True),
        ("Withdrawn", False),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/new_content")) == [
        (1, 2)
    ]


def test_id_coverage_handles_empty_mapping(spark):
    empty_df = make_mapping_df(spark).selectExpr("*", "'' AS id_source")
    assert collect_sorted_tuples(refresh.compute_id_coverage(empty_df)) == [
        ("all", 0, 0, 0, 0, 0, 0, None, None)
    ]


def test_id_remaps_resolve_chains_and_flag_dangling_ids_and_cycles(spark):
    remaps = {"a": "b", "b": "c", "c": None, "d": "gone", "e": "e", "f": "e"}
    titles_df = table(
        spark,
        "titles",
        [
            {"title_id": old_id, "remapped_to": new_id}
            for old_id, new_id in remaps.items()
        ],
    )
    assert collect_sorted_tuples(registry.resolve_id_remaps(titles_df)) == [
        ("a", "remapped", "c", 2),
        ("b", "remapped", "c", 1),
        ("c", "current", "c", 0),
        ("d", "dangling", "gone", 1),
        ("e", "cycle", None, None),
        ("f", "cycle", None, None),
    ]


def test_exports_attribution_for_literal_title_list(spark, tmp_path):
    title_distributors = [
        ("ABCDX", None),
        ("The abcdx", "Other"),
        ("ABCDX", "Later"),
        (None, "Nameless"),
        ("Sol", "Luz"),
    ]
    title_lists_df = table(
        spark,
        "title_lists",
        [{"title": t, "distributor": d} for t, d in title_distributors],
        list_name="box_office",
    )
    attribution_df = attribution.export_attribution(
        ["abcde", "Sal", "a sol", None], title_lists_df, str(tmp_path)
    )
    second_list_nulls = (None, None, None)
    assert collect_sorted_tuples(attribution_df) == [
        (1, "abcde", "ABCDX", 80.0, None, *second_list_nulls),
        (2, "Sal", None, 400 / 6, None, *second_list_nulls),
        (3, "a sol", "Sol", 100.0, "Luz", *second_list_nulls),
        (4, None, None, None, None, *second_list_nulls),
    ]
    assert len(list(tmp_path.glob("title_attribution_????-??-??_??-??"))) == 1


def test_search_variants_are_ordered_from_specific_to_broad(spark):
    cases_df = table(
        spark, "viewing", [{"title": " Sol ", "title_type": "miniserie"}]
    ).select(*backfill.CASE)
    site_filter = "site:titles.example/title"
    expected_queries = [
        f'"Sol" {site_filter}',
        f'"Sol" miniserie {site_filter}',
        f'"Sol" miniseries {site_filter}',
        "miniserie, Sol, TITLES",
    ]
    assert collect_sorted_tuples(
        backfill.build_search_variants(cases_df), "variant_no", "query_text"
    ) == list(enumerate(expected_queries, 1))


def test_merge_never_overwrites_existing_ids(spark, tmp_path):
    views = [
        {"view_id": 1, "external_id": ""},
        {"view_id": 2},
        {"view_id": 3, "title": "Sol"},
    ]
    views_df = table(spark, "viewing", views)
    history_table = history.ViewingHistoryTable(spark, str(tmp_path))
    history_table.load(views_df.union(views_df))
    for matched_rows, source in (([{}], "a1"), ([{}, {"title": "Sol"}], "regional")):
        ids_df = table(spark, "viewing", matched_rows, external_id=f"by {source}")
        history_table.merge(
            ids_df.selectExpr(
                *backfill.VIEWED_TITLE_KEY, "external_id", f"'{source}' AS id_source"
            )
        )
    assert history_table.read().columns == [*views_df.columns, "id_source"]
    expected = [(1, "", "given"), (2, "by a1", "a1"), (3, "by regional", "regional")]
    assert (
        collect_sorted_tuples(
            history_table.read(), "view_id", "external_id", "id_source"
        )
        == expected
    )
    missing_id_df = history.enrich_views(
        views_df, table(spark, "titles", [{"title_id": ""}]), only_missing=True
    )
    assert collect_sorted_tuples(
        missing_id_df, "view_id", "title_id", "id_missing"
    ) == [(2, None, True), (3, None, True)]


def build_mapping_from_claims(spark, programs_df, claims_df, override_lines=""):
    evidence = mapping.LinkEvidence.gather(
        table(spark, "titles", []), table(spark, "people", []), claims_df
    )
    files_df = table(
        spark,
        "landing_files",
        [{"file_text": f"series_id,action,value\n{override_lines}"}],
    )
    return mapping.build_id_mapping(
        programs_df, evidence, mapping.read_overrides(files_df)
    )


def test_mapping_is_deduplicated_with_a_single_shuffle(spark):
    movies_df = table(
        spark,
        "programs",
        [{"program_id": f"p{number}"} for number in range(1000)],
        content_class="movie",
    )
    claims_df = make_claims_df(spark, *agreed("tt1", "other", 1))
    actual, shuffled_row_count = measure_shuffled_rows(
        spark,
        lambda: collect_sorted_tuples(
            build_mapping_from_claims(spark, movies_df, claims_df)
        ),
    )
    assert len(actual) == 1000
    assert shuffled_row_count < 1200


def test_series_are_deduplicated_after_overrides(spark, either_size):
    rows = [
        {"series_id": series_id, "series_title": title}
        for series_id in ("cleared", "renamed")
        for title in ("A", "B")
    ]
    programs_df = table(
        spark,
        "programs",
        rows,
        content_class="series",
        season_number=1,
        episode_number=1,
        series_ref=1,
    )
    claims = [
        claim
        for series_id in ("cleared", "renamed")
        for external_id in ("x", "y")
        for claim in agreed(external_id, series_id, 1)
    ]
    mapping_df = build_mapping_from_claims(
        spark,
        programs_df,
        make_claims_df(spark, *claims),
        "cleared,clear_id,\nrenamed,set_title,C",
    )
    expected = [
        ("cleared", "A", None),
        ("cleared", "B", None),
        ("renamed", "C", "x"),
        ("renamed", "C", "y"),
    ]
    assert (
        collect_sorted_tuples(mapping_df, "series_id", "title", "external_id")
        == expected
    )


def test_unmatched_regional_titles_are_not_shuffled(spark, either_size):
    alternate_titles = [*(f"Sol {number}" for number in range(2000)), " SÓL 7"]
    rows = [
        {"title_id": f"tt{n}", "alternate_titles": [{"title": text}]}
        for n, text in enumerate(alternate_titles)
    ]
    titles_df = table(spark, "titles", rows)
    views_df = table(
        spark,
        "viewing",
        [{"title": text} for text in ("sol 7", "Sól 8", "Sól 8", "Mar", "", None)],
    )
    actual, shuffled_row_count = measure_shuffled_rows(
        spark,
        lambda: collect_sorted_tuples(
            registry.match_regional_titles(views_df, titles_df).drop("folded_title")
        ),
    )
    assert actual == [
        ("", 0, None),
        ("Mar", 0, None),
        ("Sól 8", 1, "tt8"),
        ("sol 7", 2, None),
    ]
    assert shuffled_row_count < 200

"""Test the brand and resolver queries on full tables against brute-force reference implementations."""

import math
from functools import cached_property

import pytest

from concilio.cli import discover_jobs
from concilio.plans.brands import queries
from concilio.plans.brands.master import LEARN_MODES, NAME_COLUMNS
from concilio.sql import load_statements
from tests.brute_force import brands, text
from tests.brute_force.brands import select_columns
from tests.brute_force.text import group_by, match_key
from tests.helpers import assert_same_rows, records


class ExpectedResults:
    """Expected rows for each query, exposed as a property named after the query."""

    def __init__(self, duck):
        self.feed = records(duck.sql("FROM ad_brands ORDER BY row_id"))
        self.master = records(duck.sql("FROM brand_master ORDER BY row_id"))
        self.rates = records(
            duck.sql(load_statements()["weekly_rate_history"]).order("week_date DESC")
        )
        self.sheets = records(
            duck.sql(load_statements()["brand_sheet_import"]).order(
                "file_name, line_no"
            )
        )
        answers = records(duck.sql(load_statements()["resolver_case_answers"]))
        self.answers = {
            (row["brand_raw"], row["advertiser_raw"]): row for row in answers
        }

    @cached_property
    def brand_name_keys(self):
        return [
            {
                "feed_brand": name,
                "n": len(lines),
                "match_key": match_key(name),
                "cluster_key": text.cluster_key(name),
            }
            for name, lines in group_by(
                self.feed, lambda line: line["feed_brand"]
            ).items()
        ]

    @cached_property
    def brand_name_hints(self):
        names = {
            line[column]
            for line in self.feed
            for column in ("feed_brand", "feed_advertiser")
        } - {None}
        return [{"raw_name": name, "hint": text.hint(name)} for name in names]

    @cached_property
    def brand_pair_scores(self):
        columns = (
            "key_a",
            "key_b",
            "indel_score",
            "shared_tokens",
            "jaccard",
            "token_set_score",
        )
        pairs = {
            (match_key(line["feed_brand"]), match_key(line["raw_brand"]))
            for line in self.feed
        }
        return [
            dict(
                zip(
                    columns,
                    (
                        *pair,
                        text.indel(*pair),
                        *text.token_overlap(*pair),
                        text.token_set(*pair),
                    ),
                )
            )
            for pair in pairs
        ]

    @cached_property
    def brand_master_index(self):
        return [
            {"kind": kind, "name_key": key, **row}
            for kind, entries in brands.index(self.master).items()
            for key, row in entries.items()
        ]

    @cached_property
    def brand_master_conflicts(self):
        alias_index = brands.index(self.master)["alias"]
        return [
            row
            | {"alias_key": key}
            | {
                f"kept_{column}": alias_index[key][column]
                for column in ("row_id", *NAME_COLUMNS[1:])
            }
            for row in self.master
            if (key := match_key(row["brand_alias"]))
            if any(
                match_key(row[column]) != match_key(alias_index[key][column])
                for column in NAME_COLUMNS
            )
        ]

    @cached_property
    def brand_variant_collapse(self):
        return brands.aggregate_variants(self.feed)

    @cached_property
    def brand_fuzzy_match(self):
        return brands.find_best_matches(self.brand_variant_collapse, self.master)

    @cached_property
    def brand_standardize(self):
        return brands.match_brands(self.brand_variant_collapse, self.master)

    @cached_property
    def stream_brand_matching(self):
        columns = (
            "brand_key",
            "n",
            "match_scope",
            "match_type",
            "score",
            "clean_brand",
            "master_advertiser",
        )
        return [
            select_columns(row, *columns, "decision") for row in self.brand_standardize
        ]

    @cached_property
    def brand_flag_new_aliases(self):
        rows = [
            select_columns(row, *NAME_COLUMNS) | {"is_new": False}
            for row in self.master
        ]
        rows += [
            brands.to_alias_row(row) | {"is_new": True}
            for row in self.brand_standardize
            if row["new_variant"]
        ]
        rows_by_key = group_by(rows, lambda row: match_key(row["brand_alias"]))
        return [rows[0] | {"alias_key": key} for key, rows in rows_by_key.items()]

    @cached_property
    def brand_alias_fixpoint(self):
        return brands.learn_aliases_to_fixpoint(
            self.brand_variant_collapse, self.master
        )

    @cached_property
    def brand_alias_match(self):
        return brands.alias_matches(self.feed, self.master)

    @cached_property
    def brand_learn_aliases(self):
        def sort_key(row):
            return [
                (row[column] is None, row[column] or "")
                for column in reversed(NAME_COLUMNS)
            ]

        existing_aliases = list(brands.index(self.master)["alias"].values())
        candidates = [
            row | {"brand_alias": row["raw_brand"]} for row in self.brand_alias_match
        ]
        return [
            {
                "learn_mode": mode,
                "alias_key": key,
                **select_columns(min(rows, key=sort_key), *NAME_COLUMNS),
            }
            for mode, match_types in LEARN_MODES.items()
            for key, rows in group_by(
                existing_aliases
                + [row for row in candidates if row["match_type"] in match_types],
                lambda row: match_key(row["brand_alias"]),
            ).items()
        ]

    @cached_property
    def unmatched(self):
        rows = [row for row in self.brand_standardize if not row["match_scope"]]
        return sorted(rows, key=lambda row: row["brand_key"])

    @cached_property
    def brand_review_queue(self):
        return [
            select_columns(row, "brand_key", "feed_brand", "feed_advertiser", "n")
            | {"queue_position": position}
            for position, row in enumerate(
                sorted(self.unmatched, key=lambda row: -row["n"])[:50], 1
            )
        ]

    @cached_property
    def brand_review_pool(self):
        return brands.build_clustering_pool(self.feed, self.brand_standardize)

    @cached_property
    def brand_leader_clusters(self):
        return brands.cluster_brands(self.brand_review_pool)

    @cached_property
    def brand_cluster_labels(self):
        return brands.labels(self.brand_leader_clusters)

    @cached_property
    def brand_review_table(self):
        labels_by_leader = {
            row["leader_key"]: select_columns(row, "label", "suggestion")
            for row in self.brand_cluster_labels
        }
        labels_by_key = {
            row["cluster_key"]: labels_by_leader[row["leader_key"]]
            for row in self.brand_leader_clusters
        }
        rows_by_pair = {
            (row["feed_advertiser"], row["feed_brand"]): row
            for row in self.brand_review_pool
        }
        return [
            select_columns(row, "feed_advertiser", "feed_brand")
            | labels_by_key[row["cluster_key"]]
            for row in rows_by_pair.values()
        ]

    @cached_property
    def brand_similar_pairs(self):
        return brands.find_similar_pairs(self.feed)

    @cached_property
    def ad_lines_standardized(self):
        matches = {row["brand_key"]: row for row in self.brand_standardize}

        def standardize_line(line):
            key = match_key(line["feed_brand"])
            match = (
                {}
                if text.has_placeholder(line["feed_brand"], line["advertiser"])
                else matches[key]
            )
            columns = ("decision", "match_scope", "clean_brand", "master_advertiser")
            return {"row_id": line["row_id"], "brand_key": key} | {
                column: match.get(column) or None for column in columns
            }

        return [standardize_line(line) for line in self.feed]

    @cached_property
    def ad_spend_by_advertiser(self):
        def convert_to_usd(line):
            valid_rates = (
                row["rate"]
                for row in self.rates
                if row["pair"] == f"USD{line['currency']}" and row["rate"] > 0
                if line["ad_date"] and row["week_date"] <= line["ad_date"]
            )
            rate = 1 if line["currency"] == "USD" else next(valid_rates, None)
            return (
                None
                if rate is None or line["spend"] is None
                else float(line["spend"]) / rate
            )

        def group_key(line):
            return (
                line["master_advertiser"],
                line["country"],
                line["ad_date"] and line["ad_date"].replace(day=1),
            )

        lines = [
            line | standardized
            for line, standardized in zip(self.feed, self.ad_lines_standardized)
        ]
        columns = (
            "master_advertiser",
            "country",
            "ad_month",
            "n_lines",
            "n_unconverted",
            "spend_usd",
        )
        amounts_by_group = {
            key: [convert_to_usd(line) for line in rows]
            for key, rows in group_by(lines, group_key).items()
        }
        return [
            dict(
                zip(
                    columns,
                    (
                        *key,
                        len(amounts),
                        amounts.count(None),
                        math.fsum(filter(None, amounts)),
                    ),
                )
            )
            for key, amounts in amounts_by_group.items()
        ]

    @cached_property
    def resolver_request_batches(self):
        return [
            {"case_id": case_id, "batch_id": case_id // 10}
            | {
                f"{field}_raw": row[f"feed_{field}"]
                for field in ("brand", "advertiser")
            }
            | {
                f"{field}_hint": text.hint(row[f"feed_{field}"])
                for field in ("brand", "advertiser")
            }
            for case_id, row in enumerate(self.unmatched)
        ]

    def answer_to(self, row):
        return self.answers.get((row["feed_brand"], row["feed_advertiser"]), {})

    @cached_property
    def brand_enrich_unmatched(self):
        def enrich_row(row):
            answer = {} if row["match_scope"] else self.answer_to(row)
            confidence = answer.get("confidence") or 0.0
            has_answer = (
                answer.get("outcome") == "ok" and answer["ai_brand"] is not None
            )
            return {
                **select_columns(
                    row, "brand_key", "feed_brand", "feed_advertiser", "n", "decision"
                ),
                **{
                    column: answer.get(column) or ""
                    for column in ("ai_brand", "ai_advertiser", "reason", "sources")
                },
                "confidence": confidence,
                "method": "ia_web_search" if has_answer else "",
                "needs_review": not row["match_scope"] and confidence < 0.75,
            }

        return [enrich_row(row) for row in self.brand_standardize]

    @cached_property
    def brand_master_refresh(self):
        matches = brands.match_brands(
            self.brand_variant_collapse, self.master + self.sheets
        )
        resolved = [
            dict(
                zip(
                    NAME_COLUMNS,
                    (
                        row["feed_brand"],
                        answer["ai_brand"],
                        answer["ai_advertiser"] or "unknown",
                    ),
                )
            )
            for row in matches
            if not row["match_scope"]
            and ((answer := self.answer_to(row)).get("confidence") or 0) >= 0.75
            if (answer["ai_brand"] or "").strip()
        ]
        candidates_by_origin = {
            "master": self.master,
            "sheet": self.sheets,
            "fuzzy": [
                brands.to_alias_row(row) for row in matches if row["new_variant"]
            ],
            "resolver": [
                row | {"advertiser": None} if row["advertiser"] == "unknown" else row
                for row in resolved
            ],
        }
        entries = [
            select_columns(row, *NAME_COLUMNS) | {"origin": origin}
            for origin, rows in candidates_by_origin.items()
            for row in rows
        ]
        rows_by_key = group_by(entries, lambda row: match_key(row["brand_alias"]))
        return [
            rows[0] | {"alias_key": key} for key, rows in rows_by_key.items() if key
        ]

    @cached_property
    def brand_enrichment_summary(self):
        is_confident = [
            row["confidence"] >= 0.75
            for row in self.brand_enrich_unmatched
            if row["method"]
        ]
        summary = {
            "unmatched": len(self.unmatched),
            "processed": len(is_confident),
            "high_confidence": sum(is_confident),
            "needs_review": sum(
                row["needs_review"] for row in self.brand_enrich_unmatched
            ),
            "high_share": (
                sum(is_confident) / len(is_confident) if is_confident else None
            ),
        }
        return [summary]

    @cached_property
    def brand_resolve_suggestions(self):
        text_columns = (
            "feed_advertiser",
            "feed_brand",
            "suggestion",
            "ai_advertiser",
            "ai_brand",
            "reason",
        )
        rows = [row | self.answer_to(row) for row in self.brand_review_table]
        return [
            {column: row.get(column) or "" for column in text_columns}
            | {"confidence": row.get("confidence") or 0.0}
            for row in rows
        ]


@pytest.fixture(scope="module")
def expected(duck):
    return ExpectedResults(duck)


@pytest.mark.parametrize(
    "job", sorted(discover_jobs().keys() & vars(ExpectedResults).keys())
)
def test_query_matches_brute_force_reference(expected, results, job):
    assert_same_rows(results[job].result(), getattr(expected, job))


def test_enrichment_output_includes_full_match_table(
    spark, data_dir, expected, tmp_path
):
    discover_jobs()["brand_enrich_unmatched"](spark, data_dir, str(tmp_path))
    expected_rows = [
        match | answer
        for match, answer in zip(
            expected.brand_standardize, expected.brand_enrich_unmatched
        )
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/enriched_matches"), expected_rows)


def test_approximate_pairs_have_no_false_positives_and_high_recall(
    spark, data_dir, expected
):
    actual_pairs = [
        tuple(row.values())
        for row in records(queries.brand_similar_pairs_approx(spark, data_dir))
    ]
    expected_pairs = {tuple(row.values()) for row in expected.brand_similar_pairs}
    assert len(actual_pairs) == len(set(actual_pairs))
    assert set(actual_pairs) <= expected_pairs
    assert len(actual_pairs) >= 0.97 * len(expected_pairs)


def test_near_miss_scores_are_within_tolerance_of_best_alias(spark, data_dir, expected):
    alias_index = brands.index(expected.master)["alias"]
    rows = records(queries.brand_near_misses(spark, data_dir))
    unmatched = [
        row
        for row in expected.brand_alias_match
        if row["match_type"] == "none" and row["brand_key"]
    ]
    assert_same_rows(
        [select_columns(row, "brand_key", "n") for row in rows],
        [select_columns(row, "brand_key", "n") for row in unmatched],
    )
    within_tolerance = []
    for row in rows:
        if row["nearest_key"] is not None:
            assert row["nearest_key"] in alias_index
            assert (
                row["near_score"]
                == text.token_set(row["brand_key"], row["nearest_key"])
                < 90
            )
        if best_match := text.best(row["brand_key"], alias_index, text.token_set, 75):
            within_tolerance.append((row["near_score"] or 0) >= best_match[1] - 5)
    assert sum(within_tolerance) >= math.floor(0.9 * len(within_tolerance))

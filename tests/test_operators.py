"""Tests for the generic DataFrame operators, using small tables with nulls, duplicates and skewed keys."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from concilio.operators import aggregates, changes, ordering
from concilio.operators.chains import resolve_chains
from concilio.operators.columns import drop_blank_keys, resolve_columns, with_defaults
from concilio.operators.constraints import Constraints
from concilio.operators.key_filter import KeyBloomFilter
from concilio.operators.lookup import join_lookup
from concilio.sources.delimited import Field
from tests.helpers import get_executed_plan, collect_sorted_tuples


def test_deduplication_keeps_one_whole_row_per_key(spark):
    df = spark.createDataFrame(
        [(2, "k", "x"), (1, "k", None), (3, None, "y")],
        "place int, key string, `a b` string",
    )
    assert collect_sorted_tuples(aggregates.first_per_key(df, ["key"], ["place"])) == [
        (1, "k", None),
        (3, None, "y"),
    ]
    assert collect_sorted_tuples(
        aggregates.last_per_key(df, ["key"], ["place"]), "place"
    ) == [(2,), (3,)]
    assert collect_sorted_tuples(
        aggregates.first_per_key(df, ["key"], aggregates.nulls_last("a b")), "place"
    ) == [(2,), (3,)]


def test_value_counts_and_completeness_profile(spark):
    df = spark.createDataFrame([("",), ("",), (None,), ("x",)], "value string")
    assert collect_sorted_tuples(aggregates.value_counts(df, "value")) == [
        (None, 1),
        ("", 2),
        ("x", 1),
    ]
    assert collect_sorted_tuples(
        aggregates.value_counts(df, "value", keep_null=False)
    ) == [("", 2), ("x", 1)]
    profile_df = aggregates.profile_completeness(df, {"all": "true", "none": "false"})
    assert collect_sorted_tuples(profile_df) == [
        ("all", "value", 4, 3, 0.75),
        ("none", "value", 0, 0, None),
    ]


def test_pivot_leaves_missing_cells_null_and_raises_on_duplicates(spark):
    df = spark.createDataFrame(
        [(1, "A", 0.0), (2, "B", 2.0)], "week int, code string, rate double"
    )
    labels = {"A": "a", "B": "b"}
    assert collect_sorted_tuples(
        aggregates.pivot_wide(df, "week", "code", "rate", labels)
    ) == [(1, 0.0, None), (2, None, 2.0)]
    with pytest.raises(SparkRuntimeException, match="More than one rate for . at ."):
        aggregates.pivot_wide(df.union(df), "week", "code", "rate", labels).collect()


def test_columns_resolve_by_header_name_before_substring(spark):
    sheet_df = spark.createDataFrame(
        [("a", "b", " ")], ["Sub.marca", " MARCA ", "Notas"]
    )
    assert collect_sorted_tuples(
        resolve_columns(
            sheet_df, [Field("alias", headers=["marca"], fragments=["marca"])]
        )
    ) == [("b",)]
    assert collect_sorted_tuples(
        resolve_columns(sheet_df, [Field("alias", fragments=["marca"])])
    ) == [("a",)]
    with pytest.raises(ValueError, match="owner.*Notas"):
        resolve_columns(sheet_df, [Field("owner")])
    assert collect_sorted_tuples(
        with_defaults(sheet_df, {"Notas": lit("x"), "new": lit("")}), "Notas", "new"
    ) == [(" ", "")]
    assert collect_sorted_tuples(drop_blank_keys(sheet_df, "Notas")) == []


def test_row_numbers_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = ordering.add_row_number(
            spark.range(1000).repartition(7), [desc("id")], "place", start=5
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert collect_sorted_tuples(numbered_df) == [
        (number, 1004 - number) for number in range(1000)
    ]
    assert (
        collect_sorted_tuples(ordering.add_row_number(spark.range(0), ["id"], "place"))
        == []
    )


def test_top_n_and_pagination(spark):
    assert collect_sorted_tuples(
        ordering.take_top_n(spark.range(9), [desc("id")], 2, "place")
    ) == [(7, 2), (8, 1)]
    assert collect_sorted_tuples(
        ordering.page(spark.range(9), ["id"], page_no=3, page_size=4)
    ) == [(8,)]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_lookup_salts_skewed_keys_without_changing_results(spark, as_if_huge, how):
    skewed_df = spark.range(90, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (0, "twice"), (None, "null"), (4, "cold")],
        "key bigint, label string",
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how, null_safe=True)
    assert "_salt" in get_executed_plan(joined_df)
    renamed_lookup_df = lookup_df.withColumnRenamed("key", "other")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(renamed_lookup_df, expr("key <=> other"), how).drop("other")
    )


def test_join_lookup_avoids_shuffle_for_small_lookup(spark):
    joined_df = join_lookup(
        spark.range(9), spark.range(3).selectExpr("id", "'x' AS label"), ["id"]
    )
    assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    edges = [(number, number + 1) for number in range(70)] + [
        (100, 100),
        (200, 201),
        (201, 200),
        (199, 200),
    ]
    resolved_df = resolve_chains(spark.createDataFrame(edges, "source int, target int"))
    cyclic_rows = [(source, None, None) for source in (100, 199, 200, 201)]
    assert (
        collect_sorted_tuples(resolved_df)
        == [(number, 70, 70 - number) for number in range(70)] + cyclic_rows
    )


def test_period_change_skips_gaps_and_handles_division_by_zero(spark):
    series_df = spark.createDataFrame(
        [("k", 1, 100.0), ("k", 4, 150.0), ("k", 5, 0.0), ("k", 6, 2.0)],
        ["k", "week", "v"],
    )
    changes_df = changes.with_period_change(
        series_df, ["k"], "week", "v", "relative", "absolute"
    )
    expected = [(1, None, None), (4, 0.5, 50.0), (5, -1.0, -150.0), (6, None, 2.0)]
    assert collect_sorted_tuples(changes_df, "week", "relative", "absolute") == expected


def test_snapshot_diff_distinguishes_missing_rows_from_null_values(spark):
    current_df = spark.createDataFrame(
        [("new", None), ("same", None), ("other", 1)], "key string, n int"
    )
    previous_df = spark.createDataFrame(
        [("gone", None), ("same", None), ("other", None)], "key string, n int"
    )
    actual = dict(
        collect_sorted_tuples(
            changes.diff_snapshots(current_df, previous_df, ["key"], ["n"]),
            "key",
            "change",
        )
    )
    assert actual == {
        "new": "added",
        "gone": "removed",
        "same": "unchanged",
        "other": "changed",
    }


def test_row_with_two_new_keys_is_returned_once(spark, either_size):
    existing_df = spark.createDataFrame([("p1", "s1")], "p string, s string")
    keys = [("p1", "s1"), ("p2", "s2"), ("p3", "s1"), (None, None), (None, "s1")]
    incoming_df = spark.createDataFrame(keys, existing_df.schema)
    new_rows_df, counts = changes.find_rows_with_new_keys(
        incoming_df, existing_df, ["p", "s"]
    )
    assert (collect_sorted_tuples(new_rows_df), counts) == (
        [("p2", "s2"), ("p3", "s1")],
        {"p": 2, "s": 1},
    )


def test_rejected_rows_do_not_reserve_unique_values(spark, either_size):
    values = [
        (None, "a"),
        ("ok", "a"),
        ("too long", "a"),
        ("ok", None),
        ("ok", None),
        ("ok", "old"),
        ("ok", "A"),
    ]
    indexed_rows = [(index, *row) for index, row in enumerate(values)]
    incoming_df = spark.createDataFrame(
        indexed_rows, "place int, name string, code string"
    )
    existing_df = spark.createDataFrame([("old",), (None,)], "code string")
    validated_df = Constraints(["name"], {"name": 2}, unique="code").check(
        incoming_df, ["place"], existing_df
    )
    expected = [
        ["name_null"],
        [],
        ["name_too_long", "code_duplicate"],
        [],
        [],
        ["code_duplicate"],
        [],
    ]
    assert [
        violations
        for _, violations in collect_sorted_tuples(validated_df, "place", "violations")
    ] == expected


@pytest.mark.parametrize(
    "count, most_passed", [(1000, 1200), (0, 10_000)], ids=["sized", "overfull"]
)
def test_bloom_filter_has_no_false_negatives(spark, count, most_passed):
    df = spark.range(10_000).selectExpr("id", "nullif(id, 0) AS key")
    bloom_filter = KeyBloomFilter(
        df.filter("id < 1000").selectExpr("int(key) AS known"), ["known"], count
    )
    passed_ids = [
        row_id
        for row_id, in collect_sorted_tuples(bloom_filter.sift(df, ["key"]), "id")
    ]
    assert passed_ids[:1000] == list(range(1000))
    assert len(passed_ids) <= most_passed

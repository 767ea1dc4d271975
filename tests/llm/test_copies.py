"""Test grouping of exact and near duplicates. All texts are synthetic."""

from concilio.llm.copies import find_duplicate_groups
from tests.helpers import collect_sorted_tuples
from tests.llm.helpers import generate_text


def test_groups_duplicates_per_language_and_ignores_shared_passages(spark, either_size):
    words = generate_text(0).split()
    rows = [
        (
            position,
            "en",
            " ".join([*words[:position], "changed", *words[position + 1 :]]),
        )
        for position in range(40)
    ]
    rows += [
        (50, "de", rows[0][2]),
        (60, "en", "a"),
        (60, "en", "a"),
        (61, "en", "b"),
        (62, "en", ""),
    ]
    rows += [
        (seed, "en", f"{generate_text(1, 60)} {generate_text(seed, 70)}")
        for seed in range(100, 200)
    ]
    groups = find_duplicate_groups(
        spark.createDataFrame(rows, "text_id long, lang string, text string")
    )
    assert dict(collect_sorted_tuples(groups.frame)) == dict.fromkeys(range(40), 0) | {
        60: 60
    }

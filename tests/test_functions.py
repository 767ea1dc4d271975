"""Tests for column expressions, using hand-computed values and edge cases. The malformed strings are synthetic."""

import random
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from concilio.functions import dates, json_text, kernels, names, numbers, text, titles
from tests.brute_force import text as by_hand


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over the ``value`` column maps each dict key to its value."""

    def assert_expression(expression, cases, input_type="string", preprocess=None):
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"place int, value {input_type}"
        )
        if preprocess:
            input_df = input_df.withColumn("value", preprocess("value"))
        results = [
            result
            for _, result in sorted(
                input_df.select("place", expression("value")).collect()
            )
        ]
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_match_key(check):
    cases = {
        "La Tienda Ñandú & Co.": "NANDU AND",
        "Norvik S.A.": "NORVIK S A",
        "Norvik SA de CV": "NORVIK DE CV",
        "Norvik SAde  CV Sur": "NORVIK SUR",
        "SAde SA CV": "SADE CV",
        "Lupo's": "LUPO S",
        "Lupo’s": "LUPOS",
        "\tＺｏｒ ﬁno™ Straße ": "ZOR FINOTM STRAE",
        "co_co Cola": "CO_CO COLA",
        "Norvik Oficial": "NORVIK",
        "The Store": "",
        None: "",
    }
    check(names.match_key, cases)
    check(names.cluster_key, {"Norvik Oficial Store": "NORVIK OFICIAL"})


def test_unicode_handling_matches_python(check):
    rng = random.Random(7)
    alphabet = [
        chr(code)
        for code in (*range(0x20, 0x250), *range(0x300, 0x330), *range(0x1E00, 0x1F00))
    ]
    # Unicode 16 (used by Spark) added an uppercase mapping for this letter that Python's Unicode 15 lacks.
    alphabet.remove("ƛ")
    alphabet += [*"ﬁﬃ™½Ⅻ㎏ＡｚガйЁ한", *" sa co ltd . " * 30]
    samples = ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(1500)]
    check(names.match_key, {sample: by_hand.match_key(sample) for sample in samples})
    check(names.name_hint, {sample: by_hand.hint(sample) for sample in samples})
    check(
        text.fold_text,
        {sample: by_hand.strip_accents(sample).lower().strip() for sample in samples},
    )
    check(text.title_case, {sample: sample.title() for sample in samples})


def test_whitespace_constant_covers_all_unicode_whitespace():
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    }
    assert set(text.WHITE_SPACE) == separators | set("\t\n\v\f\r\x85")


def test_name_hint(check):
    check(
        names.name_hint,
        {
            "Norvik S.A.": "norvik",
            "Ñu S. de R.L.": "nu",
            "øsa Salsa": "sa salsa",
            None: "",
        },
    )


def test_placeholder_detection(check):
    broad_cases = {
        "Not classified": True,
        "Pizza na Pedra": True,
        "N/A": True,
        "SIN_clasificar": True,
    }
    check(
        names.has_placeholder,
        broad_cases | {"Añna": False, "na_": False, "Nativo": False, None: False},
    )
    narrow_cases = {
        "No-classified": True,
        "NOCLASSIFIED!": True,
        "Not classified": False,
    }
    check(
        lambda value: names.has_placeholder(
            value, pattern=names.NARROW_PLACEHOLDER_PATTERN
        ),
        narrow_cases,
    )


def test_blank_sentinel_and_line_break_handling(check):
    check(
        lambda value: text.first_non_blank(value, value),
        {"\xa0 x\n": "x", " \t": "", None: ""},
    )
    check(
        lambda value: text.sentinel_to_null(value, "ERROR"),
        {"ERROR": None, "error": "error", None: None},
    )
    check(text.first_line, {"one\r\ntwo": "one", "\nlate": "", "whole": "whole"})


def test_title_expressions(check):
    check(
        titles.title_key,
        {"The Ocean Road": "oceroad", " An É ": "é", "the ": "", None: None},
    )
    article_cases = {
        "Farol Azul, O": "O, Farol Azul",
        ' "Noite ,\rÀ" ': "À, Noite",
        "Um, Dois, O": "Um, Dois, O",
    }
    check(titles.front_article, article_cases | {"Sol, Mar": "Sol, Mar", "O": "O"})
    check(
        lambda value: titles.report_file_name(value, 2025),
        {"O, Farol: Azul": "O__Farol__Azul_2025.csv"},
    )


@pytest.mark.parametrize(
    "rule, found",
    [
        ("anywhere", ["tt12345678", "tt7654321", None, None]),
        ("after_title", ["tt12345678", None, None, None]),
        ("segment", ["tt123456789", None, "ttx", None]),
    ],
)
def test_extracts_title_id_from_url(check, rule, found):
    urls = [
        "https://x.example/title/tt123456789/",
        "https://x.example/?q=tt7654321",
        "ttx/tt12",
        "/TT1234567",
    ]
    check(lambda value: titles.extract_title_id(value, rule), dict(zip(urls, found)))


def test_json_parsing_is_strict(check):
    null_result_inputs = [
        '["a"] and more',
        '["a"]]',
        '["a"],"b":1',
        '["a", "b',
        "['a']",
        "[]",
        "",
    ]
    cases = {'["a"]': "a", ' [\n"a" ]\n': "a"} | dict.fromkeys(null_result_inputs)
    check(
        lambda value: json_text.json_text(value, "$[0]"),
        cases,
        preprocess=json_text.parse_json,
    )


@pytest.mark.parametrize(
    "getter, found",
    [
        (json_text.json_integer, {"3": 3}),
        (partial(json_text.json_integer, or_text=True), {"3": 3, '"3"': 3}),
        (json_text.json_number, {"3": 3.0, "2.5": 2.5}),
        (
            partial(json_text.json_number, or_text=True),
            {"3": 3.0, '"3"': 3.0, "2.5": 2.5, '"2.5"': 2.5},
        ),
        (json_text.json_string, {'"3"': "3", '"2.5"': "2.5", '"NaN"': "NaN"}),
    ],
)
def test_json_getters_return_null_on_type_mismatch(check, getter, found):
    values = ["3", '"3"', "2.5", '"2.5"', '"NaN"', "true", "null", "[3]"]
    check(getter, dict.fromkeys(values) | found, preprocess=json_text.parse_json)


def test_json_is_true_accepts_only_boolean_true(check):
    check(
        json_text.json_is_true,
        {"true": True, '"true"': False, "1": False, "": False},
        preprocess=json_text.parse_json,
    )


def test_parses_json_embedded_in_text(check):
    cases = {
        "Here:\n[1, 2] done": "[1,2]",
        'So {"a": 1}.': '{"a":1}',
        '{"a": [1]}': '{"a":[1]}',
        'So {"a": [1]}.': "[1]",
        'See [x] {"a": 1}': None,
        '[{"a": 1}, {"a"': '{"a":1}',
        "nothing": None,
    }
    check(json_text.json_text, cases, preprocess=json_text.parse_embedded_json)


def test_number_parsing_and_formatting(check):
    decimal_cases = {
        "1.005": Decimal("1.01"),
        "-.5": Decimal("-0.50"),
        "1,250.00": None,
        "1e3": None,
        "9" * 17: None,
    }
    check(
        lambda value: numbers.parse_plain_number(value, "decimal(18,2)"), decimal_cases
    )
    check(
        lambda value: numbers.parse_plain_number(value, "int"),
        {"+7": 7, "7.5": None, "9" * 10: None, "-": None},
    )
    check(numbers.year_text, {"2009.0": "2009", "abc": "", "NaN": "", None: ""})
    check(numbers.as_percent, {0.000125: 0.012, -1.0: -100.0}, "double")


def test_date_parsing(check):
    cases = {
        "3/7/2025": date(2025, 3, 7),
        "12/31/2025": date(2025, 12, 31),
        "2/30/2025": None,
        "3/7/25": None,
    }
    check(dates.month_day_year, cases | {"2025-03-07": None, "3/7/2025\n": None})
    check(
        dates.from_day_stamp,
        {"20251230": date(2025, 12, 30), "20251330": None, "": None},
    )


def test_local_timestamp_ignores_session_time_zone(spark, check):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        cases = {1735689600: datetime(2024, 12, 31, 21), 10**17: None, None: None}
        check(
            lambda value: dates.to_local_timestamp(
                dates.from_epoch_seconds(value), "America/Argentina/Buenos_Aires"
            ),
            cases,
            "bigint",
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_list_mondays():
    mondays = dates.list_mondays(2025, date(2026, 3, 1))
    assert (len(mondays), mondays[0], mondays[-1]) == (
        52,
        date(2025, 1, 6),
        date(2025, 12, 29),
    )
    assert dates.list_mondays(2025, date(2025, 1, 5)) == []
    assert dates.list_mondays(2024, date(2024, 1, 1)) == [date(2024, 1, 1)]


_TEXT_STRATEGY = st.text("ab é🛒\0", max_size=90)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(_TEXT_STRATEGY, _TEXT_STRATEGY), max_size=8))
def test_lcs_kernels_match_reference_implementation(pairs):
    lefts = [left for left, _ in pairs]
    rights = [right for _, right in pairs]
    assert kernels.pairwise_lcs(lefts, rights).tolist() == [
        by_hand.lcs_length(*pair) for pair in pairs
    ]
    lcs_matrix = [
        lengths.tolist() for lengths in kernels.iter_lcs_lengths(lefts, rights)
    ]
    assert lcs_matrix == [
        [by_hand.lcs_length(left, right) for left in lefts] for right in rights
    ]

"""Synthetic training passages for users without labelled data: fake PII and hard negatives in short contexts."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from concilio.llm.pii.features import (
    COMMON_TOP_LEVEL_DOMAINS,
    CUES,
    NON_PII_CUES,
    iban_remainder,
)
from concilio.llm.pii.spans import (
    CANDIDATE_KINDS,
    KEY_PREFIXES,
    Span,
    extract_digits,
    passes_luhn,
)
from concilio.workspace import checkpoint

SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

# In a template, each placeholder expands to one random character from its charset, and '~' to a random word.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "?": "01",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "|": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Templates that are recognisable as PII without any context.
_STANDALONE_TEMPLATES = {
    "spelled_email": (
        *(
            "~ [at] ~ [dot] ",
            "~.~(at)~(dot)",
            "~## at ~ dot ",
            "~[at]~.",
            "~_~ AT ~ DOT ",
            "~ (at) ~.~.",
            "~ @ ~.",
        ),
        "~@~ dot ",
    ),
    "other_ip": (
        *(
            "2&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
            "2&&&:&&&:&&::&&&&:&",
            "fe80::&&&&:&&&:&&&&:&&&&",
        ),
        *(
            "2&&&:&&&::&",
            "1##[.]%#[.]#[.]1##",
            "%#.1##.%#[.]#",
            "1## dot %# dot # dot %#",
        ),
    ),
    "loose_card": (
        *(
            "4###.####.####.####",
            "5###/####/####/####",
            "4###############",
            "5### #### #### ####",
        ),
        *("5###############", "4??????????????#", "5500.0000.0000.00##"),
    ),
    "local_phone": (
        *(
            "(%##) ###-####",
            "(%##)###-####",
            "%##-###-####",
            "%##.###.####",
            "1-%##-###-####",
            "0# ## ## ## ##",
        ),
        *(
            "0#.##.##.##.##",
            "0%# #### ####",
            "0### ########",
            "(0##) #######",
            "00%# ### ### ###",
        ),
        *("+%# (###) ###-####", "+1 (###) ###-####", "+%# %# ####-####"),
    ),
    "national_id": ("###-##-####",),
    "iban": (
        *(
            "DE## #### #### #### #### ##",
            "FR#########################",
            "ES## #### #### #### #### ####",
        ),
        *("GB## ^^^^ #### #### #### ##", "NL##^^^^##########"),
    ),
    "secret": (
        "~_" + "*" * 36,
        *(
            prefix + ("|" * 16 if prefix.isupper() else "*" * 32)
            for prefix in KEY_PREFIXES
        ),
    ),
}
# Templates that count as PII only when preceded by a cue word.
_CUED_TEMPLATES = {
    "loose_card": ("4############", "37#############"),
    "local_phone": (
        "%#########",
        "%##-####",
        "%## ### ###",
        "%## ## ## ##",
        "0##########",
    ),
    "national_id": ("#########", "### ## ####"),
    "secret": ("&" * 32, "&" * 40, "&" * 64, "*" * 20, "*" * 12, "^~##!", "~~###"),
}
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.20##",
        "0%/1#/19##",
        "20##-0%-2# 1#:3#:0#",
        "19##-20##",
        "19## 19## 20##",
        "1#:2#:3#",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "$%######.##",
        "%#.######",
        "#.#########",
        "%.#.####.###",
        "978-#-###-#####-#",
    ),
    *(
        "## ### # #### ## ###",
        "### ### #### ### ## #### ###",
        "#.## #.## #.## #.##",
        "#### #### ####",
        "^^####-######",
    ),
    *(
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "https://~.org/~/20##/~-~-##",
        "~/~/~_##/~",
        "^^############",
    ),
    *(
        "~ at ~.com",
        "~ at ~.~",
        "~ at %.##",
        "~ at ~.~.org",
        "~: ~~",
        "~ = ~_~(~)",
        '~="~~"',
        "~::~",
        "~: ~##",
    ),
)
_ADJACENT_NUMBER_TEMPLATES = (
    "##",
    "####",
    "#" * 9,
    "#" * 16,
    "4" + "#" * 15,
    "3##.%#.#.1##",
)
_CUE_SUFFIXES = (
    " ",
    ": ",
    " is ",
    " = ",
    "=",
    ' = "',
    ': "',
    " number ",
    " me on ",
    ". ",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` passages labelled with their PII ``spans``. The output is deterministic for a given seed."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [
                _generate_passage(Random(f"{seed}/{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(list(zip(*passages)), schema=schema)

    # Checkpoint the passages so that a downstream task needs one Python worker instead of two.
    return checkpoint(spark.range(count).mapInArrow(generate_batches, SCHEMA)).frame


def _generate_passage(rng: Random) -> tuple[str, list[Span]]:
    kind = rng.choice(CANDIDATE_KINDS)
    cued_templates = _CUED_TEMPLATES.get(kind, ())
    is_pii = rng.random() < 0.45
    has_cue = rng.random() < 0.5
    if is_pii:
        value = _generate_valid_value(
            kind,
            rng.choice(_STANDALONE_TEMPLATES[kind] + cued_templates * has_cue),
            rng,
        )
    elif kind in ("loose_card", "iban") and rng.random() < 0.7:
        value = _generate_invalid_value(
            kind, rng.choice(_STANDALONE_TEMPLATES[kind]), rng
        )
    else:
        value = _fill_template(
            rng.choice(
                cued_templates
                if cued_templates and rng.random() < 0.5
                else _NON_PII_TEMPLATES
            ),
            rng,
        )

    prefix = _fill_template("~ " * rng.randrange(6), rng)
    if rng.random() < 0.15:
        prefix = f"{rng.choice(CUES[kind])} {_fill_template('~~ ~~ ~~. ', rng)}{prefix}"
    if has_cue:
        cue = rng.choice(CUES[kind] if is_pii else NON_PII_CUES)
        prefix += rng.choice((cue, cue.title(), cue.upper())) + rng.choice(
            _CUE_SUFFIXES
        )
    # A number with no space among its last digits can be distinguished from adjacent numbers.
    is_separable = kind in ("loose_card", "local_phone") and " " not in value[-8:]
    neighbour = (
        _generate_invalid_value(
            "loose_card", rng.choice(_ADJACENT_NUMBER_TEMPLATES), rng
        )
        if is_separable
        else "~"
    )
    if not has_cue and rng.random() < 0.5:
        prefix += _fill_template(f"{neighbour} ", rng)
    suffix = (
        '"'
        if prefix.endswith('"')
        else _fill_template(rng.choice(("", ", ~", "\n~", *[f" {neighbour}"] * 2)), rng)
    )
    return (
        prefix + value + suffix,
        [Span(kind, len(prefix), len(prefix) + len(value))] * is_pii,
    )


def _fill_template(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return "".join(
        (
            generate_word()
            if char == "~"
            else rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))
        )
        for char in template
    )


def _generate_invalid_value(kind: str, template: str, rng: Random) -> str:
    value = _generate_valid_value(kind, template, rng)
    return value[:-1] + rng.choice(string.digits.replace(value[-1], ""))


def _generate_valid_value(kind: str, template: str, rng: Random) -> str:
    value = _fill_template(template, rng)
    match kind:
        case "spelled_email":
            return value + rng.choice(COMMON_TOP_LEVEL_DOMAINS)
        case "loose_card":
            return next(
                value[:-1] + digit
                for digit in string.digits
                if passes_luhn(extract_digits(value[:-1] + digit))
            )
        case "iban":
            check_digits = 98 - iban_remainder(
                f"{value[:2]}00{value[4:]}".replace(" ", "")
            )
            return f"{value[:2]}{check_digits:02}{value[4:]}"
    return value

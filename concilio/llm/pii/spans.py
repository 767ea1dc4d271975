"""Pattern matching for PII spans and candidate spans. Every search runs in time linear in the text length."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Matched by strict patterns and always redacted.
BASE_KINDS = ("email", "ip", "card", "phone")
# Matched by loose patterns and redacted only if the model classifies them as PII.
CANDIDATE_KINDS = (
    "spelled_email",
    "other_ip",
    "loose_card",
    "local_phone",
    "national_id",
    "iban",
    "secret",
)
# Access key prefixes used by some public services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk_live_", "xoxb-")
# A text that does not match this RE2 pattern contains no base spans or candidates.
PREFILTER_PATTERN = (
    "|".join(KEY_PREFIXES)
    + r"|(?i:[0-9@=:]|[\[({] ?at ?[\])}]| at [a-z0-9-]+(\.[a-z0-9-]| dot | ?[\[({]))"
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_AT_DOMAIN = re.compile(rf"@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED_DOT = r"\.| dot | ?[\[({] ?(?:dot|\.) ?[\])}] ?"
_SPELLED_AT_DOMAIN = re.compile(
    rf"(?ai)(?: ?[\[({{] ?at ?[\])}}] ?| at | ?@ ?){_DOMAIN_LABEL}(?:(?:{_SPELLED_DOT}){_DOMAIN_LABEL})++"
)
_NUMBER_TOKEN = re.compile(
    r"\+?(?:\((?=[0-9]{1,5}\)))?[0-9]++(?:(?:[./-]|\)[.-]?|-?\()[0-9]++)*+(?:\)(?= [0-9]))?"
)
# A number is a candidate for every kind whose range includes its digit count.
_DIGIT_COUNTS = {
    "loose_card": range(13, 20),
    "local_phone": range(7, 16),
    "national_id": range(9, 10),
}
_MAX_NUMBER_TOKENS = 7
# The first capture group of each pattern is the candidate span.
_LOOSE_PATTERNS = (
    (
        "other_ip",
        re.compile(r"(?<![0-9A-Za-z:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4})"),
    ),
    (
        "other_ip",
        re.compile(
            r"(?<![0-9])([0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.| dot )[0-9]{1,3}){3})"
        ),
    ),
    ("iban", re.compile(r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)")),
    (
        "secret",
        re.compile(r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([\w+/-]{20,}+={0,2})"),
    ),
    ("secret", re.compile(rf"(?a)((?:{'|'.join(KEY_PREFIXES)})[\w-]{{16,}}+)")),
    ("secret", re.compile(r"""[=:] ?["']?([^\s"',;]{6,}+)""")),
)
_LUHN_DOUBLED = str.maketrans(string.digits, "0246813579")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each base kind's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    yield from _find_email_spans(text, _AT_DOMAIN, "email")
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans matched by the loose patterns. Candidates can overlap, and most are false positives."""
    yield from _find_email_spans(text, _SPELLED_AT_DOMAIN, "spelled_email")
    for kind, pattern in _LOOSE_PATTERNS:
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))
    yield from _find_number_spans(text)


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED))) % 10 == 0
    )


def _find_email_spans(
    text: str, domain_pattern: re.Pattern, kind: str
) -> Iterator[Span]:
    """Match the domain first and then scan backwards, since a search for the local part would restart at every letter."""
    min_start = 0
    for match in domain_pattern.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield Span(kind, start, match.end())
        min_start = match.end() if start < match.start() else match.start()


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield candidates from every run of up to ``_MAX_NUMBER_TOKENS`` numbers separated by single spaces."""
    open_runs: list[tuple[int, int]] = []
    previous_end = 0
    for token in _NUMBER_TOKEN.finditer(text):
        if token.start() != previous_end + 1 or text[previous_end] != " ":
            open_runs = []
        n_digits, previous_end = len(extract_digits(token[0])), token.end()
        open_runs = [
            (start, count + n_digits)
            for start, count in (
                *open_runs[1 - _MAX_NUMBER_TOKENS :],
                (token.start(), 0),
            )
        ]
        for start, count in open_runs:
            yield from (
                Span(kind, start, token.end())
                for kind, valid_counts in _DIGIT_COUNTS.items()
                if count in valid_counts
            )


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15

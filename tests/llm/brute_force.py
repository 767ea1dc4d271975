"""Reference implementations of near-duplicate detection (all pairs) and PII detection (strict regexes, unoptimised)."""

import re
import string
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_all_pairs(rows, width=5, percent=75):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        n_common = len(left_set & right_set)
        if (
            n_common
            and 100 * n_common >= percent * (len(left_set) + len(right_set) - n_common)
            and right_id not in components[left_id]
        ):
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return sorted(
        (doc_id, len(shingle_set), min(components[doc_id]))
        for doc_id, shingle_set in shingle_sets
    )


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def luhn_remainder(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
    )


STRICT_PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and not luhn_remainder(value),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
]


def plain_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in STRICT_PII_RULES
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])

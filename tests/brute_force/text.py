"""Pure-Python reference implementations of key normalisation and string similarity scoring."""

import re
import unicodedata
from collections import Counter, defaultdict
from functools import cache

# Stop words, legal forms and placeholders are defined independently of the library so tests catch wrong entries there.
CLUSTER_STOP_WORDS = (
    *"SA SAS SRL LTDA LLC INC CORP CO SADECV".split(),
    "SADE CV",
    *"COMPANY GROUP HOLDING HOLDINGS THE EL LA LOS LAS TIENDA STORE".split(),
)
MATCH_STOP_WORDS = (*CLUSTER_STOP_WORDS, "OFICIAL", "OFFICIAL", "SUCURSAL")
HINT_LEGAL_FORMS_PATTERN = (
    r"s\.?a\.?s?|s\.?r\.?l\.?|ltda|ltd|llc|inc|corp|gmbh|s\.? de r\.?l\.?"
)
NARROW_PLACEHOLDER_PATTERN = r"no[- _]*classified"
BROAD_PLACEHOLDER_PATTERN = r"(no|not)[- _]*classified|unclassified|no[- _]*clasificado|sin[- _]*clasificar|not[- _]*set|undefined|n/?a"


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@cache
def match_key(name, stop_words=MATCH_STOP_WORDS):
    ascii_name = "".join(
        char for char in unicodedata.normalize("NFKD", name or "") if char.isascii()
    )
    words = [
        "AND" if word == "&" else word.upper()
        for word in re.findall(r"\w+|&", ascii_name)
    ]
    key_words = []
    while words:
        if " ".join(words[:2]) in stop_words:
            del words[:2]
        elif (word := words.pop(0)) not in stop_words:
            key_words.append(word)
    return " ".join(key_words)


def cluster_key(name):
    return match_key(name, CLUSTER_STOP_WORDS)


def strip_accents(text):
    return "".join(
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.category(char)[0] != "M"
    )


def hint(name):
    return " ".join(
        re.findall(
            "[a-z0-9]+",
            re.sub(
                rf"\b({HINT_LEGAL_FORMS_PATTERN})\b",
                "",
                strip_accents((name or "").lower()),
            ),
        )
    )


def has_placeholder(*names, pattern=BROAD_PLACEHOLDER_PATTERN):
    return any(re.search(rf"(?i)\b({pattern})\b", name) for name in names if name)


def title_key(title):
    key = title.lower()
    for article in ("the ", "a ", "an "):
        key = "".join(key.split(article))
    return key.strip()


def lcs_length(one, other):
    """Return the length of the longest common subsequence, using standard dynamic programming."""
    prev_row = [0] * (len(other) + 1)
    for char in one:
        row = [0]
        for j, other_char in enumerate(other):
            row.append(
                prev_row[j] + 1 if char == other_char else max(row[-1], prev_row[j + 1])
            )
        prev_row = row
    return prev_row[-1]


@cache
def _char_multiset(text):
    return frozenset(
        (char, occurrence)
        for char, count in Counter(text).items()
        for occurrence in range(count)
    )


def indel(one, other, floor=0):
    """Return the indel similarity (0-100), short-circuiting to 0 if too few characters are shared to reach ``floor``."""
    total_length = len(one) + len(other)
    if not total_length:
        return 100.0
    return (
        200 * lcs_length(one, other) / total_length
        if 200 * len(_char_multiset(one) & _char_multiset(other))
        >= floor * total_length
        else 0.0
    )


@cache
def _words(text):
    """Return the distinct tokens of a text, both as a set and as a sorted, space-separated string."""
    return frozenset(text.split()), " ".join(sorted(set(text.split())))


def token_set(one, other, floor=0):
    (left_tokens, left_sorted), (right_tokens, right_sorted) = _words(one), _words(
        other
    )
    if not left_tokens or not right_tokens:
        return 0.0
    if left_tokens.isdisjoint(right_tokens):
        return indel(left_sorted, right_sorted, floor)
    shared = sorted(left_tokens & right_tokens)
    shared_text, left_text, right_text = (
        " ".join(shared + sorted(diff))
        for diff in ((), left_tokens - right_tokens, right_tokens - left_tokens)
    )
    return max(
        indel(shared_text, left_text, floor),
        indel(shared_text, right_text, floor),
        indel(left_text, right_text, floor),
    )


def token_overlap(one, other):
    """Return the number of shared tokens and the Jaccard index of the two token sets."""
    left_tokens = set(one.split())
    right_tokens = set(other.split())
    return len(left_tokens & right_tokens), len(left_tokens & right_tokens) / max(
        len(left_tokens | right_tokens), 1
    )


def best(name, candidates, scorer, floor):
    """Return the first highest-scoring candidate and its score, or None if no score reaches ``floor``."""
    best_match = None
    for candidate in candidates:
        score = scorer(name, candidate, best_match[1] if best_match else floor)
        if score >= floor and (best_match is None or score > best_match[1]):
            best_match = (candidate, score)
    return best_match

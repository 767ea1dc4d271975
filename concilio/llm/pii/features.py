"""Feature extraction for PII candidates, based on their format and surrounding context."""

from __future__ import annotations

import ipaddress
import re

from concilio.llm.pii.spans import (
    CANDIDATE_KINDS,
    KEY_PREFIXES,
    Span,
    extract_digits,
    passes_luhn,
)

# Context keywords for each kind of PII, in English, German, French and Spanish.
CUES = {
    "spelled_email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write to",
        "kontakt",
        "courriel",
        "correo",
    ),
    "other_ip": (
        "ip",
        "ipv6",
        "address",
        "host",
        "server",
        "client",
        "adresse",
        "dirección",
    ),
    "loose_card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "karte",
        "carte",
        "tarjeta",
    ),
    "local_phone": (
        "phone",
        "telephone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": (
        "ssn",
        "social security",
        "taxpayer",
        "passport",
        "ausweis",
        "passeport",
        "pasaporte",
    ),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "bearer",
        "passwort",
        "passe",
        "contraseña",
    ),
}
# Context keywords indicating that a number or code is not PII.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "ticket",
        "page",
        "version",
        "build",
        "commit",
    ),
    *(
        "checksum",
        "sha",
        "hash",
        "uuid",
        "price",
        "total",
        "population",
        "date",
        "time",
    ),
    *("rechnung", "facture", "pedido"),
)
COMMON_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "io",
    "info",
    "uk",
    "de",
    "fr",
    "es",
    "br",
    "mx",
    "eu",
)
CONTEXT_CHARS = 40


def _compile_keyword_pattern(keywords: tuple[str, ...]) -> re.Pattern:
    return re.compile(rf"(?<![^\W_])(?:{'|'.join(keywords)})(?![^\W\d_])")


_CUE_PATTERNS = {
    kind: _compile_keyword_pattern(keywords) for kind, keywords in CUES.items()
}
_NON_PII_CUE_PATTERN = _compile_keyword_pattern(NON_PII_CUES)
_YEAR = "(?:19|20)[0-9]{2}"
_DATE = re.compile(
    rf"(?a)(?<!\d)(?:{_YEAR}([./-])\d\d?\1|\d\d?([./-])\d\d?\2{_YEAR}|{_YEAR}.{_YEAR})"
)
_NUMBER_BEFORE = re.compile(r"[0-9]\)?[ .,/-]$")
_NUMBER_AFTER = re.compile(r"[ .,:/-]\(?[0-9]")
_ASSIGNMENT = re.compile(r"""[=:] ?["']?$""")


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span. Its length and feature order are fixed."""
    value = text[span.start : span.end]
    left_context = text[max(0, span.start - CONTEXT_CHARS) : span.start].lower()
    right_context = text[span.end : span.end + 3]
    group_lengths = [len(group) for group in re.findall("[0-9A-Za-z]+", value)] or [0]
    digits = extract_digits(value)
    return [
        *(span.kind == kind for kind in CANDIDATE_KINDS),
        _passes_validation(span.kind, value, digits),
        len(value),
        len(set(value)),
        len(digits),
        len(digits) / len(value),
        int(digits[:1] or -1),
        value != value.lower() and value != value.upper(),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(value.count(char) for char in " -./(+[:"),
        " dot " in value.lower(),
        bool(_DATE.search(value)),
        _distance_to_cue(_CUE_PATTERNS[span.kind], left_context),
        _distance_to_cue(_NON_PII_CUE_PATTERN, left_context),
        bool(_ASSIGNMENT.search(left_context[-3:])),
        left_context[-1:].isalnum()
        or left_context[-1:] in ("$", "€", "#", "/", "-", "_"),
        right_context[:1].isalnum() or right_context[:1] in ("%", "/", "-", "_"),
        bool(_NUMBER_BEFORE.search(left_context[-3:])),
        bool(_NUMBER_AFTER.match(right_context)),
    ]


def _distance_to_cue(cue_pattern: re.Pattern, left_context: str) -> int:
    """Return the number of characters between the last cue and the candidate, or ``CONTEXT_CHARS`` if there is no cue."""
    return min(
        (
            len(left_context) - match.end()
            for match in cue_pattern.finditer(left_context)
        ),
        default=CONTEXT_CHARS,
    )


def _passes_validation(kind: str, value: str, digits: str) -> bool:
    """Return whether a value passes the checksum or format check for its kind."""
    match kind:
        case "spelled_email":
            return re.split("[^a-z]", value.lower())[-1] in COMMON_TOP_LEVEL_DOMAINS
        case "other_ip":
            return _is_valid_address(re.sub(r"\[\.\]|\(\.\)| dot ", ".", value))
        case "loose_card":
            return passes_luhn(digits)
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "secret":
            return value.startswith(KEY_PREFIXES)
    return False


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_valid_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True

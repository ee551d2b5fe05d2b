"""Detect identifiers in a single text: known PII formats, and candidate tokens that look like identifiers."""

from collections.abc import Callable

import regex

DISCOVERED_KIND = "identifier"


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


# Pattern and validator for each PII kind. (*SKIP) does not affect the matches: it only prevents a
# failed run from being retried at each of its characters, which would take quadratic time.
PII_FORMATS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PII_KINDS = (*PII_FORMATS, DISCOVERED_KIND)

_DIGIT_OR_AT_PATTERN = regex.compile(r"[0-9@]")
# Matches a code or handle containing a digit or an at sign, or digit groups joined by short separators.
_CANDIDATE_PATTERN = regex.compile(
    r"(?:[A-Za-z_][A-Za-z_.%+-]*+(*SKIP))?[0-9@]"
    r"(?:[A-Za-z0-9_@]++|[.%+-](?=[A-Za-z0-9])|(?<=[0-9])[ ()-]{1,2}(?=[0-9]))*+"
)
_MIN_CANDIDATE_CHARS = 6
_MASK_CHAR = "\0"


def mentions(text: str | None) -> list[tuple[str, int, int]]:
    """Return a (kind, start, end) span for each identifier and candidate.

    Matches of the same kind are leftmost and non-overlapping; a match that fails validation is dropped entirely.
    Candidates have the kind ``DISCOVERED_KIND`` and never overlap an identifier of a known format.
    """
    if not text or not _DIGIT_OR_AT_PATTERN.search(text):
        return []
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    masked = replace_spans(text, spans, lambda kind, length: _MASK_CHAR * length)
    return spans + [
        (DISCOVERED_KIND, *match.span())
        for match in _CANDIDATE_PATTERN.finditer(masked)
        if _is_candidate(match[0])
    ]


def replace_spans(
    text: str, spans: list[tuple[str, int, int]], replacement: Callable[[str, int], str]
) -> str:
    """Replace each span with ``replacement(kind, length)``, skipping any part already covered by earlier spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if end > cursor:
            parts += [text[cursor:start], replacement(kind, end - max(start, cursor))]
            cursor = end
    return "".join([*parts, text[cursor:]])


def _is_candidate(found: str) -> bool:
    return len(found) >= _MIN_CANDIDATE_CHARS and (
        "@" in found or sum(map(str.isdigit, found)) >= 2
    )

"""Parsers that expand a single anchor into a candidate PII span and validate it.

Each parser takes the text, the anchor's start and end, and ``floor``, the first offset not yet
consumed for its kind of PII. It never backtracks past ``floor``, so scanning takes linear time.
"""

import ipaddress
import re
import string
from typing import NamedTuple

CARD_DIGITS = range(12, 20)
PHONE_DIGITS = range(9, 16)
EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
# Street suffixes, and the maximum number of words in the name before the suffix.
STREET_TYPES = frozenset(
    "street st avenue ave road rd lane ln drive dr boulevard blvd way court ct place pl".split()
)
STREET_NAME_WORDS = 4

# Patterns the parsers use to advance through the text. Each can match the empty string.
DIGITS = re.compile(r"[0-9]*")
GROUPED_DIGITS = re.compile(r"(?:[0-9](?:[ -]?[0-9])*+)?")
DOMAIN = re.compile(r"(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
DIALLED = re.compile(r"(?:[ ().0-9-]*[0-9])?")
URL_AUTHORITY = re.compile(r"[^\s/?#<>\"']*")
HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*")
CAPITALS_AND_DIGITS = re.compile(r"[A-Z0-9]*")
IBAN_GROUPS = re.compile(r"(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})?")
NEXT_WORD = re.compile(r"(?: \w+)?")
SECRET_VALUE = re.compile(r"[^\s\"',;&]*")
ASSIGNMENT = re.compile(r"(?:[\"']? {0,3}(?:= {0,3}[\"']?|: {0,3}[\"']?))?")
LABEL_END = re.compile(r"(?i)(?:[ _](?:number|address|no\b\.?|id\b))?[ :=#.\[\"']{0,4}")

GROUP_END = re.compile(r"[0-9](?= )")
DIGIT_GROUP_SEPARATOR = re.compile(r"(?<=[0-9])[ -][0-9]")


class Candidate(NamedTuple):
    """The span a parser consumed and whether it passed PII validation."""

    start: int
    end: int
    is_valid: bool


def email(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an email address around an at-sign: a local part and a domain with at least two labels."""
    span_start = start
    span_end = _skip(DOMAIN, text, end)
    while span_start > floor and text[span_start - 1] in EMAIL_LOCAL_PART_CHARS:
        span_start -= 1
    return (
        Candidate(span_start, span_end, True)
        if span_start < start and span_end > end
        else Candidate(start, end, False)
    )


def ip(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IPv4 address starting at a digit: four dot-separated octets of at most 255."""
    span_end = first_octet_end = _skip(DIGITS, text, start)
    for _ in range(3):
        if (
            not text.startswith(".", span_end)
            or (octet_end := _skip(DIGITS, text, span_end + 1)) == span_end + 1
        ):
            return Candidate(start, first_octet_end, False)
        span_end = octet_end
    octets = [part.lstrip("0") for part in text[start:span_end].split(".")]
    return Candidate(
        start,
        span_end,
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a Luhn-valid card number of 12 to 19 digits, optionally separated by single spaces or hyphens."""
    span_end = _skip(GROUPED_DIGITS, text, start)
    digits = _extract_digits(text[start:span_end])
    return Candidate(
        start, span_end, len(digits) in CARD_DIGITS and _passes_luhn(digits)
    )


def phone(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an international phone number of 9 to 15 digits, starting at a plus sign and a digit."""
    span_end = _skip(DIALLED, text, end)
    return Candidate(
        start, span_end, len(_extract_digits(text[start:span_end])) in PHONE_DIGITS
    )


def card_among_numbers(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a card number without separators that ``card`` would merge with an adjacent number."""
    span_end = _skip(DIGITS, text, start)
    has_neighbor = any(
        DIGIT_GROUP_SEPARATOR.match(text, pos) for pos in (start - 1, span_end)
    )
    return Candidate(
        start,
        span_end,
        has_neighbor
        and span_end - start in CARD_DIGITS
        and _passes_luhn(text[start:span_end]),
    )


def phone_among_numbers(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an international phone number up to a space when trailing numbers make it too long for ``phone``."""
    run_end = _skip(DIALLED, text, end)
    for group in GROUP_END.finditer(
        text, start, min(run_end, start + 3 * PHONE_DIGITS.stop)
    ):
        if len(_extract_digits(text[start : group.end()])) in PHONE_DIGITS:
            return Candidate(
                start,
                group.end(),
                len(_extract_digits(text[start:run_end])) not in PHONE_DIGITS,
            )
    return Candidate(start, run_end, False)


def login(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse the username and password between a URL's scheme and host."""
    span_end = text.rfind("@", end, _skip(URL_AUTHORITY, text, end))
    return Candidate(end, max(span_end, end), span_end > end)


def ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IPv6 address after a URL scheme or a label."""
    span_start = _skip(LABEL_END, text, end)
    span_end = _skip(HEX_GROUPS, text, span_start)
    try:
        address = ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return Candidate(start, end, False)
    return Candidate(
        span_start,
        span_end,
        span_start > end
        and not address.is_unspecified
        and _is_word_end(text, span_end),
    )


def telephone(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a national phone number of 7 to 15 digits after a label or the ``tel`` scheme."""
    return _parse_labelled_number(text, end, DIALLED, range(7, 16))


def account(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an account, customer or passport number of 6 to 20 digits after a label."""
    return _parse_labelled_number(text, end, GROUPED_DIGITS, range(6, 21))


def ssn(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a US Social Security number after a label and validate its area, group and serial."""
    candidate = _parse_labelled_number(text, end, GROUPED_DIGITS, range(9, 10))
    digits = _extract_digits(text[candidate.start : candidate.end])
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    is_issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return candidate._replace(is_valid=candidate.is_valid and is_issuable)


def iban(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an IBAN after a label, taking the longest match that passes the mod-97 check."""
    span_start = _skip(LABEL_END, text, end)
    for span_end in range(_skip(IBAN_GROUPS, text, span_start), span_start, -1):
        compact = text[span_start:span_end].replace(" ", "")
        if (
            len(compact) >= 15
            and text[span_end - 1] != " "
            and _is_word_end(text, span_end)
        ):
            if (
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            ):
                return Candidate(span_start, span_end, True)
    return Candidate(start, end, False)


def street(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse a street address after a label: house number, street name and suffix."""
    span_start = _skip(LABEL_END, text, end)
    span_end = _skip(DIGITS, text, span_start)
    for num_name_words in range(STREET_NAME_WORDS + 1 if span_end > span_start else 0):
        word_start = span_end + 1
        span_end = _skip(NEXT_WORD, text, span_end)
        if num_name_words and text[word_start:span_end].lower() in STREET_TYPES:
            return Candidate(span_start, span_end, True)
    return Candidate(start, end, False)


def secret(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse the value assigned to a credential name: at least eight characters, including a digit."""
    span_start = _skip(ASSIGNMENT, text, end)
    span_end = _skip(SECRET_VALUE, text, span_start) if span_start > end else end
    return Candidate(
        span_start,
        span_end,
        span_end - span_start >= 8 and bool(_extract_digits(text[span_start:span_end])),
    )


def key(text: str, start: int, end: int, floor: int) -> Candidate:
    """Parse an AWS access key id of 20 uppercase letters and digits, starting at its prefix."""
    span_end = _skip(CAPITALS_AND_DIGITS, text, start)
    return Candidate(
        start,
        max(span_end, end),
        span_end - start == 20 and _is_word_end(text, span_end),
    )


def _parse_labelled_number(
    text: str, label_end: int, pattern: re.Pattern, valid_lengths: range
) -> Candidate:
    span_start = _skip(LABEL_END, text, label_end)
    span_end = _skip(pattern, text, span_start)
    return Candidate(
        span_start,
        span_end,
        len(_extract_digits(text[span_start:span_end])) in valid_lengths
        and _is_word_end(text, span_end),
    )


def _passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _skip(pattern: re.Pattern, text: str, pos: int) -> int:
    return pattern.match(text, pos).end()


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def _is_word_end(text: str, pos: int) -> bool:
    return not text[pos : pos + 1].isalnum()

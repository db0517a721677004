"""PII recognizers: the anchors, parser and validator for each PII type.

Parsers scan outwards from an anchor and never backtrack. Each either consumes what it has scanned, or stops at the
next anchor of the same type or after a fixed distance, so run time is linear in the text length for any input.
"""

import ipaddress
import string
from collections.abc import Callable, Container
from dataclasses import dataclass
from typing import NamedTuple

Bounds = tuple[int, int] | None

DIGITS = frozenset(string.digits)
_ALPHANUMERIC = DIGITS | frozenset(string.ascii_letters)
_IDENTIFIER_CHARS = _ALPHANUMERIC | frozenset("_")
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = DIGITS | frozenset(" ().-")
_HEX_GROUP_CHARS = frozenset(string.hexdigits + ":")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("-._~%!$&'()*+,;=")
_URL_CHARS = _USER_INFO_CHARS | frozenset(":/?#[]@")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-._~+/=!@#$%^&*?")
_QUOTES = frozenset("\"'")

SCHEMES = (
    "http",
    "https",
    "ftp",
    "sftp",
    "ssh",
    "smtp",
    "imap",
    "mysql",
    "postgres",
    "postgresql",
    "mongodb",
    "redis",
)
# Obfuscated forms of "@" and "." used to hide email addresses from scrapers.
OBFUSCATED_AT_SIGNS = ("[at]", "(at)", "{at}")
OBFUSCATED_DOTS = (".", "[dot]", "(dot)", "{dot}", " [dot] ", " (dot) ", " {dot} ")
# Context keywords that precede an identifier, in English, German, French and Spanish.
ACCOUNT_KEYWORDS = (
    "account number",
    "account no",
    "acct",
    "kontonummer",
    "numéro de compte",
    "número de cuenta",
)
PHONE_KEYWORDS = (
    "tel",
    "phone",
    "telephone",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "passwort",
    "mot de passe",
    "contraseña",
    "secret",
    "token",
    "api_key",
    "apikey",
)
SSN_KEYWORDS = ("ssn", "social security number", "social security no")
STREET_TYPES = ("street", "avenue", "road", "boulevard", "lane", "drive")
# IBAN length by country code (ISO 13616).
IBAN_LENGTHS = {
    "at": 20,
    "be": 16,
    "ch": 21,
    "cz": 24,
    "de": 22,
    "dk": 18,
    "es": 24,
    "fi": 18,
    "fr": 27,
    "gb": 22,
    "gr": 27,
    "hu": 28,
    "ie": 22,
    "it": 27,
    "lu": 20,
    "nl": 18,
    "no": 15,
    "pl": 28,
    "pt": 25,
    "se": 24,
}


class AnchorMatch(NamedTuple):
    """An anchor match at `text[start:end]`. Text before `floor` was consumed by earlier candidates of the same type."""

    text: str
    start: int
    end: int
    floor: int


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    Attributes:
        kind: Name of the PII type.
        anchors: Trigger strings, with A-Z lowercased. Every occurrence must contain or follow one of them.
        expand: Returns the bounds of the candidate at an anchor match, or None if there is no candidate.
        is_valid: Returns whether a candidate's text is a valid value of this type.
    """

    kind: str
    anchors: tuple[str, ...]
    expand: Callable[[AnchorMatch], Bounds]
    is_valid: Callable[[str], bool] = bool


def passes_luhn(digits: str) -> bool:
    """Return whether a number ends in a valid Luhn check digit (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _scan_right(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: Container[str], min_pos: int) -> int:
    while pos > min_pos and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    pos: int,
    allowed: Container[str],
    separators: tuple[str, ...],
    at_most: int | None = None,
) -> tuple[int, int]:
    """Scan groups of `allowed` characters delimited by single separators. Return the group count and end offset."""
    n_groups, end = 0, pos
    while n_groups != at_most and (group_end := _scan_right(text, pos, allowed)) > pos:
        n_groups, end = n_groups + 1, group_end
        pos = end + next(
            (
                len(separator)
                for separator in separators
                if text.startswith(separator, end)
            ),
            0,
        )
    return n_groups, end


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _extract_digits(candidate: str) -> str:
    return "".join(filter(DIGITS.__contains__, candidate))


def _parse_email(hit: AnchorMatch, dots: tuple[str, ...] = (".",)) -> Bounds:
    start = _scan_left(hit.text, hit.start, _EMAIL_LOCAL_CHARS, hit.floor)
    n_labels, end = _scan_groups(hit.text, hit.end, _DOMAIN_LABEL_CHARS, dots)
    return (start, end) if start < hit.start and n_labels > 1 else None


def _parse_obfuscated_email(hit: AnchorMatch) -> Bounds:
    padded_hit = hit._replace(
        start=_scan_left(hit.text, hit.start, " ", hit.floor),
        end=_scan_right(hit.text, hit.end, " "),
    )
    return _parse_email(padded_hit, OBFUSCATED_DOTS)


def _parse_ipv4(hit: AnchorMatch) -> Bounds:
    start = _scan_left(hit.text, hit.start, DIGITS, hit.floor)
    n_octets, end = _scan_groups(hit.text, start, DIGITS, (".",), at_most=4)
    return (start, end) if n_octets == 4 else None


def _has_valid_octets(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _parse_digit_groups(hit: AnchorMatch) -> Bounds:
    return hit.start, _scan_groups(hit.text, hit.start, DIGITS, (" ", "-"))[1]


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _parse_international_phone(hit: AnchorMatch) -> Bounds:
    return hit.start, _find_phone_end(hit.text, hit.end)


def _parse_phone_after_keyword(hit: AnchorMatch) -> Bounds:
    start = _find_value_start(hit)
    return None if start is None else (start, _find_phone_end(hit.text, start))


def _find_phone_end(text: str, pos: int) -> int:
    return _scan_left(
        text, _scan_right(text, pos, _PHONE_CHARS), _PHONE_CHARS - DIGITS, pos
    )


def _parse_number_after_keyword(hit: AnchorMatch) -> Bounds:
    start = _find_value_start(hit)
    return None if start is None else _parse_digit_groups(hit._replace(start=start))


def _find_value_start(hit: AnchorMatch) -> int | None:
    """Return the offset after a keyword and its trailing separators, or None if the keyword is not a whole word."""
    return (
        _scan_right(hit.text, hit.end, " \t.:#=")
        if _has_word_boundaries(hit.text, hit.start, hit.end)
        else None
    )


def _is_ssn(candidate: str) -> bool:
    """Validate an SSN. Issued numbers have no all-zero field, and the area is never 666 or in the 900s."""
    digits = _extract_digits(candidate)
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    return (
        len(digits) == 9
        and all(map(int, (area, group, serial)))
        and area != "666"
        and area < "900"
    )


def _parse_iban(hit: AnchorMatch) -> Bounds:
    text, end = hit.text, hit.start
    for n_read in range(IBAN_LENGTHS[text[hit.start : hit.start + 2].lower()]):
        end += n_read % 4 == 0 and text.startswith(" ", end)
        if text[end : end + 1] not in _ALPHANUMERIC:
            return None
        end += 1
    return (hit.start, end) if _has_word_boundaries(text, hit.start, end) else None


def _passes_mod_97(candidate: str) -> bool:
    compact = candidate.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _parse_url(hit: AnchorMatch) -> Bounds:
    """Return the bounds of a URL, excluding trailing sentence punctuation and unmatched closing brackets."""
    text, end = hit.text, _scan_right(hit.text, hit.end, _URL_CHARS)
    unmatched = {
        pair[1]: text.count(pair[1], hit.end, end) - text.count(pair[0], hit.end, end)
        for pair in ("()", "[]")
    }
    while (last_char := text[end - 1]) in ".,;:!?'" or unmatched.get(last_char, 0) > 0:
        unmatched[last_char] = unmatched.get(last_char, 0) - 1
        end -= 1
    return hit.start, end


def _has_host(candidate: str) -> bool:
    return candidate.partition("://")[2][:1] in _ALPHANUMERIC | {"["}


def _parse_url_credentials(hit: AnchorMatch) -> Bounds:
    n_fields, end = _scan_groups(hit.text, hit.end, _USER_INFO_CHARS, (":",), at_most=2)
    return (hit.end, end) if n_fields == 2 and hit.text.startswith("@", end) else None


def _parse_user_handle(hit: AnchorMatch) -> Bounds:
    """Return the bounds of an @handle, ignoring email addresses and source code such as `@name(` or `@module.name`."""
    text, (n_names, end) = hit.text, _scan_groups(
        hit.text, hit.end, _IDENTIFIER_CHARS, (".",), at_most=2
    )
    follows_local_part = text[max(hit.start - 1, 0) : hit.start] in _EMAIL_LOCAL_CHARS
    is_standalone = (
        n_names == 1
        and _has_word_boundaries(text, hit.start, end)
        and not text.startswith("(", end)
    )
    return (hit.start, end) if is_standalone and not follows_local_part else None


def _parse_hex_groups(hit: AnchorMatch) -> Bounds:
    """Scan a colon-separated token, including non-hex characters so that names like `std::vector` fail as a whole."""
    allowed = _IDENTIFIER_CHARS | {":"}
    start = _scan_left(hit.text, hit.start, allowed, hit.floor)
    end = _scan_right(hit.text, hit.end, allowed)
    has_trailing_colon = hit.text.endswith(":", start, end) and not hit.text.endswith(
        "::", start, end
    )
    return start, end - has_trailing_colon


def _is_ipv6(candidate: str) -> bool:
    """Validate an IPv6 address of at least three groups. Shorter ones identify no personal device and resemble code."""
    if (
        not _HEX_GROUP_CHARS.issuperset(candidate)
        or len(candidate.replace(":", " ").split()) < 3
    ):
        return False
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return True


def _is_mac(candidate: str) -> bool:
    return (
        _HEX_GROUP_CHARS.issuperset(candidate)
        and list(map(len, candidate.split(":"))) == [2] * 6
    )


def _parse_secret_assignment(hit: AnchorMatch) -> Bounds:
    """Parse the value in `keyword = value` or `"keyword": "value"`. The keyword may be a suffix (`access_token`)."""
    text, padding = hit.text, _QUOTES | {" "}
    operator_pos = _scan_right(text, hit.end, padding)
    if not text.startswith(("=", ":"), operator_pos):
        return None
    start = _scan_right(text, operator_pos + 1, padding)
    return start, _scan_right(text, start, _SECRET_CHARS)


def _is_secret(candidate: str) -> bool:
    return (
        len(candidate) >= 6 and not candidate.rstrip(".!?").replace("_", "").isalpha()
    )


def _parse_street_address(hit: AnchorMatch) -> Bounds:
    """Scan backwards from the street type over one to three capitalized words to find a house number."""
    text, end = hit.text, hit.start
    for n_words in range(4):
        start = _scan_left(text, end, _ALPHANUMERIC, hit.floor)
        word = text[start:end]
        if word.isdigit():
            return (
                (start, hit.end)
                if n_words
                and len(word) <= 5
                and _has_word_boundaries(text, start, hit.end)
                else None
            )
        if not (word[:1].isupper() or word[:1].isdigit()) or not text.endswith(
            " ", hit.floor, start
        ):
            return None
        end = start - 1
    return None


# PII types that can be identified by format alone.
EMAIL = Recognizer("email", ("@",), _parse_email)
IP = Recognizer(
    "ip", tuple(f".{digit}" for digit in string.digits), _parse_ipv4, _has_valid_octets
)
CARD = Recognizer("card", tuple(string.digits), _parse_digit_groups, _is_card)
PHONE = Recognizer(
    "phone",
    tuple(f"+{digit}" for digit in string.digits),
    _parse_international_phone,
    lambda candidate: 8 <= len(_extract_digits(candidate)) <= 15,
)
BASIC_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)

_SCHEME_ANCHORS = tuple(f"{scheme}://" for scheme in SCHEMES)
RECOGNIZERS = (
    *BASIC_RECOGNIZERS,
    Recognizer(
        "account",
        ACCOUNT_KEYWORDS,
        _parse_number_after_keyword,
        lambda candidate: 6 <= len(_extract_digits(candidate)) <= 20,
    ),
    Recognizer(
        "handle",
        ("@",),
        _parse_user_handle,
        lambda candidate: 3 <= len(candidate) <= 31 and not candidate[1].isdigit(),
    ),
    Recognizer(
        "iban",
        tuple(code + digit for code in IBAN_LENGTHS for digit in string.digits),
        _parse_iban,
        _passes_mod_97,
    ),
    Recognizer("ipv6", (":",), _parse_hex_groups, _is_ipv6),
    Recognizer(
        "local_phone",
        PHONE_KEYWORDS,
        _parse_phone_after_keyword,
        lambda candidate: 7 <= len(_extract_digits(candidate)) <= 15,
    ),
    Recognizer("login", _SCHEME_ANCHORS, _parse_url_credentials),
    Recognizer("mac", (":",), _parse_hex_groups, _is_mac),
    Recognizer("secret", SECRET_KEYWORDS, _parse_secret_assignment, _is_secret),
    Recognizer("spelled_email", OBFUSCATED_AT_SIGNS, _parse_obfuscated_email),
    Recognizer("ssn", SSN_KEYWORDS, _parse_number_after_keyword, _is_ssn),
    Recognizer(
        "street",
        tuple(f" {street_type}" for street_type in STREET_TYPES),
        _parse_street_address,
    ),
    Recognizer("url", _SCHEME_ANCHORS, _parse_url, _has_host),
)

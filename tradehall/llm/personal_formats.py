"""PII formats: how each is detected, validated, and permuted into another valid value.

Pseudonyms are format-preserving: length, punctuation and the positions of digits and letters stay the same.
The patterns depend only on preserved properties, so they match a pseudonym at the same span as the original.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import ascii_lowercase, digits
from typing import NamedTuple

from tradehall.llm.feistel import Permutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_DATE_RANGE_DAYS = (LAST_DAY - FIRST_DAY).days + 1

# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Area, group and serial of a United States social security number.
_SSN_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Area code, exchange and line of a North American telephone number.
_NANP_RANGES = (range(200, 1_000), range(200, 1_000), range(10_000))

# Countries whose IBANs end with a full group of four, keyed by the number of groups after the first.
_FULL_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
# A short final group marks the end of an IBAN. Otherwise, the country's length avoids matching the next word.
_IBAN_PATTERNS = (
    r"[A-Z]{2}\d\d[A-Z0-9]{11,30}",
    *(
        rf"(?:{countries})\d\d(?: [A-Z0-9]{{4}}){{{groups}}}"
        for groups, countries in _FULL_IBAN_GROUPS.items()
    ),
    r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
)


class PiiFormat(NamedTuple):
    """A regex ``pattern`` and a ``permute`` function that returns a match's pseudonym, or None if it is invalid."""

    pattern: str
    permute: Callable[[str, Permutation], str | None]


def _permute_email(value: str, permutation: Permutation) -> str:
    """Permute the mailbox and domain separately, keeping the TLD, so addresses that share a domain still do."""
    mailbox, _, domain = value.rpartition("@")
    *labels, tld = domain.split(".")
    permuted_labels = [
        _permute_characters(label, permutation, "domain") for label in labels
    ]
    return f"{_permute_characters(mailbox, permutation, 'mailbox')}@{'.'.join([*permuted_labels, tld])}"


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if len(account) < 11 or _iban_check_digits(country, account) != compact[2:4]:
        return None
    account = _permute_characters(account, permutation, f"iban {country}")
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _permute_card(value: str, permutation: Permutation) -> str | None:
    """Permute a card number, keeping the industry digit. After a 2, keep the next too, to avoid producing a year."""
    number = _extract_digits(value)
    if number[0] not in "23456" or _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    prefix = number[: 2 if number[0] == "2" else 1]
    payload = prefix + _permute_characters(
        number[len(prefix) : -1], permutation, f"card {prefix}"
    )
    return _replace_alphanumerics(value, payload + _luhn_check_digit(payload))


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    parts = _permute_parts(value.split("-"), _SSN_RANGES, permutation, "ssn")
    return parts and "-".join(parts)


def _permute_phone(value: str, permutation: Permutation) -> str | None:
    """Permute a phone number, keeping the country prefix: 1 in North America, the first two digits elsewhere."""
    number = _extract_digits(value)
    if value.startswith("+") and not value.startswith("+1"):
        return _replace_alphanumerics(
            value,
            number[:2]
            + _permute_characters(number[2:], permutation, f"phone {number[:2]}"),
        )
    raw_parts, ranges = [number[-10:-7], number[-7:-4], number[-4:]], _NANP_RANGES
    if value.startswith("+1"):
        # With a country prefix, even a mistyped number is clearly PII. Invalid parts stay in the invalid range.
        ranges = [
            valid if int(part) in valid else range(valid.start)
            for part, valid in zip(raw_parts, ranges)
        ]
    parts = _permute_parts(raw_parts, ranges, permutation, "phone")
    return parts and _replace_alphanumerics(value, number[:-10] + "".join(parts))


def _permute_ipv4(value: str, permutation: Permutation) -> str | None:
    octets = value.split(".")
    parts = _permute_parts(
        octets, [_OCTET_RANGES[len(octet)] for octet in octets], permutation, "ipv4"
    )
    return parts and ".".join(parts)


def _permute_date(value: str, permutation: Permutation) -> str | None:
    """Permute a date. Dates with slashes are parsed month-first where possible; the rest year-first or day-first."""
    separator = value.lstrip(digits)[0]
    fields = value.split(separator)
    order = _infer_date_order(fields, separator)
    try:
        day = date(**dict(zip(order, map(int, fields))))
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    # Cycle-walk until the date fits the original format, so the mapping stays a permutation of such dates.
    while True:
        day = FIRST_DAY + timedelta(
            permutation.of_number((day - FIRST_DAY).days, _DATE_RANGE_DAYS, "date")
        )
        formatted = [
            str(getattr(day, name)).zfill(len(field))
            for name, field in zip(order, fields)
        ]
        if (
            len(separator.join(formatted)) == len(value)
            and _infer_date_order(formatted, separator) == order
        ):
            return separator.join(formatted)


# If several formats match at the same position, the first one listed takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?<![.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": PiiFormat("|".join(_IBAN_PATTERNS), _permute_iban),
    "card": PiiFormat(
        r"\d{13,19}|(?!20)[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _permute_card,
    ),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}|\+[2-9](?:[ -]?\d){7,14}",
        _permute_phone,
    ),
    "ipv4": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "date": PiiFormat(
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}|\d\d-\d\d-\d{4}",
        _permute_date,
    ),
}

_ALTERNATIVES = "|".join(
    f"(?P<{kind}>{format_.pattern})" for kind, format_ in PII_FORMATS.items()
)
# A match must not be part of a longer word or dotted number, though a time may follow a date.
PII_PATTERN = re.compile(
    rf"(?<!\w)(?<!\d\.)(?:{_ALTERNATIVES})(?:(?!\w|\.\d)|(?=T\d\d:))", re.ASCII
)


def _infer_date_order(fields: list[str], separator: str) -> tuple[str, str, str]:
    if len(fields[0]) == 4:
        return "year", "month", "day"
    return (
        ("month", "day", "year")
        if separator == "/" and int(fields[0]) <= 12
        else ("day", "month", "year")
    )


def _luhn_check_digit(payload: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _permute_parts(
    parts: list[str], ranges: Iterable, permutation: Permutation, tweak: str
) -> list[str] | None:
    """Permute numeric ``parts`` within their ``ranges``, preserving widths. Return None if any is out of range."""
    numbers = [int(part) for part in parts]
    if not all(number in allowed for number, allowed in zip(numbers, ranges)):
        return None
    return [
        str(new).zfill(len(old))
        for new, old in zip(permutation.of_choices(numbers, ranges, tweak), parts)
    ]


def _permute_characters(value: str, permutation: Permutation, tweak: str) -> str:
    """Map digits to digits and letters to letters, using the same mapping regardless of case."""
    characters = [character for character in value.lower() if character.isalnum()]
    alphabets = [
        digits if character.isdigit() else ascii_lowercase for character in characters
    ]
    return _replace_alphanumerics(
        value, permutation.of_choices(characters, alphabets, tweak)
    )


def _replace_alphanumerics(value: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits in ``value`` with ``characters``, preserving case and punctuation."""
    char_iter = iter(characters)
    return "".join(
        (
            next(char_iter).upper()
            if old.isupper()
            else next(char_iter) if old.isalnum() else old
        )
        for old in value
    )

"""Checks for 18-character resident ID numbers (GB 11643-1999, ISO 7064 MOD 11-2).

A number is: 6 characters of area code (the first two name the province), 8 characters of
birth date ``yyyyMMdd``, 3 of sequence, and one check character. All checks are plain
column expressions; malformed input yields ``False`` and never raises.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargrain.functions.text import normalize_code

ID_LENGTH = 18

# Valid two-digit province prefixes, in natural order.
PROVINCE_CODES = (
    "11", "12", "13", "14", "15",
    "21", "22", "23",
    "31", "32", "33", "34", "35", "36", "37",
    "41", "42", "43", "44", "45", "46",
    "50", "51", "52", "53", "54",
    "61", "62", "63", "64", "65",
    "71", "81", "82", "91",
)

# Weights of the first 17 digits in the check-character sum, in order.
CHECK_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)

# Check character for each value of (weighted sum mod 11), indexed 0 to 10.
CHECK_CHARACTERS = "10X98765432"

# Ordered failure labels; the first failing one is reported.
FAILURES = ("missing", "length", "province", "birth_date", "check")


def normalise(idcard: Column) -> Column:
    """Upper-case, then strip outer U+0020 spaces (tabs and ideographic spaces stay)."""
    return normalize_code(idcard)


def length_ok(norm: Column) -> Column:
    return F.length(norm) == F.lit(ID_LENGTH)


def province_ok(norm: Column) -> Column:
    """First two characters are a known province code (ASCII digits only)."""
    return F.substring(norm, 1, 2).isin(*PROVINCE_CODES)


def format_ok(norm: Column) -> Column:
    """Length 18 and a known province prefix; NULL for a NULL input."""
    return length_ok(norm) & province_ok(norm)


def _digit(norm: Column, pos: int) -> Column:
    """Value of the ASCII digit at 1-based ``pos``; only used where the digits were checked."""
    return F.ascii(F.substring(norm, pos, 1)) - F.lit(48)


def birth_date_ok(norm: Column) -> Column:
    """Characters 7-14 are eight ASCII digits forming a real Gregorian date, years 0001-9999."""
    part = F.substring(norm, 7, 8)
    digits = part.rlike("^[0-9]{8}$")
    year = reduce(lambda a, b: a * 10 + b, [_digit(norm, p) for p in range(7, 11)])
    month = _digit(norm, 11) * 10 + _digit(norm, 12)
    day = _digit(norm, 13) * 10 + _digit(norm, 14)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    valid = (year >= 1) & month.between(1, 12) & day.between(F.lit(1), days_in_month)
    return F.when(digits, valid).otherwise(F.lit(False))


def expected_check_character(norm: Column) -> Column:
    """CHECK_CHARACTERS[sum(digit_i * weight_i) mod 11] over the first 17 digits."""
    total = reduce(
        lambda a, b: a + b,
        [_digit(norm, i + 1) * F.lit(w) for i, w in enumerate(CHECK_WEIGHTS)],
    )
    return F.substring(F.lit(CHECK_CHARACTERS), (total % 11) + 1, 1)


def checksum_ok(norm: Column) -> Column:
    """First 17 characters are ASCII digits and the 18th equals the expected check character."""
    digits = F.substring(norm, 1, 17).rlike("^[0-9]{17}$")
    return F.when(
        digits, F.substring(norm, 18, 1) == expected_check_character(norm)
    ).otherwise(F.lit(False))


def first_failure(norm: Column) -> Column:
    """'missing', 'length', 'province', 'birth_date', 'check', or NULL when all checks pass."""
    return (
        F.when(norm.isNull(), F.lit("missing"))
        .when(~length_ok(norm), F.lit("length"))
        .when(~province_ok(norm), F.lit("province"))
        .when(~birth_date_ok(norm), F.lit("birth_date"))
        .when(~checksum_ok(norm), F.lit("check"))
    )

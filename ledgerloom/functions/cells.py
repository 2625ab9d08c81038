"""Parsers for the string cells of an export. Malformed cells become null instead of failing the job."""

from ledgerloom.functions.sql import case_when, is_in
from ledgerloom.schemas import AMOUNT_TYPE

# Strings that spreadsheets and dumps use for missing values.
NULL_TOKENS = ("", "NULL", "Null", "null", "nan")

WHITESPACE_CHARS = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]"

# Matches a non-numeric character. An `e` is allowed if it starts a short exponent that ends the cell.
_NON_NUMERIC_PATTERN = (
    rf"[^-+.0-9 \t\r\n](?!(?<=[eE])[+-]?0*[0-9]{{1,4}}{WHITESPACE_PATTERN}*+\z)"
)
# Matches zero with any exponent, or any mantissa with a very large negative exponent.
_ZERO_OR_UNDERFLOW_PATTERN = r"(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++|(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[eE]-0*+[0-9]{5,}+"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    return rf"({text} RLIKE r'^(?:{pattern})\z')"


def null_if_missing(cell: str) -> str:
    """Return null if the cell is empty or a null token, otherwise the cell unchanged."""
    return f"if({is_in(cell, NULL_TOKENS)}, NULL, {cell})"


def trim_whitespace(text: str) -> str:
    """Trim whitespace, including the tabs and line breaks that Spark's `trim` leaves."""
    return f"btrim({text}, '{WHITESPACE_CHARS}')"


def number(cell: str) -> str:
    """Parse the cell as a decimal with scale 2; null for `1,200`, `12%`, `inf` or 1e16.

    The cast handles nearly every cell. The regex guards are needed because it would otherwise accept
    non-ASCII digits and control characters, expand `1e-99999999` digit by digit, and reject `0e50`.
    """
    amount = f"if({cell} RLIKE r'{_NON_NUMERIC_PATTERN}', NULL, try_cast({cell} AS {AMOUNT_TYPE}))"
    is_zero_or_underflow = matches(
        cell,
        f"{WHITESPACE_PATTERN}*+[+-]?(?:{_ZERO_OR_UNDERFLOW_PATTERN}){WHITESPACE_PATTERN}*+",
    )
    return f"coalesce({amount}, if({is_zero_or_underflow}, 0, NULL))"


def parse_int(cell: str) -> str:
    """Parse the cell as an int, accepting spreadsheet-style values such as `2024.0`."""
    return f"try_cast({number(cell)} AS int)"


def parse_boolean(cell: str) -> str:
    """Parse the cell as a boolean: true for `True`, false for anything else, including null."""
    return f"({cell} <=> 'True')"


def seller_period(cell: str) -> str:
    """Extract the period from a data vendor cell: `5Y` for `5 Years: 19%`, `TTM` for `TTM: -6%`."""
    years_pattern = f"(?<![0-9])([0-9]++){WHITESPACE_PATTERN}*+[Yy]ear"
    return case_when(
        {
            f"{cell} RLIKE r'{years_pattern}'": f"regexp_extract({cell}, r'{years_pattern}', 1) || 'Y'",
            f"{cell} RLIKE '(?i)TTM'": "'TTM'",
        }
    )


def seller_value(cell: str) -> str:
    """Extract the percentage from a data vendor cell: 19 for `5 Years: 19%`."""
    percent_pattern = f"(?<![-0-9.])([-0-9.]++){WHITESPACE_PATTERN}*+%"
    return f"try_cast(regexp_extract({cell}, r'{percent_pattern}', 1) AS {AMOUNT_TYPE})"

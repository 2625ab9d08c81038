"""Normalize reporting period labels and derive their fiscal year and sort order."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from ledgerloom.functions.cells import (
    WHITESPACE_PATTERN,
    matches,
    null_if_missing,
    trim_whitespace,
)
from ledgerloom.functions.sql import with_columns, case_when

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
FISCAL_YEAR_END_MONTH = 3
TTM_SORT_ORDER = 999999

PERIOD_COLUMNS = {
    "year_label": "string",
    "fiscal_year": "int",
    "sort_order": "int",
    "is_ttm": "boolean",
    "is_half_year": "boolean",
}

# Unparseable periods sort first and the trailing twelve months (TTM) last.
TIME_ORDER = ("sort_order", "fiscal_year", "year_label")


def normalize_period_label(text: str) -> str:
    """Normalize a trimmed period string to its canonical label. Unparseable input is unchanged.

    `ttm` becomes `TTM`; `2024` and `mar-24` become `Mar 2024`; `2024.5` becomes `Sep 2024`; and a
    period of non-standard length such as `Mar 2016 9m` becomes `Mar 2016 (9m)`.
    """
    month = (
        f"translate(left({text}, 1), '{ascii_lowercase}', '{ascii_uppercase}')"
        f" || translate(substr({text}, 2, 2), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    short_pattern = "[A-Za-z]{3}-[0-9]{2}"
    full_pattern = f"[A-Za-z]{{3}}{WHITESPACE_PATTERN}++([0-9]{{4}})"
    suffixed_pattern = f"{full_pattern}{WHITESPACE_PATTERN}++((?s).+)"
    plain_year = (
        f"if(contains({text}, '-'), '20' || substr({text}, -2), substr({text}, -4))"
    )
    year_and_suffix = f"regexp_replace({text}, r'{suffixed_pattern}', '$1 ($2)')"
    year = f"if({matches(text, suffixed_pattern)}, {year_and_suffix}, {plain_year})"
    implied_month = f"if(endswith({text}, '.5'), 'Sep ', 'Mar ')"
    format_branches = {
        matches(text, "[A-Z][a-z]{2} [0-9]{4}"): text,
        matches(
            text, f"{short_pattern}|{full_pattern}|{suffixed_pattern}"
        ): f"{month} || ' ' || {year}",
        matches(text, r"[0-9]{4}(?:\.5)?"): f"{implied_month} || left({text}, 4)",
        matches(text, "(?i)TTM"): "'TTM'",
    }
    return case_when(format_branches, otherwise=text)


def with_period_columns(df: DataFrame, period_column: str = "year") -> DataFrame:
    """Add `PERIOD_COLUMNS` parsed from `period_column`; all are null where the period is missing.

    The fiscal year ends in March, so April to December belong to the following year. An
    unrecognized month defaults to March.
    """
    df = with_columns(df, _text=trim_whitespace(null_if_missing(period_column)))
    df = with_columns(df, year_label=normalize_period_label("_text"))
    df = with_columns(
        df,
        _year=r"if(year_label RLIKE r'^[A-Z][a-z]{2} [0-9]{4}(?: |\z)',"
        " int(substr(year_label, 5, 4)), NULL)",
        _month=f"int((instr('{MONTHS}', left(year_label, 3)) + 3) / 4)",
        _suffixed="endswith(year_label, ')')",
    )
    month = f"if(_month = 0, {FISCAL_YEAR_END_MONTH}, _month)"
    df = with_columns(
        df,
        fiscal_year=f"_year + int(_month > {FISCAL_YEAR_END_MONTH})",
        sort_order=f"coalesce(_year * 100 + {month} + int(_suffixed),"
        f" int(year_label = 'TTM') * {TTM_SORT_ORDER})",
        is_ttm="year_label = 'TTM'",
        is_half_year="if(_text IS NULL, NULL,"
        " _year IS NOT NULL AND (_suffixed OR endswith(_text, '.5')))",
    )
    return df.drop("_text", "_year", "_month", "_suffixed")


def fiscal_year_end(fiscal_year: str) -> str:
    """Return the last day of a fiscal year."""
    return f"make_date({fiscal_year}, {FISCAL_YEAR_END_MONTH}, 31)"

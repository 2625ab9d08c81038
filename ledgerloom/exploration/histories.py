"""Per-symbol history views: data completeness and pivots by fiscal year or period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    case_when,
    literal,
    to_aliased_columns,
)
from ledgerloom.operators.series import (
    OVER_TIME,
    aggregate_by_symbol,
    value_where,
    with_sales_growth,
)

PIVOT_YEARS = range(2015, 2026)

# Maps each pivot name to its value column and row filter.
PIVOT_SPECS = {
    "sales_growth": ("growth_pct", "fiscal_year >= 2016"),
    "it_opm": ("opm_percentage", "sector = 'IT' AND fiscal_year >= 2015"),
    "banking_eps": ("eps", "sector = 'Banking' AND fiscal_year >= 2015"),
}

NULL_RATE_COLUMNS = {
    "null_sales": "sales",
    "null_net_profit": "net_profit",
    "null_opm": "opm_percentage",
    "null_eps": "eps",
    "null_coverage": "interest_coverage",
}


def completeness(statement_df: DataFrame) -> DataFrame:
    """Compute the length and null rates of each symbol's profit and loss history."""
    periods_df = with_columns(
        statement_df,
        new_year=f"fiscal_year IS DISTINCT FROM lag(fiscal_year) {OVER_TIME}",
    )
    null_rate_exprs = {
        name: f"avg(int({column} IS NULL))"
        for name, column in NULL_RATE_COLUMNS.items()
    }
    length_cases = {"fiscal_years < 5": "'short'", "fiscal_years >= 10": "'long'"}
    return with_columns(
        aggregate_by_symbol(
            periods_df,
            periods="count(*)",
            fiscal_years="count_if(new_year)",
            **null_rate_exprs,
        ),
        sparse_coverage="null_coverage > 0.5",
        history=case_when(length_cases, otherwise="'medium'"),
    )


def pivot_by_fiscal_year(
    statement_df: DataFrame, sectors_df: DataFrame, years: Sequence[int] = PIVOT_YEARS
) -> DataFrame:
    """Build all `PIVOT_SPECS` in one pass, each with a row per symbol and a column per fiscal year."""
    enriched_df = with_sales_growth(statement_df).join(sectors_df, "symbol", "left")
    unpivot_expr = explode_records(
        {
            "grid": literal(pivot_name),
            "value": f"if({condition}, double({value_col}), NULL)",
        }
        for pivot_name, (value_col, condition) in PIVOT_SPECS.items()
    )
    year_exprs = {
        f"fy{year}": f"avg(value) FILTER (WHERE fiscal_year = {year})" for year in years
    }
    non_null_df = enriched_df.selectExpr("symbol", "fiscal_year", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    pivoted_df = non_null_df.groupBy("grid", "symbol").agg(
        *to_aliased_columns(**year_exprs)
    )
    return pivoted_df.dropna("all", subset=list(year_exprs))


def pivot_sales_growth_by_period(analysis_df: DataFrame) -> DataFrame:
    """Pivot each symbol's reported sales growth into 10Y, 5Y, 3Y and TTM columns."""
    period_exprs = {
        f"sales_{period.lower()}": value_where(
            "double(compounded_sales_growth_pct)", f"period = '{period}'"
        )
        for period in ("10Y", "5Y", "3Y", "TTM")
    }
    return aggregate_by_symbol(analysis_df, **period_exprs).dropna(
        "all", subset=list(period_exprs)
    )

"""Row-level financial ratios for each statement. They are unrounded and require a positive divisor."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import percent, safe_divide
from ledgerloom.functions.sql import with_columns
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS, Export

EQUITY = "(coalesce(equity_capital, 0) + coalesce(reserves, 0))"

# Divisors are floored at 0, so a non-positive divisor yields a null ratio.
RATIOS = {
    PROFIT_LOSS: {
        "net_profit_margin_pct": percent("net_profit", "greatest(sales, 0)"),
        "expense_ratio_pct": percent("expenses", "greatest(sales, 0)"),
        "interest_coverage": safe_divide("operating_profit", "greatest(interest, 0)"),
    },
    BALANCE_SHEET: {
        "debt_to_equity": safe_divide("borrowings", f"greatest({EQUITY}, 0)"),
        "equity_ratio": safe_divide(EQUITY, "greatest(total_assets, 0)"),
    },
    CASH_FLOW: {
        "free_cash_flow": "coalesce(operating_activity, 0) + coalesce(investing_activity, 0)",
    },
}


def with_ratios(df: DataFrame, statement: Export) -> DataFrame:
    """Add a statement's `RATIOS` to a DataFrame that contains its amount columns."""
    return with_columns(df, **RATIOS[statement])


def get_ratio_column_types(statement: Export) -> dict[str, str]:
    """Map a statement's ratio columns to SQL types. A sum of two amounts needs one more digit of precision."""
    return dict.fromkeys(
        RATIOS[statement], "decimal(19,2)" if statement is CASH_FLOW else "double"
    )

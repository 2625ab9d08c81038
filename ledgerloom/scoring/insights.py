"""Generate pros and cons from dimension scores or directly from financial statements."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import mean_amount, round_half_up
from ledgerloom.functions.periods import TIME_ORDER
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.series import (
    with_time_position,
    known_age,
    latest,
    aggregate_by_symbol,
    value_where,
)
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import Market
from ledgerloom.warehouse.model import FACT_PROS_CONS

GENERATED_SOURCE = "ML"

# Each rule is (dimension, is_pro, condition, message template); %d is replaced by the score.
SCORE_RULES = (
    ("leverage", True, ">= 80", "Company is almost debt free."),
    ("growth", True, ">= 70", "Consistent revenue and profit growth (score %d/100)"),
    (
        "cashflow",
        True,
        ">= 70",
        "Strong cash conversion — OCF exceeds reported profits",
    ),
    (
        "dividend",
        True,
        ">= 65",
        "Company has been maintaining a healthy dividend payout",
    ),
    (
        "leverage",
        False,
        "< 35",
        "Stock carries high debt — leverage levels require monitoring",
    ),
    (
        "cashflow",
        False,
        "< 35",
        "Earnings quality concern — reported profits exceed actual cash generation",
    ),
    ("growth", False, "< 30", "Below-average sales growth over past five years"),
)


class Rule(NamedTuple):
    """A SQL predicate on the output of `compute_fundamentals`, with a message template.

    `holds` is the predicate. In `text`, `{}` is replaced by the value of `figure`.
    """

    code: str
    confidence: float
    holds: str
    text: str
    figure: str = "NULL"


PRO_RULES = (
    Rule("P1", 0.95, "debt_to_equity < 0.1", "Debt is below a tenth of equity"),
    Rule(
        "P2", 0.9, "roe_3y > 20", "Return on equity was {}% over three years", "roe_3y"
    ),
    Rule(
        "P3",
        0.9,
        "high_payouts = 5",
        "Paid out {}% of profits over five periods",
        "mean_payout",
    ),
    Rule(
        "P4",
        0.9,
        "sales_10y > 15",
        "Sales grew by {}% a year for ten years",
        "sales_10y",
    ),
    Rule(
        "P5",
        0.85,
        "margin_2 < margin_1 AND margin_1 < margin_0",
        "Operating margin is rising",
    ),
    Rule(
        "P6",
        0.85,
        "cash_rich_years = 3",
        "Operating cash exceeded profit three years running",
    ),
    Rule(
        "P7",
        0.85,
        "profit_3y > 15",
        "Profit grew by {}% a year for three years",
        "profit_3y",
    ),
)
CON_RULES = (
    Rule(
        "C1",
        0.85,
        "sales_5y < 10",
        "Sales grew by less than 10% a year over five years",
    ),
    Rule(
        "C2",
        0.9,
        "debt_1 > 0 AND debt_0 > 1.5 * debt_1",
        "Borrowings rose by more than half",
    ),
    Rule(
        "C3",
        0.85,
        "margin_2 > margin_1 AND margin_1 > margin_0",
        "Operating margin is sliding",
    ),
    Rule("C4", 0.9, "debt_to_equity > 1.5", "Debt is more than 1.5 times equity"),
    Rule(
        "C5",
        0.8,
        "profit > 0 AND cash < 0.7 * profit",
        "Operating cash falls short of profit",
    ),
    Rule(
        "C6",
        0.9,
        "interest_coverage < 2",
        "Operating profit covers interest less than twice",
    ),
)


def insights_from_scores(scores: DataFrame) -> DataFrame:
    """Return one row per company and matching rule. More extreme scores get higher confidence."""
    rules_expr = explode_records(
        {
            "dimension": literal(dimension),
            "is_pro": literal(is_pro),
            "wording": literal(template),
            "score": f"{dimension}_score",
            "fires": f"{dimension}_score {condition}",
        }
        for dimension, is_pro, condition, template in SCORE_RULES
    )
    return select_columns(
        scores.selectExpr("symbol", rules_expr).filter("fires"),
        "symbol",
        "dimension",
        "is_pro",
        text="format_string(wording, int(round(score)))",
        confidence=round_half_up("if(is_pro, score, 100 - score) / 100", 3),
        source=literal(GENERATED_SOURCE),
    )


def store_insights(store: Store, insights: DataFrame) -> None:
    """Overwrite the generated remarks, skipping the write if `insights` is empty."""
    remarks = with_columns(insights, source_id="NULL")
    rows_written = store.table(FACT_PROS_CONS).replace(
        remarks, [GENERATED_SOURCE], unless_empty=True
    )
    store.report("score_insights", rows=rows_written)


def _last_non_null_values(
    df: DataFrame, column: str, name: str, count: int, **extra_aggs: str
) -> DataFrame:
    """Pivot each symbol's last non-null values of a column into `name_0` (latest), `name_1`, ..."""
    df = with_columns(with_time_position(df), known_age=known_age(column))
    value_aggs = {
        f"{name}_{age}": value_where(column, f"known_age = {age}")
        for age in range(count)
    }
    return aggregate_by_symbol(df, **value_aggs, **extra_aggs)


def _compare_cash_to_profit(market: Market) -> DataFrame:
    """Compare operating cash flow to net profit for fiscal years present in both statements.

    Uses each statement's latest row in the fiscal year.
    """
    sort_key = f"struct({', '.join(TIME_ORDER)})"
    combined_df = union_all(
        [
            select_columns(
                market.dated(PROFIT_LOSS),
                "symbol",
                "fiscal_year",
                "net_profit",
                earned=sort_key,
            ),
            select_columns(
                market.dated(CASH_FLOW),
                "symbol",
                "fiscal_year",
                "operating_activity",
                paid=sort_key,
            ),
        ]
    )
    yearly_df = (
        combined_df.repartition("symbol")
        .groupBy("symbol", "fiscal_year")
        .agg(
            *to_aliased_columns(
                profit="max_by(net_profit, earned)",
                cash="max_by(operating_activity, paid)",
                shared="count(earned) > 0 AND count(paid) > 0",
            )
        )
    )
    year_rank = "count_if(shared) OVER (PARTITION BY symbol ORDER BY fiscal_year DESC)"
    return aggregate_by_symbol(
        with_columns(yearly_df, place=f"if(shared, {year_rank}, NULL)"),
        cash_rich_years="count_if(place <= 3 AND cash > profit)",
        profit=value_where("profit", "place = 1"),
        cash=value_where("cash", "place = 1"),
    )


def compute_fundamentals(market: Market) -> DataFrame:
    """Compute the metrics used by the rules for each listed company with a dated statement row."""
    earnings_df = _last_non_null_values(
        market.dated(PROFIT_LOSS),
        "opm_percentage",
        name="margin",
        count=3,
        interest_coverage=latest("interest_coverage"),
        high_payouts="count_if(age < 5 AND dividend_payout > 30)",
        mean_payout=mean_amount("if(age < 5, dividend_payout, NULL)"),
    )
    debt_df = _last_non_null_values(
        market.dated(BALANCE_SHEET),
        "borrowings",
        name="debt",
        count=2,
        debt_to_equity=latest("debt_to_equity"),
    )
    vendor_df = aggregate_by_symbol(
        market.analysis,
        roe_3y=value_where("roe_pct", "period = '3Y'"),
        profit_3y=value_where("compounded_profit_growth_pct", "period = '3Y'"),
        sales_5y=value_where("compounded_sales_growth_pct", "period = '5Y'"),
        sales_10y=value_where("compounded_sales_growth_pct", "period = '10Y'"),
    )
    metrics_df = _compare_cash_to_profit(market).join(earnings_df, "symbol", "left")
    return market.listed(metrics_df.join(debt_df, "symbol", "full")).join(
        vendor_df, "symbol", "left"
    )


def apply_rules(metrics_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per company and matching rule. A null predicate result does not match."""
    rules_expr = explode_records(
        {
            "rule": literal(rule.code),
            "confidence": literal(rule.confidence),
            "figure": round_half_up(rule.figure, 1),
            "text": literal(rule.text),
            "holds": rule.holds,
        }
        for rule in rules
    )
    matched_df = (
        metrics_df.selectExpr("symbol", rules_expr).filter("holds").drop("holds")
    )
    return with_columns(
        matched_df, text="replace(text, '{}', coalesce(string(figure), ''))"
    )

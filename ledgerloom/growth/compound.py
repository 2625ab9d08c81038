"""Compound growth, return on equity and stock returns over ten, five and three years."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import cagr_pct, percent, round_half_up
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.series import (
    OVER_CUMULATIVE,
    OVER_SYMBOL,
    with_time_position,
    known_age,
    aggregate_by_symbol,
    value_where,
)
from ledgerloom.schemas import PROFIT_LOSS
from ledgerloom.warehouse.market import Market

YEARS_BY_PERIOD = {"10Y": 10, "5Y": 5, "3Y": 3}

# Prices are monthly, so the start price may be dated slightly after the exact period start.
START_GRACE_DAYS = 45
DAYS_PER_YEAR = 365.25


def _explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into one per `period`, capping `years` at the span of an `n`-row history."""
    capped_years = {
        period: f"least({years}, n - 1)" for period, years in YEARS_BY_PERIOD.items()
    }
    periods_expr = explode_records(
        {"period": literal(period), "years": f"int({years})"}
        for period, years in (capped_years | {"TTM": "1"}).items()
    )
    return df.selectExpr("*", periods_expr)


def _aggregate_period_windows(market: Market) -> DataFrame:
    """Aggregate the start values, end values and ROE inputs per listed company and period."""
    df = market.listed(market.current(PROFIT_LOSS)).filter(
        "fiscal_year IS NOT NULL OR is_ttm"
    )
    df = with_columns(
        with_time_position(df), yearly_profit="if(is_ttm, NULL, net_profit)"
    )
    df = with_columns(
        df,
        n=f"count(fiscal_year) {OVER_SYMBOL}",
        has_ttm=f"bool_or(is_ttm) {OVER_SYMBOL}",
        retained=f"sum(yearly_profit) {OVER_CUMULATIVE}",
        retained_age=known_age("yearly_profit"),
    )
    # The latest dated row has age 0. The TTM row follows it with age -1 and ends the TTM period.
    df = with_columns(
        _explode_periods(df), age="n - position", end_age="if(period = 'TTM', -1, 0)"
    )
    is_eligible = "if(period = 'TTM', has_ttm, n > 1)"
    df = df.filter(f"{is_eligible} AND (age <= years OR retained_age < years)")
    window_filter = "FILTER (WHERE age < years)"
    return df.groupBy("symbol", "period", "years", "n").agg(
        *to_aliased_columns(
            start_sales=value_where("sales", "age = end_age + years"),
            end_sales=value_where("sales", "age = end_age"),
            start_profit=value_where("net_profit", "age = end_age + years"),
            end_profit=value_where("net_profit", "age = end_age"),
            profit_sum=f"sum(yearly_profit) {window_filter}",
            profit_count=f"count(yearly_profit) {window_filter}",
            equity_sum="sum(retained) FILTER (WHERE retained_age < years)",
            equity_count="count_if(retained_age < years)",
        )
    )


def compute_statement_cagr(market: Market) -> DataFrame:
    """Compute sales and profit CAGR per listed company and period, counting each row as one year."""
    sales_cagr = round_half_up(cagr_pct("start_sales", "end_sales", "years"), 2)
    profit_cagr = round_half_up(cagr_pct("start_profit", "end_profit", "years"), 2)
    return with_columns(
        _aggregate_period_windows(market),
        sales_cagr_pct=f"if(period = 'TTM' AND end_sales = 0, NULL, {sales_cagr})",
        profit_cagr_pct=f"if(end_profit > 0, {profit_cagr}, NULL)",
    )


def with_return_on_equity(growth_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Add `roe_pct` to the `compute_statement_cagr` output, using cumulative profit as an equity proxy.

    Falls back to the company master's ROE if the history is too short or the proxy is not positive.
    """
    joined_df = growth_df.join(
        companies_df.select("symbol", "roe_percentage"), "symbol"
    )
    is_proxy_valid = (
        "n > years AND profit_count > 0 AND equity_count = years AND equity_sum > 0"
    )
    proxy_roe = round_half_up(
        percent("profit_sum * years", "equity_sum * profit_count"), 2
    )
    return with_columns(
        joined_df,
        roe_pct=f"if({is_proxy_valid}, {proxy_roe}, double(roe_percentage))",
        basis=f"if({is_proxy_valid}, 'proxy', 'static')",
    )


def compute_price_cagr(prices_df: DataFrame) -> DataFrame:
    """Compute stock price CAGR from the close as of each period's start to the symbol's latest close.

    The as-of lookup uses a filtered `max_by` per period to avoid a self-join on prices.
    """
    df = with_columns(prices_df, end_date=f"max(price_date) {OVER_SYMBOL}")
    agg_exprs = {
        "end_date": "max(price_date)",
        "end_close": "max_by(close_price, price_date)",
    }
    for period, years in YEARS_BY_PERIOD.items():
        cutoff_date = (
            f"date_add(add_months(end_date, {-12 * years}), {START_GRACE_DAYS})"
        )
        candidate_date = f"if(price_date <= {cutoff_date}, price_date, NULL)"
        agg_exprs[f"date_{period}"] = f"max({candidate_date})"
        agg_exprs[f"close_{period}"] = f"max_by(close_price, {candidate_date})"
    period_starts_expr = explode_records(
        {
            "period": literal(period),
            "start_date": f"date_{period}",
            "close": f"close_{period}",
        }
        for period in YEARS_BY_PERIOD
    )
    years_held = f"double(datediff(end_date, start_date)) / {DAYS_PER_YEAR}"
    return select_columns(
        aggregate_by_symbol(df, **agg_exprs).selectExpr("*", period_starts_expr),
        "symbol",
        "period",
        "start_date",
        "end_date",
        stock_price_cagr_pct=round_half_up(
            cagr_pct("close", "end_close", years_held), 2
        ),
    )


def compute_fallback_growth(market: Market) -> DataFrame:
    """Compute approximate growth rates for listed companies missing from the analysis table.

    Uses all current rows, including TTM, treats nulls as 0 and floors profits at one cent.
    """
    df = market.listed(market.current(PROFIT_LOSS)).join(
        market.analysis, "symbol", "left_anti"
    )
    df = with_columns(
        with_time_position(df), n="position + age", profit="greatest(net_profit, 0.01)"
    )
    endpoints_df = (
        _explode_periods(df.filter("n > 1"))
        .groupBy("symbol", "period", "years")
        .agg(
            *to_aliased_columns(
                start_sales=value_where("sales", "age = years"),
                end_sales=value_where("sales", "age = 0 AND sales > 0"),
                start_profit=value_where("profit", "age = years"),
                end_profit=value_where("profit", "age = 0"),
            )
        )
    )
    return select_columns(
        endpoints_df,
        "symbol",
        "period",
        "years",
        sales_cagr_pct=round_half_up(cagr_pct("start_sales", "end_sales", "years"), 1),
        profit_cagr_pct=round_half_up(
            cagr_pct("start_profit", "end_profit", "years"), 1
        ),
    )

"""Tests against hand-calculated results, at and just past each threshold."""

from datetime import date

import pytest

from ledgerloom.exploration.queries import iqr_outliers
from ledgerloom.growth.queries import fallback_cagr, stock_returns
from ledgerloom.operators.frames import create_local_df
from ledgerloom.schemas import columns_of_type
from ledgerloom.scoring import queries as scoring
from ledgerloom.scoring.health import weight_sensitivity
from ledgerloom.serving.queries import debt_health_scatter, debt_overview
from ledgerloom.warehouse.model import SCORE_COLUMNS
from ledgerloom.warehouse.queries import constraint_audit, load_cash_flow
from tests.deliveries import companies, entry, history, quote


def make_profit_loss(**series: list) -> dict:
    return {"profitandloss": history("", **series)}


def make_balance_sheet(**series: list) -> dict:
    return {"balancesheet": history("", **series)}


def cash(*operating_cash_flows: float, **series: list) -> dict:
    return {"cashflow": history("", operating_activity=operating_cash_flows, **series)}


def seller(**analysis_fields: str) -> dict:
    return make_profit_loss(sales=[1]) | {"analysis": [analysis_fields]}


@pytest.fixture
def market(deliver):
    """Return a factory that writes one listed company per keyword argument, with its rows."""

    def write_delivery(**tables_by_symbol: dict) -> str:
        tables = {}
        for symbol, company_tables in tables_by_symbol.items():
            for table_name, rows in company_tables.items():
                table_rows = tables.setdefault(table_name, [])
                for row in rows:
                    table_rows.append(
                        row | {"id": len(table_rows), "company_id": symbol}
                    )
        return deliver(companies=companies(*tables_by_symbol), **tables)

    return write_delivery


def collect_by_first_column(df, *columns: str) -> dict:
    return {row[0]: row[1:] for row in df.select(df.columns[0], *columns).collect()}


# Rule code -> (function building input rows from a value, value at threshold, value just past it).
RULES = {
    "P1": (lambda x: make_balance_sheet(reserves=[300], borrowings=[x]), 30, 29.99),
    "P2": (lambda x: seller(roe=f"3 Years: {x}%"), 20, 20.05),
    "P3": (
        lambda x: make_profit_loss(dividend_payout=[0, x, 40, 40, 40, 40]),
        30,
        30.25,
    ),
    "P4": (lambda x: seller(compounded_sales_growth=f"10 Years: {x}%"), 15, 15.01),
    "P5": (lambda x: make_profit_loss(opm_percentage=[9, 1, 2, None, x]), 2, 2.01),
    "P6": (
        lambda x: make_profit_loss(net_profit=[9, 5, 5, 5]) | cash(0, x, 6, 6),
        5,
        5.01,
    ),
    "P7": (lambda x: seller(compounded_profit_growth=f"3 Years: {x}%"), 15, 15.14),
    "C1": (lambda x: seller(compounded_sales_growth=f"5 Years: {x}%"), 10, 9.99),
    "C2": (lambda x: make_balance_sheet(borrowings=[0.2, None, x]), 0.3, 0.31),
    "C3": (lambda x: make_profit_loss(opm_percentage=[3, 2, x]), 2, 1.99),
    "C4": (lambda x: make_balance_sheet(reserves=[0.2], borrowings=[x]), 0.3, 0.31),
    "C5": (lambda x: make_profit_loss(net_profit=[0.1]) | cash(x), 0.07, 0.06),
    "C6": (
        lambda x: make_profit_loss(operating_profit=[x, 1], interest=[0.35, 0]),
        0.7,
        0.69,
    ),
}


def test_rule_thresholds_are_exclusive(spark, market):
    at_threshold = {
        f"on {code}": make_rows(threshold)
        for code, (make_rows, threshold, _) in RULES.items()
    }
    input_dir = market(
        **at_threshold,
        **{code: make_rows(value) for code, (make_rows, _, value) in RULES.items()},
    )
    pros = scoring.fundamental_pros(spark, input_dir).collect()
    matches = pros + scoring.fundamental_cons(spark, input_dir).collect()
    assert sorted((row.symbol, row.rule) for row in matches) == sorted(
        zip(RULES, RULES)
    )
    figures = {row.rule: row.figure for row in pros if row.figure is not None}
    assert figures == {"P2": 20.1, "P3": 38.1, "P4": 15.0, "P7": 15.1}


def test_tied_slopes_get_average_rank(spark, market):
    input_dir = market(
        A=make_profit_loss(sales=[0.1, 0.2, 0.3], net_profit=[3, 2, 1]),
        B=make_profit_loss(sales=[7.7, 7.8], net_profit=[None, 5]),
        C=make_profit_loss(sales=[999, 4, 3, 2, 1], net_profit=[0, 8, 8, 8, 8]),
        D=make_profit_loss(sales=[1, None, 5], net_profit=[1, 2, 3]),
    )
    # Sales ranks are 2.5, 2.5, 1 and 4 out of 4; profit ranks are 1, 2.5, 2.5 and 4.
    assert collect_by_first_column(
        scoring.trend_score(spark, input_dir), "sales_slope", "trend_score"
    ) == {
        "A": (0.1, 43.75),
        "B": (0.1, 62.5),
        "C": (-1, 43.75),
        "D": (2, 100),
    }


def test_growth_score_handles_zero_sales(spark, market):
    input_dir = market(
        START=make_profit_loss(sales=[0, 0, 5, 4]),
        BOTH_WAYS=make_profit_loss(sales=[0, 5, 0, -5]),
        GAP=make_profit_loss(sales=[None, 100, None, 125]),
        SELLER=seller(
            compounded_sales_growth="3 Years: 2%", compounded_profit_growth="40%"
        ),
    )
    # No profit growth scores 20, and sales growth of 0, 2 and 12.5 scores 100 / 7, 20 and 50.
    assert collect_by_first_column(
        scoring.growth_score(spark, input_dir), "basis", "growth_score"
    ) == {
        "START": ("history", 60),
        "BOTH_WAYS": ("history", 17.14),
        "GAP": ("history", 35),
        "SELLER": ("seller", 60),
    }


def test_cashflow_score_mixes_periods_and_clips_cash_conversion(spark, market):
    input_dir = market(
        LOSS=cash(6000, None, investing_activity=[-1, 5000])
        | make_profit_loss(net_profit=[-100, None]),
        NO_PROFIT=cash(60_000),
    )
    # LOSS: 0.4 * 20 + 0.3 * 30 + 0.3 * 0. NO_PROFIT: 0.4 * 100 + 0.3 * 100 + 0.3 * 200 / 7.
    scores_df = scoring.cashflow_score(spark, input_dir)
    assert collect_by_first_column(scores_df, "conversion", "cashflow_score") == {
        "LOSS": (-2, 17),
        "NO_PROFIT": (0, 78.57),
    }


def test_weight_sensitivity_per_dimension(spark):
    columns = columns_of_type("double", *SCORE_COLUMNS, "overall_score")
    rows = weight_sensitivity(
        create_local_df(spark, [(0, 100, 0, 0, 0, 100, 30)], columns)
    ).collect()
    expected_changes = [
        (3.5 if is_max_score else 1.5) / 1.05 for is_max_score in (0, 1, 0, 0, 0, 1)
    ]
    assert [row.mean_abs_change for row in rows] == pytest.approx(expected_changes)
    assert [row.dimension for row in rows if row.most_sensitive] == ["growth"]


def test_stock_returns_handle_leap_day_and_45_day_start_tolerance(spark, deliver):
    # Three years before 29 February 2024 is 28 February 2021, and 45 days later is 14 April.
    close_by_date = {
        date(2016, 2, 29): 0.5,
        date(2021, 4, 14): 0.0,
        date(2021, 4, 15): 9.0,
    }
    close_by_date[date(2024, 2, 29)] = 128.0
    close_by_offset = {
        (day - date(2023, 12, 31)).days: close for day, close in close_by_date.items()
    }
    input_dir = deliver(
        price_quotes=[
            quote(offset, close, day=offset)
            for offset, close in close_by_offset.items()
        ]
    )
    returns_df = stock_returns(spark, input_dir).drop("symbol")
    assert collect_by_first_column(
        returns_df, "start_date", "stock_price_cagr_pct"
    ) == {
        "3Y": (date(2021, 4, 14), None),
        "5Y": (date(2016, 2, 29), 100),
        "10Y": (None, None),
    }


def test_fallback_cagr_ends_at_ttm_and_floors_negative_profit(spark, market):
    tables = make_profit_loss(sales=[100, None], net_profit=[-5, 0.02])
    tables["profitandloss"].append(entry(0, "", "TTM", sales=144, net_profit=0.04))
    cagr_df = fallback_cagr(
        spark, market(A=tables, COVERED=tables | {"analysis": [{"roe": "TTM: 1%"}]})
    )
    assert sorted(cagr_df.collect()) == [
        *(("A", period, 2, 20, 100) for period in ("10Y", "3Y", "5Y")),
        ("A", "TTM", 1, None, 100),
    ]


def test_row_can_violate_multiple_constraints(spark, deliver):
    rows = [
        entry(1, "A", 2024, sales="nan"),
        entry(2, "A", "Mar-24", sales="1,200", eps="-"),
    ]
    rows += [
        entry(3, "NULL", 2024),
        entry(4, "a" * 21, None),
        *[entry(5, "B" * 20, "x" * 20)] * 3,
    ]
    audit_df = constraint_audit(
        spark, deliver(companies=companies("A"), profitandloss=rows)
    )
    assert audit_df.where("table_name = 'profitandloss'").first()[1:] == (
        7,
        1,
        4,
        1,
        3,
        1,
        1,
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark, market):
    # The quartiles are 10 and 20, so the IQR fences are -5 and 35.
    margins = (-5.01, -5, 10, 12, 15, 18, 20, 35, 35.01)
    input_dir = market(
        **{f"S{n}": make_profit_loss(opm_percentage=[x]) for n, x in enumerate(margins)}
    )
    assert sorted(iqr_outliers(spark, input_dir).collect()) == [
        ("opm_percentage", "S0", "latest", -5.01, -5, 35),
        ("opm_percentage", "S8", "latest", 35.01, -5, 35),
    ]


def test_debt_views_use_latest_balance_sheet_without_forward_fill(spark, market):
    debts = {
        "TINY": 0.01,
        "TENTH": 1,
        "HALF": 10.05,
        "TWO": 20,
        "EDGE": 199.99,
        "OFF": 200,
    }
    input_dir = market(
        **{
            symbol: make_balance_sheet(reserves=[10], borrowings=[debt])
            for symbol, debt in debts.items()
        },
        BLANK=make_balance_sheet(reserves=[1, 1], borrowings=[7, None]),
    )
    overview = debt_overview(spark, input_dir).toPandas()
    panels = overview.sort_values("position").groupby("panel").agg(list)
    assert panels.amount["counts"] == [2, 3, 3]
    assert panels.amount["bins"] == [3, 0, 1, 0, 1, 0, 0, 2]
    assert panels.symbol["lowest_de"] == ["BLANK", *debts]
    assert panels.symbol["top_borrowers"] == list(debts)[::-1]
    debt_to_equity = dict(
        debt_health_scatter(spark, input_dir)
        .select("symbol", "debt_to_equity")
        .collect()
    )
    assert debt_to_equity == {
        "TINY": 0,
        "TENTH": 0.1,
        "HALF": 1.01,
        "TWO": 2,
        "EDGE": 20,
    }


def test_free_cash_flow_can_exceed_input_decimal_precision(spark, market):
    max_decimal = "9999999999999999.99"
    cash_flow_df = load_cash_flow(
        spark, market(A=cash(max_decimal, investing_activity=[max_decimal]))
    )
    assert str(cash_flow_df.first().free_cash_flow) == "19999999999999999.98"

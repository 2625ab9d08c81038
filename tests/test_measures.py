"""Test measures with groupings and filters that the standard reports do not use."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.measures.definitions import MEASURES
from ledgerloom.measures.evaluation import evaluate_measures
from ledgerloom.operators.frames import create_local_df
from ledgerloom.warehouse.market import Market, open_market
from tests.deliveries import companies, entry, history


@pytest.fixture
def market(spark, deliver) -> Market:
    input_dir = deliver(
        companies=companies("A", "B", "IDLE", roe_percentage="12"),
        sector_map=[{"symbol": "A", "sector": "IT"}],
        profitandloss=[
            *history("A", sales=[100, 110, 132]),
            entry(10, "A", "TTM", sales=140),
            entry(11, "B", 2022, sales=50),
            entry(12, "B", 2024, sales=60),
            entry(13, "B", "Dec 2023", sales=28),
            entry(14, "UNLISTED", 2024, sales=999),
        ],
        balancesheet=history("A", reserves=[10, 10], borrowings=[30, 1]),
    )
    return open_market(spark, input_dir)


def test_defines_28_measures():
    assert len(MEASURES) == 28


def test_yoy_growth_uses_prior_year_outside_period_filter(market):
    measures = ["total_revenue", "revenue_yoy_pct"]
    period_filter = F.col("fiscal_year") == 2024
    by_symbol_df = evaluate_measures(
        market, measures, by=["symbol"], periods=period_filter
    )
    assert sorted(by_symbol_df.collect()) == [("A", 132, 20), ("B", 88, None)]
    assert evaluate_measures(market, measures, periods=period_filter).collect() == [
        (220, 100)
    ]


def test_latest_debt_to_equity_respects_period_filter(market):
    measures = ["avg_debt_to_equity", "latest_debt_to_equity", "debt_flag"]
    assert evaluate_measures(market, measures).collect() == [(1.55, 0.1, "Has Debt")]
    assert evaluate_measures(
        market, measures, periods="fiscal_year < 2024"
    ).collect() == [(3, 3, "Has Debt")]


def test_period_independent_measures_repeat_per_period_with_null_grouping_key(market):
    measures = ["total_revenue", "avg_roe"]
    result_df = evaluate_measures(
        market, measures, by=["is_ttm", "website"], companies="sector = 'IT'"
    )
    assert sorted(result_df.collect()) == [
        (False, None, 342, 12),
        (True, None, 140, 12),
    ]
    roe_only_df = evaluate_measures(market, ["avg_roe"], by=["is_ttm"])
    assert sorted(roe_only_df.collect()) == [(False, 12), (True, 12)]


def test_health_measures_use_latest_run_per_group(spark, market):
    score_rows = [
        ("A", date(2024, 3, 31), 90.0, "EXCELLENT"),
        ("A", date(2025, 3, 31), 35.0, "WEAK"),
        ("B", date(2024, 3, 31), 85.0, "EXCELLENT"),
    ]
    schema = {"symbol": "string", "computed_on": "date"}
    schema |= {"overall_score": "double", "health_label": "string"}
    scores_df = create_local_df(spark, score_rows, schema)
    measures = ["health_label", "excellent_companies", "companies_needing_attention"]
    result_df = evaluate_measures(market, measures, by=["sector"], scores=scores_df)
    assert sorted(result_df.collect()) == [
        ("IT", "WEAK", 0, 1),
        ("Other", "EXCELLENT", 1, 0),
    ]


def test_rejects_unknown_measure(market):
    with pytest.raises(ValueError, match="ebitda"):
        evaluate_measures(market, ["ebitda"])


def test_groups_and_filters_by_year_date(market):
    period_filter = F.col("year_date") > date(2022, 3, 31)
    result_df = evaluate_measures(
        market,
        ["total_revenue", "revenue_yoy_pct"],
        ["year_date"],
        periods=period_filter,
    )
    assert sorted(result_df.collect()) == [
        (date(2023, 3, 31), 110, pytest.approx(100 * (110 / 150 - 1))),
        (date(2024, 3, 31), 220, 100),
    ]


def test_yoy_growth_by_label_compares_same_month_of_prior_year(spark, deliver):
    sales = {
        "Dec 2022": 10,
        "Mar 2023": 900,
        "Dec 2023": 12,
        "Mar 2024": 450,
        "Mar 2024 9m": 7,
    }
    rows = [
        entry(n, "A", period, sales=value)
        for n, (period, value) in enumerate(sales.items())
    ]
    market = open_market(spark, deliver(companies=companies("A"), profitandloss=rows))
    result_df = evaluate_measures(
        market, ["revenue_yoy_pct"], ["year_label"], periods="fiscal_year = 2024"
    )
    assert dict(result_df.collect()) == {
        "Dec 2023": 20,
        "Mar 2024": -50,
        "Mar 2024 (9m)": None,
    }


def test_groups_and_filters_by_latest_health_label(spark, market):
    old_date = date(2024, 3, 31)
    new_date = date(2025, 3, 31)
    score_rows = [
        ("A", old_date, 40.0, "WEAK"),
        ("A", new_date, 75.0, "GOOD"),
        ("B", new_date, 40.0, "WEAK"),
    ]
    schema = {"symbol": "string", "computed_on": "date"}
    schema |= {"overall_score": "double", "health_label": "string"}
    scores_df = create_local_df(spark, score_rows, schema)
    measures = ["companies", "total_revenue", "health_label"]
    period_filter = "fiscal_year = 2024"
    result_df = evaluate_measures(
        market, measures, ["health_label"], periods=period_filter, scores=scores_df
    )
    assert set(result_df.collect()) == {
        ("GOOD", 1, 132),
        ("WEAK", 1, 88),
        (None, 1, None),
    }
    weak_df = evaluate_measures(
        market, ["total_revenue"], companies="health_label = 'WEAK'", scores=scores_df
    )
    assert weak_df.collect() == [(138,)]
    scored_df = evaluate_measures(
        market, ["companies"], companies=F.col("health_label").isNotNull()
    )
    assert scored_df.collect() == [(2,)]


def test_measures_by_company_use_one_join_and_scale_partitions_with_input(
    spark, deliver, monkeypatch, capsys
):
    monkeypatch.setattr("ledgerloom.session.ROWS_PER_TASK", 1)
    num_years = spark.sparkContext.defaultParallelism + 20
    input_dir = deliver(
        companies=companies("A", "B"),
        profitandloss=[
            entry(n, "A", 1900 + n, dividend_payout=5) for n in range(num_years)
        ],
        cashflow=history("B", operating_activity=[1]),
    )
    measures = ["consistent_payer", "positive_fcf_rows"]
    result_df = evaluate_measures(
        open_market(spark, input_dir), measures, by=["symbol"]
    )

    result_df.explain()
    assert capsys.readouterr().out.count("Join ") == 1
    assert result_df.rdd.getNumPartitions() == num_years + 1
    assert sorted(result_df.collect()) == [("A", "Yes", 0), ("B", "No", 1)]

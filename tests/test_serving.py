"""Tests for search, comparison and leaderboard parameters, and for published documents."""

import json

import pytest

from ledgerloom.functions.sql import with_columns
from ledgerloom.operators.frames import create_local_df
from ledgerloom.schemas import columns_of_type
from ledgerloom.scoring.health import health_label
from ledgerloom.serving import queries, scoreboards
from ledgerloom.serving.directory import compare_companies, search_companies
from ledgerloom.warehouse.model import DIM_HEALTH_LABEL, SCORE_COLUMNS
from tests.comparison import published
from tests.deliveries import companies, history


@pytest.fixture(scope="module")
def directory(spark):
    rows = [
        ("AXBANK", "Zeta Ltd", "Banking"),
        ("B", None, "Banking"),
        ("C", "100% Bank", "IT"),
    ]
    rows += [(f"M{n:03d}", "Mill", "Mills") for n in range(120)]
    companies_df = create_local_df(
        spark, rows, columns_of_type("string", "symbol", "company_name", "sector")
    )
    return with_columns(
        companies_df, website="''", roce_percentage="NULL", roe_percentage="7"
    )


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("AXBANK", 85.0), ("B", 84.99), ("C", 100.0), ("M000", 34.99)]
    overall_df = create_local_df(
        spark, rows, {"symbol": "string", "overall_score": "double"}
    )
    score_exprs = dict.fromkeys(SCORE_COLUMNS, "overall_score")
    return with_columns(
        overall_df, **score_exprs, health_label=health_label("overall_score")
    )


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        ({"search": "ltd  BANK"}, ["AXBANK"]),
        ({"search": "%"}, ["C"]),
        ({"label": "excellent"}, ["AXBANK", "C"]),
        ({"sector": "bANKING", "order_by": "-company_name"}, ["AXBANK", "B"]),
        ({"order_by": "sector", "page_size": 2, "page": 2}, ["C", "M000"]),
        ({"page_size": 5000, "page": 2}, [f"M{n:03d}" for n in range(97, 120)]),
    ],
)
def test_search(directory, scores, parameters, expected):
    result_df = search_companies(directory, scores, **parameters).orderBy("position")
    assert [row.symbol for row in result_df.collect()] == expected


@pytest.mark.parametrize(
    "parameters", [{"order_by": "website"}, {"page": 0}, {"label": "GOOD"}]
)
def test_search_rejects_invalid_parameters(directory, parameters):
    with pytest.raises(ValueError):
        search_companies(directory, **parameters)


def test_compare_companies_by_symbol(directory, scores):
    comparison_df = compare_companies(["c", "C", "C", " C", "m001"], directory, scores)
    assert sorted(
        comparison_df.select("requested", "error", "roce", "overall_score").collect()
    ) == [
        (" C", "Not found", None, None),
        ("C", None, 0, 100),
        ("c", None, 0, 100),
        ("m001", None, 0, None),
    ]
    assert compare_companies("axbank", directory, scores).first().overall_score == 85
    with pytest.raises(ValueError, match="at least one"):
        compare_companies([], directory, scores)


def test_leaderboards_filter_by_sector(directory, scores):
    leaderboards_df = scoreboards.build_leaderboards(
        scoreboards.with_company_details(scores, directory), 1, 2, "banking"
    )
    assert sorted(
        leaderboards_df.filter("board = 'ALL'")
        .select("side", "position", "symbol")
        .collect()
    ) == [
        ("bottom", 1, "B"),
        ("bottom", 2, "AXBANK"),
        ("top", 1, "AXBANK"),
    ]


def test_score_bands_come_from_dimension_table_and_top_band_includes_100(spark, scores):
    bands = [(1, "LOW", 0, 85, ""), (2, "HIGH", 85, 100, "")]
    dimension_df = create_local_df(spark, bands, DIM_HEALTH_LABEL.columns)
    counts_df = scoreboards.count_companies_per_range(scores, dimension_df)
    assert dict(counts_df.dropna().select("band", "companies").collect()) == {
        "LOW": 2,
        "HIGH": 2,
    }


def test_profiles_are_published_as_json_and_queryable_by_symbol(spark, deliver, store):
    remarks = [{"id": 1, "company_id": "A", "cons": "Thin margins"}]
    input_dir = deliver(companies=companies("A", "B"), prosandcons=remarks)
    queries.company_profiles(spark, input_dir, store.root.path)
    assert [
        row.cons
        for row in queries.company_profiles(spark, input_dir, symbol="A").collect()
    ] == [["Thin margins"]]
    documents = published(store, "company_profiles").sort_values("symbol")
    assert list(documents.cons) == [["Thin margins"], []]
    assert documents.latest_score.isna().all()


def test_payout_series_is_capped(spark, deliver, store):
    rows = history("A", dividend_payout=[None, 50, 900], eps=[1, 2, 3])
    input_dir = deliver(companies=companies("A"), profitandloss=rows)
    panels_df = queries.dividend_overview(spark, input_dir, store.root.path)
    assert panels_df.filter("panel = 'top_payers'").first().amount == 900
    series = published(store, "payout_series").sort_values("position")
    assert list(series.payout_pct.fillna(-1)) == [-1, 50, 200] and list(series.eps) == [
        1,
        2,
        3,
    ]

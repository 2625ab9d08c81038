"""Test scalar parsing, numeric and formatting functions on edge-case inputs."""

from decimal import Decimal
from statistics import NormalDist

import pytest

from ledgerloom.functions import cells, numeric
from ledgerloom.functions.display import format_rupees
from ledgerloom.functions.normal import with_normal_quantile
from ledgerloom.functions.periods import PERIOD_COLUMNS, with_period_columns
from ledgerloom.functions.sql import literal
from ledgerloom.operators.frames import create_local_df


def evaluate_expression(
    spark, expression: str, values, sql_type: str = "string"
) -> dict:
    df = create_local_df(spark, list(zip(values)), {"x": sql_type})
    return dict(
        zip(values, (result for (result,) in df.selectExpr(expression).collect()))
    )


def test_parses_numbers_to_exact_decimal_or_null(spark):
    valid_inputs = {
        "12": "12",
        " -7.\t\r\n": "-7",
        "+.5": "0.5",
        "1.005": "1.01",
        "-2.675": "-2.68",
        "1.2345E+3": "1234.5",
        "9999999999999999.99": "9999999999999999.99",
        "0e50": "0",
        "1e-999999999": "0",
        "5e-0001": "0.5",
    }
    invalid_inputs = [
        "1,200",
        "12%",
        "-",
        ".",
        "",
        " ",
        "inf",
        "nan",
        "1e",
        "1 2",
        "1d",
        "--1",
        None,
    ]
    invalid_inputs += ["1e16", "9999999999999999.995", "1e999999999", "१२", "\x0b12"]
    expected = {cell: Decimal(n) for cell, n in valid_inputs.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate_expression(spark, cells.number("x"), expected) == expected


def test_null_if_missing_matches_only_exact_null_tokens(spark):
    expected = dict.fromkeys(["", "NULL", "Null", "null", "nan"])
    expected |= {cell: cell for cell in ("NaN", " ", "0")}
    assert evaluate_expression(spark, cells.null_if_missing("x"), expected) == expected


def test_parses_period_labels(spark):
    expected = {
        "ttm ": ("TTM", None, 999999, True, False),
        "2024": ("Mar 2024", 2024, 202403, False, False),
        "2024.5": ("Sep 2024", 2025, 202409, False, True),
        "Sep 2024": ("Sep 2024", 2025, 202409, False, False),
        "jAN-24\n": ("Jan 2024", 2024, 202401, False, False),
        "DEC \t2012": ("Dec 2012", 2013, 201212, False, False),
        "Mrz 2020": ("Mrz 2020", 2020, 202003, False, False),
        "Mar 2016 9m": ("Mar 2016 (9m)", 2016, 201604, False, True),
        "apr 2016  ($1)\nx": ("Apr 2016 (($1)\nx)", 2017, 201605, False, True),
        "March 2020": ("March 2020", None, 0, False, False),
        "Mar 20201": ("Mar 20201", None, 0, False, False),
        "(24.5)": ("(24.5)", None, 0, False, False),
        " ": ("", None, 0, False, False),
        "nan": (None,) * 5,
    }
    df = with_period_columns(
        create_local_df(spark, list(zip(expected)), {"year": "string"})
    )
    assert {
        r[0]: r[1:] for r in df.select("year", *PERIOD_COLUMNS).collect()
    } == expected


def test_parses_seller_period_and_value(spark):
    expected = {
        "10 Years:     21%": ("10Y", 21),
        "ttm: -3.5 %": ("TTM", -3.5),
        "TTM or 1 year: -2%": ("1Y", -2),
        "Last Year: 12%": (None, 12),
        "5 Years: 1-2% or 3%": ("5Y", None),
        "3 YEARS: %": (None, None),
    }
    struct_expr = f"struct({cells.seller_period('x')}, {cells.seller_value('x')})"
    assert evaluate_expression(spark, struct_expr, expected) == expected


def test_numeric_expressions_handle_floating_point_error_and_edge_cases(spark):
    expected = {
        numeric.safe_divide("0.3", "0.1"): 3.0,
        numeric.safe_divide("1", "0"): None,
        numeric.percent_change("0.9", "0.3"): 200.0,
        numeric.round_half_up("1.005D", 2): 1.01,
        numeric.round_half_up("100 * (0.99995D - 1)", 2): -0.01,
        numeric.round_half_up("123456789.1D * 0.85", 2): 104938270.74,
        numeric.round_half_up("1.00499999D", 2): 1.0,
        numeric.exceeds("0.1D + 0.2D", "0.3D"): False,
        numeric.min_max_scale("double('inf')", -5, 30): 100.0,
        numeric.min_max_scale("double(NULL)", -5, 30): None,
        numeric.cagr_pct("5", "0", "3"): -100.0,
        numeric.cagr_pct("5", "-1", "3"): None,
        literal("it's \\ 100%"): "it's \\ 100%",
    }
    assert dict(zip(expected, spark.range(1).selectExpr(*expected).first())) == expected


def test_formats_rupee_amounts(spark):
    expected = {
        "0": "₹0 Cr",
        "999.5": "₹1000 Cr",
        "1500": "₹2 K",
        "-2500": "₹-3 K",
        "100000": "₹1.0 L Cr",
        "1234500000000": "₹12345000.0 L Cr",
    }
    assert (
        evaluate_expression(spark, format_rupees("x"), expected, "decimal(18,2)")
        == expected
    )


def test_normal_quantile_is_accurate_in_all_three_approximation_regions(spark):
    probabilities = [1e-300, 1e-12, 1e-5, 0.07, 0.08, 0.5, 0.9, 0.999, 1 - 1e-13]
    df = create_local_df(spark, list(zip(probabilities)), {"p": "double"})
    for p, quantile in with_normal_quantile(df, "z", "p").collect():
        assert quantile == pytest.approx(NormalDist().inv_cdf(p), rel=1e-14)

"""Explicit schemas for all warehouse inputs. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

AMOUNT_TYPE = "decimal(18,2)"


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the same SQL type."""
    return dict.fromkeys(names, sql_type)


@dataclass(frozen=True)
class Export:
    """Schema of one of the seven exported source tables. All values arrive as strings.

    Among rows with the same key, the one with the highest `entry_column` is the latest.
    """

    name: str
    leading_columns: tuple[str, ...]
    numbers: tuple[str, ...] = ()
    entry_column: str = "id"
    symbol_column: str = "company_id"

    @property
    def source_columns(self) -> tuple[str, ...]:
        """Column names in the order they appear in spreadsheets and SQL dumps."""
        return self.leading_columns + self.numbers

    @property
    def columns(self) -> dict[str, str]:
        return columns_of_type("string", *self.source_columns) | {
            self.entry_column: "bigint"
        }


COMPANIES = Export(
    "companies",
    (
        "symbol",
        "company_logo",
        "company_name",
        "chart_link",
        "about_company",
        "website",
        "nse_profile",
        "bse_profile",
    ),
    ("face_value", "book_value", "roce_percentage", "roe_percentage"),
    entry_column="row_id",
    symbol_column="symbol",
)
PROFIT_LOSS = Export(
    "profitandloss",
    ("id", "company_id", "year"),
    (
        "sales",
        "expenses",
        "operating_profit",
        "opm_percentage",
        "other_income",
        "interest",
        "depreciation",
        "profit_before_tax",
        "tax_percentage",
        "net_profit",
        "eps",
        "dividend_payout",
    ),
)
BALANCE_SHEET = Export(
    "balancesheet",
    ("id", "company_id", "year"),
    (
        "equity_capital",
        "reserves",
        "borrowings",
        "other_liabilities",
        "total_liabilities",
        "fixed_assets",
        "cwip",
        "investments",
        "other_asset",
        "total_assets",
    ),
)
CASH_FLOW = Export(
    "cashflow",
    ("id", "company_id", "year"),
    ("operating_activity", "investing_activity", "financing_activity", "net_cash_flow"),
)
VENDOR_TEXT_COLUMNS = (
    "compounded_sales_growth",
    "compounded_profit_growth",
    "stock_price_cagr",
    "roe",
)
VENDOR_METRICS = tuple(f"{column}_pct" for column in VENDOR_TEXT_COLUMNS)
ANALYSIS = Export("analysis", ("id", "company_id", *VENDOR_TEXT_COLUMNS))
REMARKS = Export("prosandcons", ("id", "company_id", "pros", "cons"))
ANNUAL_REPORTS = Export(
    "annual_reports", ("id", "company_id", "year", "annual_report_url")
)

STATEMENTS = (PROFIT_LOSS, BALANCE_SHEET, CASH_FLOW)
EXPORTS = (COMPANIES, *STATEMENTS, ANALYSIS, REMARKS, ANNUAL_REPORTS)
EXPORT_NAMES = tuple(export.name for export in EXPORTS)


@dataclass(frozen=True)
class Feed:
    """Schema of a typed input other than the exported tables."""

    name: str
    columns: Columns


SECTOR_MAP = Feed("sector_map", columns_of_type("string", "symbol", "sector"))
PRICE_QUOTES = Feed(
    "price_quotes",
    {
        "quote_id": "bigint",
        "ticker": "string",
        "price_date": "date",
        "close_price": "double",
        "fetched_at": "timestamp",
        "received_at": "timestamp",
    },
)
PRICE_BATCHES = Feed(
    "price_batches",
    {
        "batch_id": "bigint",
        "price_date": "date",
        "fetched_at": "timestamp",
        "tickers": "array<string>",
        "closes": "array<double>",
    },
)
SHEET_ROWS = Feed(
    "sheet_rows",
    {
        "workbook_id": "bigint",
        "sheet": "string",
        "row_no": "int",
        "cells": "array<string>",
    },
)
SQL_DUMPS = Feed("sql_dumps", {"dump_id": "bigint", "sql_text": "string"})
LANDED_PROFIT_LOSS = Feed(
    PROFIT_LOSS.name, PROFIT_LOSS.columns | {"received_at": "timestamp"}
)

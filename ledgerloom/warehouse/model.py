"""Star schema definition: four dimension tables and eleven fact tables."""

from ledgerloom.functions.periods import PERIOD_COLUMNS
from ledgerloom.functions.ratios import get_ratio_column_types
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    BALANCE_SHEET,
    CASH_FLOW,
    COMPANIES,
    PROFIT_LOSS,
    VENDOR_METRICS,
    Columns,
    Export,
    columns_of_type,
)
from ledgerloom.sources.store import TableSpec

# Maps export column names to warehouse column names where they differ.
FACT_COLUMN_RENAMES = {
    "opm_percentage": "opm_pct",
    "tax_percentage": "tax_pct",
    "dividend_payout": "dividend_payout_pct",
}

SCORE_COLUMNS = (
    "profitability_score",
    "growth_score",
    "leverage_score",
    "cashflow_score",
    "dividend_score",
    "trend_score",
)


def _table(
    name: str, columns: Columns, *key: str, slice_by: str | None = None
) -> TableSpec:
    return TableSpec("warehouse", name, columns, key, slice_by)


def _build_statement_fact_spec(name: str, statement: Export) -> TableSpec:
    """Build a spec partitioned by denormalised fiscal year, so loads rewrite only affected years."""
    columns = {
        "symbol": "string",
        "year_id": "int",
        "fiscal_year": "int",
        "source_id": "bigint",
    }
    columns |= columns_of_type(
        AMOUNT_TYPE,
        *(FACT_COLUMN_RENAMES.get(column, column) for column in statement.numbers)
    )
    columns |= get_ratio_column_types(statement)
    partition_expr = "coalesce(string(fiscal_year), 'undated')"
    return _table(name, columns, "symbol", "year_id", slice_by=partition_expr)


DIM_COMPANY = _table(
    "dim_company",
    columns_of_type(
        "string", "symbol", "company_name", "sector", "company_logo", "website"
    )
    | columns_of_type(
        "string", "nse_profile", "bse_profile", "chart_link", "about_company"
    )
    | columns_of_type(AMOUNT_TYPE, *COMPANIES.numbers),
    "symbol",
)
DIM_SECTOR = _table(
    "dim_sector", {"sector_id": "int", "sector_name": "string"}, "sector_name"
)
DIM_YEAR = _table(
    "dim_year",
    {"year_label": "string", "year_id": "int"} | PERIOD_COLUMNS | {"year_date": "date"},
    "year_label",
)
DIM_HEALTH_LABEL = _table(
    "dim_health_label",
    {"label_id": "int", "label_name": "string"}
    | {"min_score": "int", "max_score": "int", "color_hex": "string"},
    "label_name",
)

STATEMENT_FACTS = {
    PROFIT_LOSS: _build_statement_fact_spec("fact_profit_loss", PROFIT_LOSS),
    BALANCE_SHEET: _build_statement_fact_spec("fact_balance_sheet", BALANCE_SHEET),
    CASH_FLOW: _build_statement_fact_spec("fact_cash_flow", CASH_FLOW),
}
# Uses a wider decimal than AMOUNT_TYPE because growth from a tiny base can be very large.
FACT_ANALYSIS = _table(
    "fact_analysis",
    columns_of_type("string", "symbol", "period")
    | columns_of_type("decimal(24,2)", *VENDOR_METRICS)
    | {"computed": "boolean"},
    "symbol",
    "period",
)
FACT_PROS_CONS = _table(
    "fact_pros_cons",
    {"symbol": "string", "source_id": "bigint", "is_pro": "boolean"}
    | columns_of_type("string", "text", "source", "dimension")
    | {"confidence": "double"},
    slice_by="source",
)
FACT_DOCUMENTS = _table(
    "fact_documents",
    {
        "symbol": "string",
        "source_id": "bigint",
        "year": "string",
        "annual_report_url": "string",
    },
)
FACT_STOCK_PRICE = _table(
    "fact_stock_price",
    {"symbol": "string", "price_date": "date", "close_price": "decimal(12,4)"}
    | {"quote_id": "bigint", "fetched_at": "timestamp"},
    "symbol",
    "price_date",
    slice_by="year(price_date)",
)
FACT_SCORES = _table(
    "fact_ml_scores",
    {"symbol": "string", "computed_on": "date"}
    | columns_of_type("double", *SCORE_COLUMNS, "overall_score")
    | {"health_label": "string"},
    "symbol",
    "computed_on",
    slice_by="computed_on",
)
FACT_ANOMALY_FLAGS = _table(
    "fact_anomaly_flags",
    columns_of_type("string", "symbol", "year_label", "metric")
    | {"fiscal_year": "int", "z_score": "double"}
    | {"direction": "string", "method": "string", "flagged_at": "date"},
    "symbol",
    "year_label",
    "metric",
    "method",
    slice_by="method",
)
FACT_PEER_MAPPING = _table(
    "fact_peer_mapping",
    {"symbol": "string", "peer_rank": "int", "peer_symbol": "string"}
    | {"similarity_score": "double", "computed_at": "date"},
    "symbol",
    "peer_rank",
)
FACT_TREND_LABELS = _table(
    "fact_trend_labels",
    columns_of_type("string", "symbol", "metric")
    | columns_of_type("double", "slope", "slope_pct")
    | {"trend": "string", "computed_at": "date"},
    "symbol",
    "metric",
)

DIMENSIONS = (DIM_HEALTH_LABEL, DIM_SECTOR, DIM_COMPANY, DIM_YEAR)
FACTS = (
    *STATEMENT_FACTS.values(),
    FACT_ANALYSIS,
    FACT_PROS_CONS,
    FACT_DOCUMENTS,
    FACT_STOCK_PRICE,
    FACT_SCORES,
    FACT_ANOMALY_FLAGS,
    FACT_PEER_MAPPING,
    FACT_TREND_LABELS,
)

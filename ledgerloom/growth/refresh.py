"""Replace the data vendor's approximate metrics with ones computed from statements and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import to_aliased_columns, select_columns
from ledgerloom.growth.compound import (
    compute_price_cagr,
    compute_statement_cagr,
    with_return_on_equity,
)
from ledgerloom.operators.frames import with_totals
from ledgerloom.operators.ranking import top_n_rows
from ledgerloom.operators.series import aggregate_by_symbol
from ledgerloom.session import run_concurrently
from ledgerloom.sources.store import Store, TableSpec
from ledgerloom.warehouse.market import Market, StoredMarket
from ledgerloom.warehouse.model import FACT_ANALYSIS
from ledgerloom.warehouse.prices import get_price_table

SKIPPED_COMPANIES = TableSpec("rejected", "growth_analysis", {"symbol": "string"})


def compute_growth_analysis(market: Market, prices_df: DataFrame) -> DataFrame:
    """Compute the rows of the analysis table. Stock returns are null where prices are missing."""
    metrics_df = with_return_on_equity(compute_statement_cagr(market), market.companies)
    return select_columns(
        metrics_df.join(compute_price_cagr(prices_df), ["symbol", "period"], "left"),
        "symbol",
        "period",
        "stock_price_cagr_pct",
        "roe_pct",
        compounded_sales_growth_pct="sales_cagr_pct",
        compounded_profit_growth_pct="profit_cagr_pct",
        computed="true",
    )


def refresh_analysis(store: Store) -> None:
    """Upsert metrics computed from the stored statements and the price table, if it exists.

    Companies with insufficient history are written to `rejected/growth_analysis`.
    """
    market = StoredMarket(store)
    table = store.table(FACT_ANALYSIS)
    prices_df = get_price_table(store).read()
    upsert_stats, priced_symbol_count = run_concurrently(
        store.spark,
        [
            lambda: table.upsert(compute_growth_analysis(market, prices_df)),
            prices_df.select("symbol").distinct().count,
        ],
    )
    skipped_df = market.companies.join(
        table.read().filter("computed"), "symbol", "left_anti"
    )
    store.report(
        "growth_analysis",
        **upsert_stats._asdict(),
        symbols_with_prices=priced_symbol_count,
        skipped_companies=store.table(SKIPPED_COMPANIES).replace(skipped_df),
    )


def verify_analysis(analysis_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the symbols with the widest ROE spread across periods, plus stock return coverage.

    A zero spread for all symbols would mean that every period fell back to the company master.
    """
    spreads_df = aggregate_by_symbol(
        analysis_df, roe_spread="double(max(roe_pct) - min(roe_pct))"
    ).dropna()
    top_spreads_df = top_n_rows(spreads_df, [F.desc("roe_spread"), "symbol"], count)
    coverage_aggs = to_aliased_columns(
        total_rows="count(*)", rows_with_stock_cagr="count(stock_price_cagr_pct)"
    )
    return with_totals(
        top_spreads_df.select("position", "symbol", "roe_spread"),
        analysis_df.agg(*coverage_aggs),
    )

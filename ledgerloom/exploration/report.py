"""Build the full exploratory report as one long-format table, cleaning the statements only once."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.exploration import distributions, histories, snapshot
from ledgerloom.functions.numeric import mean_amount
from ledgerloom.functions.sql import with_columns, literal
from ledgerloom.operators.frames import unpivot_numeric, union_all
from ledgerloom.operators.histogram import equal_width_histogram
from ledgerloom.operators.series import aggregate_by_symbol, outer_join_on_symbol
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS, columns_of_type
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.store import TableSpec
from ledgerloom.warehouse.market import Market

REVENUE_BINS = 30
GROWTH_BINS = 50

# Each row holds one value: a `measure` of a `subject` (a symbol, sector, metric or bin), with an
# optional `category` within its section.
REPORT = TableSpec(
    "published",
    "exploration_report",
    {"section_no": "int"}
    | columns_of_type("string", "section", "category", "subject", "measure")
    | {"value": "double"},
)


def _entries(
    df: DataFrame, subject: str, category: str = "NULL", measures: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `df` into report rows. `measures` defaults to all non-string columns but `subject`."""
    measures = measures or [
        name for name, dtype in df.dtypes if dtype != "string" and name != subject
    ]
    key_exprs = [f"string({category}) AS category", f"string({subject}) AS subject"]
    return unpivot_numeric(df, key_exprs, measures, name="measure")


def _compute_analyses(market: Market) -> dict[str, DataFrame]:
    """Compute the report's source tables concurrently, checkpointing each so it runs only once."""
    companies_df = market.directory.select(
        "symbol", "sector", "roe_percentage", "roce_percentage"
    )
    input_dfs = [companies_df, market.dated(PROFIT_LOSS)]
    input_dfs += [
        snapshot.get_latest_values(market, [s]) for s in (BALANCE_SHEET, CASH_FLOW)
    ]
    companies_df, profit_loss_df, *other_latest_dfs = run_concurrently(
        market.spark, (partial(checkpoint, df) for df in input_dfs)
    )
    latest_df = checkpoint(
        outer_join_on_symbol(
            [
                snapshot.get_latest_statement_values(profit_loss_df, PROFIT_LOSS),
                *other_latest_dfs,
            ]
        )
    )
    sectors_df = companies_df.select("symbol", "sector")
    growth_df = distributions.rank_growth_ascending(
        distributions.compute_filtered_sales_growth(profit_loss_df)
    )

    builders: dict[str, Callable[[], DataFrame]] = {
        "latest": lambda: latest_df.join(sectors_df, "symbol", "left"),
        "revenue_bins": lambda: equal_width_histogram(latest_df, "sales", REVENUE_BINS),
        "extremes": lambda: snapshot.extremes(latest_df, companies_df),
        "correlations": lambda: distributions.compute_metric_correlations(
            latest_df, companies_df
        ),
        "medians": lambda: snapshot.compute_sector_medians(latest_df, sectors_df),
        "completeness": lambda: histories.completeness(profit_loss_df),
        "growth_bins": lambda: equal_width_histogram(
            growth_df, "growth_pct", GROWTH_BINS
        ),
        "normality": lambda: distributions.run_normality_test(growth_df, "growth_pct"),
        "qq": lambda: distributions.compute_qq_points(growth_df, "growth_pct"),
        "outliers": lambda: distributions.find_iqr_outliers(latest_df, growth_df),
        "grids": lambda: histories.pivot_by_fiscal_year(profit_loss_df, sectors_df),
        "stated_growth": lambda: histories.pivot_sales_growth_by_period(
            market.analysis
        ),
        "risk": lambda: snapshot.classify_interest_coverage_risk(latest_df),
        "payouts": lambda: aggregate_by_symbol(
            profit_loss_df, mean_payout=mean_amount("dividend_payout")
        ),
        "quadrants": lambda: snapshot.quadrants(latest_df, sectors_df),
        "summaries": lambda: distributions.describe_metrics(latest_df),
    }
    jobs = (lambda build=build: checkpoint(build()) for build in builders.values())
    return dict(zip(builders, run_concurrently(market.spark, jobs)))


def build_report(market: Market) -> DataFrame:
    """Build all twenty sections with the `REPORT` schema, dropping rows with a null value."""
    tables = _compute_analyses(market)
    latest_df = tables["latest"]
    medians_df = tables["medians"]
    completeness_df = tables["completeness"]

    def build_extremes_section(condition: str) -> DataFrame:
        return _entries(
            tables["extremes"].filter(condition), "symbol", "side || ' ' || metric"
        )

    def build_pivot_section(name: str) -> DataFrame:
        return _entries(tables["grids"].filter(f"grid = '{name}'"), "symbol")

    def with_summary(section_df: DataFrame, metric: str) -> DataFrame:
        summary_df = tables["summaries"].filter(f"metric = '{metric}'")
        return section_df.union(_entries(summary_df, "metric", "'summary'"))

    sections = {
        "revenue_distribution": with_summary(
            _entries(tables["revenue_bins"], "bin"), "sales"
        ),
        "revenue_extremes": build_extremes_section("metric = 'sales'"),
        "profit_and_return_extremes": build_extremes_section("metric != 'sales'"),
        "correlations": _entries(tables["correlations"], "metric_b", "metric_a"),
        "sector_medians": _entries(medians_df, "sector", "metric"),
        "null_shares": _entries(
            completeness_df,
            "symbol",
            measures=[*histories.NULL_RATE_COLUMNS, "sparse_coverage"],
        ),
        "year_coverage": _entries(
            completeness_df, "symbol", "history", ["fiscal_years"]
        ),
        "growth_distribution": union_all(
            [
                _entries(tables["growth_bins"], "bin", "'histogram'"),
                _entries(tables["normality"], "'sales_growth'", "'normality'"),
                _entries(tables["qq"], "position", "'qq_plot'"),
            ]
        ),
        "outliers": _entries(
            tables["outliers"], "symbol", "metric || ' ' || year_label"
        ),
        "revenue_against_profit": _entries(
            latest_df, "symbol", "sector", ["sales", "net_profit"]
        ),
        "it_margins": build_pivot_section("it_opm"),
        "sector_debt": _entries(
            medians_df.filter("metric = 'debt_to_equity'"), "sector"
        ),
        "free_cash_flow": with_summary(
            _entries(latest_df, "symbol", "sector", ["free_cash_flow"]),
            "free_cash_flow",
        ),
        "banking_eps": build_pivot_section("banking_eps"),
        "stated_sales_growth": _entries(tables["stated_growth"], "symbol"),
        "interest_coverage_risk": _entries(tables["risk"], "symbol", "risk"),
        "dividend_payouts": _entries(tables["payouts"], "symbol"),
        "margin_and_debt_quadrants": _entries(tables["quadrants"], "symbol", "sector"),
        "sales_growth_by_year": build_pivot_section("sales_growth"),
        "summary_statistics": _entries(tables["summaries"], "metric"),
    }
    section_dfs = (
        with_columns(section_df, section_no=str(section_no), section=literal(name))
        for section_no, (name, section_df) in enumerate(sections.items(), start=1)
    )
    return union_all(section_dfs).filter("value IS NOT NULL").select(*REPORT.columns)

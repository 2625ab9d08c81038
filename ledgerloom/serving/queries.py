"""Entry points for the directory, company documents, scoreboards and dashboards."""

from collections.abc import Sequence
from contextlib import closing

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import union_all
from ledgerloom.schemas import SECTOR_MAP
from ledgerloom.scoring.dimensions import SCORING_METRICS, year_end_runs
from ledgerloom.scoring.health import (
    get_best_scores,
    get_current_scores,
    get_or_compute_history,
)
from ledgerloom.scoring.insights import insights_from_scores
from ledgerloom.serving import dashboards, directory, documents, scoreboards
from ledgerloom.serving.lookup import CompanyLookup
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.similarity.features import MEAN_FEATURES
from ledgerloom.similarity.peers import get_current_peers
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.dimensions import load_health_bands
from ledgerloom.warehouse.held import CachedMarket
from ledgerloom.warehouse.market import Market, StoredMarket, open_market
from ledgerloom.warehouse.model import DIM_COMPANY, DIM_HEALTH_LABEL, FACT_SCORES

# The columns of each statement required for scoring and peer search.
PROFILE_METRICS = {
    s: (*SCORING_METRICS[s], *features.values())
    for s, features in MEAN_FEATURES.items()
}


def _load_scored_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    market = open_market(spark, data_dir)
    return scoreboards.with_company_details(
        get_current_scores(market), market.directory
    )


def company_search(
    spark: SparkSession,
    data_dir: str,
    sector: str | None = "banking",
    label: str | None = "weak",
    search: str | None = "bank LTD",
    order_by: str = "company_name",
    page_size: int = directory.PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Search the directory, by default for weak banks. Pass None to disable a filter."""
    market = open_market(spark, data_dir)
    return directory.search_companies(
        market.directory,
        get_current_scores(market) if label else None,
        sector=sector,
        label=label,
        search=search,
        order_by=order_by,
        page_size=page_size,
        page=page,
    )


def company_compare(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Compare companies, defaulting to those in the delivery's sector map, or all if it has none."""
    market = open_market(spark, data_dir)
    delivery = Delivery(spark, data_dir)
    requested_symbols = symbols
    if symbols is None:
        companies = (
            delivery.read(SECTOR_MAP) if delivery.has(SECTOR_MAP) else market.companies
        )
        requested_symbols = companies.select("symbol")
    return directory.compare_companies(
        requested_symbols, market.directory, get_current_scores(market)
    )


def _scores_and_peers(market: Market, symbol: str | None) -> list[DataFrame]:
    """Return the current scores and peers.

    When both must be computed, each statement is shuffled once and cached on disk for reuse.
    """

    def run_jobs(source: Market) -> list[DataFrame]:
        jobs = [
            lambda: get_current_scores(source),
            lambda: get_current_peers(source, symbol),
        ]
        return run_concurrently(source.spark, jobs)

    if isinstance(market, StoredMarket):
        return run_jobs(market)
    with closing(
        CachedMarket(market, PROFILE_METRICS, StorageLevel.DISK_ONLY)
    ) as cached_market:
        return run_jobs(cached_market)


def company_profiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Publish every company's profile as a JSON document or, given a symbol, look one up."""
    market = open_market(spark, data_dir)
    scores, peers = _scores_and_peers(market, symbol)
    remarks = union_all([market.remarks, insights_from_scores(scores)])
    profiles = documents.build_profiles(
        market.directory, scores, remarks, peers, symbol
    )
    if symbol is None:
        profiles = checkpoint(profiles)
        Store(spark, store_dir).publish("company_profiles", profiles, "json")
    return profiles


def company_pages(
    spark: SparkSession, store_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the stored data for one company, or for all, as JSON records by section."""
    return CompanyLookup(Store(spark, store_dir), symbol).page()


def statement_series_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    include_ttm: bool = True,
) -> DataFrame:
    """Publish each company's statements and vendor metrics as ordered JSON series."""
    series = documents.statement_series(open_market(spark, data_dir), include_ttm)
    return Store(spark, store_dir).publish("statement_series", series, "json").read()


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    top: int = 20,
    bottom: int = 10,
    sector: str | None = None,
) -> DataFrame:
    """Return the highest- and lowest-scoring companies, overall and within each health label."""
    return scoreboards.build_leaderboards(
        _load_scored_companies(spark, data_dir), top, bottom, sector
    )


def best_ever_leaderboard(
    spark: SparkSession, data_dir: str, top: int = 20, sector: str | None = None
) -> DataFrame:
    """Rank companies by their best score in any stored run, falling back to five year-end runs."""
    market = open_market(spark, data_dir)
    best_scores = get_best_scores(get_or_compute_history(market, year_end_runs()))
    return scoreboards.get_top_companies(
        scoreboards.with_company_details(best_scores, market.directory), top, sector
    )


def sector_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every company within its sector by health score."""
    return scoreboards.rank_within_sector(_load_scored_companies(spark, data_dir))


def sector_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sectors by their mean overall and dimension scores."""
    return scoreboards.sector_means(
        _load_scored_companies(spark, data_dir), company_count="count(*)"
    )


def sector_history_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compare sectors by their mean scores across all stored runs, weighting each row equally."""
    store = Store(spark, store_dir)
    history = scoreboards.with_company_details(
        store.read(FACT_SCORES), store.read(DIM_COMPANY)
    )
    count_exprs = {"company_count": "count(DISTINCT symbol)", "score_rows": "count(*)"}
    return scoreboards.sector_means(history, **count_exprs)


def health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline health metrics for the market and for each sector."""
    return scoreboards.compute_headline_metrics(_load_scored_companies(spark, data_dir))


def score_distribution(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count companies per ten-point score bin and per band of the stored label dimension."""
    store = Store(spark, store_dir)
    load_health_bands(store)
    scores = get_current_scores(open_market(spark, data_dir))
    return scoreboards.count_companies_per_range(scores, store.read(DIM_HEALTH_LABEL))


def company_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's sales, growth and cash conversion by period, formatted for display."""
    return dashboards.deep_dive_timeline(open_market(spark, data_dir))


def growth_margin_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's sales growth, profit growth and margins by period."""
    return dashboards.growth_and_margins(open_market(spark, data_dir))


def debt_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's borrowings, net worth and financing cash flow by period."""
    return dashboards.debt_timeline(open_market(spark, data_dir))


def debt_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leverage dashboard panels."""
    return dashboards.debt_dashboard(open_market(spark, data_dir))


def debt_health_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indebted company's debt-to-equity ratio and health score for a scatter plot."""
    market = open_market(spark, data_dir)
    scored_df = scoreboards.with_company_details(
        get_current_scores(market), market.directory
    )
    return dashboards.debt_vs_health(market, scored_df)


def dividend_overview(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the dividend dashboard panels and publish each company's payout and EPS series."""
    store = Store(spark, store_dir)
    market = open_market(spark, data_dir)
    panels, _ = run_concurrently(
        spark,
        [
            lambda: dashboards.dividend_dashboard(market),
            lambda: store.publish("payout_series", dashboards.payout_timeline(market)),
        ],
    )
    return panels

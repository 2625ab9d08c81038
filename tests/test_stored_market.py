"""Tests for queries that read from a loaded warehouse instead of a source delivery."""

import json
from datetime import date

import pytest

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.anomalies.queries import (
    anomaly_feed,
    stored_anomaly_feed,
    zscore_anomalies,
)
from ledgerloom.plans.queries import nightly_refresh, research_refresh
from ledgerloom.plans.summaries import flags_and_peers
from ledgerloom.scoring.health import get_current_scores
from ledgerloom.scoring.queries import score_history
from ledgerloom.serving.queries import (
    company_compare,
    company_pages,
    company_profiles,
    sector_history_summary,
)
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import open_market
from ledgerloom.warehouse.model import DIM_COMPANY, FACT_ANOMALY_FLAGS
from ledgerloom.warehouse.queries import load_dim_company, load_stock_prices
from tests.comparison import assert_same_rows, collect_rows
from tests.deliveries import companies, history

SUNDAY = date(2025, 4, 6)


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory) -> Store:
    store_path = str(tmp_path_factory.mktemp("store"))
    for job in (nightly_refresh, load_stock_prices):
        job(spark, awkward_dir, store_path)
    research_refresh(spark, f"{store_path}/clean", store_path)
    zscore_anomalies(spark, store_path, store_path, SUNDAY)
    return Store(spark, store_path)


@pytest.fixture
def no_models(monkeypatch):
    """Make any attempt to run anomaly detection or peer search raise an error."""
    monkeypatch.delattr("ledgerloom.anomalies.flags.detect_flags")
    monkeypatch.delattr("ledgerloom.similarity.peers.FeatureMatrix")


def test_feeds_include_both_detectors_with_stored_dates(spark, loaded, no_models):
    def newest_first_key(flag: dict) -> tuple:
        recency_key = -flag["flagged_at"].toordinal(), -(flag["fiscal_year"] or 0)
        return *recency_key, flag["symbol"], flag["metric"], flag.pop("year_label")

    store_path, expected_feeds = loaded.root.path, {}
    for flag in sorted(
        collect_rows(loaded.read(FACT_ANOMALY_FLAGS)), key=newest_first_key
    ):
        for feed_name in ("(all)", flag["method"], flag["metric"]):
            feed = expected_feeds.setdefault(feed_name, [])
            feed.append({"feed": feed_name, "position": len(feed) + 1} | flag)
    assert_same_rows(
        stored_anomaly_feed(spark, store_path), sum(expected_feeds.values(), [])
    )
    assert {flag["flagged_at"] for flag in expected_feeds["isolation_forest"]} == {
        DEFAULT_RUN_DATE
    }
    assert anomaly_feed(spark, store_path, "isolation_forest", None).count() == len(
        expected_feeds["multi-metric"]
    )
    assert stored_anomaly_feed(spark, store_path, "zscore", "multi-metric").count() == 0


def test_feed_from_delivery_runs_requested_detector(spark, loaded, awkward_dir):
    feed_dfs = (
        anomaly_feed(spark, path, None, "multi-metric")
        for path in (awkward_dir, loaded.root.path)
    )
    assert_same_rows(*feed_dfs)


def test_company_compare_defaults_to_all_stored_companies(spark, loaded):
    assert (
        company_compare(spark, loaded.root.path).count()
        == loaded.table(DIM_COMPANY).count()
    )


def test_history_includes_all_runs_and_current_scores_read_only_latest_run(
    spark, deliver, store
):
    rows = history("OLD", sales=[1, 2, 3, 4, 5]) + history("NEW", 9, sales=[7, 1])
    input_dir = deliver(companies=companies("OLD", "NEW"), profitandloss=rows)
    store_path = store.root.path
    load_dim_company(spark, input_dir, store_path)
    scores = [
        row.overall_score
        for row in score_history(spark, input_dir, store_path).collect()
    ]
    (summary,) = sector_history_summary(spark, store_path).collect()
    assert summary[:5] == ("Other", 1, 2, 7, pytest.approx(sum(scores) / 7))
    input_files = get_current_scores(open_market(spark, store_path)).inputFiles()
    assert input_files and all("2024-03-31" in file for file in input_files)

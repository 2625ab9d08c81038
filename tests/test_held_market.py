"""Test that the research job's models share one cached pass over each financial statement."""

from contextlib import closing

import pytest

from ledgerloom.anomalies.detectors import detect_z_score_anomalies
from ledgerloom.plans.jobs import RESEARCH_METRICS
from ledgerloom.plans.queries import nightly_refresh, research_refresh
from ledgerloom.schemas import PROFIT_LOSS, STATEMENTS
from ledgerloom.similarity.features import observed_features
from ledgerloom.warehouse import facts
from ledgerloom.warehouse.held import CachedMarket
from ledgerloom.warehouse.market import open_market
from tests.comparison import assert_same_rows
from tests.deliveries import companies, history


def test_research_refresh_deduplicates_each_statement_once(
    spark, deliver, store, monkeypatch
):
    rows = history("A", sales=[1, 2, 3]) + history("B", 9, sales=[7, 1])
    path = store.root.path
    nightly_refresh(
        spark, deliver(companies=companies("A", "B"), profitandloss=rows), path
    )
    recorded_keys = []
    original_latest_per_key = facts.latest_per_key

    def spy_latest_per_key(rows, key, order):
        recorded_keys.append(key)
        return original_latest_per_key(rows, key, order)

    monkeypatch.setattr(facts, "latest_per_key", spy_latest_per_key)
    summary_df = research_refresh(spark, f"{path}/clean", path)
    assert sorted(summary_df.select("symbol", "closest_peer").collect()) == [
        ("A", "B"),
        ("B", "A"),
    ]
    assert recorded_keys.count(["symbol", "year_label"]) == len(STATEMENTS)


@pytest.mark.parametrize("crowded_above", [1, 10_000])
def test_cached_market_matches_uncached_features_and_anomalies(
    spark, awkward_dir, monkeypatch, crowded_above
):
    monkeypatch.setattr("ledgerloom.operators.merge.MAX_ROWS_PER_KEY", crowded_above)
    monkeypatch.setattr("ledgerloom.session.ROWS_PER_TASK", 50)
    market = open_market(spark, awkward_dir)
    with closing(CachedMarket(market, RESEARCH_METRICS)) as cached_market:
        assert set(observed_features(cached_market).collect()) == set(
            observed_features(market).collect()
        )
        assert_same_rows(
            detect_z_score_anomalies(cached_market), detect_z_score_anomalies(market)
        )
        cached_df = cached_market.dated(PROFIT_LOSS)
        assert cached_df.storageLevel.useDisk
    assert not cached_df.storageLevel.useDisk


def test_cached_partition_count_scales_with_memory_footprint(
    spark, deliver, monkeypatch
):
    monkeypatch.setattr("ledgerloom.session.ROWS_PER_TASK", 30)
    market = open_market(spark, deliver(profitandloss=history("A", sales=range(300))))
    with closing(CachedMarket(market, {PROFIT_LOSS: ["sales"]})) as cached_market:
        assert cached_market.dated(PROFIT_LOSS).rdd.getNumPartitions() >= 30
        assert cached_market.dated(PROFIT_LOSS).count() == 300

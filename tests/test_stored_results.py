"""Tests that partial overwrites preserve other rows and empty results leave tables unchanged."""

from datetime import date

import pandas as pd
import pytest

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.anomalies import flags
from ledgerloom.anomalies import queries as anomalies
from ledgerloom.growth import queries as growth
from ledgerloom.growth.refresh import SKIPPED_COMPANIES, refresh_analysis
from ledgerloom.operators.frames import count_by_value, create_local_df
from ledgerloom.scoring import health
from ledgerloom.scoring import queries as scoring
from ledgerloom.similarity import peers
from ledgerloom.warehouse import model
from ledgerloom.warehouse import queries as warehouse
from ledgerloom.warehouse.market import open_market
from tests.comparison import assert_same_rows, published
from tests.deliveries import companies, entry, history


@pytest.fixture
def one_spike(deliver) -> str:
    """Write a debt-free company with a sales spike in year 12 of 12, and one with no history."""
    return deliver(
        companies=companies("A", "NEW"),
        profitandloss=history("A", sales=[10] * 11 + [80]),
        balancesheet=[entry(1, "A", 2024, reserves=10, borrowings=0, total_assets=10)],
        prosandcons=[{"id": 1, "company_id": "A", "pros": "Well run"}],
    )


def test_scoring_overwrites_only_its_run_date(spark, one_spike, deliver, store):
    low_score_dir = deliver(
        companies=companies("A"), balancesheet=[entry(1, "A", 2024)]
    )
    later_date = date(2025, 5, 1)
    for input_dir, run_date in (
        (one_spike, DEFAULT_RUN_DATE),
        (one_spike, later_date),
        (low_score_dir, later_date),
    ):
        scoring.health_scores(spark, input_dir, store.root.path, run_date)

    scores_df = store.read(model.FACT_SCORES)
    leverage_df = scores_df.orderBy("computed_on").select(
        "computed_on", "leverage_score"
    )
    assert leverage_df.collect() == [(DEFAULT_RUN_DATE, 100), (later_date, 30)]
    assert health.get_latest_scores(scores_df).first().computed_on == later_date
    assert health.get_best_scores(scores_df).first().computed_on == DEFAULT_RUN_DATE
    assert list(published(store, "health_scores").overall_score) == [47]
    report = store.last_report("health_scores")
    assert report == {"companies_per_label": {"WEAK": 1}, "best": {"A": 47}}


def test_manual_and_ml_pros_cons_do_not_overwrite_each_other(
    spark, one_spike, deliver, store
):
    warehouse.load_pros_cons(spark, one_spike, store.root.path)
    scoring.score_insights(spark, one_spike, store.root.path)
    warehouse.load_pros_cons(spark, one_spike, store.root.path)
    assert scoring.score_insights(spark, deliver(), store.root.path).count() == 0
    assert count_by_value(store.read(model.FACT_PROS_CONS), "source") == {
        "MANUAL": 1,
        "ML": 1,
    }


def test_flags_are_loaded_from_csv_and_refreshed_by_method(spark, one_spike, store):
    def read_flags() -> list[tuple]:
        flags_df = store.read(model.FACT_ANOMALY_FLAGS)
        return (
            flags_df.orderBy("method")
            .select("method", "fiscal_year", "z_score")
            .collect()
        )

    def write_export(*rows: tuple) -> None:
        table = store.plain_folder(flags.FLAG_EXPORT)
        table.replace(create_local_df(spark, rows, table.spec.columns))

    market = open_market(spark, one_spike)
    run_date = DEFAULT_RUN_DATE
    flags.load_flags(store, market)
    assert store.table(model.FACT_ANOMALY_FLAGS).exists() and read_flags() == []

    unlisted_row = (
        "X",
        "2020",
        "sales",
        9.0,
        "spike",
        "zscore",
        run_date,
        "Mar 2020",
        202003,
    )
    write_export(
        ("A", "2020.0", "sales", 2.6, "spike", "zscore", run_date, "Mar 2020", 202003),
        ("A", "2020", "sales", 2.9, "spike", "zscore", run_date, "Sep 2019", 201909),
        (
            "A",
            None,
            "multi-metric",
            None,
            "anomaly",
            "isolation_forest",
            run_date,
            None,
            None,
        ),
        unlisted_row,
    )
    flags.load_flags(store, market)
    expected_flags = [("isolation_forest", None, None), ("zscore", 2020, 2.6)]
    assert read_flags() == expected_flags

    write_export(unlisted_row)
    flags.load_flags(store, market)
    assert (
        anomalies.zscore_anomalies(
            spark, one_spike, store.root.path, threshold=4
        ).count()
        == 0
    )
    assert read_flags() == expected_flags

    anomalies.zscore_anomalies(spark, one_spike, store.root.path)
    assert read_flags() == [("isolation_forest", None, None), ("zscore", 2024, 3.175)]


def test_peers_are_preserved_when_export_has_no_valid_rows(spark, one_spike, store):
    export_table = store.plain_folder(peers.PEER_EXPORT)
    unlisted_rows = [("A", 1, "X", 0.9), ("X", 1, "A", 0.9)]
    for rows in ([*unlisted_rows, ("A", 2, "NEW", 0.5)], unlisted_rows):
        export_table.replace(create_local_df(spark, rows, export_table.spec.columns))
        peers.load_peers(store, open_market(spark, one_spike), DEFAULT_RUN_DATE)
        stored_rows = store.read(model.FACT_PEER_MAPPING).collect()
        assert stored_rows == [("A", 2, "NEW", 0.5, DEFAULT_RUN_DATE)]
        assert store.last_report("fact_peer_mapping")["rows_dropped"] == 2


def test_trend_labels_are_preserved_on_empty_input(spark, one_spike, deliver, store):
    growth.trend_labels(spark, one_spike, store.root.path)
    assert growth.trend_labels(spark, deliver(), store.root.path).count() == 0
    assert count_by_value(store.read(model.FACT_TREND_LABELS), "trend") == {
        "FLAT": 1,
        "UP": 1,
    }


def test_trend_classes_are_exported_and_reported(spark, one_spike, store):
    classes_df = growth.revenue_trend_classes(spark, one_spike, store.root.path)
    pd.testing.assert_frame_equal(
        published(store, "revenue_trends"), classes_df.toPandas()
    )
    assert store.last_report("revenue_trends") == {
        "symbols_per_class": {"UP": 1},
        "steepest_up": {"A": 58.33},
    }


def test_growth_refresh_runs_without_price_table_and_is_idempotent(
    spark, one_spike, store
):
    warehouse.load_profit_loss(spark, one_spike, store.root.path)
    refresh_analysis(store)
    first_run_df = store.read(model.FACT_ANALYSIS)
    refresh_analysis(store)

    assert_same_rows(store.read(model.FACT_ANALYSIS), first_run_df)
    assert first_run_df.where("period = '3Y'").collect() == [
        ("A", "3Y", 100, None, None, None, True)
    ]
    assert store.read(SKIPPED_COMPANIES).collect() == [("NEW",)]
    report = store.last_report("growth_analysis")
    assert (
        report["rows_before"],
        report["rows_after"],
        report["symbols_with_prices"],
    ) == (3, 3, 0)

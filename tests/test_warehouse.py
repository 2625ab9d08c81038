"""Tests for incremental loads into a populated warehouse and their run reports."""

from dataclasses import replace
from datetime import date

from ledgerloom.measures.queries import company_measures
from ledgerloom.operators.frames import create_local_df
from ledgerloom.schemas import EXPORTS, PRICE_BATCHES, PROFIT_LOSS
from ledgerloom.sources.delivery import Delivery
from ledgerloom.warehouse import facts, load, model, prices, quality, queries
from tests.comparison import assert_same_rows, collect_rows
from tests.deliveries import companies, entry, quote

FACT_PROFIT_LOSS = model.STATEMENT_FACTS[PROFIT_LOSS]


def test_warehouse_load_is_idempotent(spark, awkward_dir, store):
    def load_and_read() -> list:
        audit_df = queries.warehouse_load(spark, awkward_dir, store.root.path)
        return [
            collect_rows(df)
            for df in (audit_df, *map(store.read, model.DIMENSIONS + model.FACTS))
        ]

    for first_rows, second_rows in zip(load_and_read(), load_and_read()):
        assert_same_rows(second_rows, first_rows)
    report = store.last_report(FACT_PROFIT_LOSS.name)
    assert report["rows_before"] == report["rows_upserted"] == report["rows_after"] > 0
    unknown_symbols = {
        row.symbol for row in store.read(facts.UNKNOWN_SYMBOLS).collect()
    }
    assert unknown_symbols == {"c1", "C2 ", "UNLISTED" * 3}


def test_incremental_load_preserves_dimension_rows_and_surrogate_keys(
    spark, deliver, store
):
    first_dir = deliver(
        companies=companies("A", "B", company_name="Old"),
        sector_map=[{"symbol": "A", "sector": "Mills"}],
        profitandloss=[entry(1, "A", 2023, sales=1), entry(2, "B", 2023, sales=2)],
    )
    second_dir = deliver(
        companies=companies("A", company_name="New"),
        sector_map=[{"symbol": "A", "sector": "Banking"}],
        profitandloss=[
            entry(3, "B", 2020, sales=3),
            entry(4, "GONE", 2020),
            entry(5, "nan", 2020),
            entry(6, "A", None),
        ],
    )
    queries.load_profit_loss(spark, first_dir, store.root.path)
    fact_df = queries.load_profit_loss(spark, second_dir, store.root.path)

    def read_as_dict(spec, *columns) -> dict:
        return dict(store.read(spec).select(*columns).collect())

    assert sorted(row.source_id for row in fact_df.collect()) == [1, 2, 3]
    assert read_as_dict(model.DIM_COMPANY, "symbol", "company_name") == {
        "A": "New",
        "B": "Old",
    }
    sectors = read_as_dict(model.DIM_SECTOR, "sector_id", "sector_name")
    assert sectors == {1: "Mills", 2: "Other", 3: "Banking"}
    assert read_as_dict(model.DIM_YEAR, "year_id", "year_label") == {
        1: "Mar 2023",
        2: "Mar 2020",
    }
    assert read_as_dict(
        facts.get_rejected_table_spec(FACT_PROFIT_LOSS), "source_id", "reason"
    ) == {
        4: "unknown_symbol",
        5: "missing_symbol",
        6: "missing_period",
    }


def test_dim_year_backfills_missing_date_column(spark, deliver, store):
    legacy_columns = {
        name: dtype
        for name, dtype in model.DIM_YEAR.columns.items()
        if name != "year_date"
    }
    legacy_df = create_local_df(
        spark, [("Dec 2012", 40, 2013, 201212, False, False)], legacy_columns
    )
    store.table(replace(model.DIM_YEAR, columns=legacy_columns)).replace(legacy_df)

    years_df = queries.load_dim_year(
        spark, deliver(cashflow=[entry(1, "A", "ttm")]), store.root.path
    )
    assert dict(years_df.select("year_id", "year_date").collect()) == {
        40: date(2013, 3, 31),
        41: None,
    }


def test_upsert_delivery_is_idempotent(spark, deliver, store):
    initial_dir = deliver(
        companies=companies("A"), profitandloss=[entry(9, "A", 2024, sales=1, eps=2)]
    )
    queries.load_profit_loss(spark, initial_dir, store.root.path)
    later_delivery = Delivery(
        spark, deliver(profitandloss=[entry(1, "A", "Mar-24", sales=5)])
    )
    for _ in range(2):
        upserted_df = load.upsert_delivery(
            store, later_delivery.read(PROFIT_LOSS), PROFIT_LOSS
        )
        stored_rows = upserted_df.select(
            "source_id", "sales", "eps", "action"
        ).collect()
        assert stored_rows == [(1, 5, None, "updated")]


def test_quality_checks_run_against_stored_tables(spark, deliver, store):
    input_dir = deliver(
        companies=companies("A", "B"), profitandloss=[entry(1, "A", 2024)]
    )
    queries.quality_checks(spark, input_dir, store.root.path)
    assert quality.run_quality_checks(store, min_companies=1).first().all_passed

    dim_company = store.table(model.DIM_COMPANY)
    dim_company.replace(dim_company.read().filter("symbol = 'B'"))
    failed_df = quality.run_quality_checks(store, min_companies=1).filter(
        "status = 'FAIL'"
    )
    assert failed_df.collect() == [("profit_loss_orphans", 1, "FAIL", False)]


def test_price_batch_merge_counts_failures_and_is_idempotent(spark, deliver, store):
    batches = [
        quote(0, None) | {"batch_id": 1, "tickers": ["A.NS", "B.NS"], "closes": [2.0]},
        quote(0, None) | {"batch_id": 2, "tickers": ["C.NS"], "closes": None},
    ]
    input_dir = deliver(
        price_quotes=[quote(1, 1.0), quote(2, 9.0, "D.BO")], price_batches=batches
    )
    queries.price_batch_merge(spark, input_dir, store.root.path)
    rerun_df = prices.merge_price_batches(
        store, Delivery(spark, input_dir).read(PRICE_BATCHES)
    )

    assert rerun_df.select("symbol", "close_price").collect() == [("A", 2)]
    assert store.last_report("fact_stock_price")["tickers"] == {
        "with_data": 1,
        "without_data": 1,
    }
    report = store.last_report("price_batch_merge")
    assert report["tickers"] == {"with_data": 1, "without_data": 2}
    assert report["batches"] == {"with_data": 1, "without_data": 1}

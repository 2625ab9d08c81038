"""Loading and rescoring a warehouse avoid redundant scans."""

from datetime import date

import pytest

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.plans.queries import warehouse_redelivery
from ledgerloom.schemas import CASH_FLOW, EXPORT_NAMES, PROFIT_LOSS, STATEMENTS
from ledgerloom.scoring.dimensions import DEFAULT_RUNS, ScoringRun, _latest_year_per_run
from ledgerloom.sources.store import SnapshotFolder, TableSpec
from ledgerloom.warehouse.dimensions import get_distinct_periods
from ledgerloom.warehouse.load import load_tables
from ledgerloom.warehouse.market import StoredMarket, open_market
from ledgerloom.warehouse.model import DIM_COMPANY
from ledgerloom.warehouse.outline import StatementProfile
from ledgerloom.warehouse.queries import load_dim_company, load_profit_loss
from tests.comparison import assert_same_rows
from tests.deliveries import companies, entry


def test_load_scans_statement_three_times(spark, deliver, store, cost):
    rows = [entry(n, "A", 2024, sales=n) for n in range(1000)]
    input_dir = deliver(companies=companies("A"), profitandloss=rows)
    load_dim_company(spark, input_dir, store.root.path)
    read_entries = open_market(spark, input_dir).entries
    assert (
        cost(lambda: load_tables(store, read_entries, [PROFIT_LOSS])).rows_read
        // len(rows)
        == 3
    )


def test_statement_profile_handles_invalid_and_duplicate_rows(spark, deliver):
    rows = [entry(1, None, "2024.5"), entry(2, "A", "Sep 2024"), entry(3, "A", None)]
    rows += [entry(4, None, None), entry(5, None, "soon"), entry(6, "B", "TTM")]
    market = open_market(
        spark, deliver(profitandloss=rows * 2, cashflow=[entry(1, None, 2020)])
    )
    statement_dfs = {statement: market.entries(statement) for statement in STATEMENTS}
    profile = StatementProfile(statement_dfs)
    periods_df = get_distinct_periods(
        {statement: profile.periods(statement) for statement in STATEMENTS}
    )
    assert_same_rows(periods_df, get_distinct_periods(statement_dfs))
    assert (profile.sizes(PROFIT_LOSS), profile.sizes(CASH_FLOW)) == ((6, 4), (0, 0))


@pytest.mark.parametrize(
    ("replaced", "counted"), [("0", 100), ("012", 100), ("0123", 0)]
)
def test_partition_overwrite_counts_smaller_of_replaced_and_retained_rows(
    spark, store, cost, replaced, counted
):
    table = store.table(
        TableSpec("layer", "numbers", {"id": "bigint"}, slice_by="id % 4")
    )
    table.replace(spark.range(400))
    assert (
        cost(lambda: table.replace(table.read([]), list(replaced))).rows_read == counted
    )
    assert table.count() == table.read().count() == 400 - 100 * len(replaced)


def test_latest_year_uses_last_stored_year_if_it_has_a_listed_company(
    spark, deliver, store, cost
):
    symbols = [f"S{n}" for n in range(20)]
    periods = [
        (symbol, year) for symbol in symbols for year in (*range(2010, 2020), "TTM")
    ]
    rows = [
        entry(n, *period, sales=1) for n, period in enumerate([*periods, ("S0", 2024)])
    ]
    input_dir = deliver(companies=companies(*symbols), profitandloss=rows)
    load_profit_loss(spark, input_dir, store.root.path)

    def get_latest_years(runs=DEFAULT_RUNS) -> list[int]:
        return [
            row.newest_year
            for row in _latest_year_per_run(StoredMarket(store), runs).collect()
        ]

    assert cost(get_latest_years).rows_read < len(rows) / 2
    assert (
        get_latest_years(),
        get_latest_years([ScoringRun(DEFAULT_RUN_DATE, through_year=2022)]),
    ) == ([2024], [2019])
    store.table(DIM_COMPANY).replace(store.read(DIM_COMPANY).filter("symbol != 'S0'"))
    assert get_latest_years() == [2019]


def test_redelivery_parses_each_clean_csv_once(spark, deliver, store, monkeypatch):
    input_dir = deliver(companies=companies("A"))
    load_dim_company(spark, input_dir, store.root.path)
    tables_read = []
    original_read = SnapshotFolder.read

    def spy_read(folder, **options):
        tables_read.append(folder.spec.name)
        return original_read(folder, **options)

    monkeypatch.setattr(SnapshotFolder, "read", spy_read)
    warehouse_redelivery(spark, input_dir, store.root.path, date(2025, 4, 2))
    assert sorted(tables_read) == sorted(EXPORT_NAMES)

"""Warehouse loads and company page queries minimise the bytes shuffled and written."""

import re

import pyarrow.parquet as pq
import pytest

from ledgerloom.serving.queries import company_pages
from ledgerloom.warehouse.queries import load_profit_loss
from tests.deliveries import companies, entry, history


def test_pages_are_serialised_to_json_after_shuffle(spark, deliver, store, capsys):
    input_dir = deliver(
        companies=companies("A"), profitandloss=history("A", sales=[1, 2])
    )
    load_profit_loss(spark, input_dir, store.root.path)
    company_pages(spark, store.root.path).explain()
    plan_nodes = re.findall(
        "to_json|StructsToJson|Exchange hash", capsys.readouterr().out
    )
    assert [node == "Exchange hash" for node in plan_nodes] == [False, True] * 2


def test_stored_tables_are_compressed_with_zstd(spark, deliver, store, tmp_path):
    input_dir = deliver(companies=companies("A"), profitandloss=history("A", sales=[1]))
    load_profit_loss(spark, input_dir, store.root.path)
    (parquet_file,) = tmp_path.glob("store/warehouse/fact_profit_loss/**/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    ("restatements", "reduced_first"), [(3, False), (10_001, True)]
)
def test_load_shuffles_by_period_only_for_skewed_symbols(
    deliver, all_plans, restatements, reduced_first
):
    rows = [entry(n, "A", 2024, sales=n) for n in range(restatements)]
    input_dir = deliver(companies=companies("A"), profitandloss=rows)

    def run_load(session, _):
        facts_df = load_profit_loss(session, input_dir)
        assert [row.sales for row in facts_df.collect()] == [restatements - 1]
        return facts_df

    period_shuffle = re.search(
        r"hashpartitioning\(symbol#\d+, year_label", all_plans(run_load)
    )
    assert bool(period_shuffle) == reduced_first

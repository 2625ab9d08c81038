"""Physical plan properties that keep jobs efficient on large or skewed data."""

import re

import pytest

from ledgerloom.catalog import get_all_queries
from ledgerloom.schemas import PROFIT_LOSS
from ledgerloom.warehouse.market import open_market


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain_query(name: str) -> str:
        get_all_queries()[name](session, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_score_prunes_columns_and_shuffles_each_key_once(plan_of):
    plan = plan_of("dividend_score")
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "id:bigint,company_id:string,year:string,dividend_payout:string",
        "symbol:string",
    ]
    assert extract_shuffle_keys(plan) == ["symbol", "symbol", "symbol, year_label"]


def test_joining_two_statements_by_period_adds_no_shuffle(plan_of):
    assert (
        extract_shuffle_keys(plan_of("debt_journey"))
        == ["symbol"] * 2 + ["symbol, year_label"] * 2
    )


@pytest.mark.parametrize(
    "name", ["data_coverage", "stock_returns", "cagr_period_pivot"]
)
def test_duplicates_are_partially_aggregated_before_first_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.index("partial_max") < plan.index("hashpartitioning")


def test_widest_cleaning_codegen_fits_jit_method_limit(
    compiling_spark, small_dir, capsys
):
    """The JVM does not JIT-compile methods over 8000 bytes, which would halve throughput."""
    session = compiling_spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    open_market(session, small_dir).entries(PROFIT_LOSS).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("metric_extremes"))


@pytest.mark.parametrize("name", ["sector_medians", "sales_growth_qq", "nearest_peers"])
def test_plan_has_no_cross_join_or_single_partition_exchange(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize("name", ["density_clusters", "health_scores", "nearest_peers"])
def test_intermediate_plans_have_no_cross_join(all_plans, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", all_plans(get_all_queries()[name])
    )


def test_load_scans_each_export_once(all_plans):
    scans = re.findall(
        r"Location: .*/(\w+)\.parquet", all_plans(get_all_queries()["load_profit_loss"])
    )
    assert sorted(scans) == ["companies", "profitandloss", "sector_map"]

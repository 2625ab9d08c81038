"""Scheduled jobs retry, fail and resume with the same result as an uninterrupted run."""

import sys
from datetime import date
from pathlib import Path

import pytest

from ledgerloom import DEFAULT_RUN_DATE
from ledgerloom.plans import jobs, queries
from ledgerloom.plans.stages import StageFailed, run_stages
from ledgerloom.schemas import EXPORTS, REMARKS, SQL_DUMPS
from ledgerloom.sources.store import Table
from ledgerloom.warehouse import model
from ledgerloom.warehouse.clean_csv import read_clean_csv
from ledgerloom.warehouse.queries import warehouse_load
from ledgerloom.warehouse.redelivery import load_redelivery
from tests.deliveries import companies


def make_failing_stages(calls: list[str], **failure_counts: int) -> dict:
    def make_stage(name: str):
        def run() -> None:
            calls.append(name)
            if calls.count(name) <= failure_counts.get(name, 0):
                raise OSError("lost an executor")

        return run

    return {name: make_stage(name) for name in "abc"}


def periods(inventory: dict) -> int:
    statements = ("profit_loss", "balance_sheet", "cash_flow")
    return sum(inventory.get(f"{name}_rows", 0) for name in statements)


def test_failed_stage_is_retried_twice(store):
    calls = []
    run_stages(store, "job", DEFAULT_RUN_DATE, make_failing_stages(calls, b=2))
    assert calls == list("abbbc")


def test_failed_run_resumes_and_completed_run_restarts(store):
    calls = []
    stages = make_failing_stages(calls, b=3)
    with pytest.raises(StageFailed, match="stage b"):
        run_stages(store, "job", DEFAULT_RUN_DATE, stages)
    assert calls == list("abbb")
    run_stages(store, "job", DEFAULT_RUN_DATE, stages)
    run_stages(store, "job", DEFAULT_RUN_DATE, stages)
    assert calls == list("abbb" + "bc" + "abc")


def test_run_does_not_resume_after_another_run_overwrites_its_output(store):
    calls = []
    stages = make_failing_stages(calls, b=3)
    with pytest.raises(StageFailed):
        run_stages(store, "job", DEFAULT_RUN_DATE, stages)
    run_stages(store, "job", date(2025, 4, 2), stages)
    run_stages(store, "job", DEFAULT_RUN_DATE, stages)
    assert calls == list("abbb" + "abc" + "abc")


def test_redelivery_without_remarks_or_links_preserves_existing_rows(
    spark, deliver, store
):
    remark = {"id": 1, "company_id": "A", "pros": "Solid.", "year": "2024"}
    input_dir = deliver(
        companies=companies("A"), prosandcons=[remark], annual_reports=[remark]
    )
    warehouse_load(spark, input_dir, store.root.path)
    load_redelivery(store, read_clean_csv(store))
    preserved_specs = (model.DIM_COMPANY, model.FACT_PROS_CONS, model.FACT_DOCUMENTS)
    assert [store.table(spec).count() for spec in preserved_specs] == [1, 1, 1]


def test_clean_csv_parses_booleans_strictly_and_distinguishes_empty_string_from_null(
    store,
):
    csv_dir = Path(store.root.path, "clean_csv", "prosandcons")
    csv_dir.mkdir(parents=True)
    lines = (
        "id,symbol,pro,text",
        '1,A,True,""',
        "2,A,False,",
        "3,A,yes,x",
        "x,A,,NULL",
    )
    (csv_dir / "a.csv").write_text("\n".join(lines))
    assert read_clean_csv(store)(REMARKS).drop("symbol").collect() == [
        (1, True, ""),
        (2, False, None),
        (3, False, "x"),
        (None, False, "NULL"),
    ]


def test_job_raises_when_required_warehouse_is_missing(spark, deliver, store):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        queries.research_refresh(spark, deliver(), store.root.path)

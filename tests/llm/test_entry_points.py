"""Tests for the CLI, and query plan checks that keep the operators efficient on a large corpus."""

import re

import pandas as pd
import pytest

from ledgerloom.llm import __main__ as command_line
from ledgerloom.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.document_quality,
        queries.personal_data_spans,
        queries.benchmark_contamination,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(all_plans, query):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", all_plans(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.pages_without_boilerplate,
        queries.benchmark_contamination,
        queries.simhash_groups,
    ],
)
def test_plans_have_no_text_shuffles_or_cross_joins(all_plans, query):
    plans = all_plans(query)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans)
    assert shuffle_inputs and not re.search(
        r"\b(_given_text|text|ids)#", "".join(shuffle_inputs)
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", plans)


def test_cli_writes_report(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["personal_data_spans", small_dir, str(tmp_path / "report")])
    assert pd.read_parquet(tmp_path / "report").n_email.any()

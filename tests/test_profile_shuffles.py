"""Company profiles shuffle each statement once and never shuffle partially aggregated lists."""

import re

import pytest
from ledgerloom.serving.queries import company_profiles
from tests.deliveries import companies, entry, history


def test_scores_and_peers_share_one_statement_shuffle(spark, deliver, cost):
    rows = history("A", sales=range(500)) + history("B", 500, sales=range(500))
    input_dir = deliver(companies=companies("A", "B"), profitandloss=rows)
    assert (
        cost(lambda: company_profiles(spark, input_dir)).rows_shuffled // len(rows) == 1
    )


def test_partially_aggregated_lists_are_not_shuffled(all_plans):
    plans = all_plans(company_profiles)
    assert not re.search(r"Exchange \(\d+\)\n[ :+-]*ObjectHashAggregate", plans)

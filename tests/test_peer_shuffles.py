"""Peer search and enrichment shuffle few rows, even with skewed keys."""

from collections import Counter

import pytest

from ledgerloom.operators.joins import salted_join
from ledgerloom.operators.neighbours import find_nearest_neighbours
from ledgerloom.operators.series import means_per_symbol
from ledgerloom.schemas import PROFIT_LOSS
from ledgerloom.similarity.features import MEAN_FEATURES, observed_features
from ledgerloom.similarity.peers import with_peer_details
from ledgerloom.warehouse.market import open_market
from tests.deliveries import generate_edge_case_tables, entry, history

MAX_ROWS_PER_KEY_TARGET = "ledgerloom.operators.merge.MAX_ROWS_PER_KEY"
POINTS_SCHEMA = "id string, vector array<double>"


@pytest.mark.parametrize("restatements", [1, 10_001])
def test_features_shuffle_statement_once(spark, deliver, cost, restatements):
    rows = history("A", sales=range(500)) + history("B", 500, sales=range(500))
    restated_rows = [entry(1000 + n, "C", 2024, sales=n) for n in range(restatements)]
    market = open_market(spark, deliver(profitandloss=rows + restated_rows))
    assert (
        cost(lambda: observed_features(market).collect()).rows_shuffled // len(rows)
        == 1
    )


@pytest.mark.parametrize("crowded_above", [1, 10_000])
def test_means_match_exactly_with_invalid_and_duplicate_rows(
    spark, deliver, monkeypatch, crowded_above
):
    monkeypatch.setattr(MAX_ROWS_PER_KEY_TARGET, crowded_above)
    invalid_rows = [
        entry(10**6, None, 2024),
        entry(10**6 + 1, "A", None),
        entry(10**6 + 2, "A", "soon"),
    ]
    rows = generate_edge_case_tables()["profitandloss"] + invalid_rows
    market = open_market(spark, deliver(profitandloss=2 * rows))
    columns = MEAN_FEATURES[PROFIT_LOSS]
    means_df = means_per_symbol(market.histories(PROFIT_LOSS), columns, ordered=True)
    expected_df = means_per_symbol(market.dated(PROFIT_LOSS), columns)
    assert Counter(means_df.collect()) == Counter(expected_df.collect())


def test_peer_details_are_not_replicated_per_peer_row(spark, cost):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    symbol_expr = "string(id) AS symbol"
    peers_df = session.range(1000).selectExpr(
        symbol_expr, "1 peer_rank", "string(id % 200) peer_symbol"
    )
    directory_df = session.range(200).selectExpr(
        symbol_expr, "'Acme' company_name", "'IT' sector"
    )
    metrics = cost(
        lambda: with_peer_details(peers_df.coalesce(2), directory_df).collect()
    )
    assert metrics.rows_shuffled < 2000


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("crowded_above", [10, 10_000])
def test_salting_only_skewed_keys_matches_plain_join_on_null_and_duplicate_keys(
    spark, monkeypatch, crowded_above, how
):
    monkeypatch.setattr(MAX_ROWS_PER_KEY_TARGET, crowded_above)
    keys = ["hot"] * 50 + [None] * 20 + ["rare", "unknown"]
    df = spark.createDataFrame(
        2 * [*enumerate(keys), (None, "hot")], "id int, key string"
    )
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("rare", None),
        (None, "c"),
        ("unused", "d"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, name string")
    joined_df = salted_join(df, lookup_df, "key", "id", how, only_crowded=True)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_nearest_neighbours_join_back_without_shuffling_vectors(spark, capsys):
    points_df = spark.createDataFrame(
        [(f"p{n}", [1.0, float(n)]) for n in range(20)], POINTS_SCHEMA
    )
    find_nearest_neighbours(points_df, 2).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("vector" in line for line in shuffles)


@pytest.mark.parametrize("ids", ["ab", "abc", "abccde"])
def test_finds_neighbours_for_every_duplicate_vector(spark, monkeypatch, ids):
    monkeypatch.setattr(MAX_ROWS_PER_KEY_TARGET, 3)
    points = [(point_id, [1.0, 0.0]) for point_id in ids] + [("z", [1.0, 1.0])]
    neighbours = find_nearest_neighbours(
        spark.createDataFrame(points, POINTS_SCHEMA), 2
    ).collect()
    expected = [
        (point_id, rank, neighbour_id)
        for point_id in f"{ids}z"
        for rank, neighbour_id in enumerate(
            f"{ids}z".replace(point_id, "")[:2], start=1
        )
    ]
    assert sorted(row[:3] for row in neighbours) == sorted(expected)

"""Find, store and evaluate each company's financial peers."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import round_half_up
from ledgerloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.joins import salted_join
from ledgerloom.operators.neighbours import (
    find_nearest_neighbours,
    find_point_neighbours,
)
from ledgerloom.session import checkpoint
from ledgerloom.similarity.features import FeatureMatrix
from ledgerloom.sources.handover import load_export
from ledgerloom.sources.store import Store, TableSpec
from ledgerloom.warehouse.market import Market, StoredMarket
from ledgerloom.warehouse.model import FACT_PEER_MAPPING

PEER_COUNT = 5
UNLISTED_SECTOR = "Unknown"

# Approximate search compares each symbol with about `budget` candidates, regardless of market size.
# A smaller `cell_size` selects those candidates more precisely.
APPROXIMATE_SEARCH = {"budget": 24_000, "cell_size": 2048}

PEER_EXPORT = TableSpec(
    "published",
    "peer_mapping",
    {
        "symbol": "string",
        "peer_rank": "int",
        "peer_symbol": "string",
        "similarity_score": "double",
    },
    file_format="csv",
)


def _neighbours_to_peers(neighbours: DataFrame) -> DataFrame:
    return select_columns(
        neighbours,
        symbol="id",
        peer_rank="position",
        peer_symbol="neighbour",
        similarity_score=round_half_up("similarity", 4),
    )


def find_peers(
    market: Market, count: int = PEER_COUNT, approximate: bool = False
) -> DataFrame:
    """Find each symbol's top `count` peers by cosine similarity of standardised features."""
    options = APPROXIMATE_SEARCH if approximate else {}
    return _neighbours_to_peers(
        find_nearest_neighbours(FeatureMatrix(market).points(), count, **options)
    )


def get_current_peers(market: Market, symbol: str | None = None) -> DataFrame:
    """Read the stored peers of a `StoredMarket`, or else compute peers for one or all symbols."""
    if isinstance(market, StoredMarket):
        return market.store.read(FACT_PEER_MAPPING)
    if symbol is None:
        return checkpoint(find_peers(market))
    return _neighbours_to_peers(
        find_point_neighbours(FeatureMatrix(market).points(), symbol, PEER_COUNT)
    )


def _join_on_peer(peers: DataFrame, companies: DataFrame) -> DataFrame:
    """Join on `peer_symbol`, salting hot keys.

    The key is skewed because companies with the same profile all share the same few peers.
    """
    return salted_join(
        peers, companies, "peer_symbol", spread_by="symbol", only_crowded=True
    )


def export_peers(store: Store, market: Market) -> None:
    """Write the peers of all symbols, listed or not, to a single CSV folder."""
    store.plain_folder(PEER_EXPORT).replace(find_peers(market))


def load_peers(store: Store, market: Market, run_date: date) -> None:
    """Overwrite the stored peers with the exported pairs of listed companies, preserving ranks."""

    def filter_listed(peers: DataFrame) -> DataFrame:
        listed_peers = _join_on_peer(
            peers, select_columns(market.companies, peer_symbol="symbol")
        )
        return with_columns(market.listed(listed_peers), computed_at=literal(run_date))

    load_export(store, PEER_EXPORT, FACT_PEER_MAPPING, filter_listed)


def with_peer_details(peers: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each peer's name and sector, dropping rows whose peer is not listed."""
    details_df = directory.select("symbol", "company_name", "sector")
    details_df = details_df.toDF("peer_symbol", "peer_name", "peer_sector")
    leading_columns = ["symbol", "peer_rank", *details_df.columns]
    other_columns = [
        column for column in peers.columns if column not in leading_columns
    ]
    return _join_on_peer(peers, details_df).select(*leading_columns, *other_columns)


def sector_agreement(peers: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return the distribution of peer sectors for each sector.

    Pre-aggregates by peer before joining the peer's sector, so a frequent peer is not a hot key.
    """
    peer_totals = (
        peers.join(sectors, "symbol", "left")
        .groupBy("sector", "peer_symbol")
        .agg(*to_aliased_columns(n="count(*)", total="sum(similarity_score)"))
    )
    sector_pairs = (
        peer_totals.join(
            sectors.toDF("peer_symbol", "peer_sector"), "peer_symbol", "left"
        )
        .fillna(UNLISTED_SECTOR, ["sector", "peer_sector"])
        .groupBy("sector", "peer_sector")
        .agg(*to_aliased_columns(pairs="sum(n)", mean="sum(total) / sum(n)"))
    )
    share_expr = "pairs / sum(pairs) OVER (PARTITION BY sector)"
    return select_columns(
        sector_pairs,
        "sector",
        "peer_sector",
        "pairs",
        share=share_expr,
        mean_similarity="mean",
    )

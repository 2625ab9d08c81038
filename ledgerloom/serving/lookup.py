"""Everything that the warehouse knows about a company, as its page would ask for it."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.anomalies.flags import newest_first_order
from ledgerloom.functions.periods import TIME_ORDER
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.ranking import SortOrder
from ledgerloom.scoring.health import get_latest_scores, get_recent_runs
from ledgerloom.serving.documents import filter_by_symbol, build_profiles
from ledgerloom.similarity.peers import with_peer_details
from ledgerloom.sources.store import Store, TableSpec
from ledgerloom.warehouse import model
from ledgerloom.warehouse.facts import read_statement_facts

_STATEMENTS = {
    fact.name.removeprefix("fact_"): s for s, fact in model.STATEMENT_FACTS.items()
}
SECTIONS = ("details", *_STATEMENTS, "analysis", "scores", "anomalies", "peers")


class _Section(NamedTuple):
    rows: DataFrame
    order: SortOrder


class CompanyLookup:
    """Reads of stored results, with the symbol pushed down into each scan. None stands for all."""

    def __init__(self, store: Store, symbol: str | None):
        self.store = store
        self.symbol = symbol

    def profile(self) -> DataFrame:
        """The company with its latest score, first pros and cons, and peers, as one nested row."""
        return build_profiles(
            self.store.read(model.DIM_COMPANY),
            get_latest_scores(self._own(model.FACT_SCORES)),
            self._own(model.FACT_PROS_CONS),
            self._own(model.FACT_PEER_MAPPING),
            self.symbol,
        )

    def section(self, name: str) -> DataFrame:
        """One of `SECTIONS`. Statements are in time order; scores and flags newest first."""
        rows, order = self._section(name)
        return rows.orderBy("symbol", *order)

    def page(self) -> DataFrame:
        """All sections at once: a JSON `record` for each `symbol`, `section` and `position`."""

        def records(name: str) -> DataFrame:
            rows, order = self._section(name)
            position = F.row_number().over(Window.partitionBy("symbol").orderBy(*order))
            # In one select with the window, the bulky JSON would be made first and then shuffled.
            return rows.withColumn("position", position).select(
                "symbol",
                F.lit(name).alias("section"),
                "position",
                F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias(
                    "record"
                ),
            )

        return union_all(map(records, SECTIONS))

    def _own(self, table: TableSpec) -> DataFrame:
        return filter_by_symbol(self.store.read(table), self.symbol)

    def _section(self, name: str) -> _Section:
        match name:
            case "details":
                return _Section(self._own(model.DIM_COMPANY), ["symbol"])
            case "analysis":
                return _Section(self._own(model.FACT_ANALYSIS), ["period"])
            case "scores":
                return _Section(
                    get_recent_runs(self._own(model.FACT_SCORES)), ["recency"]
                )
            case "anomalies":
                return _Section(
                    self._own(model.FACT_ANOMALY_FLAGS), newest_first_order()
                )
            case "peers":
                peers = self._own(model.FACT_PEER_MAPPING)
                names = self.store.read(model.DIM_COMPANY)
                return _Section(with_peer_details(peers, names), ["peer_rank"])
            case _ if name in _STATEMENTS:
                facts = read_statement_facts(self.store, _STATEMENTS[name])
                return _Section(filter_by_symbol(facts, self.symbol), TIME_ORDER)
        raise ValueError(f"Choose a section from {SECTIONS}, not {name!r}")

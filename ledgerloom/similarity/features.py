"""Standardised feature vectors describing each symbol's financial profile."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    literal,
    select_columns,
)
from ledgerloom.operators.ranking import column_medians
from ledgerloom.operators.series import means_per_symbol, outer_join_on_symbol
from ledgerloom.operators.vectors import standardisation_exprs
from ledgerloom.schemas import BALANCE_SHEET, CASH_FLOW, PROFIT_LOSS, Export
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.warehouse.market import CleanMarket, Market

# Features averaged over a symbol's history, mapped to their source columns in each statement.
MEAN_FEATURES = {
    PROFIT_LOSS: {
        "avg_opm": "opm_percentage",
        "avg_npm": "net_profit_margin_pct",
        "avg_div": "dividend_payout",
        "avg_ic": "interest_coverage",
    },
    BALANCE_SHEET: {"avg_de": "debt_to_equity", "avg_eqr": "equity_ratio"},
    CASH_FLOW: {"avg_ocf": "operating_activity", "avg_fcf": "free_cash_flow"},
}
FEATURES = (
    *(name for means in MEAN_FEATURES.values() for name in means),
    "growth_3y",
    "roe",
)

# Interest coverage is extreme for companies with near-zero interest and would dominate clustering.
CLUSTER_FEATURES = tuple(name for name in FEATURES if name != "avg_ic")


def _statement_means(market: Market) -> list[DataFrame]:
    """Return one DataFrame of per-symbol means for each financial statement.

    Entries that still need deduplication are aggregated in a separate job per statement, so no
    task holds several statements at once.
    """

    def compute_means(statement: Export) -> DataFrame:
        history_df = market.histories(statement)
        return checkpoint(
            means_per_symbol(history_df, MEAN_FEATURES[statement], ordered=True)
        )

    if isinstance(market, CleanMarket):
        return run_concurrently(
            market.spark, (partial(compute_means, s) for s in MEAN_FEATURES)
        )
    return [
        means_per_symbol(market.dated(statement), columns, market.ordered)
        for statement, columns in MEAN_FEATURES.items()
    ]


def observed_features(market: Market) -> DataFrame:
    """Return one row per symbol that has a dated statement row. Missing features are null."""
    means_df = outer_join_on_symbol(_statement_means(market))
    analysis_3y = market.analysis.filter("period = '3Y'")
    growth_df = select_columns(
        analysis_3y, "symbol", growth_3y="double(compounded_sales_growth_pct)"
    )
    roe_df = select_columns(market.companies, "symbol", roe="double(roe_percentage)")
    return means_df.join(growth_df, "symbol", "left").join(roe_df, "symbol", "left")


class FeatureMatrix:
    """Features with nulls imputed by exact medians, and the expressions that standardise them."""

    def __init__(self, market: Market):
        observed_df = checkpoint(observed_features(market))
        medians = dict(column_medians(observed_df, FEATURES, "symbol").collect())
        self.filled = select_columns(
            observed_df,
            "symbol",
            **{f"{name}_imputed": f"{name} IS NULL" for name in FEATURES},
            **{
                name: f"coalesce({name}, {literal(medians.get(name, 0.0))})"
                for name in FEATURES
            },
        )
        self._standardised = standardisation_exprs(self.filled, FEATURES)

    def standardised(self) -> DataFrame:
        """Return one row per symbol, with one standardised column per feature."""
        return with_columns(self.filled, **self._standardised).select(
            "symbol", *FEATURES
        )

    def points(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Return the standardised features as `id` and `vector` columns for the vector operators."""
        return select_columns(
            self.standardised(), id="symbol", vector=f"array({', '.join(features)})"
        )

    def long_form(self) -> DataFrame:
        """Unpivot to one row per symbol and feature, with original and standardised values."""
        unpivot_expr = explode_records(
            {
                "feature": literal(name),
                "feature_value": name,
                "imputed": f"{name}_imputed",
                "standardised": self._standardised[name],
            }
            for name in FEATURES
        )
        return self.filled.selectExpr("symbol", unpivot_expr)

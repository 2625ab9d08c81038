"""Rankings and summaries of health scores. `scored_df` is the output of `with_company_details`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import to_cents
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.measures.evaluation import with_total_rows
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.ranking import with_row_number, top_n_rows
from ledgerloom.scoring.health import LABEL_THRESHOLDS, WEIGHTS, label_color
from ledgerloom.serving.directory import SCORECARD_COLUMNS

RADAR_TOP_N = 4
PEER_CHART_TOP_N = 8
MAX_SCORE = 100
BIN_WIDTH = 10

_COMPANY_COLUMNS = ("symbol", "company_name", "sector")


def with_company_details(scores: DataFrame, directory: DataFrame) -> DataFrame:
    """Join the company name and sector onto each score row."""
    return scores.join(directory.select(*_COMPANY_COLUMNS), "symbol")


def _filter_by_sector(scored_df: DataFrame, sector: str | None) -> DataFrame:
    return (
        scored_df.filter(F.lower("sector") == sector.lower()) if sector else scored_df
    )


def get_top_companies(
    scored_df: DataFrame, count: int = 20, sector: str | None = None
) -> DataFrame:
    """Return the `count` highest-scoring companies, each with the run date of its score."""
    ranked_df = top_n_rows(
        _filter_by_sector(scored_df, sector), [F.desc("overall_score"), "symbol"], count
    )
    return ranked_df.select(
        "position", *_COMPANY_COLUMNS, "computed_on", *SCORECARD_COLUMNS
    )


def build_leaderboards(
    scored_df: DataFrame, top: int = 20, bottom: int = 10, sector: str | None = None
) -> DataFrame:
    """Return the top and bottom companies by score, overall (board `ALL`) and per health label."""
    scored_df = _filter_by_sector(scored_df, sector)
    boards_expr = explode_records(
        {"board": board, "side": side}
        for board in ("'ALL'", "health_label")
        for side in ("'top'", "'bottom'")
    )
    # The bottom ranking is the exact reverse of the top ranking, including tie-breaks.
    sort_order = [
        F.expr("if(side = 'top', -overall_score, overall_score)"),
        F.expr("if(side = 'top', symbol, NULL)"),
        F.desc("symbol"),
    ]
    ranked_df = top_n_rows(
        scored_df.selectExpr("*", boards_expr),
        sort_order,
        max(top, bottom),
        ["board", "side"],
    )
    limited_df = ranked_df.filter(
        F.col("position") <= F.when(ranked_df.side == "top", top).otherwise(bottom)
    )
    return limited_df.select(
        "board", "side", "position", *_COMPANY_COLUMNS, *SCORECARD_COLUMNS
    )


def rank_within_sector(scored_df: DataFrame) -> DataFrame:
    """Rank each company within its sector and flag whether it appears in the sector charts."""
    companies = scored_df.select("symbol", "sector", "overall_score", "health_label")
    return select_columns(
        with_row_number(companies, [F.desc("overall_score"), "symbol"], ["sector"]),
        *companies.columns,
        sector_rank="position",
        sector_size="group_size",
        on_radar=f"position <= {RADAR_TOP_N}",
        on_peer_chart=f"position <= {PEER_CHART_TOP_N}",
    )


def sector_means(scored_df: DataFrame, /, **counts: str) -> DataFrame:
    """Rank sectors by mean overall score, with the `counts` aggregates and each dimension's mean."""
    mean_exprs = {
        f"avg_{name}": f"sum({to_cents(f'{name}_score')}) / (100 * count(*))"
        for name in ("overall", *WEIGHTS)
    }
    sectors_df = scored_df.groupBy("sector").agg(
        *to_aliased_columns(**counts, **mean_exprs)
    )
    ranked_df = with_row_number(sectors_df, [F.desc("avg_overall"), "sector"])
    return ranked_df.selectExpr(
        "sector", "int(position) AS position", *counts, *mean_exprs
    )


def compute_headline_metrics(scored_df: DataFrame) -> DataFrame:
    """Return company counts per health label and the top company, by sector and market-wide."""
    label_counts = {
        label.lower(): f"count_if(health_label = '{label}')"
        for label in LABEL_THRESHOLDS
    }
    top_company_expr = (
        "min(struct(-overall_score, symbol, overall_score, health_label))"
    )
    by_sector = with_total_rows(scored_df, "sector").groupBy("sector")
    return select_columns(
        by_sector.agg(
            *to_aliased_columns(
                companies="count(*)", **label_counts, best=top_company_expr
            )
        ),
        "sector",
        "companies",
        *label_counts,
        needing_attention="weak + poor",
        healthy_pct="100 * (excellent + good) / companies",
        top_symbol="best.symbol",
        top_score="best.overall_score",
        top_label="best.health_label",
        top_color=label_color("best.health_label"),
    )


def count_companies_per_range(scores: DataFrame, bands: DataFrame) -> DataFrame:
    """Count companies per ten-point bin and per health label band, including empty ranges.

    Bounds are integers, so the range join reduces to an equi-join against at most 101 count rows.
    """
    bin_starts_df = scores.sparkSession.range(0, MAX_SCORE, BIN_WIDTH, numPartitions=1)
    bound_exprs = {"min_score": "int(id)", "max_score": f"int(id) + {BIN_WIDTH}"}
    bins_df = select_columns(bin_starts_df, scheme="'histogram'", **bound_exprs)
    ranges_df = union_all(
        [
            bins_df,
            select_columns(
                bands, *bound_exprs, scheme="'label_band'", band="label_name"
            ),
        ]
    )
    exploded_df = with_columns(
        ranges_df, point="explode(sequence(min_score, max_score - 1))"
    )
    counts = scores.groupBy(
        *to_aliased_columns(point=f"least(int(overall_score), {MAX_SCORE - 1})")
    ).count()
    by_range = exploded_df.join(F.broadcast(counts), "point", "left").groupBy(
        *ranges_df.columns
    )
    return by_range.agg(*to_aliased_columns(companies="coalesce(sum(count), 0)"))

"""Overall health score, score history, and contribution and sensitivity analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numeric import to_cents, round_half_up
from ledgerloom.functions.sql import (
    with_columns,
    explode_records,
    case_when,
    literal,
    lookup,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.operators.frames import count_by_value
from ledgerloom.operators.merge import latest_per_key
from ledgerloom.scoring.dimensions import (
    DEFAULT_RUNS,
    RUN_KEY,
    ScoringRuns,
    compute_scoring_metrics,
    score,
)
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.store import Store
from ledgerloom.warehouse.market import Market
from ledgerloom.warehouse.model import FACT_SCORES

# Each dimension's weight in the overall score.
WEIGHTS = {
    "profitability": 0.25,
    "growth": 0.20,
    "leverage": 0.15,
    "cashflow": 0.20,
    "dividend": 0.10,
    "trend": 0.10,
}
NEUTRAL_SCORE = 50

# Minimum overall score and display colour for each health label.
LABEL_THRESHOLDS = {"EXCELLENT": 85, "GOOD": 70, "AVERAGE": 50, "WEAK": 35, "POOR": 0}
LABEL_COLORS = {
    "EXCELLENT": "#2ECC71",
    "GOOD": "#82E0AA",
    "AVERAGE": "#F7DC6F",
    "WEAK": "#F0A500",
    "POOR": "#E74C3C",
}

# Minimum score for a dimension to count as a pro on the scorecard, and the (pro, con) messages.
MIN_PRO_SCORE = 60
VERDICTS = {
    "profitability": ("Margins are healthy", "Margins are thin"),
    "growth": (
        "Sales and profits grow briskly",
        "Sales and profits grow slowly or not at all",
    ),
    "leverage": ("Debt is light for the equity", "Debt is heavy for the equity"),
    "cashflow": (
        "The business brings in ample cash",
        "The business brings in little cash",
    ),
    "dividend": (
        "Dividends are regular and generous",
        "Dividends are small or irregular",
    ),
}


def health_label(overall_score: str) -> str:
    """Return SQL that maps a rounded overall score to its health label."""
    return case_when(
        {
            f"{overall_score} >= {threshold}": literal(label)
            for label, threshold in LABEL_THRESHOLDS.items()
        }
    )


def label_color(label: str) -> str:
    """Return SQL that maps a health label to its colour."""
    return lookup(label, LABEL_COLORS)


def score_companies(market: Market, runs: ScoringRuns = DEFAULT_RUNS) -> DataFrame:
    """Compute the dimension scores, overall score and health label per company and run.

    A dimension defaults to `NEUTRAL_SCORE` if the company lacks the statement it is based on.
    """
    score_exprs = {
        f"{name}_score": f"coalesce({score(name)}, {NEUTRAL_SCORE})" for name in WEIGHTS
    }
    weighted_sum = " + ".join(
        f"{weight} * {name}_score" for name, weight in WEIGHTS.items()
    )
    scores_df = select_columns(
        compute_scoring_metrics(market, runs), *RUN_KEY, **score_exprs
    )
    scores_df = with_columns(scores_df, overall_score=round_half_up(weighted_sum, 2))
    return with_columns(scores_df, health_label=health_label("overall_score"))


def score_and_store_runs(store: Store, market: Market, runs: ScoringRuns) -> DataFrame:
    """Score the runs, overwrite the partitions for their dates, and return the stored scores."""
    scores_table = store.table(FACT_SCORES)
    run_dates = [run.computed_on.isoformat() for run in runs]
    scores_table.replace(score_companies(market, runs), run_dates)
    return scores_table.read(run_dates)


def publish_scores(store: Store, scores_df: DataFrame) -> None:
    """Export one run as CSV, and report the company count per label and the top five companies."""
    ranked_df = scores_df.orderBy(F.desc("overall_score"), "symbol").select(
        "symbol", "overall_score"
    )
    _, label_counts, top_scores = run_concurrently(
        store.spark,
        [
            lambda: store.publish("health_scores", scores_df, "csv"),
            lambda: count_by_value(scores_df, "health_label"),
            lambda: dict(ranked_df.take(5)),
        ],
    )
    store.report("health_scores", companies_per_label=label_counts, best=top_scores)


def get_latest_scores(history_df: DataFrame) -> DataFrame:
    """Return the latest run for each company."""
    return latest_per_key(history_df, ["symbol"], ["computed_on"])


def get_current_scores(market: Market) -> DataFrame:
    """Return the latest stored scores, or compute them on demand if none are stored."""
    stored_df = market.newest_scores
    return checkpoint(score_companies(market)) if stored_df is None else stored_df


def get_or_compute_history(
    market: Market, runs: ScoringRuns = DEFAULT_RUNS
) -> DataFrame:
    """Return the stored score history, or compute the given runs on demand if there is none."""
    history_df = market.score_history
    return score_companies(market, runs) if history_df is None else history_df


def get_best_scores(history_df: DataFrame) -> DataFrame:
    """Return each company's highest-scoring run, breaking ties by the latest run date."""
    return latest_per_key(history_df, ["symbol"], ["overall_score", "computed_on"])


def get_recent_runs(history_df: DataFrame, count: int = 5) -> DataFrame:
    """Return each company's last `count` runs by `recency`; `is_best` flags its all-time best."""
    row_number_expr = "row_number() OVER (PARTITION BY symbol ORDER BY {})".format
    ranked_df = with_columns(
        history_df,
        recency=row_number_expr("computed_on DESC"),
        is_best=f"{row_number_expr('overall_score DESC, computed_on DESC')} = 1",
    )
    return ranked_df.filter(ranked_df.recency <= count)


def compute_contributions(scores_df: DataFrame) -> DataFrame:
    """Unpivot to one row per company and dimension, with its weighted contribution and verdict."""
    unpivot_expr = explode_records(
        {
            "dimension": literal(name),
            "score": f"{name}_score",
            "weight": literal(weight),
        }
        for name, weight in WEIGHTS.items()
    )
    pro_message = lookup(
        "dimension", {name: pro for name, (pro, _) in VERDICTS.items()}
    )
    con_message = lookup(
        "dimension", {name: con for name, (_, con) in VERDICTS.items()}
    )
    return with_columns(
        scores_df.selectExpr("symbol", unpivot_expr),
        contribution="score * weight",
        verdict=f"if({pro_message} IS NULL, NULL, if(score >= {MIN_PRO_SCORE}, 'pro', 'con'))",
        remark=f"if(score >= {MIN_PRO_SCORE}, {pro_message}, {con_message})",
    )


def weight_sensitivity(scores_df: DataFrame, step: float = 0.05) -> DataFrame:
    """Compute the mean absolute change in overall score when each weight is raised by `step`.

    Weights are renormalised to sum to 1. Changes are summed as exact decimals, so that
    dimensions with equal effects tie exactly.
    """
    int_scores = {
        name: f"int({to_cents(f'{name}_score')})" for name in (*WEIGHTS, "overall")
    }
    weighted_sum = " + ".join(
        f"{weight} * {int_scores[name]}" for name, weight in WEIGHTS.items()
    )
    gaps_df = with_columns(
        scores_df, gap=f"{weighted_sum} - (1 + {step}) * {int_scores['overall']}"
    )
    abs_change_exprs = {
        name: f"sum(abs(gap + {step} * {int_scores[name]}))" for name in WEIGHTS
    }
    totals_df = gaps_df.agg(
        *to_aliased_columns(n="count(*)", **abs_change_exprs)
    ).filter("n > 0")
    argmax_expr = (
        f"array_position(array({', '.join(WEIGHTS)}), greatest({', '.join(WEIGHTS)}))"
    )
    return totals_df.selectExpr(
        explode_records(
            {
                "dimension": literal(name),
                "weight": literal(weight),
                "mean_abs_change": f"double({name}) / (100 * (1 + {step}) * n)",
                "most_sensitive": f"{argmax_expr} = {position}",
            }
            for position, (name, weight) in enumerate(WEIGHTS.items(), start=1)
        )
    )

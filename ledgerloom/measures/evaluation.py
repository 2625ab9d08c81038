"""Evaluate measures for a given set of grouping keys and filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.periods import PERIOD_COLUMNS, fiscal_year_end
from ledgerloom.functions.sql import with_columns, to_aliased_columns
from ledgerloom.measures.definitions import (
    BALANCE,
    COMPANY,
    COMPANY_COUNT,
    COMPANY_TOTALS,
    GROWTH,
    GROWTH_TOTALS,
    MEASURES,
    PROFIT,
    SCORE,
    SCORE_TOTALS,
    STATEMENT_TOTALS,
)
from ledgerloom.operators.frames import union_all, with_totals
from ledgerloom.operators.joins import repartitioned_join
from ledgerloom.schemas import STATEMENTS, Export
from ledgerloom.scoring.health import (
    get_current_scores,
    get_or_compute_history,
    get_latest_scores,
)
from ledgerloom.warehouse.market import Market

ALL_LABEL = "(all)"
HAS_FISCAL_YEAR = "fiscal_year IS NOT NULL"
LABEL_COLUMN = "health_label"

_PERIOD_ATTRIBUTES = (*PERIOD_COLUMNS, "year_date")
# Maps each attribute that subdivides a fiscal year to a year-independent key, used to match a
# period with the same period of the prior year.
_INTRA_YEAR_KEYS = {
    "year_label": "overlay(year_label, '', 5, 4)",
    "sort_order": "sort_order % 100",
    "is_half_year": "is_half_year",
}


def with_total_rows(df: DataFrame, column: str) -> DataFrame:
    """Emit each row twice: once unchanged, and once with the string `column` set to `(all)`."""
    return with_columns(df, **{column: f"explode(array({column}, '{ALL_LABEL}'))"})


def _statement_total_expr(statement: Export, agg_expr: str) -> str:
    """Restrict an aggregate to one of the unioned statements; null if that one has no rows."""
    predicate = f"_statement = {STATEMENTS.index(statement)}"
    return f"if(bool_or({predicate}), {agg_expr} FILTER (WHERE {predicate}), NULL)"


def _aggregate_statement_totals(
    market: Market,
    company_keys_df: DataFrame,
    tables: set[str],
    company_keys: list[str],
    period_keys: list[str],
    periods: Column | str,
    needs_prior_year: bool,
) -> DataFrame:
    """Aggregate statement totals by fiscal year, then roll them up to the grouping keys.

    The statements are unioned first, so they share one join and one row per group and year.
    Period-level totals are computed only when `needs_prior_year` is set.
    """
    statement_aggs = {
        s: aggs for s, aggs in STATEMENT_TOTALS.items() if s.name in tables
    }
    df = union_all(
        with_columns(market.current(s), _statement=str(STATEMENTS.index(s)))
        for s in statement_aggs
    )
    if "symbol" in company_keys:
        df = repartitioned_join(
            df, company_keys_df, "symbol", market.size(statement_aggs)
        )
    else:
        df = df.join(company_keys_df, "symbol")
    df = with_columns(df, year_date=fiscal_year_end("fiscal_year"))
    year_aggs = {
        name: _statement_total_expr(s, sql)
        for s, aggs in statement_aggs.items()
        for name, sql in aggs.items()
    }
    group_aggs = {name: f"sum({name})" for name in year_aggs}
    if needs_prior_year:
        df = df.groupBy(*company_keys, *_PERIOD_ATTRIBUTES).agg(
            *to_aliased_columns(**year_aggs)
        )
        year_aggs = dict(group_aggs)
        # Compute prior-year values before applying the period filter, which may exclude that year.
        intra_year_cols = (
            F.expr(_INTRA_YEAR_KEYS[key])
            for key in period_keys
            if key in _INTRA_YEAR_KEYS
        )
        period_window = Window.partitionBy(*company_keys, *intra_year_cols)
        prior_year_window = period_window.orderBy("fiscal_year").rangeBetween(-1, -1)
        for name in ("revenue", "profit"):
            prior_total = F.sum(F.expr(f"if({HAS_FISCAL_YEAR}, {name}, NULL)")).over(
                prior_year_window
            )
            df = df.withColumn(f"prior_{name}", prior_total)
            year_aggs[f"prior_{name}"] = f"max(prior_{name})"
            group_aggs[f"prior_{name}"] = f"sum(prior_{name})"
    if BALANCE in tables:
        balance_year = "if(balance_rows > 0, fiscal_year, NULL)"
        group_aggs["last_leverage"] = (
            f"max_by(try_divide(leverage_sum, leverage_count), {balance_year})"
        )
    keys = [*company_keys, *period_keys]
    by_year = df.filter(periods).groupBy(*dict.fromkeys([*keys, "fiscal_year"]))
    return (
        by_year.agg(*to_aliased_columns(**year_aggs))
        .groupBy(*keys)
        .agg(*to_aliased_columns(**group_aggs))
    )


def _aggregate_latest_run_totals(scores: DataFrame, keys: list[str]) -> DataFrame:
    run_totals_df = scores.groupBy(*keys, "computed_on").agg(
        *to_aliased_columns(**SCORE_TOTALS)
    )
    return run_totals_df.groupBy(*keys).agg(
        *to_aliased_columns(**{n: f"max_by({n}, computed_on)" for n in SCORE_TOTALS})
    )


def _merge_totals_by_key(dfs: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    """Merge totals into one row per key. Unlike chained outer joins, this matches null keys."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_all(dfs)
    aggs = {name: f"max({name})" for name in union_df.columns if name not in keys}
    return union_df.groupBy(*keys).agg(*to_aliased_columns(**aggs))


def _join_totals_to_periods(
    period_df: DataFrame, static_dfs: list[DataFrame], keys: list[str]
) -> DataFrame:
    """Join period-independent totals onto every period of their group."""
    static_df = _merge_totals_by_key(static_dfs, keys)
    if not keys:
        return with_totals(period_df, static_df)
    join_key = f"struct({', '.join(keys)})"
    group_totals_df = with_columns(static_df, _group=join_key).drop(*keys)
    return with_columns(period_df, _group=join_key).join(
        group_totals_df, "_group", "left"
    )


def evaluate_measures(
    market: Market,
    measures: Sequence[str],
    by: Sequence[str] = (),
    companies: Column | str = "true",
    periods: Column | str = "true",
    rollup_column: str | None = None,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with fact records and one column per measure.

    Only listed companies are included.

    by: company attributes (`sector`, the latest `health_label`, ...) and period attributes
        (`fiscal_year`, `year_date`, ...) to group by. Period-independent measures, such as
        `avg_roe`, repeat in every period. Growth for a partial year is measured against the same
        period of the prior year.
    companies, periods: filters on company and period attributes, respectively.
    rollup_column: a string company attribute in `by` for which `(all)` total rows are added.
    scores: a score history that overrides the market's own.
    """
    definitions = MEASURES | COMPANY_COUNT
    if not measures or not set(measures) <= definitions.keys():
        raise ValueError(
            f"Choose measures from {sorted(definitions)}, not {list(measures)}"
        )
    tables = set().union(*(definitions[name].tables for name in measures))
    period_keys = [name for name in by if name in _PERIOD_ATTRIBUTES]
    company_keys = [name for name in by if name not in _PERIOD_ATTRIBUTES]

    companies_df = market.directory
    if LABEL_COLUMN in by or LABEL_COLUMN in str(companies):
        latest_scores_df = (
            get_current_scores(market) if scores is None else get_latest_scores(scores)
        )
        companies_df = companies_df.join(
            latest_scores_df.select("symbol", LABEL_COLUMN), "symbol", "left"
        )
    companies_df = companies_df.filter(companies)
    if rollup_column:
        companies_df = with_total_rows(companies_df, rollup_column)
    company_keys_df = companies_df.select(*dict.fromkeys(["symbol", *company_keys]))

    static_dfs = []
    if COMPANY in tables:
        static_dfs.append(
            companies_df.groupBy(*company_keys).agg(
                *to_aliased_columns(**COMPANY_TOTALS)
            )
        )
    if GROWTH in tables:
        growth_df = market.analysis.join(company_keys_df, "symbol")
        static_dfs.append(
            growth_df.groupBy(*company_keys).agg(*to_aliased_columns(**GROWTH_TOTALS))
        )
    if SCORE in tables:
        history_df = get_or_compute_history(market) if scores is None else scores
        history_df = history_df.withColumnRenamed(LABEL_COLUMN, "label_in_run")
        static_dfs.append(
            _aggregate_latest_run_totals(
                history_df.join(company_keys_df, "symbol"), company_keys
            )
        )

    statements = tables - {COMPANY, GROWTH, SCORE}
    if period_keys and not statements:
        statements = {PROFIT}  # At least one statement is needed to supply the periods.
    if not statements:
        totals_df = _merge_totals_by_key(static_dfs, company_keys)
    else:
        needs_prior_year = any(
            "prior_" in definitions[name].formula for name in measures
        )
        totals_df = _aggregate_statement_totals(
            market,
            company_keys_df,
            statements,
            company_keys,
            period_keys,
            periods,
            needs_prior_year,
        )
        if not period_keys:
            totals_df = _merge_totals_by_key([totals_df, *static_dfs], company_keys)
        elif static_dfs:
            totals_df = _join_totals_to_periods(totals_df, static_dfs, company_keys)
    formulas = {name: definitions[name].formula for name in measures if name not in by}
    return totals_df.select(*by, *to_aliased_columns(**formulas))

"""Quality filtering in Spark SQL: base rules, then robust outlier detection by language and source."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import (
    with_columns,
    literal,
    to_aliased_columns,
    select_columns,
)
from ledgerloom.llm.columns import extract_all_matches, restore_columns, stash_columns
from ledgerloom.llm.covariance import RobustCovarianceEstimator, chi_squared_quantile
from ledgerloom.operators.joins import broadcast_or_salted_join
from ledgerloom.session import checkpoint

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Maps each feature expression to its minimum meaningful difference. Features are rates transformed
# to be approximately normal: mean word length, symbols per word, duplicate lines per word and
# fraction of repeated words. The last two are smoothed so that a single duplicate line doesn't make
# a short text an outlier.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.04,
    "sqrt(n_dup_lines / (n_words + 100))": 0.04,
    "asin(sqrt(n_repeat_words / (n_words + 100)))": 0.08,
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns listed in `STATISTICS`; all are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words covered by any word trigram that occurs more than once in the text.
    """
    lines = rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE {literal(_WORD_PATTERN)})"
    df = stash_columns(
        docs, text="text", words=extract_all_matches("text", _WORD_PATTERN), lines=lines
    )
    # Sort the trigrams, tagged with their positions, so that duplicates are adjacent.
    num_trigrams = "greatest(size(words) - 2, 0)"
    shifted_words = ", ".join(
        f"slice(words, {start}, {num_trigrams})" for start in (1, 2, 3)
    )
    positions = f"slice(sequence(0, {num_trigrams}), 1, {num_trigrams})"
    df = with_columns(df, runs=f"sort_array(arrays_zip({shifted_words}, {positions}))")
    equals_previous = " AND ".join(
        f"run.`{field}` = runs[at - 1].`{field}`" for field in (2, 1, 0)
    )
    duplicate_pair_fn = f"(run, at) -> if(at > 0 AND {equals_previous}, array(run.`3`, runs[at - 1].`3`), NULL)"
    duplicate_starts = f"flatten(array_compact(transform(runs, {duplicate_pair_fn})))"
    repeated_positions = f"array_distinct(flatten(transform({duplicate_starts}, at -> array(at, at + 1, at + 2))))"
    return restore_columns(
        df,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=f"bigint(regexp_count(coalesce(text, ''), {literal(_SYMBOL_PATTERN)}))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words=f"bigint(size({repeated_positions}))",
    )


def _with_cohort(df: DataFrame, min_cohort: int) -> DataFrame:
    """Add the cohort key `group`: language and source, falling back to language for small groups."""
    df = with_columns(df, group="to_json(array(lang, source))")
    group_sizes = (
        df.filter("NOT base_failed")
        .groupBy("group", "lang")
        .agg(*to_aliased_columns(size="count(*)"))
    )
    group_sizes = checkpoint(with_columns(group_sizes, pool="to_json(array(lang))"))
    small_groups = group_sizes.filter(f"size < {min_cohort}")
    pools = (
        small_groups.groupBy("pool")
        .agg(*to_aliased_columns(total="sum(size)"))
        .filter(f"total >= {min_cohort}")
    )
    pooled_groups = broadcast_or_salted_join(
        small_groups, pools, pools.count(), "pool", spread_by="group"
    )
    large_groups = select_columns(
        group_sizes.filter(f"size >= {min_cohort}"), "group", cohort="group"
    )
    cohorts = large_groups.union(pooled_groups.select("group", "pool"))
    df = broadcast_or_salted_join(
        df, cohorts, group_sizes.count(), "group", spread_by="row_hash", how="left"
    )
    return with_columns(df, group="if(base_failed, NULL, cohort)").drop(
        "cohort", "lang", "source"
    )


def assess_quality(
    docs: DataFrame,
    support: float = 0.75,
    false_alarm_rate: float = 1e-5,
    min_cohort: int = 30,
    random_starts: int = 4,
) -> DataFrame:
    """Return only `doc_id`, the `STATISTICS`, `base_failed`, `distance` and `kept` for each row.

    A text fails the base rules if it has fewer than 50 words (including null and empty text) or if
    more than half of its words are repeated. The remaining texts are grouped into cohorts by `lang`
    and `source`; null is a regular grouping value, and duplicate rows are counted separately.
    `distance` is the Mahalanobis distance from a robust fit to the `support` fraction of the
    cohort. A text that passes the base rules is `kept` unless the tail probability of its distance,
    assuming normally distributed features, is below `false_alarm_rate`.

    Cohorts with fewer than `min_cohort` texts are pooled by language. If the pool is still too
    small, its texts get a null distance and are kept.
    """
    input_df = select_columns(
        docs, "doc_id", "text", lang="string(lang)", source="string(source)"
    )
    df = with_columns(
        with_text_statistics(input_df).drop("text"),
        base_failed=f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words",
        row_hash=f"xxhash64(doc_id, {', '.join(STATISTICS)})",
    )
    feature_exprs = {
        f"x{i}": f"if(base_failed, NULL, {expr})" for i, expr in enumerate(_FEATURES)
    }
    df = checkpoint(
        with_columns(_with_cohort(checkpoint(df), min_cohort), **feature_exprs)
    )
    estimator = RobustCovarianceEstimator(
        df.filter("group IS NOT NULL"), list(_FEATURES.values())
    )
    estimates = estimator.estimate(support, random_starts)
    threshold = chi_squared_quantile(1 - false_alarm_rate, len(_FEATURES))
    return select_columns(
        estimator.distances(df, estimates, estimates.count(), how="left"),
        "doc_id",
        *STATISTICS,
        "base_failed",
        kept=f"NOT base_failed AND coalesce(distance <= {threshold}, true)",
        distance="round(sqrt(distance), 4)",
    )

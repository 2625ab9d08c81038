"""Company search and comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.sql import with_columns, select_columns
from ledgerloom.operators.frames import create_local_df
from ledgerloom.operators.ranking import with_row_number, top_n_rows
from ledgerloom.warehouse.model import SCORE_COLUMNS

ORDERINGS = ("symbol", "company_name", "sector")
PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
# Pages within this many rows use a top-N query to avoid sorting all matches.
_MAX_TOP_N_ROWS = 10_000

SCORECARD_COLUMNS = ("overall_score", *SCORE_COLUMNS, "health_label")


def select_listing_columns(directory: DataFrame) -> DataFrame:
    """Select the company columns shown in list views."""
    ratio_exprs = {
        name: f"double({name})" for name in ("roce_percentage", "roe_percentage")
    }
    return select_columns(
        directory, "symbol", "company_name", "sector", "website", **ratio_exprs
    )


def search_companies(
    directory: DataFrame,
    scores: DataFrame | None = None,
    *,
    sector: str | None = None,
    label: str | None = None,
    search: str | None = None,
    order_by: str = "symbol",
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Return matching companies with `position` and `page` columns, limited to `page` if given.

    All filters are case-insensitive. Each term of `search` must occur in the symbol or the name.
    `label` requires `scores`. A leading `-` in `order_by` sorts in descending order.
    """
    sort_column = order_by.removeprefix("-")
    if sort_column not in ORDERINGS:
        raise ValueError(
            f"Companies can be ordered by {', '.join(ORDERINGS)}, not by {sort_column!r}"
        )
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("Pages count from 1 and hold at least one company")
    if label and scores is None:
        raise ValueError("Filtering by health label needs the scores")

    matches_df = select_listing_columns(directory)
    if sector:
        matches_df = matches_df.filter(F.lower("sector") == sector.lower())
    for term in (search or "").lower().split():
        name_matches = F.lower("company_name").contains(term)
        matches_df = matches_df.filter(F.lower("symbol").contains(term) | name_matches)
    if label:
        labelled_df = scores.filter(F.col("health_label") == label.upper())
        matches_df = matches_df.join(labelled_df, "symbol", "left_semi")

    sort_fn = F.desc_nulls_last if order_by.startswith("-") else F.asc_nulls_last
    sort_order = [sort_fn(sort_column), "symbol"]
    rows_per_page = int(min(page_size, MAX_PAGE_SIZE))
    if page is not None and page * rows_per_page <= _MAX_TOP_N_ROWS:
        ranked_df = with_columns(
            top_n_rows(matches_df, sort_order, page * rows_per_page),
            position="bigint(position)",
        )
    else:
        ranked_df = with_row_number(matches_df, sort_order).drop("group_size")
    paginated_df = with_columns(
        ranked_df, page=f"(position - 1) div {rows_per_page} + 1"
    )
    return paginated_df if page is None else paginated_df.filter(F.col("page") == page)


def compare_companies(
    symbols: DataFrame | Sequence[str], directory: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return one row per requested symbol with its company and scores, or a `Not found` error.

    Symbols are matched case-insensitively.
    """
    if isinstance(symbols, str):
        symbols = [symbols]
    if not isinstance(symbols, DataFrame):
        symbols = create_local_df(
            directory.sparkSession, list(zip(symbols)), {"requested": "string"}
        )
    if symbols.isEmpty():
        raise ValueError("Name at least one symbol to compare")
    requested_df = with_columns(
        symbols.toDF("requested").distinct(), wanted="upper(requested)"
    )
    companies = select_listing_columns(directory).join(scores, "symbol", "left")
    joined_df = requested_df.join(companies, F.expr("wanted = symbol"), "left")
    return joined_df.selectExpr(
        "requested",
        "if(symbol IS NULL, 'Not found', NULL) AS error",
        "symbol",
        "company_name",
        "sector",
        "if(symbol IS NULL, NULL, coalesce(roce_percentage, 0)) AS roce",
        "if(symbol IS NULL, NULL, coalesce(roe_percentage, 0)) AS roe",
        *SCORECARD_COLUMNS,
    )

"""Entry points that clean, load and check the warehouse.

Each takes the input directory `data_dir` and, if it writes, `store_dir`. If `store_dir` is omitted,
it starts from an empty store under the cluster's shared directory. Loads return what they stored.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import conform_to_schema, create_local_df
from ledgerloom.schemas import (
    AMOUNT_TYPE,
    ANALYSIS,
    ANNUAL_REPORTS,
    BALANCE_SHEET,
    CASH_FLOW,
    COMPANIES,
    LANDED_PROFIT_LOSS,
    PRICE_BATCHES,
    PRICE_QUOTES,
    PROFIT_LOSS,
    REMARKS,
    SECTOR_MAP,
    VENDOR_METRICS,
    STATEMENTS,
    Export,
    columns_of_type,
)
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.store import Store
from ledgerloom.warehouse import (
    cleaning,
    dimensions,
    facts,
    load,
    model,
    prices,
    quality,
)

SECOND_DELIVERY_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def _load_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *exports: Export
) -> Store:
    """Load the company master and the given exports, and return the store."""
    store = Store(spark, store_dir)
    clean_layer = cleaning.clean_delivery(Delivery(spark, data_dir))
    load.load_tables(store, clean_layer, [COMPANIES, *exports])
    return store


def _read_stored_statement(store: Store, statement: Export) -> DataFrame:
    fact_columns = model.STATEMENT_FACTS[statement].columns
    columns = ["year_label" if name == "year_id" else name for name in fact_columns]
    return facts.read_statement_facts(store, statement).select(columns)


def clean_exports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the clean layer from CSV or Parquet exports and return its periods and ratios."""
    store = Store(spark, store_dir)
    delivery = Delivery(spark, data_dir)
    cleaning.write_clean_layer(
        store, delivery.read, delivery.read(SECTOR_MAP, optional=True)
    )
    return cleaning.read_clean_statements(store)


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and count each distinct raw period label in the statements."""
    return cleaning.count_period_labels(Delivery(spark, data_dir).read)


def warehouse_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the full star schema and return the row count reconciliation for each table."""
    clean_layer = cleaning.clean_delivery(Delivery(spark, data_dir))
    audits = load.load_warehouse(Store(spark, store_dir), clean_layer)
    columns = columns_of_type("bigint", *facts.LoadAudit._fields) | {
        "table_name": "string"
    }
    return create_local_df(spark, audits, columns)


def load_dim_company(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the company and sector dimensions from the company master."""
    return _load_store(spark, data_dir, store_dir).read(model.DIM_COMPANY)


def load_dim_year(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add any new period labels from the three statements to the period dimension."""
    store = Store(spark, store_dir)
    delivery = Delivery(spark, data_dir)
    dimensions.load_years(
        store, {s: cleaning.clean(delivery.read(s), s) for s in STATEMENTS}
    )
    return store.read(model.DIM_YEAR)


def load_profit_loss(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert profit and loss facts with margins and interest coverage."""
    return _read_stored_statement(
        _load_store(spark, data_dir, store_dir, PROFIT_LOSS), PROFIT_LOSS
    )


def load_balance_sheet(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert balance sheet facts with debt and equity ratios."""
    return _read_stored_statement(
        _load_store(spark, data_dir, store_dir, BALANCE_SHEET), BALANCE_SHEET
    )


def load_cash_flow(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert cash flow facts with free cash flow."""
    return _read_stored_statement(
        _load_store(spark, data_dir, store_dir, CASH_FLOW), CASH_FLOW
    )


def load_analysis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the vendor's text fields and upsert the metrics by company and period."""
    metrics_df = _load_store(spark, data_dir, store_dir, ANALYSIS).read(
        model.FACT_ANALYSIS
    )
    columns = columns_of_type("string", "symbol", "period") | columns_of_type(
        AMOUNT_TYPE, *VENDOR_METRICS
    )
    return conform_to_schema(metrics_df.filter("NOT computed"), columns)


def load_pros_cons(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the manual remarks with one row per pro or con."""
    table = _load_store(spark, data_dir, store_dir, REMARKS).table(model.FACT_PROS_CONS)
    return table.read([facts.MANUAL_SOURCE]).drop("dimension", "confidence")


def load_annual_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the annual report links."""
    return _load_store(spark, data_dir, store_dir, ANNUAL_REPORTS).read(
        model.FACT_DOCUMENTS
    )


def load_stock_prices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert one closing price per symbol and date from the quote feed."""
    store = Store(spark, store_dir)
    prices.load_prices(store, Delivery(spark, data_dir).read(PRICE_QUOTES))
    return store.read(model.FACT_STOCK_PRICE).select(
        "symbol", "price_date", "close_price"
    )


def price_batch_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the quote feed, then merge the wide-format price batches into the price table."""
    store = Store(spark, store_dir)
    delivery = Delivery(spark, data_dir)
    prices.load_prices(store, delivery.read(PRICE_QUOTES))
    merged_df = prices.merge_price_batches(store, delivery.read(PRICE_BATCHES))
    return merged_df.select("symbol", "price_date", "close_price", "action")


def statement_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = SECOND_DELIVERY_CUTOFF,
) -> DataFrame:
    """Load the profit and loss rows received before `cutoff`, then upsert the later ones."""
    store = _load_store(spark, data_dir, store_dir)
    landed_df = Delivery(spark, data_dir).read(LANDED_PROFIT_LOSS)
    initial_df, incremental_df = load.split_deliveries(landed_df, cutoff)
    load.load_tables(
        store, cleaning.cache_tables(partial(cleaning.clean, initial_df)), [PROFIT_LOSS]
    )
    return load.upsert_delivery(store, incremental_df, PROFIT_LOSS).select(
        "symbol",
        "year_label",
        "source_id",
        "sales",
        "operating_profit",
        "net_profit",
        "action",
    )


def unknown_symbol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that a load rejects because they are missing from the company master."""
    return quality.unknown_symbols(Delivery(spark, data_dir).read)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key, type and length violations in the raw rows before loading."""
    return quality.count_constraint_violations(Delivery(spark, data_dir).read)


def quality_checks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the dimensions and the statements, then run the six checks on the stored tables."""
    store = _load_store(spark, data_dir, store_dir, *STATEMENTS)
    dimensions.load_health_bands(store)
    return quality.run_quality_checks(store)

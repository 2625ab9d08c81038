"""Entry points for converting exports between spreadsheets, SQL dumps and raw CSV."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import SHEET_ROWS, SQL_DUMPS
from ledgerloom.sources.delivery import Delivery
from ledgerloom.sources.dumps import export_dump, extract_dumps
from ledgerloom.sources.store import Store
from ledgerloom.sources.workbooks import extract_workbooks


def workbook_extract(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract the seven exports from spreadsheet rows into raw CSV folders."""
    return extract_workbooks(
        Store(spark, store_dir), Delivery(spark, data_dir).read(SHEET_ROWS)
    )


def sql_dump_export(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the seven exports as a SQL dump with one INSERT statement per row."""
    return export_dump(Store(spark, store_dir), Delivery(spark, data_dir))


def sql_dump_extract(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract the seven exports from SQL dumps into raw CSV folders."""
    return extract_dumps(
        Store(spark, store_dir), Delivery(spark, data_dir).read(SQL_DUMPS)
    )

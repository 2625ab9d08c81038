"""Read tables from a corpus folder, where each is stored as `<name>.parquet`.

documents   doc_id, text, lang, source
labels      doc_id, toxic (0 or 1), for a subset of the documents
benchmark   item_id, text: test items that must be excluded from the training data
pages       page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

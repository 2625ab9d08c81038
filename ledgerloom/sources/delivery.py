"""Batch and streaming reads from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.frames import create_empty_df
from ledgerloom.schemas import Export, Feed, to_ddl
from ledgerloom.sources.files import Location
from ledgerloom.sources.raw import read_raw_csv


class Delivery:
    """A folder of source tables, each stored as `<name>.parquet` or, for exports, as CSV.

    CSV is looked up at `<name>.csv`, then `<name>`. Any of the three paths may be a file or a
    folder. A store's `raw` folder can also be read as a delivery.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def _find(self, table: Export | Feed) -> str | None:
        suffixes = (
            (".parquet", ".csv", "") if isinstance(table, Export) else (".parquet",)
        )
        candidates = (self.folder / f"{table.name}{suffix}" for suffix in suffixes)
        return next(
            (candidate.path for candidate in candidates if candidate.exists()), None
        )

    def has(self, table: Export | Feed) -> bool:
        return self._find(table) is not None

    def read(self, table: Export | Feed, optional: bool = False) -> DataFrame:
        """Read a table with its declared schema. A missing `optional` table is read as empty."""
        path = self._find(table)
        if path is None and optional:
            return create_empty_df(self.spark, table.columns)
        if path is None:
            raise FileNotFoundError(f"No table {table.name} in {self.folder.path}")
        if path.endswith(".parquet"):
            return self.spark.read.schema(to_ddl(table.columns)).parquet(path)
        return read_raw_csv(Location(self.spark, path), table)

    def stream(
        self, table: Export | Feed, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's Parquet files as a stream, including files that arrive later."""
        reader = self.spark.readStream.schema(to_ddl(table.columns))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a directory; a glob also matches a single file.
        return reader.parquet((self.folder / f"{{{table.name}.parquet}}").path)

"""Path utilities and metadata files for any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession

# These options preserve quotes, backslashes, padding and line breaks in a write/read round trip.
_CSV = {"header": True, "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
READ_OPTIONS = {"csv": _CSV | {"multiLine": True}}
WRITE_OPTIONS = {
    "csv": _CSV
    | {
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
    "parquet": {"compression": "zstd"},
}


class Location:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        file_system, path = self._resolve()
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def move_to(self, target: "Location") -> None:
        """Rename this folder to `target`, which must not exist."""
        (file_system, path), (_, target_path) = self._resolve(), target._resolve()
        file_system.mkdirs(target_path.getParent())
        if target.exists() or not file_system.rename(path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete a folder created by this application."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Mark a scratch folder created by this application for deletion on exit."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. It must not already exist."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )


class Journal:
    """An append-only log of small JSON entries, numbered consecutively from 1."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _entry(self, entry_number: int) -> Location:
        return self.folder / f"{entry_number:08d}.json"

    def length(self) -> int:
        """Count entries by binary search, since a long-running stream writes too many to list."""
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._entry(mid).exists() else (low, mid)
        return low

    def read(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        latest_number = self.length()
        return (
            json.loads(self._entry(latest_number).read_text()) if latest_number else {}
        )

    def add(self, entry: dict, after: int | None = None) -> None:
        """Append an entry. If `after` is given, fail if an entry already follows that number."""
        after = self.length() if after is None else after
        self._entry(after + 1).create_text(json.dumps(entry, default=str, indent=1))

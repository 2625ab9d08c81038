"""Read and write a tokenized corpus: compressed plane files in document order, plus a manifest."""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import with_columns, select_columns
from ledgerloom.llm.planes import PlaneLayout, PlaneReader, PlaneWriter
from ledgerloom.llm.tokens import DocumentEncoder
from ledgerloom.llm.words import to_binary_array
from ledgerloom.session import task_count
from ledgerloom.sources.files import Location

MANIFEST_SCHEMA = (
    "file string, start bigint, tokens bigint, documents bigint, first_doc_id bigint"
)

_WRITTEN_FILES_SCHEMA = (
    "file string, tokens bigint, documents bigint, first_doc_id bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_IDS_PER_READ = 1 << 21


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: DocumentEncoder,
    layout: PlaneLayout,
    file_size: int,
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(folder)
    file_system.create_dir(root)
    chunks = encoder.encode(batches)
    for first_chunk in chunks:
        file_name = f"{uuid.uuid4().hex}.planes"
        with file_system.open_output_stream(f"{root}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for chunk in chain([first_chunk], chunks):
                writer.add(*chunk)
                if writer.tokens >= file_size:
                    break
            writer.finish()
        counts = {"tokens": [writer.tokens], "documents": [writer.documents]}
        yield pa.record_batch(
            {"file": [file_name], **counts, "first_doc_id": first_chunk[0][:1]}
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    plane_bits: int = 8,
    block_size: int = 1 << 16,
    file_size: int = 1 << 26,
) -> None:
    """Write all documents' token ids, in ascending `doc_id` order, to a new shared folder.

    A file is closed once it reaches `file_size` tokens; documents never span files. The Parquet
    table `manifest` lists each file with its `start` offset in the global token stream. It is
    written last and lists only the files of successful tasks, so a lost executor can only leave
    orphaned files that readers ignore. `folder` is an absolute path or a URI that all executors
    can access.

    A null or empty text is encoded as just the end-of-document id. Null `doc_id`s sort first, and
    rows with duplicate ids are all written, ordered by a hash of the text. Empty input produces an
    empty manifest.
    """
    layout = PlaneLayout(block_size, encoder.id_bits, plane_bits)
    manifest = Location(docs.sparkSession, folder) / "manifest"
    if manifest.exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    texts = select_columns(
        docs, doc_id="bigint(doc_id)", tie="xxhash64(text)", text="text"
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    write_partition = partial(
        _write_files, folder=folder, encoder=encoder, layout=layout, file_size=file_size
    )
    files = with_columns(
        sorted_texts.mapInArrow(write_partition, _WRITTEN_FILES_SCHEMA),
        place="monotonically_increasing_id()",
    )
    files_with_offsets = with_columns(
        files, start="sum(tokens) OVER (ORDER BY place) - tokens"
    )
    files_with_offsets.drop("place").write.parquet(manifest.path)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{root}/{entry['file']}") as file:
            reader = PlaneReader(file)
            chunk_starts = np.flatnonzero(
                np.diff(reader.boundaries[:-1] // _IDS_PER_READ, prepend=-1)
            )
            for start, end in pairwise([*chunk_starts, len(reader.doc_ids)]):
                offsets = reader.boundaries[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus manifest, one row per file. Sort by `start` to get the file order."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the token stream, `n_tokens` and `ids`."""
    files = read_manifest(spark, folder).repartition(task_count(spark))
    return files.mapInArrow(partial(_read_files, folder=folder), _DOCUMENTS_SCHEMA)

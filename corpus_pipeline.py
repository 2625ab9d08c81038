"""Convert raw documents into packed training sequences in five stages.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous stage and writes its result as Parquet. Texts are
never truncated. All stages except the last preserve their input columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.boilerplate import remove_boilerplate
from ledgerloom.llm.columns import restore_columns, stash_columns
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.packing import pack_sequences
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.tokens import (
    WORD_TOKENIZER,
    DocumentEncoder,
    resolve_vocabulary_path,
)
from ledgerloom.llm.toxicity import drop_toxic, train_toxicity_model
from ledgerloom.session import build_session
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import new_scratch_folder


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags.

    Null and empty texts are treated as non-toxic. If no label is toxic, all documents are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are repeated within a document's source and recompute `n_chars`.

    No rows are dropped. Rows with a missing source or text are unchanged.
    """
    cleaned_df = remove_boilerplate(stash_columns(docs, host="source", text="text"))
    return restore_columns(cleaned_df, text="text", n_chars="bigint(length(text))")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Texts with no words form a single group. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts never match."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        stash_columns(docs, doc_id="doc_id", text="text"), benchmark_df
    )
    return restore_columns(flagged_df.filter("NOT contaminated"))


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of up to 4,096 tokens, with checksums.

    A null or empty text is encoded as just the end-of-document token.
    """
    encoder = DocumentEncoder(spark, resolve_vocabulary_path(WORD_TOKENIZER), end_id=2)
    sequences_df = pack_sequences(docs, encoder, max_length=4096)
    return sequences_df.selectExpr("*", "crc32(ids) AS ids_crc32", "0L AS offset")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed sequences.

    Each stage writes to a new subdirectory of `output_dir`, which defaults to a location in the
    cluster's shared directory. See each stage's operator for how it handles nulls, empty texts and
    duplicate rows. Extra columns are preserved until packing. Empty input produces empty output.
    """
    output = (
        Location(spark, output_dir)
        if output_dir
        else new_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            (output / name).path, compression="zstd"
        )
        docs = spark.read.parquet((output / name).path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])

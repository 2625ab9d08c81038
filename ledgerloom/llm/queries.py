"""Entry points that run each operator with production settings on a full corpus table.

Each returns a compact report, with checksums in place of the operator's raw ids, bytes and spans.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import with_columns, is_in, select_columns
from ledgerloom.llm.boilerplate import remove_boilerplate
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.language import identify_language, train_language_model
from ledgerloom.llm.lattice import Vocabulary
from ledgerloom.llm.packing import pack_sequences
from ledgerloom.llm.personal_data import find_personal_data
from ledgerloom.llm.quality import assess_quality
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.tokens import (
    PIECE_VOCABULARY,
    WORD_TOKENIZER,
    DocumentEncoder,
    resolve_vocabulary_path,
)
from ledgerloom.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from ledgerloom.llm.web import extract_url_host, extract_visible_text
from ledgerloom.sources.scratch import new_scratch_folder, staged

_COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def _in_fold(fold: int, num_folds: int) -> str:
    return f"(crc32(string(doc_id)) % {num_folds} <=> {fold})"


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into unpadded sequences with power-of-two lengths up to 4,096."""
    encoder = DocumentEncoder(
        spark, resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir), end_id=2
    )
    sequences = pack_sequences(
        read_table(spark, data_dir, "documents"), encoder, max_length=4096
    )
    return with_columns(sequences, ids_crc32="crc32(ids)", offset="0L").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove lines repeated across its site."""
    pages = read_table(spark, data_dir, "pages")
    texts = select_columns(
        pages,
        "page_id",
        host=extract_url_host("url"),
        text=extract_visible_text("html"),
    )
    return remove_boilerplate(staged(texts))


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = with_columns(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(2, 4)
    )
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    model = train_language_model(docs.filter("NOT held_out"), vocabulary)
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts for the four most common PII types."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in _COUNTED_PII_KINDS
    }
    counted_spans = f"filter(spans, s -> {is_in('s.kind', _COUNTED_PII_KINDS)})"
    return select_columns(
        find_personal_data(read_table(spark, data_dir, "documents")),
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({serialize_spans(counted_spans)}, 256)",
        spans=serialize_spans("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier substring of at least 100 bytes."""
    return select_columns(
        remove_repeats(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ),
        "doc_id",
        n_bytes="length(kept) + aggregate(removed, 0L, (n, span) -> n + span.end - span.start)",
        n_removed="aggregate(removed, 0L, (n, span) -> n + span.end - span.start)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as compressed planes, then read them back and summarize."""
    encoder = DocumentEncoder(
        spark, resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir), end_id=1
    )
    output_path = output_dir or new_scratch_folder(spark, "tokens").path
    write_token_files(read_table(spark, data_dir, "documents"), output_path, encoder)
    tokens_df = read_token_files(spark, output_path)
    return select_columns(
        tokens_df, "doc_id", "start", "n_tokens", ids_crc32="crc32(ids)"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    scored_df = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    return select_columns(
        scored_df,
        "doc_id",
        held_out=is_held_out,
        score="score",
        predicted=f"int(score >= {THRESHOLD})",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return select_columns(
        find_contamination(docs, benchmark),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256=f"sha2({item_ids_csv}, 256)",
        contaminated="contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return with_columns(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")

"""Encode texts as token ids with a pretrained tokenizer."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.words import (
    WordCache,
    to_binary_array,
    split_words,
    iter_text_slices,
    to_utf8_buffer,
)

# Token ids are stored in binary columns; decode them with `numpy.frombuffer(ids, ID_TYPE)`.
ID_TYPE = np.dtype("<u4")

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

_WORDS_PER_BATCH = 256
_PROBE_TEXT = " It's  a Probe,\tof 12\r\n\nwords. Why?! so; é: . É ́x\x0b<y>\x0c'll "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path; `folder` defaults to the TOKENIZER_DIR env variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, ID_TYPE) for encoding in encodings],
        pa.list_(pa.uint32()),
    )


class _WordEncoder:
    """Encodes each distinct word once. Only correct for tokenizers that discard whitespace."""

    def __init__(self, tokenizer: Tokenizer, end_of_word_mask: np.ndarray):
        # Spark gives each task one core, so the tokenizer's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._closing_ids = end_of_word_mask
        self._memo = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        parts = self._memo(_split_trailing_punctuation(words.distinct))
        encoded = pa.ListArray.from_arrays(parts.offsets[::2], parts.values).take(
            words.codes
        )
        text_offsets = encoded.offsets.take(np.append(0, words.per_text.cumsum()))
        return pa.ListArray.from_arrays(text_offsets, encoded.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        order = np.argsort(pc.utf8_is_alpha(words), kind="stable")
        encoded_batches = [
            self._encode_lot(batch)
            for batch in batched(words.take(order).to_pylist(), _WORDS_PER_BATCH)
        ]
        ids, token_counts = map(np.concatenate, zip(*encoded_batches))
        offsets = np.append(0, token_counts).cumsum(dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, ids).take(
            np.argsort(order, kind="stable")
        )

    def _encode_lot(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words and return the token ids and the token count per word.

        Tracking token-to-word alignment doubles tokenization time, so it is skipped when all words
        are alphabetic and the number of end-of-word tokens equals the number of words.
        """
        if self._closing_ids.any() and all(map(str.isalpha, words)):
            (joined_encoding,) = self._tokenizer.encode_batch_fast(
                [" ".join(words)], False, False
            )
            ids = np.array(joined_encoding.ids, ID_TYPE)
            if len(word_ends := np.flatnonzero(self._closing_ids[ids])) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        aligned_encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(aligned_encoding.word_ids, int), minlength=len(words)
        )
        return np.array(aligned_encoding.ids, ID_TYPE), token_counts


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two; the second part is any trailing punctuation after a Latin letter."""
    data, offsets = to_utf8_buffer(words)
    stripped = pc.ascii_rtrim(words, ".,;:!?")
    ends_with_letter = pc.match_substring_regex(stripped, "[A-Za-zÀ-ÖØ-öø-ÿ]$")
    split_offsets = np.where(
        ends_with_letter, offsets[:-1] + pc.binary_length(stripped), offsets[1:]
    )
    return to_binary_array(
        data, np.append(0, np.column_stack([split_offsets, offsets[1:]]))
    ).cast(pa.string())


def _closing_ids(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens with the end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    end_of_word_mask = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, token_id in vocabulary.items():
        end_of_word_mask[token_id] = bool(suffix) and token.endswith(suffix)
    return end_of_word_mask


class DocumentEncoder:
    """Encodes documents with a `tokenizers` tokenizer file and appends `end_id` to each.

    The tokenizer is loaded once and broadcast to the executors, with truncation and padding
    disabled. If it discards whitespace, each task encodes each distinct word only once.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self._closing_ids = _closing_ids(tokenizer)
        self.id_bits = max(end_id, len(self._closing_ids) - 1).bit_length()
        word_level_ids = _WordEncoder(tokenizer, self._closing_ids)(
            pa.array([_PROBE_TEXT])
        )
        self._by_word = word_level_ids.equals(
            _encode_texts(tokenizer, pa.array([_PROBE_TEXT]))
        )
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield `doc_id`s, concatenated token ids and token counts for each chunk of documents."""
        encode = partial(_encode_texts, self._tokenizer.value)
        if self._by_word:
            encode = _WordEncoder(self._tokenizer.value, self._closing_ids)
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                encoded = encode(batch["text"][rows].fill_null(""))
                offsets = np.asarray(encoded.offsets, np.int64)
                ids = np.insert(
                    np.asarray(encoded.values, ID_TYPE), offsets[1:], self.end_id
                )
                yield batch["doc_id"][rows], ids, np.diff(offsets) + 1

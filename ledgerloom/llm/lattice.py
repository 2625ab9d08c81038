"""Segmentation lattices over a fixed subword vocabulary, with the forward-backward algorithm."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.words import expand_group_indices, to_utf8_buffer

# Longer words are split into chunks of this many bytes. Pieces never span a chunk boundary.
_CHUNK_BYTES = 256


class Edges(NamedTuple):
    """Lattice edges (piece matches) as parallel arrays. No two share a start or an end node."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class Vocabulary:
    """A byte trie of subword pieces. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted(
            {*map(str.encode, pieces), *(bytes([n]) for n in range(256))}
        )
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        # Breadth-first node order keeps the incoming transitions sorted; the root has none.
        self._entries = np.array(
            [-1, *(node_ids[p[:-1]] << 8 | p[-1] for p in prefixes[1:])]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load and lowercase the non-special pieces of a SentencePiece model, ignoring its scores."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        return cls(
            model.id_to_piece(piece_id).replace("▁", " ").lower()
            for piece_id in regular_ids
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[Edges]:
        """Yield the pieces that match at each of `starts` and end within its limit, shortest first."""
        nodes, ends = np.zeros(len(starts), int), starts
        while len(starts):
            transitions = nodes << 8 | data[ends]
            nodes = self._entries.searchsorted(transitions, side="right") - 1
            ends = ends + 1
            in_trie = self._entries[nodes] == transitions
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(in_trie & (piece_ids >= 0))
            yield Edges(starts[matched], ends[matched], piece_ids[matched])
            active = np.flatnonzero(in_trie & (ends < limits))
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
            nodes = nodes[active]


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    Methods take `log_probs` with one row per piece and one column per model.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = to_utf8_buffer(pc.binary_join_element_wise("", words, " "))
        self._word, chunk_idx = expand_group_indices(
            -(-np.diff(offsets) // _CHUNK_BYTES)
        )
        boundaries = np.append(
            offsets[self._word] + chunk_idx * _CHUNK_BYTES, len(data)
        )
        # Pad each chunk with one byte so its last node is distinct from the next chunk's first node.
        data = np.insert(data, boundaries[1:], 0)
        padding = np.arange(len(chunk_idx))
        self._firsts = boundaries[:-1] + padding
        self._lasts = boundaries[1:] + padding
        self._nodes = len(data)
        self._word_starts = np.flatnonzero(chunk_idx == 0)
        self._edges: list[Edges] = []
        starts, limits = self._firsts, self._lasts
        while len(starts):
            self._edges.extend(vocabulary.matches(data, starts, limits))
            is_active = starts + 1 < limits
            starts = starts[is_active] + 1
            limits = limits[is_active]

    def _sweep(
        self, start_nodes: np.ndarray, edges: Iterable[tuple], log_probs: np.ndarray
    ):
        node_scores = np.full(
            (self._nodes, *log_probs.shape[1:]), -np.inf, log_probs.dtype
        )
        node_scores[start_nodes] = 0
        for sources, targets, pieces in edges:
            incoming_scores = node_scores.take(sources, axis=0) + log_probs.take(
                pieces, axis=0
            )
            node_scores[targets] = np.logaddexp(
                node_scores.take(targets, axis=0), incoming_scores
            )
        return node_scores

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations with the forward algorithm."""
        forward = self._sweep(self._firsts, self._edges, log_probs)
        return np.add.reduceat(forward[self._lasts], self._word_starts)

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under one model with the forward-backward algorithm."""
        forward = self._sweep(self._firsts, self._edges, log_probs)
        reversed_edges = (
            (ends, starts, pieces) for starts, ends, pieces in reversed(self._edges)
        )
        backward = self._sweep(self._lasts, reversed_edges, log_probs)
        log_weights = np.log(word_counts[self._word]) - forward[self._lasts]
        forward = forward + np.repeat(log_weights, self._lasts - self._firsts + 1)
        starts, ends, pieces = map(np.concatenate, zip(*self._edges))
        edge_counts = np.exp(forward[starts] + log_probs[pieces] + backward[ends])
        return np.bincount(pieces, edge_counts, len(log_probs))

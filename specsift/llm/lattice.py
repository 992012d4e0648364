"""Lattice of all tokenizations of a text under a SentencePiece vocabulary.

Text is first split at positions that no piece can span, mostly between words. The lattice factors
exactly into these *segments*, so it is built and forward-filtered once per distinct segment, and
only sampling runs per occurrence. Computation is vectorized across all segments in a chunk.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "\u2581"
# Segment separator. One past the last Unicode code point, so it appears in no piece.
_BOUNDARY = 0x110000
_NO_PIECE = -1


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, and their log probabilities.

    Unigram models store the probabilities. BPE models only rank pieces, so their probabilities are
    derived from Zipf's law. Pieces are stored with real spaces, so a literal space mark in the text
    is preserved by byte fallback. The file is read only at construction; tasks receive the arrays.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.vocab_size()
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode losslessly"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_bytes = {piece_id: piece.encode() for piece_id, piece in pieces.items()}
        self.may_cut = _safe_split_table(list(id_to_bytes.values()))
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        # The extra entry after the last ID decodes invalid IDs to the replacement character.
        id_to_bytes[self.size] = "\ufffd".encode()
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size + 1)], pa.binary()
        )
        self.log_probabilities = _log_probabilities(model, list(pieces))
        self._branches, self._piece_at = _build_trie(pieces)

    def edges(self, characters: np.ndarray) -> np.ndarray:
        """Return a matrix where [i, k] is the piece of length k + 1 ending at character i, or -1.

        An out-of-vocabulary character gets ``size`` plus its code point, so a path always exists.
        """
        columns = []
        ends = np.flatnonzero(characters != _BOUNDARY)
        nodes = np.full(len(ends), -1)
        while len(ends):
            nodes = self._branches.get_indexer(
                nodes * (_BOUNDARY + 1) + characters[ends]
            )
            ends, nodes = ends[nodes >= 0], nodes[nodes >= 0]
            columns.append(np.full(len(characters), _NO_PIECE, np.int32))
            columns[-1][ends] = self._piece_at[nodes]
            ends = ends + 1
        columns[0] = np.where(
            columns[0] == _NO_PIECE, self.size + characters, columns[0]
        )
        return np.column_stack(columns)

    def with_byte_fallback(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand out-of-vocabulary characters to byte IDs. Also return the ID count per input."""
        is_oov = ids >= self.size
        code_points = ids[is_oov] - self.size
        widths = np.ones(len(ids), np.int32)
        widths[is_oov] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        utf8 = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        expanded_ids = np.repeat(ids, widths)
        expanded_ids[expanded_ids >= self.size] = self.byte_ids[
            np.frombuffer(utf8, np.uint8)
        ]
        return expanded_ids, widths


class Lattice:
    """Forward-filtered lattices for a batch of distinct segments. Node i follows character i."""

    def __init__(self, segments: pa.Array, vocabulary: Vocabulary, sharpness: float):
        self._lengths = pc.utf8_length(segments).to_numpy().astype(np.int64)
        offsets = np.append(0, self._lengths.cumsum())
        code_points = np.frombuffer(
            "".join(segments.to_pylist()).encode("utf-32-le"), "<i4"
        )
        self._first_nodes = offsets[:-1] + np.arange(len(segments))
        self._edges = vocabulary.edges(np.insert(code_points, offsets, _BOUNDARY))
        self._thresholds = self._filter_forward(vocabulary, sharpness)

    def sample_backward(
        self, segments: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sample a path per segment occurrence. Return the flattened IDs and the count per path."""
        remaining = self._lengths[segments]
        starts = remaining.cumsum() - remaining
        ids_by_position = np.full(remaining.sum(), _NO_PIECE, np.int32)
        first_nodes, offsets = self._first_nodes[segments], starts
        while len(remaining):
            nodes, seeds = first_nodes + remaining, splitmix64(seeds)
            draws = (seeds >> 40).astype(np.float32) / (1 << 24)
            edge_idx = (self._thresholds[nodes] > draws[:, None]).argmax(axis=1)
            ids_by_position[offsets + remaining - 1] = self._edges[nodes, edge_idx]
            remaining = remaining - edge_idx - 1
            active = np.flatnonzero(remaining)
            first_nodes, offsets, remaining, seeds = (
                x[active] for x in (first_nodes, offsets, remaining, seeds)
            )
        has_piece = ids_by_position != _NO_PIECE
        return ids_by_position[has_piece], np.add.reduceat(
            has_piece, starts, dtype=np.int64
        )

    def _filter_forward(self, vocabulary: Vocabulary, sharpness: float) -> np.ndarray:
        """Compute the cumulative probabilities of each node's incoming edges."""
        # A missing edge (-1) indexes the trailing -inf entry.
        edge_scores = np.append(sharpness * vocabulary.log_probabilities, -np.inf)
        thresholds = np.ones(self._edges.shape, np.float32)
        log_totals = np.zeros(len(self._edges))
        longest_first = np.argsort(-self._lengths, kind="stable")
        first_nodes = self._first_nodes[longest_first]
        active_counts = np.bincount(self._lengths)[:0:-1].cumsum()[::-1]
        for depth, count in enumerate(active_counts, start=1):
            nodes = first_nodes[:count] + depth
            width = min(depth, self._edges.shape[1])
            scores = log_totals[nodes - np.arange(1, width + 1)[:, None]]
            scores += edge_scores[
                np.minimum(self._edges[nodes, :width].T, vocabulary.size)
            ]
            max_scores = scores.max(axis=0)
            cumulative = np.exp(scores - max_scores).cumsum(axis=0)
            log_totals[nodes] = max_scores + np.log(cumulative[-1])
            thresholds[nodes, :width] = (cumulative / cumulative[-1]).T
        return thresholds


def splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step to each unsigned 64-bit state."""
    state = state + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def _log_probabilities(model: SentencePieceProcessor, ids: list[int]) -> np.ndarray:
    """Return log probabilities by piece ID, plus a final entry for byte-fallback characters."""
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        zipf = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf / zipf.sum())
    table = np.full(model.vocab_size() + 1, 2 * scores.min())
    table[ids] = scores
    return table


def _safe_split_table(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table of byte pairs that can be split without breaking a piece or character."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    left_bytes = b"".join(piece[:-1] for piece in pieces)
    right_bytes = b"".join(piece[1:] for piece in pieces)
    can_split[
        np.frombuffer(left_bytes, np.uint8), np.frombuffer(right_bytes, np.uint8)
    ] = False
    return can_split


def _build_trie(pieces: dict[int, str]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie. A node ID is the position of its (parent, character) key; the root is -1."""
    branches, terminals = {}, {}
    for piece_id, piece in pieces.items():
        node = -1
        for character in piece:
            node = branches.setdefault(
                node * (_BOUNDARY + 1) + ord(character), len(branches)
            )
        terminals[node] = piece_id
    piece_at = np.array(
        [terminals.get(node, _NO_PIECE) for node in range(len(branches))], np.int32
    )
    return pd.Index(list(branches), dtype="int64"), piece_at

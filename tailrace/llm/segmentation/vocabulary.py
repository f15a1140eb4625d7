"""A SentencePiece vocabulary: pieces, their scores, and a trie for vectorized lookup."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tailrace.llm.batches import TextBatch
from tailrace.llm.ragged import sizes_to_offsets

# SentencePiece's space symbol, and its penalty for unknown pieces relative to the lowest score.
SPACE_SYMBOL = "▁"
FALLBACK_PENALTY = 10.0


class PieceVocabulary:
    """Pieces and log-probabilities by id, with byte fallback for out-of-vocabulary characters.

    Text is not normalized, apart from the leading space that SentencePiece adds, so decoding is
    lossless. Control pieces such as ``<s>`` are never matched.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        self.byte_ids = np.array(byte_ids, np.int32)
        # The maximum id plus one is the "no piece" sentinel: it has no bytes and is never selected.
        self.no_piece = max(*pieces, *byte_ids) + 1
        texts = {
            piece_id: text.replace(SPACE_SYMBOL, " ").encode()
            for piece_id, (text, _) in pieces.items()
        }
        self.splits_at_spaces = not any(
            b" " in text.lstrip(b" ") for text in texts.values()
        )
        self._build_trie(texts)
        texts |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        self._bytes = pa.array(
            [texts.get(piece_id, b"") for piece_id in range(self.no_piece + 1)]
        )

        # Sums of single-precision scores are exact in double precision, so rounding cannot affect ties.
        self.scores = np.full(self.no_piece + 1, -np.inf)
        self.scores[list(pieces)] = scores = np.float32(
            [score for _, score in pieces.values()]
        )
        self.scores[self.byte_ids] = scores.min() - FALLBACK_PENALTY

    @classmethod
    def load(cls, model_file: str) -> PieceVocabulary:
        """Load a SentencePiece model, which must have byte fallback enabled.

        Unigram scores are already log-probabilities. BPE scores are integers that only rank the
        pieces, so they are replaced with log-probabilities derived from rank using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        return cls(dict(zip(ids, zip(model.id_to_piece(ids), scores))), byte_ids)

    def matches(self, texts: TextBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``length, starts, ids`` for the pieces matched in the texts, by increasing length."""
        starts = np.arange(len(texts.data))
        node = np.zeros(len(texts.data), np.int32)
        remaining_bytes = np.repeat(texts.offsets[1:], texts.sizes) - starts
        for length in count(1):
            child = self._base[node] + texts.data[starts + (length - 1)]
            matched = np.flatnonzero(self._parent[child] == node)
            starts, node = starts[matched], child[matched]
            yield length, starts, self._piece[node]
            active = np.flatnonzero(remaining_bytes[starts] > length)
            if not active.size:
                return
            starts, node = starts[active], node[active]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping nulls, control pieces and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < self.no_piece)
        pieces = TextBatch.of(
            self._bytes.take(np.where(is_known, flat_ids, self.no_piece))
        )
        bounds = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = TextBatch(pieces.data, pieces.offsets[bounds]).to_arrow()
        without_first_byte = pc.binary_replace_slice(joined, 0, 1, "")
        return pc.if_else(pc.starts_with(joined, " "), without_first_byte, joined)

    def _build_trie(self, texts: Mapping[int, bytes]) -> None:
        """Build a double-array trie: the child of ``node`` for a byte is ``base[node] + byte``."""
        children: dict[bytes, set[int]] = {}
        for text in texts.values():
            for size, byte in enumerate(text):
                children.setdefault(text[:size], set()).add(byte)
        node_by_prefix, bases, parents, next_free = {b"": 0}, {}, {}, 256
        for prefix in sorted(children, key=len):
            node = node_by_prefix[prefix]
            bases[node] = next_free - min(children[prefix])
            next_free = bases[node] + max(children[prefix]) + 1
            for byte in children[prefix]:
                node_by_prefix[prefix + bytes([byte])] = bases[node] + byte
                parents[bases[node] + byte] = node

        def to_node_array(values: Mapping[int, int], default: int) -> np.ndarray:
            array = np.full(next_free + 256, default, np.int32)
            array[list(values)] = list(values.values())
            return array

        self._base, self._parent = to_node_array(bases, 0), to_node_array(parents, -1)
        self._piece = to_node_array(
            {node_by_prefix[text]: piece_id for piece_id, text in texts.items()},
            self.no_piece,
        )

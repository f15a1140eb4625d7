"""Segmentation lattice for a batch of texts, with forward Viterbi and backward A* search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from tailrace.llm.batches import TextBatch
from tailrace.llm.ragged import sizes_to_offsets, parent_indices
from tailrace.llm.segmentation.vocabulary import PieceVocabulary

# UTF-8 character length, indexed by first byte; 0 for continuation bytes.
_UTF8_LENGTH_BY_FIRST_BYTE = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10])


class Lattice:
    """A graph with a node for each byte boundary of each text and an edge for each matching piece.

    ``forward[node]`` is the Viterbi score of the best path from the start of the text to the node.
    """

    def __init__(self, texts: TextBatch, vocabulary: PieceVocabulary):
        self._scores = vocabulary.scores
        self._first = texts.offsets[:-1] + np.arange(len(texts.sizes))
        self._last = self._first + texts.sizes
        self._edges = self._find_edges(texts, vocabulary)
        self._lengths = np.arange(1, len(self._edges) + 1)[:, None]

        self.forward = np.zeros(self._edges.shape[1])
        size_order = np.argsort(-texts.sizes, kind="stable")
        start_nodes = self._first[size_order]
        active_counts = len(size_order) - np.cumsum(np.bincount(texts.sizes))
        for position, count in enumerate(active_counts[:-1].tolist(), start=1):
            nodes = start_nodes[:count] + position
            self.forward[nodes] = self._through_edges(nodes).max(axis=0)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened best-path ids, and each text's id count, score and score gap.

        The gap is the difference between the best and second-best path scores. The second-best
        path diverges from the best at a single edge, so the gap is the smallest margin between an
        edge of the best path and the next-best edge into the same node.
        """
        best_ids = np.full(len(self.forward), -1, np.int32)
        gaps = np.full(len(self._first), np.inf)
        text_indices = np.flatnonzero(self._last > self._first)
        nodes = self._last[text_indices]
        while nodes.size:
            path_scores = self._through_edges(nodes)
            best_edge = path_scores.argmax(axis=0)
            best_ids[nodes] = self._edges[best_edge, nodes]
            path_scores[best_edge, np.arange(len(nodes))] = -np.inf
            gaps[text_indices] = np.minimum(
                gaps[text_indices], self.forward[nodes] - path_scores.max(axis=0)
            )
            nodes = nodes - best_edge - 1
            active = nodes > self._first[text_indices]
            text_indices = text_indices[active]
            nodes = nodes[active]
        counts = np.diff(
            sizes_to_offsets(best_ids >= 0)[np.append(self._first, len(best_ids))]
        )
        return best_ids[best_ids >= 0], counts, self.forward[self._last], gaps

    def ranked_paths(
        self, text_index: int
    ) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Yield a text's paths, best first, as the score gap to the best and ``(end, id)`` steps.

        A* extends partial paths from the end towards the start. A partial path's priority is its
        own score plus the forward score of its node. That is exactly the score of its best
        completion, so complete paths are yielded in order. Ties go to the path nearest the start.
        """
        bounds, sources, ids, scores, forward = self._adjacency
        start_node = int(self._first[text_index])
        end_node = int(self._last[text_index])
        heap = [(0.0, end_node, 0, 0.0, None)]
        push_count = 0
        while heap:
            score_gap, node, _, score, tail = heapq.heappop(heap)
            for edge in range(bounds[node], bounds[node + 1]):
                source = sources[edge]
                new_score = score + scores[edge]
                push_count = push_count + 1
                priority = forward[end_node] - forward[source] - new_score
                path = (node - start_node, ids[edge]), tail
                heapq.heappush(heap, (priority, source, push_count, new_score, path))
            if node == start_node:
                steps = []
                while tail:
                    step, tail = tail
                    steps.append(step)
                yield score_gap, steps

    @cached_property
    def _adjacency(self) -> tuple[memoryview, ...]:
        """Edges grouped by target node, as memoryviews for fast element access from Python."""
        node, row = np.nonzero(self._edges.T != len(self._scores) - 1)
        reachable = self.forward[node - row - 1] > -np.inf
        node, row = node[reachable], row[reachable]
        ids = self._edges[row, node]
        bounds = np.searchsorted(node, np.arange(len(self.forward) + 1))
        arrays = bounds, node - row - 1, ids, self._scores[ids], self.forward
        return tuple(map(memoryview, arrays))

    def _through_edges(self, nodes: np.ndarray) -> np.ndarray:
        """Return the best path score into each node for every length of the last piece."""
        source_scores = self.forward.take(nodes - self._lengths, mode="clip")
        return source_scores + self._scores.take(self._edges.take(nodes, axis=1))

    @staticmethod
    def _find_edges(texts: TextBatch, vocabulary: PieceVocabulary) -> np.ndarray:
        """Return a matrix of piece ids, indexed by ``[length - 1, end node]``."""
        source_nodes = np.arange(len(texts.data)) + parent_indices(texts.sizes)
        char_lengths = _UTF8_LENGTH_BY_FIRST_BYTE[texts.data]
        covered = np.zeros(len(texts.data), bool)
        rows = []
        for length, starts, ids in vocabulary.matches(texts):
            rows.append(
                np.full(
                    len(texts.data) + len(texts.sizes), vocabulary.no_piece, np.int32
                )
            )
            rows[-1][source_nodes[starts] + length] = ids
            covered[
                starts[(char_lengths[starts] == length) & (ids != vocabulary.no_piece)]
            ] = True
        rows[0][source_nodes[~covered] + 1] = vocabulary.byte_ids[texts.data[~covered]]
        return np.stack(rows)

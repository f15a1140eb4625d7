"""Feature extraction for DOM nodes."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np

from tailrace.llm.extraction.dom import TEXT, DomForest
from tailrace.llm.ragged import sizes_to_offsets, parent_indices, ranges

MARKUP_SLOTS = 1 << 16
# Each measure is discretized to a small integer and one-hot encoded.
MEASURES, VALUES_PER_MEASURE = 8, 16
NUM_FEATURES = MARKUP_SLOTS + 2 * MEASURES * VALUES_PER_MEASURE

_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"(?i)\shidden\s*(?:=|$|\s[\w-]+=)|display\s*:\s*none|aria-hidden=.?true"
)


@dataclass(frozen=True)
class ForestFeatures:
    """A forest's structure and its sparse features, stored as ``node[i], feature[i]`` pairs."""

    parent: np.ndarray
    levels: list[np.ndarray]
    page: np.ndarray
    is_text: np.ndarray
    node: np.ndarray
    feature: np.ndarray


def subtree_sums(
    values: np.ndarray, parent: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    """Sum ``values`` over each node's subtree, including the node itself."""
    sums = values.astype(np.float64)
    for nodes in reversed(levels[1:]):
        np.add.at(sums, parent[nodes], sums[nodes])
    return sums


def observe(forest: DomForest) -> ForestFeatures:
    """Extract node features from tags, attribute tokens and subtree text statistics."""
    parent = np.array(forest.parent)
    depth = np.array(forest.depth)
    levels = np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
    )
    page = np.cumsum(depth == 0) - 1
    tags = np.array(forest.tag)
    is_text = tags == TEXT

    key_to_id = {}
    markup_keys = zip(forest.tag, forest.attributes)
    key_ids = np.array(
        [key_to_id.setdefault(key, len(key_to_id)) for key in markup_keys]
    )
    slots = [_hash_markup_features(*key) for key in key_to_id]
    counts = np.array(list(map(len, slots)))
    markup_slots = np.concatenate(slots)[
        ranges(sizes_to_offsets(counts)[key_ids], counts[key_ids])
    ]

    measures = _compute_node_measures(forest, tags, parent, levels, levels[0][page])
    measures = np.minimum(measures.astype(np.int64), VALUES_PER_MEASURE - 1)
    measures += (
        MARKUP_SLOTS + (2 * np.arange(MEASURES)[:, None] + is_text) * VALUES_PER_MEASURE
    )
    node = np.concatenate(
        [parent_indices(counts[key_ids]), np.tile(np.arange(len(key_ids)), MEASURES)]
    )
    return ForestFeatures(
        parent, levels, page, is_text, node, np.append(markup_slots, measures)
    )


def _hash_markup_features(tag: str, attributes: str) -> list[int]:
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(attributes))
        )
    }
    # Prefix stemming matches "advertisement" with "advert" and "navigation" with "navi".
    feature_names = {f"<{tag}", *(word[:4] + "-" for word in words)}
    feature_names |= {word.removesuffix("s") for word in words}
    if _HIDDEN_PATTERN.search(attributes):
        feature_names.add("!hidden")
    return [zlib.crc32(name.encode()) % MARKUP_SLOTS for name in sorted(feature_names)]


def _compute_node_measures(
    forest: DomForest,
    tags: np.ndarray,
    parent: np.ndarray,
    levels: list[np.ndarray],
    root: np.ndarray,
) -> np.ndarray:
    chars, link_chars, blocks, titles, articles = (
        subtree_sums(np.array(values), parent, levels)
        for values in (
            list(map(len, forest.text)),
            forest.link_chars,
            tags == TEXT,
            tags == "h1",
            (tags == "article") | (tags == "main"),
        )
    )
    non_link_chars = chars - link_chars
    max_child_chars = np.zeros(len(non_link_chars))
    np.maximum.at(
        max_child_chars, parent, non_link_chars * (parent != np.arange(len(parent)))
    )
    title_cumsum = np.cumsum(tags == "h1")
    return np.stack(
        [
            np.minimum(np.log2(chars + 1) // 1.5, 7),
            np.ceil(4 * link_chars / np.maximum(chars, 1)),
            np.ceil(5 * non_link_chars / np.maximum(non_link_chars[root], 1)),
            np.minimum(np.log2(blocks + 1) // 1, 4),
            np.minimum(np.bincount(parent, tags == "p", len(parent)), 3),
            non_link_chars >= max_child_chars[parent],
            (titles > 0)
            + 2 * (title_cumsum > title_cumsum[root])
            + 4 * (titles[root] > 0),
            (articles > 0) + 2 * (articles[root] > 0),
        ]
    )

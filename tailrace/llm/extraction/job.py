"""Train the content model on labelled pages and apply it to a DataFrame of pages."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailrace.llm.batches import (
    ROW_BYTES,
    map_text_batches,
    valid_utf8_text,
    with_struct_fields,
)
from tailrace.llm.extraction.dom import DomForest
from tailrace.llm.extraction.features import observe
from tailrace.llm.extraction.tree_model import (
    CONTENT,
    TreeCRF,
    fit_tree_crf,
    label_node_states,
)
from tailrace.llm.sampling import uniform_hash

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class ExtractionSettings:
    """Training settings. The sample of labelled pages is capped at roughly ``max_bytes``."""

    max_bytes: int = 4 << 20
    penalty: float = 0.3
    steps: int = 100


@dataclass(frozen=True)
class ContentModel:
    """Separates main content from boilerplate such as menus, ads, notices, forms and comments."""

    tree_model: TreeCRF

    def extract(self, pages: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add the main ``text``, ``n_blocks`` and mean block ``confidence`` to ``html`` rows.

        Blocks with a marginal content probability of at least ``min_probability`` are joined in
        document order, separated by blank lines. Character references are decoded, and whitespace
        and line breaks within a block collapse to a single space. Pages are parsed in full, with
        browser-style recovery from malformed markup. No shuffle is required.

        Pages that are null, empty or have no content yield empty text and a confidence of 0.
        Duplicate rows get the same result. Other columns are preserved unless they share a name
        with an output column. Empty input returns an empty DataFrame.
        """

        def extract_pages(column: pa.Array) -> tuple:
            forest = DomForest(column.to_pylist())
            features = observe(forest)
            content_probs = self.tree_model.marginals(features)[:, CONTENT]
            selected = np.flatnonzero(
                features.is_text & (content_probs >= min_probability)
            )
            counts = np.bincount(features.page[selected], minlength=len(column))
            blocks = (forest.text[node] for node in selected.tolist())
            texts = [
                BLOCK_SEPARATOR.join(islice(blocks, count)) for count in counts.tolist()
            ]
            prob_sums = np.bincount(
                features.page[selected], content_probs[selected], len(column)
            )
            return texts, counts, prob_sums / np.maximum(counts, 1)

        schema = "text string, n_blocks bigint, confidence double"
        return with_struct_fields(
            pages, map_text_batches(extract_pages, schema, valid_utf8_text("html"))
        )


def fit_content_model(
    train_df: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> ContentModel:
    """Train on rows of ``html`` and the expected ``main_text``.

    A block is labelled as content if it matches a block of ``main_text``. Rows with a null in
    either column are ignored. With no training data, all states are equally likely, so nothing is
    extracted.
    """
    train_df = train_df.dropna(subset=["html", "main_text"])
    train_df = train_df.select(valid_utf8_text("html"), valid_utf8_text("main_text"))
    size_df = train_df.selectExpr(
        f"sum(octet_length(html) + octet_length(main_text) + {ROW_BYTES})"
    )
    fraction = settings.max_bytes / (size_df.first()[0] or 1)
    sample = sorted(
        train_df.filter(uniform_hash("html") < fraction).distinct().collect()
    )
    if not sample:
        return ContentModel(TreeCRF.untrained())

    forest = DomForest(html for html, _ in sample)
    features = observe(forest)
    articles = (text.split(BLOCK_SEPARATOR) for _, text in sample)
    content_blocks = [
        {" ".join(block.split()) for block in blocks} for blocks in articles
    ]
    is_content = [
        text in content_blocks[page] for text, page in zip(forest.text, features.page)
    ]
    states = label_node_states(features, features.is_text & is_content)
    return ContentModel(
        fit_tree_crf(features, states, settings.penalty, settings.steps)
    )

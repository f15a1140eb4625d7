"""Extract the main text of web pages with a graphical model over their DOM trees."""

from tailrace.llm.extraction.job import (
    ContentModel,
    ExtractionSettings,
    fit_content_model,
)

__all__ = ["ContentModel", "ExtractionSettings", "fit_content_model"]

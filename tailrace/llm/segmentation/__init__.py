"""Encode texts as their n-best SentencePiece segmentations, and decode ids back to text."""

from tailrace.llm.segmentation.job import decode, encode_nbest, segmentation
from tailrace.llm.segmentation.vocabulary import PieceVocabulary

__all__ = ["PieceVocabulary", "decode", "encode_nbest", "segmentation"]

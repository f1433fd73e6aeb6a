"""Byte-level BPE: pre-tokenize text, look up frequent words, and apply BPE merges to the rest."""

from stallwise.llm.bpe.tokenizer import Tokenizer

__all__ = ["Tokenizer"]

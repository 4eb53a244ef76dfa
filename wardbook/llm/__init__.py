"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and sequence packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty,
and other columns are ignored or passed through unchanged, regardless of their names. Nothing else in the library
depends on this package.
"""

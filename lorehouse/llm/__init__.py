"""Prepare a text corpus for language-model training: filtering, deduplication, tokenization, packing and sharding.

The operators take a DataFrame with a `text` column, plus a `doc_id` where they need to identify documents.
They share these conventions:

- Null text is treated as an empty string, and input text is read in full regardless of length.
- Each row is a document, so a repeated row is a duplicate document. Empty input produces empty output.
- A column that an operator adds replaces an input column of the same name; all others pass through.
"""

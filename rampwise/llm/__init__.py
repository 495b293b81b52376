"""Text corpus preparation for LLM training: filtering, deduplication, auditing, tokenization and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise,
null text is treated as an empty string, duplicate rows are processed independently, empty input produces
empty output, and output columns overwrite input columns of the same name.
"""

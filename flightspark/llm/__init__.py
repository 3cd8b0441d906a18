"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They select the columns they
need up front, so extra input columns never cause name collisions. Null text is treated as an empty string, text is
never truncated, and empty input produces an empty result.
"""

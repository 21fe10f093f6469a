"""Text corpus preparation for language model training.

The operators take documents with at least `doc_id` and `text` columns. This package requires the
`llm` extra, and nothing else in the library imports it.
"""

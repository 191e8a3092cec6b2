"""Operators to filter, deduplicate, mix and pack a text corpus for language model training.

Operators take documents with an integer `doc_id` and a string `text`. Unless documented
otherwise, null text is treated as empty, texts are never truncated, empty input produces an
empty result, and extra columns are ignored regardless of their names.
"""

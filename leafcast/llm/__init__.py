"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns; other columns
pass through unless an output column of the same name overwrites them. Invalid UTF-8 bytes are
decoded as U+FFFD. Empty input produces an empty result with the usual schema.
"""

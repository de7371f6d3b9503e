"""Text corpus preprocessing for language-model training.

The operators take and return DataFrames. Documents require an integer ``doc_id`` column and a
``text`` column; other columns never affect the result, regardless of their names. All operators
treat null text as empty and invalid UTF-8 bytes as U+FFFD, process texts without truncation, and
return an empty result with the usual schema for empty input. Each operator documents how it
handles null and duplicate ids.

Nothing else in batchlens depends on this package.
"""

"""Prepare text corpora for training language models: filter, de-duplicate, score, shard and pack documents.

A table of documents has an integer ``doc_id``, a string ``text`` and any other columns. Unless an operator says more:

- Every row is a document of its own, even if its id is null or repeated.
- A null text counts as an empty one, and texts of any length are read whole.
- Other columns are ignored by reports and passed through unchanged by filters, whatever their names.
- An empty table gives an empty result with the usual columns.
"""

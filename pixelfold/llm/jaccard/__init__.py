"""Exact Jaccard similarity join on the word shingles of documents. ``join`` is the entry point.

Jaccard distance is a metric, so pivots and the triangle inequality can partition documents into regions without missing
a similar pair (``regions`` across tasks, ``metric`` within a task). Pivots cannot separate unrelated texts, which are
all at distance 1 from every pivot, so the initial regions are based on shared shingles (``anchors``).
"""

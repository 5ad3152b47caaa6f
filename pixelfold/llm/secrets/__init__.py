"""Detect credentials in text.

High-recall patterns generate candidates (``findings``). A random forest trained on labelled findings then filters out
false positives (``forest``). ``scan`` runs both stages, and ``starter`` provides default training data for users
without labelled findings of their own.
"""

"""Score toxicity at the clause level rather than the word level.

``lexicon`` maps words to symbols, ``grammar`` composes weighted transducers that score the clauses, and ``scoring``
converts clause scores to a probability. ``training`` learns extra insults and the calibration from labelled documents.
"""

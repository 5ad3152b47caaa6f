"""Tokenize texts and map their words to grammar symbols."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelfold.llm.text import Parts, split_words, to_numpy
from pixelfold.llm.toxicity.grammar import Symbol

# Built-in English words for each symbol. Non-English and corpus-specific insults are learned from labels.
WORDS = {
    Symbol.INSULT: "bastard coward cretin dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum "
    "stupid worthless",
    Symbol.VIOLENCE: "choke destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "going gonna i'll shall should wanna want we'll will",
    Symbol.INTENSIFIER: "absolute bloody complete damn filthy such total utter",
    Symbol.TARGET: "her him them u you you're your yourself yourselves",
    Symbol.SELF: "am i'm myself",
    Symbol.NEGATION: "ain't aren't can't didn't doesn't don't hardly isn't never no nobody not wasn't won't wouldn't",
    Symbol.REPORT: "alleged called claimed claims posted quoted reported said says shouted told tweeted wrote",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", but",
    Symbol.END: ".",
}
# A term is either a whole word or a stem: a prefix of one of these lengths followed by "*".
STEM_LENGTHS = (8, 7, 6, 5, 4)

BUILT_IN = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

_CLAUSE_TERMINATORS = "!?;\n"
_IGNORED = "".join(
    char for char in string.punctuation if char not in _CLAUSE_TERMINATORS + ".,\"'"
)
_PUNCTUATION = bytes.maketrans(
    (_CLAUSE_TERMINATORS + _IGNORED).encode(),
    b"." * len(_CLAUSE_TERMINATORS) + b" " * len(_IGNORED),
)
_REPLACEMENTS = [
    (old.encode(), new.encode())
    for old, new in {
        "’": "'",
        "“": '"',
        "”": '"',
        "«": '"',
        "»": '"',
        '"': ' " ',
        ".": " . ",
        ",": " , ",
    }.items()
]


def tokenize(texts: pa.Array) -> Parts:
    """Split texts into lowercase words, with clause terminators, commas and quotation marks as separate tokens."""
    normalized = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        text = text.translate(_PUNCTUATION)
        for old, new in _REPLACEMENTS:
            text = text.replace(old, new)
        normalized.append(text)
    tokens = split_words(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    return Parts(
        pc.ascii_trim(pc.utf8_lower(tokens.distinct), "'").cast(pa.string()),
        tokens.codes,
        tokens.bounds,
    )


def extract_terms(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and terms for all words, with the most specific terms first."""
    lengths = to_numpy(pc.utf8_length(words))
    word_indices = [np.flatnonzero(lengths >= length) for length in STEM_LENGTHS]
    stems = (
        pc.utf8_slice_codeunits(words.take(idx), 0, length)
        for idx, length in zip(word_indices, STEM_LENGTHS)
    )
    terms = [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]
    return np.concatenate([np.arange(len(words)), *word_indices]), pa.concat_arrays(
        terms
    )


@dataclass(frozen=True)
class Lexicon:
    """The built-in words, each with weight 1, plus additional ``insults``: terms with weights from 0 to 1."""

    insults: Mapping[str, float] = field(default_factory=dict)

    def read(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's symbol and weight. Built-in words take precedence, then the longest matching term."""
        entries = {
            term: (Symbol.INSULT, weight) for term, weight in self.insults.items()
        }
        entries |= {word: (symbol, 1.0) for word, symbol in BUILT_IN.items()}
        word_indices, terms = extract_terms(words)
        matches = pc.index_in(terms, pa.array(list(entries)))
        known, first = np.unique(
            word_indices[to_numpy(matches.is_valid())], return_index=True
        )
        symbols = np.zeros(len(words), np.int8)
        weights = np.ones(len(words))
        symbols[known], weights[known] = np.array(list(entries.values()))[
            to_numpy(matches.drop_null())[first]
        ].T
        return symbols, weights

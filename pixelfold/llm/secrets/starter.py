"""Synthetic labelled findings: random credentials in common formats, and typical scanner false positives.

These bootstrap a working filter. Supplement or replace them with manually reviewed findings.
"""

from __future__ import annotations

import random
import string
import textwrap
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from pixelfold.batches import create_small_dataframe
from pixelfold.llm.secrets import findings
from pixelfold.llm.secrets.findings import Finding, find_candidates

LABELLED_FIELDS = (
    "value string, before string, after string, path string, is_secret boolean"
)
# Common source code words that a prose corpus may lack.
CODE_WORDS = tuple(
    "access account admin client data default field file handler here index input local main manager name none null "
    "request required server service session store string true update user value".split()
)

_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], n_texts: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate findings with the ``LABELLED_FIELDS`` schema, using dictionary words for benign names and context."""
    rows = list(_SyntheticTextGenerator(dictionary, seed).findings(n_texts))
    return create_small_dataframe(
        spark,
        LABELLED_FIELDS,
        **dict(zip([*Finding._fields, "is_secret"], map(list, zip(*rows)))),
    )


class _SyntheticTextGenerator:
    def __init__(self, dictionary: Sequence[str], seed: int):
        self._random = random.Random(seed)
        self._dictionary = sorted(dictionary) or CODE_WORDS

    def findings(self, n_texts: int) -> Iterator[tuple]:
        for i in range(n_texts):
            is_secret = i % 2 == 0
            text = f"{self._phrase(' ')} {self._secret() if is_secret else self._look_alike()} {self._phrase(' ')}"
            likely_dirs = (
                findings.SETTINGS_PATHS if is_secret else findings.EXAMPLE_PATHS
            )
            directory = self._any(
                *likely_dirs,
                *likely_dirs,
                *findings.SETTINGS_PATHS,
                *findings.EXAMPLE_PATHS,
            )
            path = self._any("", self._word(), f"{directory}/{self._word()}")
            if spans := find_candidates(text):
                yield *Finding.at(text, spans[-1], path), is_secret

    def _secret(self) -> str:
        variant = self._random.randrange(10)
        if variant < 2:
            return self._any(
                self._prefixed(),
                self._prefixed(),
                self._assigned(self._word(), self._prefixed()),
            )
        if variant == 2:
            return self._any(
                f"postgres://{self._word()}:{self._password()}@{self._word()}",
                f"Authorization: Bearer {self._characters(_ALPHANUMERIC, 24, 64)}",
                self._key_block(),
            )
        values = (
            self._hex(),
            self._hex(),
            self._random_token(),
            self._password(),
            self._prefixed(),
            self._uuid(),
        )
        value = self._any(*values)
        return self._assigned(self._any(*findings.SECRET_KEYWORDS), value)

    def _look_alike(self) -> str:
        variant = self._random.randrange(10)
        random_id = self._any(
            self._hex(),
            self._uuid(),
            self._characters(string.digits, 6, 20),
            self._random_token(),
        )
        if variant < 2:
            keyword = self._any(*findings.BENIGN_KEYWORDS)
            return self._any(
                self._assigned(keyword, random_id), f"{keyword} {random_id}"
            )
        if variant < 4:
            return self._any(
                random_id, random_id, self._assigned(self._word(), random_id)
            )
        if variant < 7:
            return self._assigned(
                self._any(*findings.SECRET_KEYWORDS),
                self._any(self._placeholder(), self._name()),
            )
        numbered = self._name() + self._characters(string.digits, 1, 4)
        return self._any(
            numbered,
            self._assigned(self._word(), numbered),
            self._assigned(self._word(), self._name()),
        )

    def _assigned(self, keyword: str, value: str) -> str:
        name = self._any(
            keyword,
            keyword,
            keyword.upper(),
            f"{self._word()}_{keyword}",
            self._word() + keyword.title(),
        )
        return self._any(
            "{}={}", "{} = {}", '{} = "{}"', "{}: {}", '"{}": "{}"', "{}='{}'"
        ).format(name, value)

    def _prefixed(self) -> str:
        prefix = self._any(*findings.KEY_PREFIXES)
        if prefix.isupper():
            return prefix + self._characters(string.ascii_uppercase + "234567", 16, 16)
        return prefix + self._characters(_ALPHANUMERIC, 20, 60)

    def _key_block(self) -> str:
        """Generate a private key block formatted as a key file, indented config, a string literal or a single line."""
        name = self._any("", "RSA ", "EC ", "OPENSSH ") + "PRIVATE KEY"
        headers = self._any(
            [],
            [],
            ["Proc-Type: 4,ENCRYPTED", f"DEK-Info: AES-128-CBC,{self._hex()}", ""],
        )
        body = textwrap.wrap(self._characters(_ALPHANUMERIC + "+/", 64, 1600), 64)
        lines = [f"-----BEGIN {name}-----", *headers, *body, f"-----END {name}-----"]
        return self._any("\n", "\r\n", "\n    ", "\\n", " ").join(lines)

    def _password(self) -> str:
        weak_password = (
            self._word().title()
            + self._any("!", "#", "_", "")
            + self._characters(string.digits, 2, 4)
        )
        return self._any(weak_password, self._characters(_ALPHANUMERIC + "!#%*", 8, 20))

    def _placeholder(self) -> str:
        name = self._phrase("_")
        word = self._any(*findings.PLACEHOLDER_WORDS)
        filler = self._any("x", "X", "0") * self._random.randint(6, 40)
        sequential_chars = self._any(string.digits[1:], string.ascii_lowercase)[
            : self._random.randint(6, 20)
        ]
        templates = (
            f"${{{name.upper()}}}",
            f"<{name}>",
            f"{word}_{name}",
            f"{word}_{name}".upper(),
        )
        return self._any(*templates, word, filler, sequential_chars)

    def _name(self) -> str:
        camel_case = self._word() + self._phrase(" ").title().replace(" ", "")
        return self._any(
            self._word(),
            camel_case,
            self._phrase(self._any(*"_-./")),
            self._phrase("_").upper(),
        )

    def _hex(self) -> str:
        length = self._any(self._random.randint(12, 64), 32, 40, 64)
        digits = self._characters("0123456789abcdef", length, length)
        return self._any(digits, digits, digits.upper())

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self._random.getrandbits(128), version=4))

    def _random_token(self) -> str:
        alphabet = self._any(
            _ALPHANUMERIC, _ALPHANUMERIC + "+/", string.ascii_lowercase + string.digits
        )
        return self._characters(alphabet, 12, 64)

    def _phrase(self, separator: str) -> str:
        return separator.join(self._word() for _ in range(self._random.randint(2, 4)))

    def _word(self) -> str:
        return self._random.choice(
            self._any(self._dictionary, self._dictionary, CODE_WORDS)
        )

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _any(self, *options):
        return self._random.choice(options)

"""Baseline secret detection model for teams that have no labelled findings of their own yet.

The training data is synthetic: random values in typical credential formats and contexts, plus common scanner false
positives, all surrounded by words from the corpus. None of the values is a real credential.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creaseline.llm import secret_scan
from creaseline.session import create_local_frame

# Words commonly used in identifiers and placeholders in code and documentation.
CODE_WORDS = (
    "access",
    "account",
    "api",
    "auth",
    "change",
    "client",
    "config",
    "default",
    "dummy",
    "env",
    "example",
    "get",
    "here",
    "insert",
    "key",
    "none",
    "password",
    "private",
    "redacted",
    "replace",
    "request",
    "sample",
    "secret",
    "service",
    "session",
    "settings",
    "string",
    "test",
    "token",
    "user",
    "value",
    "your",
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "accessKey",
    "client_secret",
    "credential",
)
_NON_SECRET_NAMES = (
    "commit",
    "sha",
    "md5",
    "checksum",
    "digest",
    "etag",
    "id",
    "uuid",
    "request_id",
    "revision",
    "hash",
)
_ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ("{} = ", ""),
    ('{} = "', '"'),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{}='", "'"),
)
_PRODUCTION_PATHS = (
    "app/settings.py",
    ".env",
    "deploy/production.yaml",
    "scripts/backup.sh",
)
_SAMPLE_PATHS = (
    "docs/guide.md",
    "tests/fixtures.py",
    "examples/quickstart.js",
    "package-lock.json",
)


def train_baseline_model(
    documents: DataFrame, findings: DataFrame | None = None
) -> secret_scan.SecretModel:
    """Train a model on labelled ``findings`` (synthetic by default), using a dictionary built from the corpus."""
    dictionary = [*CODE_WORDS, *secret_scan.find_common_words(documents)]
    if findings is None:
        findings = generate_findings(documents.sparkSession, dictionary)
    return secret_scan.fit(findings, dictionary)


def generate_findings(
    spark: SparkSession, words: Sequence[str], count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings, a third of them secrets, with context sampled from ``words``."""
    generator = _FindingGenerator(words, seed)
    return create_local_frame(
        spark,
        [generator.finding(i % 3 == 0) for i in range(count)],
        secret_scan.FINDINGS_SCHEMA,
    )


class _FindingGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)

    def finding(self, is_secret: bool) -> tuple[str, str, str, str, bool]:
        choice = self._random.choice
        prefix, value, suffix = self._secret() if is_secret else self._false_alarm()
        typical_paths = _PRODUCTION_PATHS if is_secret else _SAMPLE_PATHS
        path = choice(
            [choice(typical_paths), choice(_PRODUCTION_PATHS + _SAMPLE_PATHS), ""]
        )
        return (
            path,
            f"{self._prose(' ', 0, 4)} {prefix}",
            value,
            f"{suffix} {self._prose(' ', 0, 4)}",
            is_secret,
        )

    def _secret(self) -> tuple[str, str, str]:
        choice = self._random.choice
        provider_key = choice(
            [
                choice(["AKIA", "ASIA"])
                + self._drawn(
                    string.ascii_uppercase + choice(["", "234567", string.digits]), 16
                ),
                choice(["ghp_", "gho_", "sk-", "sk_live_", "AIza"])
                + self._drawn(_ALPHANUMERIC, 24, 48),
                f"xoxb-{self._drawn(string.digits, 11)}-{self._drawn(_ALPHANUMERIC, 24)}",
                "eyJ"
                + ".".join(self._drawn(_ALPHANUMERIC + "-_", 20, 90) for _ in range(3)),
                f"-----BEGIN PRIVATE KEY-----\n{self._drawn(_BASE64, 40, 600)}\n-----END PRIVATE KEY-----",
            ]
        )
        random_token = self._drawn(
            choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64]), 12, 64
        )
        password = choice(
            [self._drawn(_ALPHANUMERIC + "!#$%&*", 8, 20), self._remembered_password()]
        )
        return choice(
            [
                ("", provider_key, ""),
                ("", provider_key, ""),
                self._set(_SECRET_NAMES, provider_key),
                self._set(_SECRET_NAMES, random_token),
                self._set(_SECRET_NAMES, random_token),
                self._set(_SECRET_NAMES[:4], password),
                choice(
                    [
                        ("Authorization: Bearer ", random_token, ""),
                        ("postgres://admin:", password, "@db.example.com"),
                    ]
                ),
            ]
        )

    def _false_alarm(self) -> tuple[str, str, str]:
        choice = self._random.choice
        apply_case = choice([str.lower, str.lower, str.capitalize, str.upper])
        compound = apply_case(
            self._prose("", 2, 4) + self._drawn(string.ascii_lowercase, 0, 5)
        )
        name = apply_case(
            choice("_-.").join(self._random.sample(CODE_WORDS, choice([2, 3, 4])))
        )
        filler = choice("x*0X") * self._random.randint(6, 32)
        word = choice(self._words)
        placeholder = choice(
            [
                name,
                f"<{name}>",
                f"${{{name}}}",
                f"{name}()",
                filler,
                secret_scan.MASK,
                word,
            ]
        )
        sample_key = choice(["ghp_", "sk-", "sk_test_"]) + choice([filler, name])
        sample_key = choice(
            [
                sample_key,
                f"AKIA{choice(['X' * 16, 'EXAMPLE' + 'X' * 9, string.ascii_uppercase[:16]])}",
            ]
        )
        digest = choice(
            [
                self._drawn(_HEX, choice([16, 32, 40, 64])),
                str(uuid.UUID(int=self._random.getrandbits(128))),
            ]
        )
        return choice(
            [
                ("", compound, ""),
                ("", choice([compound, self._prose(choice("_-/"), 3, 6), name]), ""),
                (
                    "",
                    choice(
                        [
                            self._drawn(string.digits + choice(["", "-"]), 16, 24),
                            choice("-_=") * 24,
                        ]
                    ),
                    "",
                ),
                (
                    "https://example.",
                    f"com/{self._prose('/', 1, 3)}/{self._drawn(string.digits, 1, 8)}",
                    "",
                ),
                choice(
                    [
                        ("", digest, ""),
                        ("data:image/png;base64,", self._drawn(_BASE64, 60, 600), ""),
                    ]
                ),
                choice(
                    [
                        self._set(_NON_SECRET_NAMES, digest),
                        (f"{choice(_NON_SECRET_NAMES)} ", digest, ""),
                    ]
                ),
                self._set(_SECRET_NAMES, placeholder),
                choice(
                    [
                        *(
                            self._set(_SECRET_NAMES, value)
                            for value in (placeholder, sample_key)
                        ),
                        ("", sample_key, ""),
                    ]
                ),
            ]
        )

    def _set(self, names: Sequence[str], value: str) -> tuple[str, str, str]:
        name, (prefix, suffix) = self._random.choice(names), self._random.choice(
            _ASSIGNMENT_TEMPLATES
        )
        return prefix.format(self._random.choice([name, name.upper()])), value, suffix

    def _remembered_password(self) -> str:
        return (
            self._prose("", 1, 2).capitalize()
            + self._drawn(string.digits, 2, 4)
            + self._drawn("!#$", 0, 1)
        )

    def _drawn(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length or min_length)
            )
        )

    def _prose(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

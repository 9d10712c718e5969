"""Detect and redact credentials, using a random forest to filter out false positives.

Regular expressions extract candidate secrets. The forest, trained on labelled findings, scores each candidate on
its length, character class transitions, dictionary word coverage, and the words in its path and surrounding text.
Scanning, scoring and redaction run in a single pass over the text, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.llm.forests import Branch, fit_forest, predict
from creaseline.llm.tasks import (
    Batches,
    map_batches,
    alias_passthrough_columns,
    slice_text_batches,
)

FINDINGS_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)
MASK = "[SECRET]"

# Publicly documented credential formats for some providers.
_KNOWN_FORMATS_PATTERN = re.compile(
    r"(?P<private_key>-----BEGIN )|(?P<aws_key>(?:AKIA|ASIA)[A-Z0-9]{16})|(?P<github_token>gh[opsur]_|github_pat_)"
    r"|(?P<slack_token>xox[abprs]-)|(?P<google_key>AIza)|(?P<api_key>[sr]k[-_])|(?P<web_token>eyJ[\w-]+\.)"
)
# Group 1 captures the candidate. Each pattern must work in both Python and Arrow, which prefilters the texts.
_CANDIDATE_PATTERNS = [
    re.compile(pattern, re.ASCII)
    for pattern in (
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
        r"(?:(?:[^-]|-[^-])*-----END [A-Z ]+-----|(?:\s+[\w+/=]{20,})+))",
        r"://[^\s:/@]*:([^\s/@]{3,256})@",
        r"(?i)(?:passw(?:or)?d|pwd|secret|token|key|credential)\w{0,20}"
        r"""["']?[ \t]*[:=][ \t]*["']?([^\s"',;]{6,})""",
        r"(?:^|[^\w+/-])(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}|[\w+/-]{16,}={0,2})",
    )
]
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT_PATTERN = re.compile(r"""[:=]\s*["']?\Z""")
# A run of spaces or tabs counts as one character, so padding can't push a setting's name out of the context window.
_CONTEXT_PATTERN = re.compile(r"(?:[ \t]+|.){0,48}", re.DOTALL)
_NEIGHBOURS = 3
_WORD_LENGTHS = range(8, 2, -1)
_MIN_WORD_OCCURRENCES = 8
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "kind": pa.string(),
        "score": pa.float64(),
    }
)


class Candidate(NamedTuple):
    """A possible secret, with its surrounding text and document path."""

    path: str
    before: str
    value: str
    after: str

    def surroundings(self) -> list[list[str]]:
        """Return context words tagged by group: the path, the previous word, and the nearest words before and after."""
        texts = (self.path, self.before, self.after)
        path, before, after = (
            [word.lower() for word in _WORD_PATTERN.findall(text)] for text in texts
        )
        groups = {
            "path": path,
            "last": before[-1:],
            "before": before[-_NEIGHBOURS:],
            "after": after[:_NEIGHBOURS],
        }
        return [
            [f"{group}:{word}" for word in words] for group, words in groups.items()
        ]


@dataclass(frozen=True)
class SecretModel:
    """Random forest secret classifier, with the dictionary and context word log-odds used to build its features."""

    dictionary: frozenset[str]
    word_odds: Mapping[str, float]
    forest: Sequence[Branch | float]

    def features(self, candidate: Candidate) -> list[float]:
        value = candidate.value
        length = len(candidate.value)
        char_classes = [
            "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-"
            for c in value
        ]
        char_counts = Counter(value)
        log_odds = [
            [0.0, *(self.word_odds.get(word, 0.0) for word in words)]
            for words in candidate.surroundings()
        ]
        return [
            length,
            sum(
                char_class != next_class
                for char_class, next_class in pairwise(char_classes)
            )
            / length,
            sum(
                ord(next_char) - ord(char) in (0, 1)
                for char, next_char in pairwise(value)
            )
            / length,
            *(char_classes.count(char_class) / length for char_class in "9aA-"),
            -sum(n / length * math.log2(n / length) for n in char_counts.values()),
            self._covered(value.lower()) / length,
            _KNOWN_FORMATS_PATTERN.match(value) is not None,
            _ASSIGNMENT_PATTERN.search(candidate.before) is not None,
            *(aggregate(group) for group in log_odds for aggregate in (min, max)),
        ]

    def scores(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return the probability that each candidate is a secret."""
        return predict(
            self.forest,
            np.array([self.features(candidate) for candidate in candidates], float),
        )

    def _covered(self, text: str) -> int:
        """Count the characters covered by dictionary words."""
        n_covered = covered_end = 0
        for start in range(len(text)):
            for length in _WORD_LENGTHS:
                if (
                    covered_end < start + length <= len(text)
                    and text[start : start + length] in self.dictionary
                ):
                    n_covered = n_covered + start + length - max(start, covered_end)
                    covered_end = start + length
                    break
        return n_covered


def find_common_words(documents: DataFrame, size: int = 50_000) -> list[str]:
    """Return the ``size`` most frequent words of three to eight lowercase ASCII letters across all documents."""
    pattern = (
        rf"(?<!\S)[a-z]{{{min(_WORD_LENGTHS)},{max(_WORD_LENGTHS)}}}+(?![^\s.,;:!?])"
    )
    words = documents.select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word")
    )
    return [
        word
        for word, _ in words.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .take(size)
    ]


def fit(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 8,
) -> SecretModel:
    """Train a model on up to ``max_examples`` distinct labelled findings (``FINDINGS_SCHEMA``), sampled by hash.

    Findings without a candidate or a label are dropped, and other null strings are treated as empty. If no findings
    remain, the model classifies every candidate as a secret.
    """
    cleaned_df = (
        findings.select("path", "before", "candidate", "after", "is_secret")
        .fillna("")
        .dropna()
        .distinct()
    )
    rows = (
        cleaned_df.filter("candidate != ''")
        .orderBy(F.xxhash64(*cleaned_df.columns))
        .take(max_examples)
    )
    candidates = [Candidate(*row[:4]) for row in rows]
    labels = [row["is_secret"] for row in rows]
    model = SecretModel(
        frozenset(dictionary), _compute_word_log_odds(candidates, labels), [1.0]
    )
    if not rows:
        return model
    features = np.array([model.features(candidate) for candidate in candidates], float)
    return replace(
        model,
        forest=fit_forest(findings.sparkSession, features, labels, n_trees, max_depth),
    )


def _compute_word_log_odds(
    candidates: Sequence[Candidate], labels: Sequence[bool]
) -> dict[str, float]:
    counts = {True: Counter(), False: Counter()}
    for candidate, label in zip(candidates, labels, strict=True):
        counts[label].update(
            {word for words in candidate.surroundings() for word in words}
        )
    prior = math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))
    frequent_words = [
        word
        for word, count in (counts[True] + counts[False]).items()
        if count >= _MIN_WORD_OCCURRENCES
    ]
    return {
        word: math.log((counts[True][word] + 1) / (counts[False][word] + 1)) - prior
        for word in frequent_words
    }


def scan(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_candidates``, ``secrets`` and ``text`` with secrets replaced by ``MASK``.

    A secret is a candidate that scores at least ``threshold``, reported as (start, length, kind, score) with
    zero-based code point offsets. Overlapping secrets are merged, and texts are scanned in full. Null text stays
    null and, like empty text, has no candidates; a null in ``path_col`` is treated as an empty path. Duplicate rows
    are preserved, and other columns are ignored.
    """

    def scan_texts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            counts, secrets = _find_secrets(
                batch["text"], batch["path"], model, threshold
            )
            columns = {
                "n_candidates": counts,
                "secrets": pa.array(secrets, pa.list_(_FINDING_TYPE)),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **columns,
                    "text": _mask_secrets(batch["text"], secrets),
                }
            )

    input_df = documents.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.col(path_col).cast("string").alias("path"),
    )
    secret_ddl = "struct<start: bigint, length: bigint, kind: string, score: double>"
    return map_batches(
        input_df,
        scan_texts,
        f"doc_id bigint, n_candidates bigint, secrets array<{secret_ddl}>, text string",
    )


def redact(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Mask secrets in ``text`` as :func:`scan` does, preserving all rows and columns."""

    def redact_texts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            _, secrets = _find_secrets(
                batch["text"], batch[path_col].cast(pa.string()), model, threshold
            )
            yield batch.set_column(
                batch.schema.get_field_index("text"),
                "text",
                _mask_secrets(batch["text"], secrets),
            )

    input_df = alias_passthrough_columns(documents, "text", path_col)
    return map_batches(
        input_df, redact_texts, input_df.schema.toNullable().toDDL()
    ).toDF(*documents.columns)


def _decode_text(texts: pa.Array, row: int) -> str:
    """Decode one row's text, replacing invalid bytes because Spark strings need not be valid UTF-8."""
    return str(texts[row].as_buffer(), errors="replace")


def _iter_candidate_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) span of each candidate matched by ``pattern``.

    A value separated from its ``:`` or ``=`` is rescanned, because it may be the name of the next setting.
    """
    search_pos = 0
    while match := pattern.search(text, search_pos):
        start, stop = match.span(1)
        yield start, stop
        should_rescan = (
            _ASSIGNMENT_PATTERN.search(text, match.start(), start)
            and text[start - 1] not in ":="
        )
        search_pos = start if should_rescan else match.end()


def _iter_candidates(
    texts: pa.Array, paths: Sequence[str]
) -> Iterator[tuple[int, str, int, int, Candidate]]:
    """Yield (row, text, start, stop, candidate) for each distinct candidate span, ordered by row and position."""
    match_mask = np.array(
        [
            pc.match_substring_regex(texts, regex.pattern).fill_null(False)
            for regex in _CANDIDATE_PATTERNS
        ]
    )
    for row in np.flatnonzero(match_mask.any(axis=0)).tolist():
        text = _decode_text(texts, row)
        regexes = [
            regex
            for regex, has_match in zip(
                _CANDIDATE_PATTERNS, match_mask[:, row], strict=True
            )
            if has_match
        ]
        reversed_text = text[::-1]
        for start, stop in sorted(
            {span for regex in regexes for span in _iter_candidate_spans(regex, text)}
        ):
            before = _CONTEXT_PATTERN.match(reversed_text, len(text) - start)[0][::-1]
            after = _CONTEXT_PATTERN.match(text, stop)[0]
            yield row, text, start, stop, Candidate(
                paths[row], before, text[start:stop], after
            )


def _find_secrets(
    texts: pa.Array, paths: pa.Array, model: SecretModel, threshold: float
) -> tuple[np.ndarray, list[list[dict]]]:
    """Return the candidate count and the detected secrets for each text."""
    matches = list(_iter_candidates(texts, paths.fill_null("").to_pylist()))
    candidates = [candidate for *_, candidate in matches]
    counts = np.zeros(len(texts), np.int64)
    secrets = [[] for _ in range(len(texts))]
    for (row, text, start, stop, _), score in zip(
        matches, model.scores(candidates).tolist(), strict=True
    ):
        counts[row] += 1
        if score < threshold:
            continue
        prev = secrets[row][-1] if secrets[row] else None
        if prev and start < prev["start"] + prev["length"]:
            prev.update(
                length=max(prev["length"], stop - prev["start"]),
                score=max(prev["score"], score),
            )
        else:
            format_match = _KNOWN_FORMATS_PATTERN.match(text, start, stop)
            kind = format_match.lastgroup if format_match else "generic"
            secrets[row].append(
                {"start": start, "length": stop - start, "kind": kind, "score": score}
            )
    return counts, secrets


def _mask_secrets(texts: pa.Array, secrets: list[list[dict]]) -> pa.Array:
    masked_texts = []
    for row, row_secrets in enumerate(secrets):
        if row_secrets:
            text = _decode_text(texts, row)
            gap_starts = [
                0,
                *(secret["start"] + secret["length"] for secret in row_secrets),
            ]
            gap_stops = [*(secret["start"] for secret in row_secrets), len(text)]
            masked_texts.append(
                MASK.join(
                    text[start:stop]
                    for start, stop in zip(gap_starts, gap_stops, strict=True)
                )
            )
    return pc.replace_with_mask(
        texts,
        pa.array(map(bool, secrets), pa.bool_()),
        pa.array(masked_texts, texts.type),
    )

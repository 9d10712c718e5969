"""Test helpers and small corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.session import create_local_frame
from tests.support import explain_plan

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "pool",
    "ids",
    "start",
    "size",
    "count",
    "score",
    "kept",
    "words",
    "n_words",
    "block",
    "first",
    "stays",
    "digest",
    "part",
    "position",
    "host",
    "path",
    "rule",
    "keys",
    "fingerprint",
    "weight",
    "_seed",
    "_key_0",
    "odd.name",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "one",
    "It's  a\tTEST,isn't it?\n\n  We'll see... 12345!",
    "e\u0301 \u0301x \u00a0 wide\u00a0 \u2003 space\u3000\nΣΑΣ İß \x1c \x00 \x85 end ",
    "日本語のテキスト 🙂🙂 mixed<|endoftext|> <|startoftext|>.<|ENDOFTEXT|>",
    "a" * 3000 + "b" + "ab" * 900,
)


def generate_prose(word_count: int, seed: int) -> str:
    """Generate punctuated text of ``word_count`` random synthetic words."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "min", "ra", "tes", "vu", "shi", "on", "de", "bar", "é")
    punctuation = ["", "", "", "", ",", "."]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(punctuation)
        for _ in range(word_count)
    ]
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, adding a null source and ``CLASHING_COLUMNS``."""
    df = create_local_frame(
        spark,
        [(*row, None) for row in rows],
        "doc_id bigint, text string, source string",
    )
    return with_clashing_columns(df)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def reference_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", explain_plan(df, "simple")
    )

"""Tests comparing the heavy-light join with brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from creaseline.llm.heavy_light import HeavyLightJoin
from creaseline.llm.jaccard import JaccardJoin, drop_near_duplicates
from creaseline.session import create_sibling_session
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    reference_components,
)
from tests.support import NO_BROADCASTS, losing_executors, collect_sorted


def reference_shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def reference_similar_pairs(
    sets: dict, threshold: Fraction
) -> list[tuple[int, int, float]]:
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if overlap and overlap >= threshold * union_size
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate tight and loose near-duplicate clusters, sliding windows, a shared passage and ties at the threshold."""
    rng = random.Random(0)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    source_words = generate_prose(400, 3).split()
    shared_passage = generate_prose(60, 4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_random_words(generate_prose(200, 1), 1) for _ in range(60)),
        *(
            replace_random_words(generate_prose(120, 2), rng.randint(1, 4))
            for _ in range(80)
        ),
        *(" ".join(source_words[start : start + 80]) for start in range(0, 320, 7)),
        *(
            f"{generate_prose(rng.randint(1, 40), 100 + i)} {shared_passage}"
            for i in range(80)
        ),
        *(" ".join("abcdefghijklmn"[:n]) for n in range(1, 15)),
        "A B\tC\nD E F",
        "É b c d e f",
        "é b c d e f",
        generate_prose(20_000, 5),
        generate_prose(17_000, 5),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("boundary", [0, None, 12, 1000])
@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_heavy_light_join_matches_brute_force_for_any_boundary(threshold, boundary):
    rng = random.Random(1)
    sets = sorted(
        (
            set(rng.sample(range(size + 3), size))
            for size in rng.choices(range(1, 30), k=150)
        ),
        key=len,
    )
    join = HeavyLightJoin(
        [np.array(sorted(elements, reverse=True)) for elements in sets],
        threshold,
        boundary,
    )
    expected = reference_similar_pairs(dict(enumerate(sets)), threshold)
    assert (
        sorted(
            (a, b, score)
            for b, neighbors, scores in join.links()
            for a, score in zip(neighbors, scores, strict=True)
        )
        == expected
    )
    assert dict(enumerate(join.components(np.arange(150)))) == reference_components(
        range(150), expected
    )


def test_small_sets_with_long_posting_lists_are_light_and_large_sets_are_heavy():
    rng = random.Random(2)
    small_sets = [np.array(sorted(rng.sample(range(30), 5))) for _ in range(300)]
    large_sets = [np.arange(100 + i, 600 + i) for i in range(4)]
    assert HeavyLightJoin([*small_sets, *large_sets], Fraction(4, 5)).boundary == 5


@pytest.mark.parametrize(
    ("settings", "block_shingles"), [({}, 2000), (NO_BROADCASTS, 6000)]
)
def test_groups_and_links_match_brute_force(spark, settings, block_shingles):
    texts = dict(enumerate(make_near_duplicate_texts()))
    sets = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    links = reference_similar_pairs(sets, Fraction(4, 5))
    components = reference_components(sets, links)
    canonical_ids = {
        doc_id: (
            min(other for other in sets if sets[other] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in sets.items()
    }

    ids = sorted([*texts, *range(0, len(texts), 10)])
    documents = make_documents(
        create_sibling_session(spark, settings),
        [(doc_id, texts[doc_id]) for doc_id in ids],
    )
    with losing_executors(spark):
        join = JaccardJoin(documents, block_shingles=block_shingles)
        groups = join.groups()
    assert collect_sorted(groups) == [
        (doc_id, len(sets[doc_id]), components[doc_id], canonical_ids[doc_id])
        for doc_id in ids
    ]
    assert collect_sorted(join.links()) == [
        (a, b, score)
        for a, b, score in links
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(100, 6)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, None),
        (4, None),
        (5, "other"),
        (None, text),
    ]
    documents = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert [row[0] for row in collect_sorted(deduplicated_df)] == [None, 1, 3, 4, 5]

"""Tests comparing Hamming-table retrieval with brute-force pairwise cosine similarity."""

from unittest import mock

import numpy as np
import pytest

from creaseline.llm import binary_codes, embedding_dedup
from creaseline.llm.embedding_dedup import measure_recall, near_duplicates
from creaseline.llm.tables import SCHEMAS
from creaseline.session import create_local_frame
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import losing_executors, collect_sorted


def make_embeddings(spark, rows):
    return with_clashing_columns(create_local_frame(spark, rows, SCHEMAS["embeddings"]))


@pytest.mark.parametrize("offset", [0, 1])
def test_retrieval_has_high_recall_and_no_false_positives(spark, offset):
    rng = np.random.default_rng(offset)
    base = rng.standard_normal((800, 48)) + offset
    noise = np.hypot(1, offset) * rng.standard_normal((1200, 48))
    cluster = base[0] + 0.135 * noise[800:]
    vectors = np.vstack(
        [base, base + 0.19 * noise[:800], cluster, cluster[:50], 2 * cluster[:5]]
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 800 % 5 == 0).astype(int)
    labels[800:820] = 2

    unit_vectors = binary_codes.l2_normalize(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    expected_components = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    embeddings = make_embeddings(spark, rows)
    with losing_executors(spark):
        result_df = near_duplicates(embeddings, tile_rows=64)
    ids, link_counts, components, is_kept = np.array(collect_sorted(result_df)).T
    recall_stats = measure_recall(
        embeddings, result_df, every=3, block_rows=500
    ).first()
    assert recall_stats == (
        adjacency[::3].sum(),
        link_counts[::3].sum() / adjacency[::3].sum(),
    )
    assert (link_counts <= adjacency.sum(axis=1)).all()
    for subset in (slice(1, 800), slice(1600, None)):
        assert link_counts[subset].sum() >= 0.97 * adjacency[subset].sum() > 300
    assert all(
        expected_components[i] == expected_components[component]
        for i, component in enumerate(components)
    )
    assert (
        np.mean(components == list(expected_components.values())) > 0.98
        and (is_kept == (ids == components)).all()
    )


def test_large_cluster_has_exact_link_counts_without_all_pairs_tiling(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 32))
    # Most of the cluster is close enough to form a clique; the last five vectors are farther out but still link to it.
    noise_scales = np.repeat([0.01, 0.12], [995, 5])
    vectors[::3] = vectors[0] / vectors[0].std() + noise_scales[
        :, None
    ] * rng.standard_normal((1000, 32))
    unit_vectors = binary_codes.l2_normalize(vectors.astype(np.float32))
    expected_link_counts = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1

    original_in_tiles = embedding_dedup._in_tiles
    tiled_row_counts = []

    def spy_in_tiles(df):
        tiled_row_counts.append(original_in_tiles(df).count())
        return original_in_tiles(df)

    embeddings = make_embeddings(
        spark, [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    )
    with mock.patch.object(embedding_dedup, "_in_tiles", spy_in_tiles):
        _, link_counts, components, _ = np.array(
            collect_sorted(near_duplicates(embeddings, tile_rows=16))
        ).T
    assert link_counts.tolist() == expected_link_counts.tolist() and set(
        components[::3]
    ) == {0}
    assert tiled_row_counts[0] < 1000 * 1000 / 16 / 2


def test_near_duplicates_also_sharing_a_small_bucket_are_linked_once(spark):
    # A negative first coordinate maps to a small bucket of the first table. The last vector is outside the clique.
    first_coords = [*np.linspace(0.01, 0.02, 300).tolist(), -0.01, -0.02, -0.03, -0.25]
    embeddings = make_embeddings(
        spark, [(i, [coord, 1.0, 1.0, 1.0], 1) for i, coord in enumerate(first_coords)]
    )
    sign_code_book = binary_codes.CodeBook(
        np.zeros(4), np.eye(4), tables=2, key_bits=2, radius=1
    )
    with mock.patch.object(
        embedding_dedup, "fit_code_book", return_value=sign_code_book
    ):
        result_df = near_duplicates(embeddings)
    assert collect_sorted(result_df) == [
        (i, len(first_coords) - 1, 0, i == 0) for i in range(len(first_coords))
    ]


def test_rows_with_duplicate_ids_are_compared_by_their_own_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [0.0, 1.0], 2),
        (1, [1.0, 0.0, 0.0], 1),
        (2, [2.0, 0.0], 1),
        (2, [0.0, 2.0], 3),
    ]
    expected = [
        (1, 0, 1, True),
        (1, 0, 1, True),
        (1, 1, 1, True),
        (2, 0, 2, True),
        (2, 1, 1, False),
    ]
    assert collect_sorted(near_duplicates(make_embeddings(spark, rows))) == expected


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    points = np.random.default_rng(0).standard_normal((2000, 16)) * np.linspace(
        0.2, 3, 16
    )
    baseline, learned = (
        points @ binary_codes.learn_rotation(points, np.random.default_rng(1), n_iter)
        for n_iter in (0, 50)
    )
    assert np.linalg.norm(np.sign(learned) - learned) < np.linalg.norm(
        np.sign(baseline) - baseline
    )
    assert np.linalg.norm(learned) == pytest.approx(np.linalg.norm(points))
    assert np.abs((learned > 0).mean(axis=0) - 0.5).max() < 0.05


def test_edge_case_vectors_stay_unlinked_and_duplicates_always_link(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    expected_singletons = [(i, 0, i, True) for i, *_ in rows]
    rows += [(32, [1e38, 2e38], 1), *((i, [1.0, 2.0], 1) for i in (30, 31, 31, None))]
    expected_duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert collect_sorted(near_duplicates(make_embeddings(spark, rows))) == [
        *expected_singletons,
        *expected_duplicates,
    ]
    assert near_duplicates(make_embeddings(spark, [])).count() == 0

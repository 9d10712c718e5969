"""Test operators against brute-force reference results on skewed inputs."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from creaseline.operators import sequences
from creaseline.operators.components import find_member_components
from creaseline.operators.frames import (
    first_rows,
    latest,
    ensure_parallelism,
    top_n_per_group,
)
from creaseline.operators.linear_system import solve_linear
from creaseline.operators.lookup import BROADCAST_LIMIT_CONF, Lookup, join_lookups
from creaseline.operators.neighbours import nearest_neighbours
from creaseline.session import create_sibling_session, create_local_frame
from tests.support import NO_BROADCASTS, explain_plan, collect_sorted


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with broadcasts and AQE disabled, so small inputs are partitioned like large ones."""
    return create_sibling_session(
        spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}
    )


def test_latest_returns_entire_latest_row_including_nulls(spark):
    rows = [(1, 1, "old", 5), (1, 2, None, 6), (None, 3, "a", 7), (None, 4, "b", None)]
    df = create_local_frame(spark, rows, "id int, version int, name string, size int")
    assert collect_sorted(latest(df, ["id"], ["version"])) == [
        (None, 4, "b", None),
        (1, 2, None, 6),
    ]


def test_top_n_per_group_returns_ranked_top_rows(spark):
    df = create_local_frame(
        spark, [("a", 1), ("a", 3), ("a", 2), (None, 9)], "board string, score int"
    )
    assert collect_sorted(top_n_per_group(df, ["board"], 2, F.desc("score"))) == [
        (None, 9, 1),
        ("a", 2, 2),
        ("a", 3, 1),
    ]


@pytest.mark.parametrize("n", [0, 1, 3, 5, 9])
def test_first_rows_orders_by_all_columns_with_nulls_last(spark, n):
    sorted_rows = [(1, "b"), (1, None), (2, "a"), (2, "a"), (None, "a"), (None, "z")]
    first_df, count = first_rows(
        create_local_frame(spark, sorted_rows[::-1], "lead int, rest string"), n
    )
    assert ([tuple(row) for row in first_df.collect()], count) == (
        sorted_rows[:n],
        len(sorted_rows),
    )


def test_ensure_parallelism_shuffles_only_when_input_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in explain_plan(
        ensure_parallelism(spark.range(100, numPartitions=cores))
    )


@pytest.mark.parametrize("size", [0, 1, 100, 101])
def test_inline_lookup_matches_join_and_falls_back_to_join_for_large_tables(
    spark, size
):
    labels = {f"it's {n}": n % 7 or None for n in range(size)}
    keys = [None, "", "IT'S 1", *(f"it's {n // 2}" for n in range(210))]
    lookup = Lookup(
        create_local_frame(
            spark, [*labels.items(), (None, 9)], "name string, id bigint"
        ),
        "name",
    )
    df = create_local_frame(spark, list(enumerate(keys)), "place int, key string")
    join_spec = lookup.by("key", label="id")
    labelled_df = join_lookups(df, join_spec, inline=True)
    assert collect_sorted(labelled_df) == [
        (index, key, labels.get(key)) for index, key in enumerate(keys)
    ]
    assert labelled_df.dtypes == join_lookups(df, join_spec).dtypes
    assert ("Join" in explain_plan(labelled_df)) == (size > 100)


def test_join_lookups_distributes_hot_key_across_tasks_and_preserves_rows(cluster):
    df = cluster.range(60_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 7, if(id % 3 = 1, NULL, id)) AS key"
    )
    lookup = Lookup(cluster.range(30_000).selectExpr("id", "-id AS label"), "id")
    labelled_df = join_lookups(df, lookup.by("key", label="label"))
    partition_stats_df = labelled_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.expr("bool_and(label <=> if(key < 30000, -key, NULL)) AS right"),
    )
    sizes, labels_match = zip(
        *((row.rows, row.right) for row in partition_stats_df.collect()), strict=True
    )
    assert all(labels_match)
    assert sum(sizes) == 60_000
    assert max(sizes) < 20_000


def test_join_lookups_distributes_hot_key_from_single_input_partition(cluster):
    df = cluster.range(60_000, numPartitions=3).selectExpr(
        "id", "if(id < 20000, 7, id) AS key"
    )
    lookup = Lookup(cluster.range(30_000).selectExpr("id", "-id AS label"), "id")
    labelled_df = join_lookups(df, lookup.by("key", label="label"))
    partition_stats = (
        labelled_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("label"))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) < 15_000


@pytest.mark.parametrize(("limit", "shuffles"), [(2**20, False), (100, True)])
def test_join_lookups_broadcasts_only_tables_within_size_limit(spark, limit, shuffles):
    session = create_sibling_session(
        spark, {**NO_BROADCASTS, BROADCAST_LIMIT_CONF: str(limit)}
    )
    lookup = Lookup(session.range(50).selectExpr("id", "string(id) AS name"), "id")
    assert (
        "SortMergeJoin"
        in explain_plan(join_lookups(session.range(1000), lookup.by("id", name="name")))
    ) == shuffles


@pytest.fixture(scope="module")
def histories():
    """Return value sequences by group; the first group spans several partitions."""
    rng = random.Random(1)
    return {
        group: [rng.choice([-2, 5, 5, 5]) for _ in range(size)]
        for group, size in enumerate([400, 1, 37, 90])
    }


def _make_steps_frame(session, histories):
    rows = [
        (group, step, value)
        for group, values in histories.items()
        for step, value in enumerate(values, 1)
    ]
    random.Random(2).shuffle(rows)
    return create_local_frame(session, rows, "player int, step int, value int")


def _collect_results_by_group(df):
    by_group = groupby(
        collect_sorted(df.select("player", "step", "result")), key=lambda row: row[0]
    )
    return {group: [row[2] for row in rows] for group, rows in by_group}


def test_running_totals_accumulate_across_partitions(cluster, histories):
    totals_df = sequences.add_running_totals(
        _make_steps_frame(cluster, histories), ["player"], ["step"], result="value"
    )
    assert _collect_results_by_group(totals_df) == {
        group: list(accumulate(values)) for group, values in histories.items()
    }


def test_rolling_totals_span_block_boundaries(cluster, histories, monkeypatch):
    monkeypatch.setattr(sequences, "_BLOCK_ROWS", 7)
    totals_df = sequences.add_rolling_totals(
        _make_steps_frame(cluster, histories), ["player"], "step", 5, result="value"
    )
    assert _collect_results_by_group(totals_df) == {
        group: [sum(values[max(end - 4, 0) : end + 1]) for end in range(len(values))]
        for group, values in histories.items()
    }


def test_number_runs_assigns_one_number_per_run_across_partitions(cluster, histories):
    histories = {**histories, 9: [1] * 500 + [2]}
    numbered_df = sequences.number_runs(
        _make_steps_frame(cluster, histories), ["player"], ["step"], "value", "result"
    )
    assert _collect_results_by_group(numbered_df) == {
        group: [
            run_number
            for run_number, (_, run) in enumerate(groupby(values), 1)
            for _ in run
        ]
        for group, values in histories.items()
    }


def test_find_member_components_handles_long_chains_and_large_groups(spark):
    chain = random.Random(3).sample(range(300), 300)
    rows = [(member, link) for link in range(299) for member in chain[link : link + 2]]
    rows += [(member, -1) for member in range(1000, 1400)] * 2 + [
        (5000, -2),
        (None, -2),
        (6000, None),
        (6001, None),
    ]
    expected = [(member, 0, 300) for member in range(300)] + [
        (member, 1000, 400) for member in range(1000, 1400)
    ]
    expected += [(singleton, singleton, 1) for singleton in (5000, 6000, 6001)]
    assert (
        collect_sorted(
            find_member_components(
                create_local_frame(spark, rows, "member bigint, link int"),
                "member",
                ["link"],
            )
        )
        == expected
    )


@pytest.mark.parametrize("count", [1, 4, 2500])
def test_nearest_neighbours_are_exact_with_many_duplicate_points(spark, count):
    points = np.random.default_rng(4).random((count, 3)) ** 3
    points[: count // 3] = 0.25
    rows = [(key, *point) for key, point in enumerate(points.tolist())]
    df = create_local_frame(spark, rows, "key bigint, a double, b double, c double")
    actual = collect_sorted(nearest_neighbours(df, "key", ["a", "b", "c"], 5))

    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    expected = np.sort(distances, axis=1)[:, : min(5, count - 1)]
    assert [distance for *_, distance in actual] == pytest.approx(
        expected.ravel().tolist()
    )
    assert [
        distances[key, neighbour] for key, _, neighbour, _ in actual
    ] == pytest.approx(expected.ravel().tolist())
    assert len({(key, neighbour) for key, _, neighbour, _ in actual}) == len(actual)


def _build_linear_system(spark, weights, constants):
    nodes_df = create_local_frame(
        spark, list(enumerate(constants.tolist())), "node bigint, constant double"
    )
    edges = [
        (source, target, weights[target, source])
        for target, source in np.argwhere(weights).tolist()
    ]
    return nodes_df, create_local_frame(
        spark, edges, "source bigint, target bigint, weight double"
    )


def test_solve_linear_matches_direct_solver(spark):
    rng = np.random.default_rng(5)
    weights = rng.normal(size=(80, 80)) * (rng.random((80, 80)) < 0.02)
    weights[:, 0] = 1
    weights *= 0.8 / np.abs(weights).sum(axis=1, keepdims=True)
    constants = rng.normal(size=80)
    values = [
        value
        for _, value in collect_sorted(
            solve_linear(*_build_linear_system(spark, weights, constants))
        )
    ]
    assert values == pytest.approx(
        np.linalg.solve(np.eye(80) - weights, constants).tolist(), abs=1e-8
    )


def test_solve_linear_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError):
        solve_linear(
            *_build_linear_system(
                spark, np.array([[0.0, 1.0], [1.0, 0.0]]), np.ones(2)
            ),
            max_steps=5,
        )

"""Test physical plans for column and partition pruning, shuffles and disallowed operators."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from creaseline.operators.frames import ROWS_PER_TASK_CONF
from creaseline.registry import QUERIES
from creaseline.session import bind_to_session, create_sibling_session
from creaseline.sources.store import Store
from creaseline.warehouse import star
from creaseline.warehouse.fact_table import FactTable
from creaseline.warehouse.views import ExportViews
from tests.support import NO_BROADCASTS, explain_plan, collect_sorted, write_exports

ANALYTICS_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "creaseline.analytics.queries"
]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates a large export: many input splits, and only teams can be broadcast."""
    conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.autoBroadcastJoinThreshold": "3k",
    }
    return create_sibling_session(spark, conf)


def _get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def _get_operators_before_first_shuffle(plan: str) -> list[str]:
    """Return the operators between the first deliveries scan and the next shuffle."""
    plan_from_scan = plan[plan.index("raw_ball_by_ball") :]
    operators = re.findall(r"^\(\d+\) (\w+)", plan_from_scan, re.MULTILINE)
    return operators[: operators.index("Exchange")]


@pytest.mark.parametrize("name", ANALYTICS_QUERY_NAMES)
def test_analytics_queries_avoid_python_udfs_and_cartesian_joins(
    spark, dirty_exports, name
):
    plan = explain_plan(QUERIES[name](spark, dirty_exports))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "top_run_scorers",
            [{"striker", "runs_scored"}, {"player_sk", "player_id", "player_name"}],
        ),
        (
            "top_scoring_venues",
            [{"match_id", "runs_scored"}, {"match_sk", "match_id", "venue_name"}],
        ),
        ("powerplay_run_share", [{"season", "over_id", "runs_scored"}]),
        ("wins_per_team", [{"match_sk", "match_id", "match_winner"}]),
    ],
)
def test_scans_prune_unused_columns(large, sample_exports, name, columns):
    assert (
        _get_scanned_columns(explain_plan(QUERIES[name](large, sample_exports)))
        == columns
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_run_scorers",
        "top_scoring_venues",
        "batting_by_age",
        "lineup_mismatches",
        "chase_progress",
    ],
)
def test_deliveries_are_partially_aggregated_before_shuffle(
    large, sample_exports, name
):
    assert (
        _get_operators_before_first_shuffle(
            explain_plan(QUERIES[name](large, sample_exports))
        )[-1]
        == "HashAggregate"
    )


def test_deliveries_are_deduplicated_before_shuffle(large, sample_exports):
    plan = explain_plan(QUERIES["fall_of_wickets"](large, sample_exports))
    assert _get_operators_before_first_shuffle(plan)[-1] == "SortAggregate"


def test_large_input_is_repartitioned_before_sort_unless_skewed(spark, tmp_path):
    defaults = {"innings_no": 1, "ball_id": 1, "runs_scored": 1}
    balls = [
        {**defaults, "match_id": n // 50, "over_id": n % 50, "player_out": n % 9 - 1}
        for n in range(20_000)
    ]
    session = create_sibling_session(spark, {ROWS_PER_TASK_CONF: "1000"})
    for name, num_duplicates in (("even", 0), ("skewed", 5000)):
        folder = write_exports(
            tmp_path / name,
            raw_ball_by_ball=balls + [{**balls[7], "runs_scored": 4}] * num_duplicates,
        )
        wickets_df = QUERIES["fall_of_wickets"](session, folder)
        plan = explain_plan(wickets_df)
        [num_partitions] = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
        assert int(num_partitions) >= 15
        assert ("Sort" in _get_operators_before_first_shuffle(plan)) == bool(
            num_duplicates
        )
        assert collect_sorted(wickets_df) == collect_sorted(
            QUERIES["fall_of_wickets"](spark, folder)
        )


def test_denormalise_deliveries_samples_fact_once_with_large_dimensions(
    spark, dirty_exports
):
    tables = ExportViews(spark, dirty_exports).star_tables
    session = create_sibling_session(spark, NO_BROADCASTS)
    df_class = type(tables[star.FACT])
    with mock.patch.object(
        df_class, "sample", autospec=True, side_effect=df_class.sample
    ) as mock_sample:
        wide_df = star.deliveries_wide(
            {name: bind_to_session(session, table) for name, table in tables.items()}
        )
    assert (
        mock_sample.call_count,
        explain_plan(wide_df).count("raw_ball_by_ball"),
    ) == (1, 1)


def test_fact_build_does_not_shuffle_deliveries(large, sample_exports):
    plan = explain_plan(QUERIES["fact_deliveries"](large, sample_exports))
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"team_id", "team_name"}


def test_leaderboard_avoids_global_sort(large, sample_exports):
    plan = explain_plan(QUERIES["best_economy_rates"](large, sample_exports))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_season_filter_prunes_partitions(spark, tmp_path, dirty_exports):
    gold_store = Store(spark, tmp_path)
    FactTable(gold_store).build(QUERIES["fact_deliveries"](spark, dirty_exports))
    plan = explain_plan(
        gold_store.read(star.FACT, star.STAR_SCHEMAS[star.FACT]).where("season = 2022")
    )
    assert re.search(r"PartitionFilters: .*= 2022", plan)

"""Test that queries return the same results from a stored warehouse as from its source exports."""

from __future__ import annotations

import pytest

from creaseline.plain_sql import load_statements
from creaseline.registry import QUERIES
from creaseline.sources.layout import Layout
from tests.support import assert_same_table, collect_sorted, run_sql, write_exports


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory, dirty_exports):
    base_dir = str(tmp_path_factory.mktemp("stored"))
    QUERIES["build_gold"](spark, dirty_exports, base_dir)
    return base_dir


@pytest.mark.parametrize(
    "name",
    [
        "deliveries_wide",
        "star_orphan_keys",
        "delivery_contradictions",
        "career_milestones",
        "batting_by_age",
        "fielding_records",
        "team_powerplay_splits",
    ],
)
def test_warehouse_results_match_reference_sql_on_exports(
    spark, warehouse, dirty_exports, name
):
    assert_same_table(
        QUERIES[name](spark, warehouse).toArrow(),
        run_sql(load_statements()[name], dirty_exports),
    )


def test_warehouse_queries_reflect_merged_corrections(spark, tmp_path):
    ball = {
        "match_id": 1,
        "innings_no": 1,
        "over_id": 1,
        "ball_id": 1,
        "season": 2023,
        "runs_scored": 1,
    }
    correction = {**ball, "runs_scored": 4, "correction_id": 1, "received_at": 0}
    export_dir = write_exports(
        tmp_path / "exports", raw_ball_by_ball=[ball], ball_corrections=[correction]
    )
    layout = Layout(str(tmp_path / "warehouse"))
    QUERIES["build_gold"](spark, export_dir, layout.base)
    QUERIES["merge_ball_corrections"](spark, export_dir, layout.gold)
    assert collect_sorted(QUERIES["runs_per_season"](spark, layout.base)) == [(2023, 4)]

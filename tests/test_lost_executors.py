"""Test that multi-step jobs return the same result when executors are lost between steps."""

from __future__ import annotations

import pytest

from creaseline.registry import QUERIES
from creaseline.session import create_sibling_session
from tests.support import NO_BROADCASTS, losing_executors, collect_sorted


@pytest.mark.parametrize(
    "name",
    [
        "batter_rolling_form",
        "player_team_spells",
        "player_pools",
        "player_duel_rank",
        "team_strength_ratings",
    ],
)
def test_result_is_unchanged_by_executor_loss_after_each_checkpoint(
    spark, dirty_exports, name
):
    session = create_sibling_session(
        spark,
        {**NO_BROADCASTS, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    expected = collect_sorted(QUERIES[name](spark, dirty_exports))
    with losing_executors(spark):
        assert collect_sorted(QUERIES[name](session, dirty_exports)) == [
            pytest.approx(row, abs=1e-9) for row in expected
        ]

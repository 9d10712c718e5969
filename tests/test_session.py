"""Test that the library leaves the caller's Spark session state unchanged."""

from __future__ import annotations

import pytest

from creaseline.registry import QUERIES
from creaseline.session import run_concurrently, create_sibling_session, settings

CHOSEN = "spark.sql.files.maxRecordsPerFile"
UNSET = "spark.sql.maxConcurrentOutputFileWriters"


def test_settings_preserve_user_config_and_are_reverted_on_error(spark):
    session = create_sibling_session(spark, {CHOSEN: "5"})
    with pytest.raises(ZeroDivisionError), settings(session, {CHOSEN: "7", UNSET: "7"}):
        assert (session.conf.get(CHOSEN), session.conf.get(UNSET)) == ("5", "7")
        raise ZeroDivisionError
    assert (session.conf.get(CHOSEN), session.conf.get(UNSET, None)) == ("5", None)


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(
        spark, {"few": spark.range(2).count, "more": spark.range(5).count}
    ) == {"few": 2, "more": 5}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"broken": lambda: 1 / 0})


@pytest.mark.parametrize(
    "name", ["build_chart_data", "stream_innings_scores", "player_duel_rank"]
)
def test_job_does_not_leak_config_cached_rdds_or_streams(spark, dirty_exports, name):
    session = create_sibling_session(spark, {})
    initial_state = dict(session.conf.getAll), set(spark._jsc.getPersistentRDDs())
    QUERIES[name](session, dirty_exports).collect()
    assert (
        dict(session.conf.getAll),
        set(spark._jsc.getPersistentRDDs()),
    ) == initial_state
    assert not session.streams.active

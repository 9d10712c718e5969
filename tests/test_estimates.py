"""Test that approximate profiles stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from creaseline.analytics.queries import approx_innings_quantiles
from creaseline.catalog import DATASETS
from creaseline.quality import queries
from tests.support import run_sql


@pytest.fixture(params=["sample_exports", "dirty_exports"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    profile = {
        row[:2]: row for row in queries.approx_distinct_profile(spark, folder).collect()
    }
    assert profile.keys() == {
        (name, column)
        for name, dataset in DATASETS.items()
        for column in dataset.columns
    }
    for name in DATASETS:
        table = pq.read_table(f"{folder}/raw_{name}.parquet")
        for column in table.column_names:
            values = table[column].drop_null()
            assert profile[name, column].n_values == len(values)
            assert profile[name, column].approx_distinct == pytest.approx(
                len(values.unique()), rel=0.05
            )


def test_approx_frequent_values_include_all_frequent_and_no_rare_values(spark, folder):
    table = pq.read_table(f"{folder}/raw_ball_by_ball.parquet")
    exact_counts = Counter(
        (column, str(value))
        for column in queries.KEY_AND_CATEGORY_COLUMNS
        for value in table[column].drop_null()
    )
    approx_counts = {
        row[:2]: row.approx_rows
        for row in queries.approx_frequent_values(spark, folder).collect()
    }
    assert approx_counts.keys() >= {
        value for value, count in exact_counts.items() if count >= 0.01 * len(table)
    }
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= 0.005 * len(table)
        assert estimate == pytest.approx(exact_counts[value], abs=0.005 * len(table))


def test_approx_quantiles_are_observed_totals_within_rank_error(spark, folder):
    sql = """SELECT season, list(runs ORDER BY runs) AS totals FROM (
        SELECT season, sum(coalesce(runs_scored, 0) + coalesce(extra_runs, 0))::BIGINT AS runs FROM raw_ball_by_ball
        WHERE innings_no = 1 AND season IS NOT NULL AND match_id IS NOT NULL GROUP BY season, match_id) GROUP BY ALL"""
    totals_by_season = {
        row["season"]: row["totals"] for row in run_sql(sql, folder).to_pylist()
    }
    estimates = approx_innings_quantiles(spark, folder).collect()
    assert {row.season: row.innings for row in estimates} == {
        season: len(totals) for season, totals in totals_by_season.items()
    }
    for season, count, *quantiles in estimates:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            ranks = range(
                bisect_left(totals_by_season[season], value) + 1,
                bisect_right(totals_by_season[season], value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )

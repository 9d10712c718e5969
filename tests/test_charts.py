"""Test that charts share fact table scans and still match their standalone queries. All data is synthetic."""

from __future__ import annotations

from unittest import mock

import pytest

from creaseline.analytics.charts import CHARTS
from creaseline.operators.frames import union_all
from creaseline.plans import stages
from creaseline.session import create_local_frame
from creaseline.sources.layout import Layout
from creaseline.warehouse.star import FACT, STAR_SCHEMAS, get_column_names
from tests.support import collect_sorted

BALL = {
    "match_id": 1,
    "season": 2020,
    "over_id": 1,
    "ball_id": 1,
    "runs_scored": 4,
    "wides": 0,
    "noballs": 1,
}
# Player 1 only bats, 2 bats and bowls, 3 only bowls, 4 does neither, 5 has null measures and 9 is not in dim_player.
BALLS = [
    *[{**BALL, "striker_id": 1, "bowler_id": 2, "out_type": "Not Applicable"}] * 500,
    {
        **BALL,
        "striker_id": 2,
        "bowler_id": 2,
        "runs_scored": 6,
        "over_id": 7,
        "match_id": 2,
        "out_type": "",
    },
    {
        **BALL,
        "striker_id": 2,
        "bowler_id": 3,
        "bowler_wicket": 1,
        "out_type": "bowled",
        "season": None,
    },
    {
        **BALL,
        "striker_id": 9,
        "bowler_id": 9,
        "runs_scored": -1,
        "out_type": "Bowled",
        "match_id": None,
    },
    {"striker_id": 5, "bowler_id": 5, "season": 2021, "match_id": 3},
    {},
]
DIMENSIONS = {
    "dim_player": [
        {"player_id": player_id, "player_name": f"No {player_id}"}
        for player_id in (1, 1, 2, 3, 4, 5, None)
    ],
    "dim_match": [
        {"match_id": match_id, "venue_name": f"Oval {match_id}"}
        for match_id in (1, 2, 2, 3, None)
    ],
}


def _make_star(spark, balls):
    def build_table(name):
        rows = {**DIMENSIONS, FACT: balls}.get(name, [])
        return create_local_frame(
            spark,
            [[*map(row.get, get_column_names(name))] for row in rows],
            STAR_SCHEMAS[name],
        )

    return {name: build_table(name) for name in STAR_SCHEMAS}


def _build_charts(spark, root_dir, star):
    with mock.patch.object(stages, "read_gold", return_value=star):
        return stages.build_charts(spark, Layout(str(root_dir)))


def test_building_all_charts_scans_fact_table_twice(spark, tmp_path):
    star = _make_star(spark, BALLS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    report = _build_charts(
        spark,
        tmp_path,
        {**star, FACT: star[FACT].mapInArrow(count_rows, STAR_SCHEMAS[FACT])},
    )
    assert list(report.complete()) == [chart.name for chart in CHARTS]
    assert rows_read.value == 2 * len(BALLS)


@pytest.mark.parametrize("balls", [BALLS, []], ids=["nulls and repeats", "empty"])
def test_stored_charts_match_standalone_queries(spark, tmp_path, balls):
    star = _make_star(spark, balls)
    _build_charts(spark, tmp_path, star).complete()
    stored_df = stages.read_charts(spark, Layout(str(tmp_path)))
    assert collect_sorted(stored_df) == collect_sorted(
        union_all(chart.points(star) for chart in CHARTS)
    )


def test_corrupt_fact_table_fails_only_dependent_charts(spark, tmp_path):
    star = _make_star(spark, BALLS)
    (tmp_path / "fact.parquet").write_text("not Parquet")
    corrupt_df = spark.read.schema(STAR_SCHEMAS[FACT]).parquet(
        str(tmp_path / "fact.parquet")
    )
    report = _build_charts(spark, tmp_path, {**star, FACT: corrupt_df})
    assert list(report.written) == ["team_wins", "toss_win_correlation"]
    assert len(report.failed) == 9

"""An OLAP cube over the fact table, with all subtotals precomputed for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import runs_scored_equals, in_powerplay
from creaseline.functions.measures import sum_columns, sum_or_zero
from creaseline.operators.lookup import Lookup, join_lookups

SCORING_CUBE = "scoring_cube"
SCORING_CUBE_SCHEMA = (
    "level int, season int, batting_team_id bigint, venue string, is_powerplay boolean, matches bigint, "
    "deliveries bigint, runs bigint, extras bigint, wickets bigint, fours bigint, sixes bigint"
)


def scoring_cube(fact: DataFrame, dim_match: DataFrame) -> DataFrame:
    """Aggregate scoring measures by every subset of season, batting team, venue and powerplay.

    ``level`` is the grouping id: bits 8, 4, 2 and 1 mark the rolled-up dimensions, distinguishing subtotals from
    null values. The fact table is pre-aggregated to a few rows per match before expansion to the 16 grouping sets.
    """
    measures = {
        "deliveries": F.count("*"),
        "runs": sum_or_zero("runs_scored"),
        "extras": sum_or_zero("extra_runs"),
        "wickets": sum_or_zero("bowler_wicket"),
        "fours": F.count_if(runs_scored_equals(4)),
        "sixes": F.count_if(runs_scored_equals(6)),
    }
    by_phase = fact.groupBy(
        "match_id", "season", "batting_team_id", in_powerplay().alias("is_powerplay")
    )
    venue_join = Lookup(dim_match.select("match_id", "venue_name"), "match_id").by(
        "match_id", venue="venue_name"
    )
    with_venue_df = join_lookups(
        by_phase.agg(*(expr.alias(name) for name, expr in measures.items())),
        venue_join,
        even=True,
    )
    dimensions = ("season", "batting_team_id", "venue", "is_powerplay")
    cube_df = with_venue_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.countDistinct("match_id").alias("matches"),
        *sum_columns(*measures),
    )
    return cube_df.filter("deliveries > 0").select(
        "level", *dimensions, "matches", *measures
    )

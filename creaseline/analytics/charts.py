"""Definitions of the report's eleven charts, each producing ordered data points for any plotting tool."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creaseline.analytics import batting, bowling, seasons, teams
from creaseline.analytics.totals import Fact, FactTotals, aggregate_by_grouping_sets
from creaseline.functions.measures import percent, sum_or_zero
from creaseline.functions.text import literal
from creaseline.operators.sequences import add_running_totals
from creaseline.sources.workspace import checkpoint_with_metrics
from creaseline.warehouse.star import FACT

POINTS_SCHEMA = (
    "chart string, position int, kind string, label string, value double, share_pct double, "
    "title string, axis_label string"
)


@dataclass(frozen=True)
class Chart:
    """A chart definition: the analysis function, its star schema input tables and the columns to plot.

    Most charts have ten points, or one per season. ``is_open_ended`` marks a chart with one point per distinct label.
    Its cardinality is unbounded, so its points are never shuffled into a single partition.
    """

    name: str
    kind: str
    title: str
    axis_label: str
    analysis: Callable[..., DataFrame]
    tables: tuple[str, ...]
    label: str
    value: str
    ties_by: str | None = None
    lower_is_better: bool = False
    is_open_ended: bool = False

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Add ``position`` and ``share_pct``. Bars are drawn from the bottom up, so the top-ranked bar comes last."""
        if not self.is_open_ended:
            worst_first = (
                F.desc(self.value) if self.lower_is_better else F.asc(self.value)
            )
            sort_keys = (
                [self.label]
                if self.kind == "line"
                else [worst_first, F.desc(self.ties_by or self.label)]
            )
            position = F.row_number().over(Window.orderBy(*sort_keys))
            return df.withColumns({"position": position, "share_pct": F.lit(None)})
        df, metrics = checkpoint_with_metrics(
            df, points=F.count("*"), value=sum_or_zero(self.value)
        )
        ranked = add_running_totals(
            df.withColumn("lack", -F.col(self.value)),
            [],
            ["lack", self.label],
            rank=F.lit(1),
        )
        position = (
            F.col("rank")
            if self.kind == "pie"
            else metrics["points"] + 1 - F.col("rank")
        )
        share = (
            percent(self.value, F.lit(metrics["value"]))
            if self.kind == "pie"
            else F.lit(None)
        )
        return ranked.withColumns(
            {"position": position.cast("int"), "share_pct": share}
        )

    def points(self, star: Mapping[str, Fact]) -> DataFrame:
        """Return the data points, numbered in plot order. Pie charts include each point's percentage of the total."""
        return self._numbered(
            self.analysis(*(star[table] for table in self.tables))
        ).selectExpr(
            f"{literal(self.name)} AS chart",
            "position",
            f"{literal(self.kind)} AS kind",
            f"string({self.label}) AS label",
            f"double({self.value}) AS value",
            "double(share_pct) AS share_pct",
            f"{literal(self.title)} AS title",
            f"{literal(self.axis_label)} AS axis_label",
        )


def _build_player_bar_chart(
    analysis: Callable[..., DataFrame],
    value: str,
    title: str,
    axis_label: str,
    **options: bool,
) -> Chart:
    tables = (FACT, "dim_player")
    return Chart(
        analysis.__name__,
        "bar",
        title,
        axis_label,
        analysis,
        tables,
        "player_name",
        value,
        "player_id",
        **options,
    )


def _build_season_line_chart(
    analysis: Callable[..., DataFrame],
    table: str,
    value: str,
    title: str,
    axis_label: str,
) -> Chart:
    return Chart(
        analysis.__name__,
        "line",
        title,
        axis_label,
        analysis,
        (table,),
        "season",
        value,
    )


_MIN_BALLS_LABEL = f"at least {batting.MIN_BALLS} balls"

CHARTS = (
    Chart(
        name="team_wins",
        kind="bar",
        title="Wins by team",
        axis_label="Matches won",
        analysis=teams.wins_per_team,
        tables=("dim_match",),
        label="team",
        value="wins",
        is_open_ended=True,
    ),
    _build_season_line_chart(
        teams.toss_win_correlation,
        "dim_match",
        "toss_winner_won_pct",
        "Matches won by the toss winner",
        "Percent",
    ),
    _build_player_bar_chart(
        batting.top_run_scorers, "runs", "Leading run scorers", "Runs off the bat"
    ),
    _build_player_bar_chart(
        batting.top_strike_rates,
        "strike_rate",
        f"Fastest scorers, {_MIN_BALLS_LABEL}",
        "Runs per 100 balls",
    ),
    _build_player_bar_chart(
        batting.boundary_counts,
        "boundaries",
        "Leading boundary hitters",
        "Fours and sixes",
    ),
    _build_player_bar_chart(
        bowling.top_wicket_takers, "wickets", "Leading wicket takers", "Wickets"
    ),
    _build_player_bar_chart(
        bowling.best_economy_rates,
        "economy",
        f"Most economical bowlers, {_MIN_BALLS_LABEL}",
        "Runs conceded per over",
        lower_is_better=True,
    ),
    Chart(
        name="dismissal_type_mix",
        kind="pie",
        title="How batters got out",
        axis_label="Dismissals",
        analysis=bowling.dismissal_type_mix,
        tables=(FACT,),
        label="dismissal_type",
        value="count",
        is_open_ended=True,
    ),
    _build_season_line_chart(
        seasons.runs_per_season,
        FACT,
        "total_runs",
        "Runs by season",
        "Runs off the bat",
    ),
    Chart(
        name="top_scoring_venues",
        kind="bar",
        title="Venues with the most runs",
        axis_label="Runs off the bat",
        analysis=seasons.top_scoring_venues,
        tables=(FACT, "dim_match"),
        label="venue",
        value="total_runs",
    ),
    _build_season_line_chart(
        seasons.powerplay_run_share,
        FACT,
        "powerplay_pct",
        "Runs scored in the powerplay",
        "Percent",
    ),
)

# One chart per shared aggregate. Other charts started concurrently with it would recompute that aggregate.
LEADING_CHARTS = ("top_run_scorers", "top_scoring_venues")


def precompute_chart_totals(star: Mapping[str, DataFrame]) -> FactTotals:
    """Build all the fact table aggregates the charts need, using two scans.

    Player totals use a separate scan: grouping by ID alone lets them join ``dim_player`` without another shuffle.
    """
    fact, is_striker = star[FACT], F.col("bats")
    unpivoted = fact.selectExpr(
        "*", "stack(2, striker_id, true, bowler_id, false) AS (player_id, bats)"
    )
    aggregates = batting.aggregate_batting_stats(is_striker).alias(
        "batting"
    ), bowling.aggregate_bowling_stats(~is_striker).alias("bowling")
    player_totals = batting.with_player_names(
        unpivoted.groupBy("player_id").agg(*aggregates), star["dim_player"]
    )
    return FactTotals(
        player_totals,
        aggregate_by_grouping_sets(fact, "match_id", "season", "out_type"),
    )

"""The star schema: four dimensions and a fact table with one row per delivery, joined on natural keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creaseline.catalog import (
    BALL_BY_BALL,
    MATCHES,
    PLAYER_MATCH,
    PLAYERS,
    TEAMS,
    Dataset,
)
from creaseline.functions.text import date_key, array_literal
from creaseline.operators.frames import latest
from creaseline.operators.lookup import Lookup, join_lookups

FACT = "fact_deliveries"
FACT_PARTITION = "season"

# Source datasets for the star schema.
SOURCES = (TEAMS.name, PLAYERS.name, MATCHES.name, BALL_BY_BALL.name)

STAR_SCHEMAS = {
    "dim_team": "team_id bigint, team_name string",
    "dim_player": (
        "player_id bigint, player_name string, dob date, batting_hand string, bowling_skill string, "
        "country_name string"
    ),
    "dim_match": (
        "match_id bigint, team1 string, team2 string, match_date date, season_year int, venue_name string, "
        "city_name string, toss_winner string, match_winner string, toss_name string, win_type string, "
        "win_margin int, outcome_type string, manofmach string"
    ),
    "dim_date": "date_key int, full_date date, year int, month int, day int, day_of_week string",
    FACT: (
        "match_id bigint, batting_team_id bigint, bowling_team_id bigint, striker_id bigint, "
        "non_striker_id bigint, bowler_id bigint, player_out_id bigint, season int, date_key int, over_id int, "
        "ball_id int, innings_no int, runs_scored int, extra_runs int, wides int, legbyes int, byes int, "
        "noballs int, bowler_extras int, bowler_wicket int, out_type string"
    ),
}

# Source expressions for the fact columns that are renamed or derived from the cleaned deliveries.
_FACT_COLUMN_MAPPING = {
    "batting_team_id": "team_batting",
    "bowling_team_id": "team_bowling",
    "striker_id": "striker",
    "non_striker_id": "non_striker",
    "bowler_id": "bowler",
    "player_out_id": "player_out",
    "date_key": date_key("match_date"),
}

_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def get_column_names(table: str) -> list[str]:
    """Return the column names of a star schema table."""
    return [field.split()[0] for field in STAR_SCHEMAS[table].split(", ")]


def _get_latest_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    return latest(records, dataset.key, [dataset.record_number])


def dim_team(teams: DataFrame) -> DataFrame:
    """Build the team dimension. Cleaning has already deduplicated teams to the latest record per team id."""
    return teams.selectExpr(*get_column_names("dim_team"))


def dim_player(players: DataFrame) -> DataFrame:
    """Build the player dimension from the latest record per player id."""
    return _get_latest_records(players, PLAYERS).selectExpr(
        *get_column_names("dim_player")
    )


def dim_match(matches: DataFrame) -> DataFrame:
    """Build the match dimension from the latest record per match id."""
    return _get_latest_records(matches, MATCHES).selectExpr(
        *get_column_names("dim_match")
    )


def dim_date(matches: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct match date, including dates from superseded records."""
    dates = matches.selectExpr("match_date AS full_date").dropna().distinct()
    return dates.selectExpr(
        f"{date_key('full_date')} AS date_key",
        "full_date",
        *(f"{part}(full_date) AS {part}" for part in ("year", "month", "day")),
        f"{array_literal(_WEEKDAYS)}[weekday(full_date)] AS day_of_week",
    )


def fact_deliveries(ball_by_ball: DataFrame, *extra_columns: str) -> DataFrame:
    """Project cleaned deliveries to the fact columns followed by ``extra_columns``, keeping duplicates."""
    columns = [
        (
            f"{_FACT_COLUMN_MAPPING[name]} AS {name}"
            if name in _FACT_COLUMN_MAPPING
            else name
        )
        for name in get_column_names(FACT)
    ]
    return ball_by_ball.selectExpr(*columns, *extra_columns)


def build_team_sheets(player_match: DataFrame) -> DataFrame:
    """Return the latest cleaned team sheet entry for each match and player."""
    return _get_latest_records(
        player_match.filter("match_id IS NOT NULL"), PLAYER_MATCH
    )


def star_tables(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all five star schema tables from silver tables keyed by dataset name."""
    return {
        "dim_team": dim_team(silver[TEAMS.name]),
        "dim_player": dim_player(silver[PLAYERS.name]),
        "dim_match": dim_match(silver[MATCHES.name]),
        "dim_date": dim_date(silver[MATCHES.name]),
        FACT: fact_deliveries(silver[BALL_BY_BALL.name]),
    }


def deliveries_wide(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join attributes from all four dimensions onto each fact row; a null or unmatched key gives null attributes."""
    teams = Lookup(tables["dim_team"], "team_id")
    players = Lookup(
        tables["dim_player"].select("player_id", "player_name"), "player_id"
    )
    matches = Lookup(
        tables["dim_match"].select("match_id", "venue_name", "match_winner"), "match_id"
    )
    dates = Lookup(tables["dim_date"].select("date_key", "day_of_week"), "date_key")
    joins = [
        teams.by("batting_team_id", batting_team="team_name"),
        teams.by("bowling_team_id", bowling_team="team_name"),
        players.by("striker_id", striker_name="player_name"),
        players.by("bowler_id", bowler_name="player_name"),
        matches.by("match_id", venue_name="venue_name", match_winner="match_winner"),
        dates.by("date_key", day_of_week="day_of_week"),
    ]
    fact_columns = [
        *BALL_BY_BALL.key,
        "season",
        "date_key",
        "runs_scored",
        "extra_runs",
        "out_type",
    ]
    return join_lookups(tables[FACT], *joins).selectExpr(
        *fact_columns, *(column for join in joins for column in join.labels)
    )

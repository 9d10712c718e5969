"""Clean raw tables into typed silver tables.

Strings are trimmed and dates are parsed. Null markers such as ``NULL`` remain strings, and invalid or
duplicate rows are left for validation to handle. Columns outside a dataset's schema pass through.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import (
    BALL_BY_BALL,
    DATASETS,
    MATCHES,
    NO_PLAYER_ID,
    PLAYER_MATCH,
    PLAYERS,
    TEAMS,
    Dataset,
)
from creaseline.functions.text import is_null_marker, parse_date, parse_integer, quoted
from creaseline.operators.frames import latest
from creaseline.operators.lookup import Lookup, join_lookups

log = logging.getLogger(__name__)

TEAM_COLUMNS = ("team_batting", "team_bowling")
UNUSED_SHEET_COLUMNS = ("batting_status", "bowling_status")

# Delivery columns in which the -1 sentinel becomes null. It is preserved for striker, non-striker and bowler.
OPTIONAL_KEY_COLUMNS = (
    "player_out",
    "fielders",
    "striker_match_sk",
    "strikersk",
    "nonstriker_match_sk",
    "nonstriker_sk",
    "fielder_match_sk",
    "fielder_sk",
    "bowler_match_sk",
    "bowler_sk",
    "playerout_match_sk",
    "player_out_sk",
)

# Parsers by column name. Each takes a SQL expression for the trimmed string and returns one for the typed value.
PARSERS = {
    "dob": parse_date,
    "match_date": parse_date,
    "win_margin": partial(parse_integer, dtype="int"),
}

_TYPE_OVERRIDES = {
    "dob": "date",
    "match_date": "date",
    "win_margin": "int",
    **dict.fromkeys(TEAM_COLUMNS, "bigint"),
}

SILVER_SCHEMAS = {
    name: ", ".join(
        f"{field.name} {_TYPE_OVERRIDES.get(field.name, field.dtype)}"
        for field in dataset.fields
        if field.name not in UNUSED_SHEET_COLUMNS
    )
    for name, dataset in DATASETS.items()
}


def _conform(raw: DataFrame, dataset: Dataset, **overrides: str) -> DataFrame:
    """Trim strings, parse typed columns and apply per-column SQL ``overrides`` in a single projection."""
    exprs = {
        name: f"trim({quoted(name)})" for name, dtype in raw.dtypes if dtype == "string"
    }
    exprs |= {
        name: parse(f"trim({name})")
        for name, parse in PARSERS.items()
        if name in dataset.columns
    }
    exprs |= overrides
    return raw.selectExpr(
        *(
            f"{exprs[c]} AS {quoted(c)}" if c in exprs else quoted(c)
            for c in raw.columns
        )
    )


def clean_teams(raw: DataFrame) -> DataFrame:
    """Clean the teams and keep the latest record for each team id."""
    return latest(_conform(raw, TEAMS), TEAMS.key, [TEAMS.record_number])


def clean_players(raw: DataFrame) -> DataFrame:
    """Clean all player records, parsing the date of birth."""
    return _conform(raw, PLAYERS)


def clean_matches(raw: DataFrame) -> DataFrame:
    """Clean all match records, parsing the match date and winning margin."""
    return _conform(raw, MATCHES)


def clean_player_match(raw: DataFrame) -> DataFrame:
    """Clean the team sheets, dropping rows with a null or sentinel player id and the two unpopulated columns."""
    return _conform(
        raw.filter(F.col("player_id") != NO_PLAYER_ID).drop(*UNUSED_SHEET_COLUMNS),
        PLAYER_MATCH,
    )


def preclean_deliveries(raw: DataFrame) -> DataFrame:
    """Apply the delivery cleaning steps that need no join. The two team columns remain strings."""
    sentinel_to_null = {
        name: f"if({name} = {NO_PLAYER_ID}, NULL, {name})"
        for name in OPTIONAL_KEY_COLUMNS
    }
    return _conform(raw, BALL_BY_BALL, **sentinel_to_null)


def resolve_teams(
    df: DataFrame, teams: DataFrame, *columns: str, inline: bool = False
) -> DataFrame:
    """Resolve trimmed strings containing a team id or name to the team id.

    Numeric values are used without checking that the team exists. A name shared by several teams resolves to the
    smallest id, which prevents join fan-out. Anything else becomes null. For ``inline``, see :func:`join_lookups`.
    """
    team_lookup = Lookup(
        teams.groupBy("team_name").agg(F.min("team_id").alias("team_id")), "team_name"
    )
    team_joins = (
        team_lookup.by(column, **{f"_{column}_id": "team_id"}) for column in columns
    )
    joined_df = join_lookups(df, *team_joins, inline=inline)
    id_exprs = {
        column: f"coalesce({parse_integer(column, 'bigint')}, _{column}_id) AS {column}"
        for column in columns
    }
    return joined_df.selectExpr(
        *(id_exprs.get(name, quoted(name)) for name in df.columns)
    )


def clean_ball_by_ball(
    raw: DataFrame, teams: DataFrame, *, inline: bool = False
) -> DataFrame:
    """Clean all deliveries: resolve team ids, parse dates and null sentinel keys. ``teams`` must be cleaned."""
    return resolve_teams(preclean_deliveries(raw), teams, *TEAM_COLUMNS, inline=inline)


def markers_to_null(df: DataFrame) -> DataFrame:
    """Replace null markers with null, so that reports don't treat ``N/A`` as a team or venue."""
    string_cols = {name: quoted(name) for name, dtype in df.dtypes if dtype == "string"}
    return df.withColumns(
        {
            name: F.expr(f"if({is_null_marker(col)}, NULL, {col})")
            for name, col in string_cols.items()
        }
    )


_CLEANERS = {
    TEAMS.name: clean_teams,
    PLAYERS.name: clean_players,
    MATCHES.name: clean_matches,
    PLAYER_MATCH.name: clean_player_match,
}


def clean_datasets(
    raw: Mapping[str, DataFrame], *, inline: bool = False
) -> dict[str, DataFrame]:
    """Clean the given datasets. Unknown datasets, and deliveries without a teams table, are skipped with a warning."""
    silver = {}
    for name, df in raw.items():
        if name in _CLEANERS:
            silver[name] = _CLEANERS[name](df)
        elif name != BALL_BY_BALL.name:
            log.warning("dataset %s is left out: nothing says how to clean it", name)
        elif TEAMS.name in raw:
            silver[name] = clean_ball_by_ball(
                df, clean_teams(raw[TEAMS.name]), inline=inline
            )
        else:
            log.warning(
                "dataset %s is left out: its team names cannot be resolved without teams",
                name,
            )
    return silver

"""Cricket constants and column expressions for the delivery fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creaseline.catalog import NO_PLAYER_ID

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
POWERPLAY_OVERS = 6
WICKETS_PER_INNINGS = 10
PLAYERS_PER_SIDE = 11

# Lowercase team sheet roles that identify the captain and the wicket-keeper.
CAPTAIN_ROLES = ("captain", "captainkeeper")
KEEPER_ROLES = ("keeper", "captainkeeper")


def is_valid_player_id(column: str) -> Column:
    """Check that the ID is not ``NO_PLAYER_ID``. A null ID yields null, which filters and counts treat as false."""
    return F.col(column) != NO_PLAYER_ID


def explode_player_ids(*columns: str) -> Column:
    """Explode the ID columns into one ``player_id`` row each; an ID that duplicates an earlier column becomes null."""
    id_exprs = [columns[0]]
    for index, name in enumerate(columns[1:], start=1):
        id_exprs.append(f"if({name} IN ({', '.join(columns[:index])}), NULL, {name})")
    return F.expr(f"explode(array({', '.join(id_exprs)})) AS player_id")


def team_runs() -> Column:
    """Return the batting team's runs for a delivery: runs off the bat plus extras, treating nulls as 0."""
    return F.expr("coalesce(bigint(runs_scored), 0) + coalesce(extra_runs, 0)")


def runs_conceded() -> Column:
    """Return the runs charged to the bowler for a delivery, excluding byes and leg byes. Null if any input is null."""
    return F.expr("bigint(runs_scored) + wides + noballs")


def is_legal_delivery() -> Column:
    """Check whether the delivery counts towards the over, i.e. is neither a wide nor a no-ball."""
    return F.expr("(wides > 0 OR noballs > 0) IS NOT TRUE")


def runs_scored_equals(runs: int) -> Column:
    """Check whether the runs scored off the bat equal ``runs``."""
    return F.col("runs_scored") == runs


def in_powerplay() -> Column:
    """Check whether the delivery is in the powerplay overs; false if ``over_id`` is null."""
    return F.expr(f"coalesce(over_id <= {POWERPLAY_OVERS}, false)")


def runs_per_over(runs_col: str, balls_col: str) -> Column:
    """Compute runs per over (team run rate or bowler economy rate); null if the ball count is 0."""
    return F.try_divide(runs_col, F.col(balls_col) / BALLS_PER_OVER)

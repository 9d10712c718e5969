"""Definitions of the five source datasets: file names, schemas, keys and value constraints.

Readers, validation rules, cleaning and the landing zone are all driven by these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

# Sentinel ID the source uses when there is no player or record.
NO_PLAYER_ID = -1

DELIVERY_KEY = ("match_id", "innings_no", "over_id", "ball_id")


class ValueFormat(Enum):
    """The expected format of a field's values, independent of the storage type."""

    WHOLE_NUMBER = "int"
    DECIMAL = "float"
    TEXT = "string"
    DATE = "date"


_DEFAULT_FORMAT_BY_DTYPE = {
    "int": ValueFormat.WHOLE_NUMBER,
    "bigint": ValueFormat.WHOLE_NUMBER,
    "double": ValueFormat.DECIMAL,
    "string": ValueFormat.TEXT,
}


@dataclass(frozen=True)
class Field:
    """A source column: its CSV header, data type in the raw table and validation rules."""

    header: str
    dtype: str
    required: bool = False
    non_negative: bool = False
    holds: ValueFormat | None = None

    @property
    def name(self) -> str:
        return self.header.lower()

    @property
    def form(self) -> ValueFormat:
        return self.holds or _DEFAULT_FORMAT_BY_DTYPE[self.dtype]


@dataclass(frozen=True)
class Dataset:
    """A source file definition. ``record_number`` names the sequence column, which increases when a record is resent.

    ``in_file`` enables the CSV file constraints: headers must match exactly and numbers must fit their data type.
    """

    name: str
    file_name: str
    key: tuple[str, ...]
    record_number: str | None
    fields: tuple[Field, ...]
    in_file: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)


# Header spelling and order match the source files, including misspellings.
TEAMS = Dataset(
    name="teams",
    file_name="Team.csv",
    key=("team_id",),
    record_number="team_sk",
    fields=(
        Field("Team_SK", "bigint", required=True),
        Field("Team_Id", "bigint", required=True),
        Field("Team_Name", "string", required=True),
    ),
)

PLAYERS = Dataset(
    name="players",
    file_name="Player.csv",
    key=("player_id",),
    record_number="player_sk",
    fields=(
        Field("PLAYER_SK", "bigint", required=True),
        Field("Player_Id", "bigint", required=True),
        Field("Player_Name", "string", required=True),
        Field("DOB", "string", holds=ValueFormat.DATE),
        Field("Batting_hand", "string"),
        Field("Bowling_skill", "string"),
        Field("Country_Name", "string"),
    ),
)

MATCHES = Dataset(
    name="matches",
    file_name="Match.csv",
    key=("match_id",),
    record_number="match_sk",
    fields=(
        Field("Match_SK", "bigint", required=True),
        Field("match_id", "bigint", required=True),
        Field("Team1", "string", required=True),
        Field("Team2", "string", required=True),
        Field("match_date", "string", holds=ValueFormat.DATE),
        Field("Season_Year", "int", required=True),
        Field("Venue_Name", "string"),
        Field("City_Name", "string"),
        Field("Country_Name", "string"),
        Field("Toss_Winner", "string"),
        Field("match_winner", "string"),
        Field("Toss_Name", "string"),
        Field("Win_Type", "string"),
        Field("Outcome_Type", "string"),
        Field("ManOfMach", "string"),
        Field("Win_Margin", "string"),
        Field("Country_id", "bigint", required=True),
    ),
)

PLAYER_MATCH = Dataset(
    name="player_match",
    file_name="Player_match.csv",
    key=("match_id", "player_id"),
    record_number="player_match_sk",
    fields=(
        Field("Player_match_SK", "bigint", required=True),
        Field("PlayerMatch_key", "double", required=True),
        Field("Match_Id", "bigint", required=True),
        Field("Player_Id", "bigint", required=True),
        Field("Player_Name", "string"),
        Field("DOB", "string", holds=ValueFormat.DATE),
        Field("Batting_hand", "string"),
        Field("Bowling_skill", "string"),
        Field("Country_Name", "string"),
        Field("Role_Desc", "string"),
        Field("Player_team", "string"),
        Field("Opposit_Team", "string"),
        Field("Season_year", "int"),
        Field("is_manofThematch", "int"),
        Field("Age_As_on_match", "int"),
        Field("IsPlayers_Team_won", "int"),
        Field("Batting_Status", "string"),
        Field("Bowling_Status", "string"),
        Field("Player_Captain", "string"),
        Field("Opposit_captain", "string"),
        Field("Player_keeper", "string"),
        Field("Opposit_keeper", "string"),
    ),
)

BALL_BY_BALL = Dataset(
    name="ball_by_ball",
    file_name="Ball_By_Ball.csv",
    key=DELIVERY_KEY,
    record_number=None,
    fields=(
        Field("MatcH_id", "bigint", required=True),
        Field("Over_id", "int", required=True),
        Field("Ball_id", "int", required=True),
        Field("Innings_No", "int", required=True),
        Field("Team_Batting", "string", holds=ValueFormat.WHOLE_NUMBER),
        Field("Team_Bowling", "string", holds=ValueFormat.WHOLE_NUMBER),
        Field("Striker_Batting_Position", "int"),
        Field("Extra_Type", "string"),
        Field("Runs_Scored", "int", required=True, non_negative=True),
        Field("Extra_runs", "int", required=True, non_negative=True),
        Field("Wides", "int", required=True, non_negative=True),
        Field("Legbyes", "int", required=True, non_negative=True),
        Field("Byes", "int", required=True, non_negative=True),
        Field("Noballs", "int", required=True, non_negative=True),
        Field("Penalty", "int", required=True, non_negative=True),
        Field("Bowler_Extras", "int", required=True),
        Field("Out_type", "string"),
        Field("Caught", "int", required=True),
        Field("Bowled", "int", required=True),
        Field("Run_out", "int", required=True),
        Field("LBW", "int", required=True),
        Field("Retired_hurt", "int", required=True),
        Field("Stumped", "int", required=True),
        Field("caught_and_bowled", "int", required=True),
        Field("hit_wicket", "int", required=True),
        Field("ObstructingFeild", "int", required=True),
        Field("Bowler_Wicket", "int", required=True),
        Field("Match_Date", "string", holds=ValueFormat.DATE),
        Field("Season", "int", required=True),
        Field("Striker", "bigint"),
        Field("Non_Striker", "bigint"),
        Field("Bowler", "bigint"),
        Field("Player_Out", "bigint"),
        Field("Fielders", "bigint"),
        Field("Striker_match_SK", "bigint"),
        Field("StrikerSK", "bigint"),
        Field("NonStriker_match_SK", "bigint"),
        Field("NONStriker_SK", "bigint"),
        Field("Fielder_match_SK", "bigint"),
        Field("Fielder_SK", "bigint"),
        Field("Bowler_match_SK", "bigint"),
        Field("BOWLER_SK", "bigint"),
        Field("PlayerOut_match_SK", "bigint"),
        Field("BattingTeam_SK", "bigint"),
        Field("BowlingTeam_SK", "bigint"),
        Field("Keeper_Catch", "int", required=True),
        Field("Player_out_sk", "bigint"),
        Field("MatchDateSK", "int"),
    ),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (TEAMS, PLAYERS, MATCHES, PLAYER_MATCH, BALL_BY_BALL)
}
FILE_DATASETS = {
    name: replace(dataset, in_file=True) for name, dataset in DATASETS.items()
}

"""Small test exports with far more data quality issues than real ones. All names and values are synthetic.

Any column may be null, rows and keys are duplicated, and the deliveries are heavily skewed towards one striker,
one match and one duplicated row.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from creaseline.catalog import (
    BALL_BY_BALL,
    DATASETS,
    DELIVERY_KEY,
    Dataset,
    Field,
    ValueFormat,
)

LARGE_ID = 2**40
PLAYER_IDS = [*range(1, 13), LARGE_ID, -1]
MATCH_IDS = [*range(1, 31), LARGE_ID]
TEAM_NAMES = [
    "Herons",
    "Otters",
    'Ibis, "B"',
    "Café XI",
    "Cafe\u0301 XI",
    "otters",
    "N/A",
]
# These two names sort in opposite orders by code point and by UTF-16 code unit.
TEAM_NAMES += ["\U0001f3cf XI", "\uffe5 XI"]
DATES = [
    f"{month}/{day}/{year}"
    for year in (2021, 2022, 2023)
    for month, day in ((1, 1), (4, 9), (4, 10), (12, 31))
]

EDGE_CASE_TEXTS = [
    "",
    "  ",
    "NULL",
    " null ",
    "N/A",
    "\tNA",
    "\u00a0NA\u2003",
    "na",
    "NAN",
    "x" * 3000,
    "a\\b'c",
]
EDGE_CASE_DATES = [
    "04/09/2022",
    " 4/9/2022 ",
    "\t4/9/2022",
    "2/30/2022",
    "13/45/2022",
    "2022-04-09",
    "4/9/22",
    "2/29/2020",
]
EDGE_CASE_NUMBERS = [
    "007",
    "7.0",
    " 2 ",
    "\t2",
    "\u00a02",
    "+3",
    "-4",
    "-0",
    "3.7",
    "1,0",
    "1e3",
    "NaN",
    "x",
    "9" * 21,
    "٣",
]

_VALUES_BY_COLUMN = {
    "match_id": MATCH_IDS + [1] * 15,
    "player_id": PLAYER_IDS,
    "striker": PLAYER_IDS + [1] * 8 + [2] * 6 + [99],
    "non_striker": PLAYER_IDS,
    "bowler": PLAYER_IDS + [3] * 8 + [4] * 8 + [99],
    "player_out": PLAYER_IDS + [-1] * 60 + [None] * 60,
    "fielders": PLAYER_IDS + [None] * 20,
    "innings_no": [1, 1, 1, 2, 2, 2, 3],
    "over_id": [1, 2, 5, 6, 7, 10, 10, 16, 20, 21],
    "ball_id": [1, 2, 3, 4, 5, 6, 7],
    "runs_scored": [0, 0, 0, 1, 1, 2, 4, 4, 6, 6, -3],
    "season": [2021, 2022, 2022, 2023, 2023, 0],
    "season_year": [2021, 2022, 2023],
    "age_as_on_match": [19, 24, 31],
    "matchdatesk": [20220409, 20220410, 0],
    "playermatch_key": [1.0, 2.5, 1e15, float("nan")],
    "player_name": ["A Reed", "B Finch", "C Vole", "D Müller"],
    "venue_name": ["Mill Oval", "mill oval", "Quay Park", "Dune Field"],
    "batting_hand": ["Right-hand bat", "right-hand bat", "Left-hand bat"],
    "role_desc": ["Player", "Captain", "captain", "CaptainKeeper", "Keeper"],
    "out_type": [
        "Not Applicable",
        "not applicable",
        "NOT APPLICABLE",
        "caught",
        "Caught",
        "bowled",
        "run out",
    ],
    "toss_name": ["bat", "Bat", "field"],
    "win_type": ["runs", "Runs", "wickets", "Tie"],
    "win_margin": ["5", "12", "7 runs", "2147483648", *EDGE_CASE_NUMBERS],
    **dict.fromkeys(
        ["team_batting", "team_bowling"],
        ["1", "2", "3", "77"] * 8 + TEAM_NAMES + EDGE_CASE_NUMBERS,
    ),
    **dict.fromkeys(
        ["team1", "team2", "toss_winner", "match_winner"],
        TEAM_NAMES[:3] * 4 + TEAM_NAMES,
    ),
    "player_team": TEAM_NAMES[:2],
}


def _random_value(field: Field, rng: random.Random):
    if rng.random() < 0.03:
        return None
    if field.dtype != "string":
        default_values = (
            [0] * 12 + [1, 1, -1] if field.dtype == "int" else [*range(1, 25), -1]
        )
        return rng.choice(_VALUES_BY_COLUMN.get(field.name, default_values))
    if rng.random() < 0.08:
        return rng.choice(
            EDGE_CASE_TEXTS
            + (EDGE_CASE_DATES if field.form is ValueFormat.DATE else [])
        )
    text = rng.choice(
        _VALUES_BY_COLUMN.get(
            field.name, DATES if field.form is ValueFormat.DATE else ["north", "South"]
        )
    )
    return f" {text} " if rng.random() < 0.05 else text


def _generate_rows(dataset: Dataset, count: int, rng: random.Random) -> list[dict]:
    """Generate ``count`` random rows, plus duplicates of 10% of them."""
    rows = [
        {field.name: _random_value(field, rng) for field in dataset.fields}
        for _ in range(count)
    ]
    rows += rng.sample(rows, count // 10)
    if dataset.record_number:
        rows = [{**row, dataset.record_number: index} for index, row in enumerate(rows)]
    rng.shuffle(rows)
    return rows


def _format_csv_cell(value, rng: random.Random) -> str:
    text = "" if value is None else str(value)
    needs_quotes = "," in text or '"' in text or rng.random() < 0.05
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_text(dataset: Dataset, rng: random.Random) -> str:
    fields = [field for field in dataset.fields if rng.random() < 0.95] or [
        dataset.fields[0]
    ]
    if rng.random() < 0.3:
        fields.append(Field("Note, free", "string"))
        rng.shuffle(fields)
    table = [
        [
            field.header.upper() if rng.random() < 0.03 else field.header
            for field in fields
        ]
    ]
    for _ in range(rng.choice([0, 1, 3, 12])):
        cells = [
            (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.05
                else _random_value(field, rng)
            )
            for field in fields
        ]
        table.append(rng.choice([cells] * 8 + [cells[:-2], [*cells, "more", None], []]))
    line_ending = rng.choice(["\n", "\r\n"])
    csv_text = line_ending.join(
        ",".join(_format_csv_cell(value, rng) for value in row) for row in table
    )
    return rng.choice(["", "\ufeff"]) + csv_text + rng.choice(["", line_ending])


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2023, 6, 1, tzinfo=UTC) + timedelta(hours=rng.randrange(4))


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every exported table, keyed by table name."""
    rng = random.Random(seed)
    teams = [
        (1, "Old Herons"),
        (1, " Herons "),
        (2, "Otters"),
        (3, "Otters"),
        (None, "N/A"),
        (None, "otters"),
    ]
    teams += [
        (4, "Café XI"),
        (5, TEAM_NAMES[2]),
        (6, "3"),
        (7, "Lost"),
        (7, None),
        (LARGE_ID, "7.0"),
    ]

    deliveries = _generate_rows(BALL_BY_BALL, 2400, rng)
    deliveries += [next(row for row in deliveries if None not in row.values())] * 900
    corrections = _generate_rows(BALL_BY_BALL, 150, rng)
    for index in range(100):
        existing_delivery = rng.choice(deliveries[:60])
        corrections[index] = {
            **corrections[index],
            **{name: existing_delivery[name] for name in DELIVERY_KEY},
        }

    files = [
        (dataset.file_name, _generate_csv_text(dataset, rng))
        for dataset in DATASETS.values()
        for _ in range(10)
    ]
    files += [
        ("Team.csv", ""),
        ("Match.csv", "\ufeff\r\n\n"),
        ("team.csv", "a,b\n1,2,\n"),
        ("notes.txt", 'x\n""\n \n'),
    ]
    return {
        "raw_teams": [
            {"team_sk": index, "team_id": team_id, "team_name": name}
            for index, (team_id, name) in enumerate(teams)
        ],
        "raw_players": _generate_rows(DATASETS["players"], 40, rng),
        "raw_matches": _generate_rows(DATASETS["matches"], 90, rng),
        "raw_player_match": _generate_rows(DATASETS["player_match"], 400, rng),
        "raw_ball_by_ball": deliveries,
        "ball_corrections": [
            {**row, "correction_id": index, "received_at": _random_timestamp(rng)}
            for index, row in enumerate(corrections)
        ],
        "landing_files": [
            {
                "file_id": index,
                "file_name": name,
                "arrived_at": _random_timestamp(rng),
                "content": content,
            }
            for index, (name, content) in enumerate(files)
        ],
    }

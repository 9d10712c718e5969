"""Test CSV ingestion from the landing zone. All files and their data quality issues are synthetic."""

from __future__ import annotations

import csv
import io
import random
from unittest import mock

from creaseline.catalog import DATASETS, TEAMS
from creaseline.landing import inspection, loading, reconciliation
from creaseline.landing.lines import cell_count, split_cells
from creaseline.session import create_sibling_session, create_local_frame
from creaseline.sources.csv_files import read_landing_files
from creaseline.sources.exports import read_export
from tests.support import (
    NO_BROADCASTS,
    make_export_frame,
    explain_plan,
    collect_sorted,
    write_exports,
)


def _files(spark, *contents):
    rows = [
        {"file_id": file_id, "file_name": "Team.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]
    return make_export_frame(spark, "landing_files", rows)


def test_split_cells_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(7), {}
    for _ in range(2000):
        cells = [
            "".join(rng.choices('a,"" $\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        line = io.StringIO()
        csv.writer(
            line,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(cells)
        expected[line.getvalue()] = (cells, len(cells))
    lines_df = create_local_frame(spark, [(line,) for line in expected], "line string")
    parsed_rows = lines_df.selectExpr(
        "line", split_cells("line"), cell_count("line")
    ).collect()
    assert {line: (cells, count) for line, cells, count in parsed_rows} == expected


def test_parsing_ignores_column_order_header_case_and_line_endings(spark):
    plain_csv = "Team_SK,Team_Id,Team_Name\n1, 7 , Herons\n2,12.0\n"
    reordered_csv = (
        '\ufeffTEAM_NAME,note,team_id,Team_SK\r\n" Herons",x,+7,1,more\r\n\r\n,,12.0,2'
    )
    df = loading.cast_to_raw_schema(
        loading.parse_text_rows(_files(spark, plain_csv, reordered_csv), TEAMS), TEAMS
    ).drop("arrived_at")
    assert collect_sorted(df) == [
        (file_id, *row)
        for file_id in (0, 1)
        for row in [(0, 1, 7, " Herons"), (1, 2, None, None)]
    ]


def test_header_is_parsed_once_and_first_duplicate_column_is_used(spark, tmp_path):
    contents = ("TEAM_ID,,Team_Id,Team_SK\n1,2,3,4", "Coach\nAda", "Team_SK", "", None)
    exports_dir = write_exports(
        tmp_path,
        landing_files=[{"file_name": "Team.csv", "content": text} for text in contents],
    )
    df = loading.parse_text_rows(
        read_export(spark, exports_dir, "landing_files"), TEAMS, with_places=True
    )
    assert explain_plan(df).count("array_position(header#") == len(TEAMS.columns)
    assert collect_sorted(df.select("team_sk", "team_id", "places")) == [
        (None, None, [-1, -1, -1]),
        ("4", "1", [3, 0, -1]),
    ]


def test_infers_narrowest_type_that_fits_all_column_values(spark):
    files_df = _files(
        spark, f"a,b,c,d,e,f\n1,1,1,1,1,\n-2147483648,2147483648,{'9' * 21}, 7 ,NULL,\n"
    )
    inferred_types = collect_sorted(
        inspection.infer_column_types(files_df).select("position", "inferred_type")
    )
    assert [name for _, name in inferred_types] == [
        "int",
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]


def test_required_header_with_wrong_case_is_reported_as_extra_and_missing(spark):
    files_df = _files(spark, "Team_SK,TEAM_ID,Team_Name\nx,1,NA\n")
    expected_drift = [("TEAM_ID", "extra_forbidden"), ("Team_Id", "missing")]
    assert (
        collect_sorted(
            inspection.detect_header_drift(files_df).select("column_name", "issue")
        )
        == expected_drift
    )
    errors_df = inspection.find_validation_errors(files_df).select(
        "field", "error_type"
    )
    assert collect_sorted(errors_df) == [
        *expected_drift,
        ("Team_Name", "string_type"),
        ("Team_SK", "int_parsing"),
    ]


def test_builds_manifest_from_landing_directory(spark, tmp_path):
    (tmp_path / "monday").mkdir()
    (tmp_path / "monday" / "Team.csv").write_text("Team_SK,Team_Id\n1\n1,2\n1,2,\n")
    (tmp_path / "Team.csv").write_text("Team_SK\n")
    (tmp_path / "logo.png").write_bytes(b"\x89PNG")
    assert collect_sorted(
        inspection.file_manifest(read_landing_files(spark, str(tmp_path))).drop(
            "file_id"
        )
    ) == [
        (None, "unknown", 1, 0, 0, 0),
        ("teams", "empty", 1, 0, 0, 0),
        ("teams", "ready", 2, 3, 1, 1),
    ]


def test_reconcile_filters_raw_rows_before_shuffle_regardless_of_incoming_key_count(
    spark, tmp_path
):
    session = create_sibling_session(spark, NO_BROADCASTS)
    df_class = type(spark.range(0))
    team_names = [
        (1, "Herons"),
        (2, "Kites"),
        (2, " Owls"),
        (3, "Two\nlines"),
        (4, " "),
        (5, "Wrens"),
    ]
    teams = [
        {"team_sk": i, "team_id": team_id, "team_name": name}
        for i, (team_id, name) in enumerate(team_names)
    ]
    exports_dir = write_exports(tmp_path, raw_teams=teams)
    raw_tables = {
        name: read_export(session, exports_dir, f"raw_{name}") for name in DATASETS
    }
    csv_with_names = (
        "Team_Id,Team_Name\n1,Herons\n2,Owls\n4,\n1,\n2,Larks\n3,Two\n9,Terns\n,Terns"
    )
    files_df = _files(session, csv_with_names, "Team_Id\n1")
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        reconciled_rows = collect_sorted(reconciliation.reconcile(files_df, raw_tables))
    known = ("known", None)
    changed = ("changed", "team_name")
    assert [row[3:] for row in reconciled_rows] == [
        *[known] * 3,
        *[changed] * 3,
        ("new", None),
        ("unkeyed", None),
        known,
    ]
    [scan_plan] = [
        plan
        for call in checkpoint_spy.call_args_list
        if "raw_teams" in (plan := explain_plan(call.args[0]))
    ]
    assert "Arguments: hashpartitioning" not in scan_plan

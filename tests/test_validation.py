"""Test row-level validation rules on typed and string columns. The invalid values are synthetic."""

from __future__ import annotations

import pytest

from creaseline.catalog import Dataset, Field, ValueFormat
from creaseline.quality import profiling, validation
from creaseline.quality.rules import invalid_line_sql, build_row_rules
from creaseline.session import create_local_frame
from creaseline.sources.csv_files import read_csv, read_csv_with_schema
from tests.support import collect_sorted

SCORES = Dataset(
    name="scores",
    file_name="Scores.csv",
    key=("id",),
    record_number=None,
    fields=(
        Field("Id", "bigint", required=True),
        Field("Runs", "int", non_negative=True),
        Field("Rate", "double"),
        Field("Name", "string"),
        Field("Day", "string", holds=ValueFormat.DATE),
    ),
)
DATASETS = {"scores": SCORES}


def _get_row_errors(df, *passthrough_cols):
    return validation.explode_row_errors(
        df, build_row_rules(df, SCORES), *passthrough_cols
    )


@pytest.mark.parametrize(
    ("column", "dtype", "passing", "failing"),
    [
        (
            "Runs",
            "string",
            ["0", " +5\t", "12.0", "\u00a07", "-0", "9" * 21, " N/A ", "", None],
            dict.fromkeys(["x", "3.7", "-3.7", "na"], "int_parsing")
            | {"-1.0": "value_error"},
        ),
        ("Runs", "int", [0, 6, None], {-1: "value_error"}),
        (
            "Runs",
            "double",
            [4.0, float("nan")],
            {-1.5: "int_from_float", -2.0: "value_error", 1e999: "finite_number"},
        ),
        (
            "Rate",
            "string",
            ["1", " -1.5E9 ", ".5", "NaN", "NULL"],
            {"1,5": "float_parsing", "1e": "float_parsing"},
        ),
        ("Name", "int", [None], {7: "string_type"}),
        (
            "Day",
            "string",
            ["4/18/2008", "04/08/2008", "13/45/2008", "NA"],
            {
                "2008-04-18": "value_error",
                " 4/18/2008": "value_error",
                "4/18/08": "value_error",
            },
        ),
    ],
)
def test_each_field_has_at_most_one_error(spark, column, dtype, passing, failing):
    df = create_local_frame(
        spark,
        [(1, value) for value in (*passing, *failing)],
        f"Id bigint, {column} {dtype}",
    )
    assert collect_sorted(
        _get_row_errors(df, column).select(column, "error_type")
    ) == sorted(failing.items())


def test_reports_all_row_errors_with_their_values(spark):
    df = create_local_frame(
        spark, [(" NULL", "-2", "soon")], "id string, runs string, day string"
    )
    assert collect_sorted(_get_row_errors(df).drop("message")) == [
        ("day", "value_error", "soon"),
        ("id", "int_type", " NULL"),
        ("runs", "value_error", "-2"),
    ]


def test_schema_drift_fails_every_row_but_missing_optional_columns_are_allowed(spark):
    df = create_local_frame(
        spark, [(1, "a"), (2, None)], "ID bigint, `odd.name` string"
    )
    assert collect_sorted(
        _get_row_errors(df).groupBy("field", "error_type").count()
    ) == [
        ("ID", "extra_forbidden", 2),
        ("id", "missing", 2),
        ("odd.name", "extra_forbidden", 2),
    ]


def test_typed_and_string_csv_reads_flag_same_invalid_rows(spark, tmp_path):
    path = tmp_path / SCORES.file_name
    path.write_text(
        'Id,Runs,Day\n1,4,4/1/2020\n2, 4 ,\n3,x,\n4,-1,\n5,12.0,N/A\n6,NULL,soon\n7\n8,1,,more\n9,"1,0",\n'
    )
    typed_df = read_csv_with_schema(spark, str(path), SCORES)
    validated_rows = typed_df.selectExpr(
        "Id", f"{invalid_line_sql(typed_df, SCORES)} AS invalid"
    ).collect()
    assert [row.Id for row in validated_rows if row.invalid] == [3, 4, 6, 9]
    assert collect_sorted(
        _get_row_errors(read_csv(spark, str(path)), "int(Id) AS id").select("id")
    ) == [(3,), (4,), (6,), (9,)]


@pytest.fixture
def frames(spark):
    rows = [(None, 1), (4, -1), (3, 0), (2, -1), (2, -1), (1, 0)]
    return {
        "scores": create_local_frame(spark, rows, "id bigint, runs int"),
        "umpires": spark.range(1),
    }


def test_report_counts_rows_and_skips_datasets_without_rules(frames, caplog):
    assert collect_sorted(
        validation.build_validation_report(frames, datasets=DATASETS)
    ) == [("scores", 6, 6, 2, 4, False)]
    assert "umpires is not validated" in caplog.text


def test_sampled_report_validates_first_rows_but_counts_all_rows(frames):
    assert collect_sorted(validation.build_validation_report(frames, 1, DATASETS)) == [
        ("scores", 6, 1, 1, 0, True)
    ]


def test_sample_larger_than_table_returns_full_report(frames):
    assert collect_sorted(validation.build_validation_report(frames, 9, DATASETS)) == [
        ("scores", 6, 6, 2, 4, False)
    ]


def test_failure_examples_include_first_failing_rows_and_remaining_count(frames):
    examples_df = validation.get_failure_examples(frames, 3, DATASETS)
    assert collect_sorted(examples_df.select("example_no", "row_key", "remaining")) == [
        (1, 2, 1),
        (2, 2, 1),
        (3, 4, 1),
    ]


def test_profiling_counts_null_and_nan_as_missing_but_not_null_markers(spark):
    df = create_local_frame(
        spark,
        [(-1, float("nan"), "NULL"), (2, None, " ")],
        "id int, rate double, name string",
    )
    missing_values_df = profiling.report_missing_values(
        {"some": df, "none": df.limit(0)}
    )
    assert collect_sorted(missing_values_df) == [("some", "rate", 2, 3, 2, 100)]
    assert collect_sorted(
        profiling.count_null_markers({"some": df}).drop("dataset")
    ) == [
        ("name", "", 1),
        ("name", "NULL", 1),
        ("rate", "NaN", 1),
    ]

"""Queries that inspect and load the ``landing_files`` table from an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.catalog import BALL_BY_BALL, DATASETS
from creaseline.landing import evolution, inspection, loading, reconciliation
from creaseline.sources.exports import read_export
from creaseline.sources.store import Store
from creaseline.sources.workspace import new_scratch_path

LANDED_DELIVERIES = "landed_deliveries"

_MAIN_DELIVERY_COLUMNS = (
    "file_id row_index match_id over_id ball_id innings_no team_batting team_bowling runs_scored extra_runs wides "
    "noballs out_type bowler_wicket match_date season striker bowler player_out matchdatesk"
).split()


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_export(spark, folder, "landing_files")


def landing_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each landing file with its dataset, status, and column, row and ragged row counts."""
    return inspection.file_manifest(_files(spark, folder))


def landing_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """List the column names and inferred types of each landing file."""
    return inspection.infer_column_types(_files(spark, folder))


def landing_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report unexpected columns and missing required columns in the landing files."""
    return inspection.detect_header_drift(_files(spark, folder))


def landing_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Report all validation errors in the landing files by row and field."""
    return inspection.find_validation_errors(_files(spark, folder))


def landing_load_deliveries(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Write all landing delivery rows to one typed table in ``out_folder`` and return its main columns."""
    store = Store(spark, out_folder or new_scratch_path(spark, "landed"))
    text_df = loading.parse_text_rows(_files(spark, folder), BALL_BY_BALL).drop(
        "arrived_at"
    )
    store.write(LANDED_DELIVERIES, loading.cast_to_raw_schema(text_df, BALL_BY_BALL))
    deliveries = store.read(
        LANDED_DELIVERIES, f"file_id bigint, row_index bigint, {BALL_BY_BALL.schema}"
    )
    return deliveries.selectExpr(*_MAIN_DELIVERY_COLUMNS)


def evolve_silver_schema(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Write cleaned landing data to silver tables in ``out_folder``, keeping extra columns, and return a column summary."""
    return evolution.evolve_silver(
        _files(spark, folder),
        Store(spark, out_folder or new_scratch_path(spark, "silver")),
    )


def reconcile_landing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each landing row as new, unchanged or changed against the raw tables, and list the changed columns."""
    raw_tables = {name: read_export(spark, folder, f"raw_{name}") for name in DATASETS}
    return reconciliation.reconcile(_files(spark, folder), raw_tables)

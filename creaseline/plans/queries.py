"""Batch jobs that read Parquet exports instead of CSV files.

Output is written under ``base``, which defaults to a new folder in the session's shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.catalog import BALL_BY_BALL, DATASETS
from creaseline.operators.frames import ensure_parallelism
from creaseline.plans import stages
from creaseline.sources.exports import read_with_source_schema, read_export
from creaseline.sources.layout import Layout
from creaseline.sources.store import Store
from creaseline.sources.workspace import new_scratch_path
from creaseline.warehouse.views import ExportViews


def _resolve_layout(spark: SparkSession, base: str | None) -> Layout:
    return Layout(base or new_scratch_path(spark, "warehouse"))


def _prepare_gold_layout(spark: SparkSession, folder: str, base: str | None) -> Layout:
    layout = _resolve_layout(spark, base)
    views = ExportViews(spark, folder, for_storing=True)
    stages.store_tables(Store(spark, layout.gold), views.star_tables).complete()
    return layout


def validate_datasets(
    spark: SparkSession, folder: str, base: str | None = None
) -> DataFrame:
    """Validate every raw row, write all errors, and return pass and fail counts per dataset."""
    return stages.validate_frames(
        read_with_source_schema(spark, folder),
        Store(spark, _resolve_layout(spark, base).quality),
    )


def run_failure_report(
    spark: SparkSession, folder: str, base: str | None = None
) -> DataFrame:
    """Validate, clean and write the raw tables, and return each validation error with its cleaning outcome."""
    raw_tables = {name: read_export(spark, folder, f"raw_{name}") for name in DATASETS}
    raw_tables[BALL_BY_BALL.name] = ensure_parallelism(
        raw_tables[BALL_BY_BALL.name], *BALL_BY_BALL.key
    )
    return stages.build_silver_with_failures(raw_tables, _resolve_layout(spark, base))


def build_gold(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Write the silver tables, build the star schema from them, and return a summary of the gold tables."""
    layout = _resolve_layout(spark, base)
    views = ExportViews(spark, folder, for_storing=True)
    stages.store_tables(
        Store(spark, layout.silver), {name: getattr(views, name) for name in DATASETS}
    ).complete()
    return stages.summarise_gold(spark, stages.build_gold(spark, layout))


def build_chart_data(
    spark: SparkSession, folder: str, base: str | None = None
) -> DataFrame:
    """Write the gold tables, build the charts from them, and return the chart data points."""
    layout = _prepare_gold_layout(spark, folder, base)
    stages.build_charts(spark, layout).complete()
    return stages.read_charts(spark, layout).drop("title", "axis_label")


def gold_missing_report(
    spark: SparkSession, folder: str, base: str | None = None
) -> DataFrame:
    """Write the gold tables and report the columns that have missing values."""
    return stages.missing_in_gold(spark, _prepare_gold_layout(spark, folder, base))

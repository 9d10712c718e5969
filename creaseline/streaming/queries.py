"""Entry points that run each streaming job over all available export files and return its stored result.

Output and checkpoints go to ``out_folder``. Rerunning a job with the same ``out_folder`` processes only
new files. If it is omitted, the job starts from the beginning in the session's shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.session import settings
from creaseline.sources.exports import stream_export
from creaseline.sources.store import Store
from creaseline.sources.workspace import new_scratch_path
from creaseline.streaming import deliveries, drops
from creaseline.warehouse.star import FACT, STAR_SCHEMAS
from creaseline.warehouse.views import ExportViews


def _open(
    spark: SparkSession,
    folder: str,
    out_folder: str | None,
    table: str = "raw_ball_by_ball",
) -> tuple[DataFrame, Store]:
    return stream_export(spark, folder, table), Store(
        spark, out_folder or new_scratch_path(spark, "stream")
    )


def stream_landing_ingest(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files into one landing table per dataset and return summary statistics."""
    files, store = _open(spark, folder, out_folder, "landing_files")
    drops.start_ingest(files, store).awaitTermination()
    return drops.summarise_ingest(store)


def stream_fact_load(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Append incoming deliveries to the fact table."""
    raw, store = _open(spark, folder, out_folder)
    deliveries.start_fact_load(
        raw, ExportViews(spark, folder).teams, store
    ).awaitTermination()
    return store.read(FACT, STAR_SCHEMAS[FACT])


def stream_validation_counts(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Update and return the running counts of rule violations in the deliveries."""
    raw, store = _open(spark, folder, out_folder)
    deliveries.start_validation_counts(raw, store).awaitTermination()
    return deliveries.VALIDATION_COUNTS.current(store)


def stream_innings_scores(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Update and return the running score of every innings."""
    raw, store = _open(spark, folder, out_folder)
    with settings(spark, deliveries.micro_batch_split_settings(spark)):
        deliveries.start_innings_scores(raw, store).awaitTermination()
    return deliveries.INNINGS_SCORES.current(store)


def stream_top_run_scorers(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Update and return the leaderboard of top run scorers."""
    raw, store = _open(spark, folder, out_folder)
    deliveries.start_leaderboard(
        raw, ExportViews(spark, folder).dim_player, store
    ).awaitTermination()
    return store.read(deliveries.LEADERBOARD, deliveries.LEADERBOARD_SCHEMA)


def stream_weekly_venue_runs(
    spark: SparkSession, folder: str, out_folder: str | None = None
) -> DataFrame:
    """Update and return runs and wickets per venue and calendar week, including late-arriving deliveries."""
    raw, store = _open(spark, folder, out_folder)
    deliveries.start_venue_weeks(
        raw, ExportViews(spark, folder).dim_match, store
    ).awaitTermination()
    return deliveries.VENUE_WEEKS.current(store)

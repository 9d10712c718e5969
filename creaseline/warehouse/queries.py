"""Entry points that build the silver tables and build and maintain the star schema from a folder of exports.

The maintenance jobs update the tables stored in ``gold_folder`` and initialise any missing tables from the
exports. Without ``gold_folder`` they use a new folder in the session's shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.operators.frames import union_all
from creaseline.session import run_concurrently, settings
from creaseline.sources.exports import stream_export
from creaseline.sources.store import WRITE_SETTINGS, Store
from creaseline.sources.workspace import checkpoint, new_scratch_path
from creaseline.streaming.deliveries import start_fact_load
from creaseline.warehouse import cube, incremental, star
from creaseline.warehouse.fact_table import Corrections, FactTable
from creaseline.warehouse.views import ExportViews, open_views


def clean_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each team, with its name trimmed."""
    return ExportViews(spark, folder).teams


def clean_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player records, trimmed and cast to their types."""
    return ExportViews(spark, folder).players


def clean_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match records, trimmed and cast to their types."""
    return ExportViews(spark, folder).matches


def clean_player_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team sheets without placeholder rows, trimmed and cast to their types."""
    return ExportViews(spark, folder).player_match


def clean_ball_by_ball(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries with team ids resolved, dates parsed and placeholder player ids set to null."""
    return ExportViews(spark, folder).ball_by_ball


def dim_team(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team dimension."""
    return ExportViews(spark, folder).dim_team


def dim_player(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player dimension."""
    return ExportViews(spark, folder).dim_player


def dim_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match dimension."""
    return ExportViews(spark, folder).dim_match


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension."""
    return ExportViews(spark, folder).dim_date


def fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivery fact table."""
    return ExportViews(spark, folder).fact_deliveries


def deliveries_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries denormalised with attributes from all four dimensions."""
    return star.deliveries_wide(open_views(spark, folder).star_tables)


def _open_gold(spark: SparkSession, gold_folder: str | None, table: str) -> Store:
    """Open the gold store and recover any interrupted write of ``table``, so that it isn't treated as missing."""
    gold = Store(spark, gold_folder or new_scratch_path(spark, "gold"))
    gold.recover(table)
    return gold


def _open_fact(
    spark: SparkSession, folder: str, gold_folder: str | None
) -> tuple[ExportViews, FactTable]:
    return ExportViews(spark, folder, for_storing=True), FactTable(
        _open_gold(spark, gold_folder, star.FACT)
    )


def _get_latest_season_filter(views: ExportViews) -> tuple[int | None, Column]:
    """Return the export's latest season and a predicate that matches its rows."""
    season = incremental.get_latest_season(views.read("raw_ball_by_ball"))
    return season, (
        F.lit(False) if season is None else F.col("season").eqNullSafe(season)
    )


def append_new_season(
    spark: SparkSession, folder: str, gold_folder: str | None = None
) -> DataFrame:
    """Load the export's latest season into the stored fact table and return a summary per season."""
    views, fact = _open_fact(spark, folder, gold_folder)
    season, is_latest_season = _get_latest_season_filter(views)
    if not fact.exists():
        fact.load_all(views.ball_by_ball.filter(~is_latest_season))
    if season is not None:
        fact.load_season(views.ball_by_ball, season)
    return fact.summary().select(
        "season", "deliveries", "matches", "runs", is_latest_season.alias("is_new")
    )


def merge_ball_corrections(
    spark: SparkSession, folder: str, gold_folder: str | None = None
) -> DataFrame:
    """Merge the scorers' corrections into the stored fact table and return it with each row's correction id."""
    views, fact = _open_fact(spark, folder, gold_folder)
    if not fact.exists():
        fact.load_all(views.ball_by_ball)
    fact.merge(views.corrections)
    return fact.read().drop("received_at")


def maintain_fact_table(
    spark: SparkSession,
    folder: str,
    gold_folder: str | None = None,
    stages: str = "build,stream,merge,reload",
) -> DataFrame:
    """Run the given ``stages`` on the stored fact table and return its per-season metrics after each stage.

    ``build`` writes all but the export's latest season, ``stream`` appends that season as its files arrive,
    ``merge`` applies the corrections, and ``reload`` reloads the latest season in one batch.
    """
    views, fact = _open_fact(spark, folder, gold_folder)
    season, is_latest_season = _get_latest_season_filter(views)

    def stream_latest_season() -> None:
        delivery_stream = stream_export(spark, folder, "raw_ball_by_ball").filter(
            is_latest_season
        )
        start_fact_load(delivery_stream, views.teams, fact.gold).awaitTermination()

    jobs = {
        "build": lambda: fact.load_all(views.ball_by_ball.filter(~is_latest_season)),
        "stream": stream_latest_season,
        "merge": lambda: fact.merge(views.corrections),
        "reload": lambda: (
            None if season is None else fact.load_season(views.ball_by_ball, season)
        ),
    }
    if unknown := set(stages.split(",")) - jobs.keys():
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {list(jobs)}")
    fact.gold.create(star.FACT)
    summaries = []
    for stage in stages.split(","):
        jobs[stage]()
        stage_summary = (
            fact.summary().drop("matches").select(F.lit(stage).alias("stage"), "*")
        )
        summaries.append(checkpoint(stage_summary))
    return union_all(summaries)


def refresh_batter_totals(
    spark: SparkSession, folder: str, gold_folder: str | None = None
) -> DataFrame:
    """Refresh the stored batter season totals with new deliveries and corrections, and return those that changed.

    The totals are computed from the stored fact table after the corrections are merged into it. If there is no fact
    table, they are computed from the export's deliveries and all corrections accepted so far.
    """
    views, fact = _open_fact(spark, folder, gold_folder)
    gold, has_fact = fact.gold, fact.exists()

    def read_deliveries() -> DataFrame:
        df = (
            fact.read()
            if has_fact
            else views.read("raw_ball_by_ball").withColumnRenamed(
                "striker", "striker_id"
            )
        )
        return df.withColumn("source", F.expr(incremental.SOURCE_FINGERPRINT))

    def initialise_totals() -> None:
        if not gold.exists(incremental.BATTER_TOTALS):
            incremental.refresh_batter_totals(gold, read_deliveries())

    def accept_and_load_corrections() -> Corrections:
        fact.accept(views.corrections)
        return fact.corrections()

    if has_fact:
        initialise_totals()
        fact.merge(views.corrections)
        return incremental.refresh_batter_totals(gold, read_deliveries())
    with settings(spark, WRITE_SETTINGS):
        pending = run_concurrently(
            spark, {"totals": initialise_totals, "pending": accept_and_load_corrections}
        )["pending"]
    return incremental.refresh_batter_totals(gold, read_deliveries(), pending)


def build_scoring_cube(
    spark: SparkSession, folder: str, gold_folder: str | None = None
) -> DataFrame:
    """Write and return the scoring cube by season, batting team, venue and powerplay, including all subtotals."""
    views = open_views(spark, folder)
    gold = _open_gold(spark, gold_folder, cube.SCORING_CUBE)
    gold.write(
        cube.SCORING_CUBE, cube.scoring_cube(views.fact_deliveries, views.dim_match)
    )
    return gold.read(cube.SCORING_CUBE, cube.SCORING_CUBE_SCHEMA)


def upsert_dim_match(
    spark: SparkSession, folder: str, gold_folder: str | None = None
) -> DataFrame:
    """Upsert the match landing files into the stored dimension and return it with each row's source file id."""
    views = ExportViews(spark, folder)
    gold = _open_gold(spark, gold_folder, "dim_match")
    if not gold.exists("dim_match"):
        gold.write("dim_match", views.dim_match)
    incremental.upsert_matches(gold, views.read("landing_files"))
    return gold.read("dim_match", incremental.UPDATED_MATCH_SCHEMA).drop(
        "arrived_at", "row_index"
    )

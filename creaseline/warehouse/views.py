"""Named access to the silver and gold tables, read from a warehouse or derived on the fly from a folder of exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from creaseline.catalog import DELIVERY_KEY
from creaseline.operators.frames import ensure_parallelism
from creaseline.sources.exports import read_export
from creaseline.sources.filesystem import FileSystem
from creaseline.sources.layout import Layout
from creaseline.sources.store import Store
from creaseline.warehouse import cleaning, star
from creaseline.warehouse.fact_table import FactTable


class ExportViews:
    """Lazy views over an export. No tables are written, and Spark reads only the columns that a query needs.

    With ``for_storing``, a small export's deliveries are repartitioned first, because writing them is CPU-bound.
    """

    def __init__(self, spark: SparkSession, folder: str, *, for_storing: bool = False):
        self._spark = spark
        self._folder = folder
        self._for_storing = for_storing

    def read(self, table: str) -> DataFrame:
        """Read an exported table without cleaning it."""
        return read_export(self._spark, self._folder, table)

    @cached_property
    def teams(self) -> DataFrame:
        return cleaning.clean_teams(self.read("raw_teams"))

    @cached_property
    def players(self) -> DataFrame:
        return cleaning.clean_players(self.read("raw_players"))

    @cached_property
    def matches(self) -> DataFrame:
        return cleaning.clean_matches(self.read("raw_matches"))

    @cached_property
    def player_match(self) -> DataFrame:
        return cleaning.clean_player_match(self.read("raw_player_match"))

    @cached_property
    def ball_by_ball(self) -> DataFrame:
        raw = self.read("raw_ball_by_ball")
        return cleaning.clean_ball_by_ball(
            ensure_parallelism(raw, *DELIVERY_KEY) if self._for_storing else raw,
            self.teams,
        )

    @cached_property
    def corrections(self) -> DataFrame:
        return cleaning.clean_ball_by_ball(self.read("ball_corrections"), self.teams)

    @cached_property
    def dim_team(self) -> DataFrame:
        return star.dim_team(self.teams)

    @cached_property
    def dim_player(self) -> DataFrame:
        return star.dim_player(self.players)

    @cached_property
    def dim_match(self) -> DataFrame:
        return star.dim_match(self.matches)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.matches)

    @cached_property
    def fact_deliveries(self) -> DataFrame:
        return star.fact_deliveries(self.ball_by_ball)

    def deliveries(self, *extra_columns: str) -> DataFrame:
        """Return fact rows plus the cleaned deliveries' ``extra_columns``, omitting team ids to avoid their lookup."""
        precleaned = cleaning.preclean_deliveries(self.read("raw_ball_by_ball"))
        return star.fact_deliveries(precleaned, *extra_columns).drop(
            "batting_team_id", "bowling_team_id"
        )

    @property
    def star_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in star.STAR_SCHEMAS}


class StoredViews:
    """Views over the tables stored in a warehouse, including later loads and corrections."""

    def __init__(self, spark: SparkSession, layout: Layout):
        self._silver = Store(spark, layout.silver)
        self._gold = Store(spark, layout.gold)
        self.star_tables = self._gold.read_all(star.STAR_SCHEMAS)
        self.dim_team = self.star_tables["dim_team"]
        self.dim_player = self.star_tables["dim_player"]
        self.dim_match = self.star_tables["dim_match"]
        self.dim_date = self.star_tables["dim_date"]
        self.fact_deliveries = self.star_tables[star.FACT]

    @cached_property
    def player_match(self) -> DataFrame:
        return self._silver.read(
            "player_match", cleaning.SILVER_SCHEMAS["player_match"]
        )

    @cached_property
    def ball_by_ball(self) -> DataFrame:
        """The silver deliveries with the fact table's later loads and corrections applied."""
        fact = FactTable(self._gold)
        stored = fact.later_loads.over(
            self._silver.read("ball_by_ball", cleaning.SILVER_SCHEMAS["ball_by_ball"])
        )
        corrections = fact.corrections()
        return (
            stored
            if corrections is None
            else corrections.untouched(stored).union(
                corrections.rows.select(*stored.columns)
            )
        )

    def deliveries(self, *extra_columns: str) -> DataFrame:
        """Return the stored fact table, or derive it from :attr:`ball_by_ball` if ``extra_columns`` are needed."""
        return (
            star.fact_deliveries(self.ball_by_ball, *extra_columns)
            if extra_columns
            else self.fact_deliveries
        )


def open_views(spark: SparkSession, folder: str) -> ExportViews | StoredViews:
    """Return the stored tables if ``folder`` is a warehouse with a gold layer, otherwise views over its exports."""
    layout = Layout(folder)
    return (
        StoredViews(spark, layout)
        if FileSystem(spark, folder).exists(layout.gold)
        else ExportViews(spark, folder)
    )

"""Full-width cleaned rows for deliveries loaded into the fact table after it was built from silver.

The fact table has fewer than half of the delivery columns. Queries that need the others combine silver with these
rows, so they cover the same deliveries as queries on the fact table. Every operation is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.catalog import BALL_BY_BALL
from creaseline.sources.filesystem import FileSystem, join_path
from creaseline.sources.store import Store
from creaseline.warehouse.cleaning import SILVER_SCHEMAS
from creaseline.warehouse.star import FACT_PARTITION

_TABLE = BALL_BY_BALL.name
_ALL_SEASONS = "all"


class SeasonOverrides:
    """A table of cleaned deliveries in ``folder``, with a marker for each season in which it overrides silver."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)
        self._files = FileSystem(spark, folder)
        self._marks = join_path(folder, "reloaded")

    def append(self, cleaned: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, so replaying it adds no duplicates."""
        self._store.swap_files(
            _TABLE,
            cleaned,
            FACT_PARTITION,
            receipt=join_path("_appended", str(batch_id)),
        )

    def replace_season(self, cleaned: DataFrame, season: int) -> None:
        self._store.write_partitions(_TABLE, cleaned, FACT_PARTITION, [season])
        self._files.make_folder(join_path(self._marks, str(season)))

    def replace_all(self, cleaned: DataFrame) -> None:
        self._store.write(_TABLE, cleaned, FACT_PARTITION)
        self._files.make_folder(join_path(self._marks, _ALL_SEASONS))

    def over(self, silver: DataFrame) -> DataFrame:
        """Union the silver deliveries of seasons that were not reloaded with all rows from later loads."""
        if not self._store.exists(_TABLE):
            return silver
        overrides = self._store.read(_TABLE, SILVER_SCHEMAS[_TABLE])
        reloaded_seasons = self._files.names_in(self._marks)
        if _ALL_SEASONS in reloaded_seasons:
            return overrides
        season = F.col(FACT_PARTITION)
        return silver.filter(
            F.isnull(season) | ~season.isin(*map(int, reloaded_seasons))
        ).unionByName(overrides)

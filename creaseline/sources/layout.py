"""Paths of the warehouse layers under a single base folder."""

from __future__ import annotations

from dataclasses import dataclass

from creaseline.sources.filesystem import join_path


@dataclass(frozen=True)
class Layout:
    """Folder layout of a warehouse. ``base`` is any path or URI that Spark can read and write."""

    base: str

    @property
    def raw(self) -> str:
        """Path to the five source CSV files."""
        return join_path(self.base, "raw")

    @property
    def drops(self) -> str:
        """Path to the landing zone for small incremental CSV files, which may be nested in subfolders."""
        return join_path(self.base, "drops")

    @property
    def exports(self) -> str:
        """Path to the uncleaned Parquet exports of the raw and landing files."""
        return join_path(self.base, "exports")

    @property
    def quality(self) -> str:
        """Path to the validation errors."""
        return join_path(self.base, "quality")

    @property
    def silver(self) -> str:
        """Path to the cleaned tables."""
        return join_path(self.base, "silver")

    @property
    def gold(self) -> str:
        """Path to the star schema."""
        return join_path(self.base, "gold")

    @property
    def reports(self) -> str:
        """Path to the chart data."""
        return join_path(self.base, "reports")

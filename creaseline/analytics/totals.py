"""Fact table aggregates shared across analyses to avoid repeated scans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.functions.cricket import in_powerplay
from creaseline.functions.measures import sum_or_zero


@dataclass(frozen=True)
class FactTotals:
    """Precomputed aggregates that the chart analyses accept in place of the fact table.

    ``players`` holds the IDs and names of registered players with their ``batting`` and ``bowling`` stats, each null
    if the player never had that role. ``groups`` holds the output of :func:`aggregate_by_grouping_sets`.
    """

    players: DataFrame
    groups: DataFrame

    def players_in(self, role: str) -> DataFrame:
        """Return the stats of all players with the given role, ``batting`` or ``bowling``."""
        return self.players.filter(F.isnotnull(role)).select(
            "player_id", f"{role}.*", "player_name"
        )


Fact = DataFrame | FactTotals


def _build_aggregates() -> dict[str, Column]:
    metrics = {
        "deliveries": F.count("*"),
        "runs": sum_or_zero("runs_scored"),
        "powerplay_runs": sum_or_zero("runs_scored", in_powerplay()),
    }
    return {name: metric.alias(name) for name, metric in metrics.items()}


def aggregate_by_grouping_sets(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by each key separately in a single scan. Keys outside a row's grouping set are null."""
    return fact.groupingSets([[key] for key in keys], *keys).agg(
        *_build_aggregates().values()
    )


def aggregate_by_key(fact: Fact, key: str, *metrics: str) -> DataFrame:
    """Return the requested metrics (``deliveries``, ``runs``, ``powerplay_runs``) per non-null value of ``key``."""
    if isinstance(fact, FactTotals):
        return fact.groups.filter(F.isnotnull(key)).select(key, *metrics)
    return (
        fact.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(*(_build_aggregates()[name] for name in metrics))
    )

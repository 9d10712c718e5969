"""The stored delivery fact table, shared by full builds, streaming appends, corrections and season loads.

Corrections are persisted in a separate table and applied on every load, so later loads never overwrite a
corrected delivery. Every operation is idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import BALL_BY_BALL, DELIVERY_KEY
from creaseline.functions.measures import sum_or_zero
from creaseline.operators.lookup import (
    LookupJoin,
    Lookup,
    estimate_hash_table_bytes,
    join_lookups,
)
from creaseline.session import run_concurrently, settings
from creaseline.sources.filesystem import join_path
from creaseline.sources.store import WRITE_SETTINGS, Store, WriteResult
from creaseline.sources.workspace import (
    checkpoint,
    checkpoint_with_count,
    delete_checkpoints,
)
from creaseline.warehouse import star
from creaseline.warehouse.cleaning import SILVER_SCHEMAS
from creaseline.warehouse.later_loads import SeasonOverrides
from creaseline.warehouse.star import FACT, FACT_PARTITION

log = logging.getLogger(__name__)

# Ordering columns that determine the latest correction for a delivery.
CORRECTION_ORDER = ("received_at", "correction_id")
APPLIED_CORRECTIONS = "applied_corrections"
REJECTED_CORRECTIONS = "rejected_corrections"

_ORDER_SCHEMA = "received_at timestamp, correction_id bigint"
_HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in DELIVERY_KEY)


def write_rejected_rows(
    gold: Store, table: str, df: DataFrame, reason: str
) -> WriteResult:
    """Write rejected rows with their rejection reason, and log a warning if there are any."""
    result = gold.write(table, df.withColumn("reason", F.lit(reason)))
    if result.row_count:
        log.warning(
            "%d rows were not applied (%s); they are in %s",
            result.row_count,
            reason,
            result.path,
        )
    return result


class Corrections:
    """The latest correction for each delivery, as cleaned deliveries with the ``CORRECTION_ORDER`` columns."""

    def __init__(self, candidates: DataFrame):
        latest_record = F.max_by(
            F.struct(*candidates.columns), F.struct(*CORRECTION_ORDER)
        ).alias("last")
        self.rows, self.count = checkpoint_with_count(
            candidates.groupBy(*DELIVERY_KEY).agg(latest_record).select("last.*")
        )

    @property
    def fact_rows(self) -> DataFrame:
        return star.fact_deliveries(self.rows, *CORRECTION_ORDER)

    @property
    def link(self) -> LookupJoin:
        """A lookup join that sets ``replaced_by`` on rows whose delivery key has a correction."""
        keys = self.rows.select(*DELIVERY_KEY, "correction_id")
        lookup = Lookup(
            keys,
            *DELIVERY_KEY,
            size_in_bytes=estimate_hash_table_bytes(self.count * len(keys.columns)),
        )
        return lookup.by(*DELIVERY_KEY, replaced_by="correction_id")

    def untouched(self, deliveries: DataFrame) -> DataFrame:
        """Return the deliveries that have no correction."""
        return (
            join_lookups(deliveries, self.link)
            .filter("replaced_by IS NULL")
            .drop("replaced_by")
        )


class FactTable:
    """The gold fact table, partitioned by season so that each season can be read or overwritten independently."""

    def __init__(self, gold: Store):
        self.gold = gold

    def exists(self) -> bool:
        self.gold.recover(FACT)
        return self.gold.exists(FACT)

    def read(self, files: list[str] | None = None) -> DataFrame:
        """Read the table, or only ``files``, including the columns that identify each row's correction, if any."""
        return self.gold.read(
            FACT, f"{star.STAR_SCHEMAS[FACT]}, {_ORDER_SCHEMA}", files
        )

    @property
    def stream_progress(self) -> str:
        """The path that tracks streaming progress. It is inside the table directory, so a rebuild resets it."""
        return join_path(self.gold.path(FACT), "_progress")

    @property
    def later_loads(self) -> SeasonOverrides | None:
        """The full-width rows of later loads, also stored in the table directory; None if any dimension is missing."""
        if not all(
            self.gold.exists(name) for name in star.STAR_SCHEMAS if name != FACT
        ):
            return None
        return SeasonOverrides(
            self.gold.spark, join_path(self.gold.path(FACT), "_later_loads")
        )

    def corrections(self) -> Corrections | None:
        """Return the latest accepted correction for each delivery, or None if none was ever accepted."""
        return (
            Corrections(self._accepted())
            if self.gold.exists(APPLIED_CORRECTIONS)
            else None
        )

    def build(self, fact: DataFrame, **measures: Column) -> WriteResult:
        """Overwrite the whole table, applying any accepted corrections."""
        return self.gold.write(FACT, self._corrected(fact), FACT_PARTITION, **measures)

    def load_all(self, cleaned: DataFrame) -> None:
        """Overwrite the whole table with cleaned deliveries from a source other than silver."""
        self.build(star.fact_deliveries(cleaned))
        if overrides := self.later_loads:
            overrides.replace_all(cleaned)

    def load_season(self, cleaned: DataFrame, season: int) -> None:
        """Add or overwrite one season partition from cleaned deliveries, leaving other partitions unchanged."""
        season_rows = self._corrected(
            star.fact_deliveries(cleaned).filter(F.col(FACT_PARTITION) == season)
        )
        self.gold.write_partitions(FACT, season_rows, FACT_PARTITION, [season])
        if overrides := self.later_loads:
            overrides.replace_season(cleaned, season)

    def append(self, fact: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping corrected deliveries because they are already in the table."""
        self.gold.recover(APPLIED_CORRECTIONS)
        if self.gold.exists(APPLIED_CORRECTIONS):
            fact = fact.join(self._accepted(), list(DELIVERY_KEY), "left_anti").select(
                *fact.columns
            )
        commit_marker = join_path("_progress", "appended", str(batch_id))
        self.gold.swap_files(FACT, fact, FACT_PARTITION, receipt=commit_marker)

    def accept(self, corrections: DataFrame) -> Corrections:
        """Persist cleaned corrections and return the latest correction for each affected delivery.

        Corrections with an incomplete delivery key are written to ``REJECTED_CORRECTIONS``.
        """
        self.gold.create(APPLIED_CORRECTIONS)
        existing = self._accepted()

        def write_rejected() -> None:
            rejected = star.fact_deliveries(
                corrections.filter(f"NOT ({_HAS_KEY})"), *CORRECTION_ORDER
            )
            write_rejected_rows(
                self.gold, REJECTED_CORRECTIONS, rejected, "incomplete delivery key"
            )

        def write_accepted() -> Corrections:
            incoming = corrections.filter(_HAS_KEY).selectExpr(*existing.columns)
            latest = Corrections(
                incoming.unionByName(
                    existing.join(incoming, list(DELIVERY_KEY), "left_semi")
                )
            )
            new_rows = latest.rows.join(
                existing, [*DELIVERY_KEY, *CORRECTION_ORDER], "left_anti"
            )
            self.gold.swap_files(
                APPLIED_CORRECTIONS, new_rows.selectExpr(*existing.columns)
            )
            return latest

        with settings(self.gold.spark, WRITE_SETTINGS):
            return run_concurrently(
                self.gold.spark, {"reject": write_rejected, "remember": write_accepted}
            )["remember"]

    def merge(self, corrections: DataFrame) -> None:
        """Upsert cleaned corrections: a delivery's latest correction replaces all rows with its key, in any season.

        A single scan of the keys finds the files that contain stale rows, and only those files are rewritten.
        """
        latest = self.accept(corrections)
        self.gold.recover(FACT)
        file_expr = "substring_index(_metadata.file_path, '/', -2) AS file"
        keys = self.read().selectExpr(*DELIVERY_KEY, "correction_id", file_expr)
        matched = join_lookups(keys, latest.link).filter("replaced_by IS NOT NULL")
        is_current = "replaced_by <=> correction_id AS is_current"
        matched = checkpoint(
            matched.selectExpr(*DELIVERY_KEY, "file", is_current).distinct()
        )
        stale_files = [
            file
            for (file,) in matched.filter("NOT is_current")
            .select("file")
            .distinct()
            .collect()
        ]

        rows = latest.fact_rows.join(
            matched.filter("is_current"), list(DELIVERY_KEY), "left_anti"
        )
        if stale_files:
            unchanged = join_lookups(self.read(stale_files), latest.link).filter(
                "replaced_by IS NULL OR replaced_by = correction_id"
            )
            rows = rows.unionByName(unchanged.drop("replaced_by"))
        self.gold.swap_files(
            FACT,
            rows.select(*star.get_column_names(FACT), *CORRECTION_ORDER),
            FACT_PARTITION,
            stale_files,
        )
        delete_checkpoints(matched, latest.rows)

    def summary(self) -> DataFrame:
        """Return per-season totals of deliveries, matches, corrected rows, runs off the bat and bowlers' wickets."""
        per_match = self.read().groupBy("season", "match_id")
        metrics = {
            "deliveries": F.count("*"),
            "corrected": F.count("correction_id"),
            "runs": sum_or_zero("runs_scored"),
            "wickets": sum_or_zero("bowler_wicket"),
        }
        per_season = per_match.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        ).groupBy("season")
        return per_season.agg(
            F.count("match_id").alias("matches"),
            *(F.sum(name).alias(name) for name in metrics),
        )

    def _accepted(self) -> DataFrame:
        return self.gold.read(
            APPLIED_CORRECTIONS, f"{SILVER_SCHEMAS[BALL_BY_BALL.name]}, {_ORDER_SCHEMA}"
        )

    def _corrected(self, fact: DataFrame) -> DataFrame:
        self.gold.recover(APPLIED_CORRECTIONS)
        corrections = self.corrections()
        if corrections is None:
            return fact
        return corrections.untouched(fact).unionByName(
            corrections.fact_rows, allowMissingColumns=True
        )

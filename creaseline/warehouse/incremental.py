"""Incremental updates to the batter totals and the match dimension.

Every update is idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseline.catalog import DELIVERY_KEY, MATCHES
from creaseline.functions.measures import sum_columns, sum_or_zero
from creaseline.landing.loading import parse_text_rows, cast_to_raw_schema
from creaseline.operators.frames import latest, union_all
from creaseline.operators.lookup import join_lookups
from creaseline.session import create_local_frame
from creaseline.sources.store import Store, WriteResult, null_safe_isin
from creaseline.sources.workspace import checkpoint, checkpoint_with_metrics
from creaseline.warehouse.cleaning import clean_matches
from creaseline.warehouse.fact_table import Corrections, write_rejected_rows
from creaseline.warehouse.star import STAR_SCHEMAS

# Each stored match records its source line, so an older line can never overwrite a newer one.
LINE_ORDER = ("arrived_at", "file_id", "row_index")
UPDATED_MATCH_SCHEMA = f"{STAR_SCHEMAS['dim_match']}, arrived_at timestamp, file_id bigint, row_index bigint"
REJECTED_MATCH_LINES = "rejected_match_lines"

BATTER_TOTALS = "batter_season_totals"
BATTER_TOTALS_SCHEMA = "season int, striker_id bigint, deliveries bigint, runs bigint"
BATTER_TOTALS_BY_FILE = "batter_totals_by_file"

# SQL expression that identifies a row's source file. Its value changes when the file is rewritten.
SOURCE_FINGERPRINT = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"

_BATTER_SEASON_KEY = ["season", "striker_id"]
_CORRECTIONS = "corrections"


def get_latest_season(deliveries: DataFrame) -> int | None:
    """Return the latest season, or None if no row has a season."""
    return deliveries.agg(F.max("season")).collect()[0][0]


def _read_or_empty(gold: Store, name: str, schema: str) -> DataFrame:
    gold.recover(name)
    return (
        gold.read(name, schema)
        if gold.exists(name)
        else create_local_frame(gold.spark, [], schema)
    )


def _checkpoint_with_seasons(df: DataFrame) -> tuple[DataFrame, list[int]]:
    checkpointed, metrics = checkpoint_with_metrics(df, seasons=F.collect_set("season"))
    return checkpointed, list(metrics["seasons"])


def refresh_batter_totals(
    gold: Store, deliveries: DataFrame, pending: Corrections | None = None
) -> DataFrame:
    """Incrementally refresh the stored totals per season and striker, and return the totals that changed.

    ``deliveries`` holds fact rows with a ``source`` column; ``pending`` holds corrections not yet applied to them.
    Partial aggregates are stored per file, so only new files are aggregated, partials of removed files are dropped,
    and only the affected seasons are recomputed. Pending corrections are treated as one additional source.
    """
    partials = _read_or_empty(
        gold, BATTER_TOTALS_BY_FILE, f"{BATTER_TOTALS_SCHEMA}, source string"
    )
    tagged_sources = (
        deliveries.selectExpr("source", "1 AS side")
        .union(partials.selectExpr("source", "-1"))
        .distinct()
    )
    unmatched = (
        tagged_sources.groupBy("source")
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
        .collect()
    )
    new_sources, removed_sources = (
        [source for source, side in unmatched if side == target] for target in (1, -1)
    )

    input_columns = [*_BATTER_SEASON_KEY, "runs_scored"]
    deltas = [
        deliveries.filter(F.col("source").isin(new_sources)).selectExpr(
            *input_columns, "source", "1L AS sign"
        )
    ]
    if pending is not None:
        replaced = join_lookups(
            deliveries.select(*DELIVERY_KEY, *input_columns), pending.link
        ).filter("replaced_by IS NOT NULL")
        for sign, df in ((-1, replaced), (1, pending.fact_rows)):
            deltas.append(
                df.selectExpr(
                    *input_columns, f"'{_CORRECTIONS}' AS source", f"{sign}L AS sign"
                )
            )
    metrics = F.sum("sign").alias("deliveries"), sum_or_zero(
        F.expr("sign * runs_scored")
    ).alias("runs")
    new_partials, seasons = _checkpoint_with_seasons(
        union_all(deltas).groupBy(*_BATTER_SEASON_KEY, "source").agg(*metrics)
    )
    if removed_sources:
        stale_partials = partials.filter(F.col("source").isin(removed_sources))
        seasons += [
            season for (season,) in stale_partials.select("season").distinct().collect()
        ]

    current_partials = partials.filter(
        null_safe_isin("season", seasons) & ~F.col("source").isin(removed_sources)
    ).unionByName(new_partials)
    totals = (
        current_partials.dropna()
        .groupBy(*_BATTER_SEASON_KEY)
        .agg(*sum_columns("deliveries", "runs"))
        .filter("deliveries > 0")
    )
    stored_totals = _read_or_empty(gold, BATTER_TOTALS, BATTER_TOTALS_SCHEMA).filter(
        null_safe_isin("season", seasons)
    )
    changes, changed_seasons = _checkpoint_with_seasons(
        stored_totals.toDF(*_BATTER_SEASON_KEY, "old_deliveries", "old_runs")
        .join(
            totals.toDF(*_BATTER_SEASON_KEY, "new_deliveries", "new_runs"),
            _BATTER_SEASON_KEY,
            "full",
        )
        .fillna(0)
        .filter("old_deliveries != new_deliveries OR old_runs != new_runs")
    )
    # Write the partial aggregates last: until they are stored, a rerun reprocesses the same files.
    for name, table, partitions in (
        (BATTER_TOTALS, totals, changed_seasons),
        (BATTER_TOTALS_BY_FILE, current_partials, set(seasons)),
    ):
        if not gold.exists(name):
            gold.write(name, table, "season")
        elif partitions:
            gold.write_partitions(name, table, "season", partitions)
    return changes


def upsert_matches(gold: Store, landing_files: DataFrame) -> WriteResult:
    """Upsert lines from landing files into the match dimension; a match's latest line replaces its entire row.

    Lines without a valid match id are written to ``REJECTED_MATCH_LINES``, and that write's result is returned.
    """
    gold.recover("dim_match")
    existing = gold.read("dim_match", UPDATED_MATCH_SCHEMA)
    lines = parse_text_rows(landing_files, MATCHES).withColumn(
        "match_id_text", F.col("match_id")
    )
    updates = checkpoint(clean_matches(cast_to_raw_schema(lines, MATCHES)))
    valid_updates = updates.filter("match_id IS NOT NULL").selectExpr(*existing.columns)
    gold.write(
        "dim_match", latest(existing.union(valid_updates), MATCHES.key, LINE_ORDER)
    )
    return write_rejected_rows(
        gold,
        REJECTED_MATCH_LINES,
        updates.filter("match_id IS NULL"),
        "no usable match id",
    )
